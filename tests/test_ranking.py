"""Ranks that are counted across tasks, and the correlation built on them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza import Store
from cadenza.operators.ranking import count_below
from cadenza.plans import customers


def test_counts_hold_without_shared_shuffles(spark):
    n = 1_000_003
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        # Multiplying by a unit of the ring permutes 0..n-1.
        values = spark.range(n).select((F.col("id") * 7_919 % n).alias("v"))
        assert count_below(values, "v").filter("_below <> v or _ties <> 1").isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("totals", [
    {1: ["1.00"], 2: ["2.00"]},  # equal counts
    {1: ["1.10"], 2: ["1.10", "1.10", "1.10"]},  # equal means
    {1: ["5.00", "6.00"]},  # one customer
])
def test_correlation_of_constant_data_is_null(spark, sf0001, totals):
    day = dt.datetime(2020, 1, 1)
    schema = Store.of(spark, sf0001).raw("invoice").schema
    rows = [(customer, total) for customer, all_ in totals.items() for total in all_]
    made = {"invoice_date": day, "recorded_at": day}
    invoices = spark.createDataFrame(
        [tuple({"invoice_id": i, "customer_id": c, "total": Decimal(t), **made}.get(f.name)
               for f in schema) for i, (c, t) in enumerate(rows)], schema)
    row = customers.frequency_value_correlation(
        spark, Store.from_frames(spark, {"invoice": invoices})).first()
    assert tuple(row) == (len(totals), None, None)
