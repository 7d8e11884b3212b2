"""The restatement ledger: its statement, both of its laws, and closed months over several runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadenza.plans import check_sql
from cadenza.plans.ledger import read_ledger, restatements, revenue_restatement_ledger
from cadenza.sources.store import Store
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ledger_equals_its_statement(spark, scratch, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    ledger = revenue_restatement_ledger(spark, folder, f"{scratch}/ledger")
    assert_same_rows(ledger, check_sql("revenue_restatement_ledger"), folder)
    current = {r[0]: r[1] for r in Store.of(spark, folder).invoices().groupBy(
        F.trunc(F.col("invoice_date").cast("date"), "month")).agg(F.sum("total")).collect()}
    booked = {r[0]: r[1] for r in ledger.groupBy("invoice_month").agg(F.sum("amount")).collect()}
    assert {m: a for m, a in booked.items() if a or m in current} == current


def test_later_runs_leave_closed_months_as_written(spark, sf0001, scratch):
    invoices = Store.of(spark, sf0001).raw("invoice").cache()
    ledger = f"{scratch}/ledger"
    known = lambda day: Store.from_frames(spark, {"invoice": invoices.filter(
        F.col("recorded_at") < F.lit(day).cast("timestamp_ntz"))})
    closed: list = []
    for day in (dt.date(2018, 3, 17), dt.date(2018, 3, 25), dt.date(2019, 7, 1), dt.date(2022, 1, 1)):
        rows = sorted(map(tuple, revenue_restatement_ledger(spark, known(day), ledger).collect()))
        assert [r for r in rows if r[0] in {m for m, *_ in closed}] == closed
        closed = [r for r in rows if r[0] < max(rows)[0]]
    assert rows == sorted(map(tuple, restatements(invoices).collect()))
    # Closed months are read from where they were written, not worked out again.
    gone = Store.from_frames(spark, {"invoice": invoices.limit(0)})
    kept = sorted(map(tuple, revenue_restatement_ledger(spark, gone, ledger).collect()))
    assert [r for r in kept if r in closed] == closed


def test_a_stopped_run_is_made_up_for(spark, sf0001, scratch):
    ledger, store = f"{scratch}/ledger", Store.of(spark, sf0001)
    early = Store.from_frames(spark, {"invoice": store.raw("invoice").filter("recorded_at < '2019-01-01'")})
    revenue_restatement_ledger(spark, early, ledger)
    last = read_ledger(spark, ledger).agg(F.max("booked_month")).first()[0]
    os.makedirs(f"{ledger}/open_from={last}/_temporary")  # what a stopped write leaves
    got = revenue_restatement_ledger(spark, store, ledger)
    wanted = restatements(store.raw("invoice"))
    assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
