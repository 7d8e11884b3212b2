"""Approximate answers with stated error bounds, for when an exact distinct count,
an exact quantile or an exact frequency table is too costly at scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.store import Store


def approx_distinct_buyers_by_country(spark: SparkSession, store: Store | str,
                                      relative_error: float = 0.01) -> DataFrame:
    """Raw invoice rows and an estimate of distinct buying customers per billing
    country (HyperLogLog++; repeats do not change it)."""
    s = Store.of(spark, store)
    return (s.raw("invoice").groupBy("billing_country")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.approx_count_distinct("customer_id", relative_error).cast("double")
                 .alias("buyers_estimate")))


def approx_invoice_total_quantiles(spark: SparkSession, store: Store | str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile header total of current invoices per billing
    country. The values are actual totals; their rank error is about n / accuracy."""
    s = Store.of(spark, store)
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (s.invoices().groupBy("billing_country")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("billing_country", "invoices", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_tracks(spark: SparkSession, store: Store | str, share: float = 0.01,
                      tracked: int = 10_000) -> DataFrame:
    """Tracks on at least ``share`` of all invoice lines, with line-count estimates, from a
    frequent-items sketch that tracks up to ``tracked`` tracks.

    Estimates are off by at most 3.5 / ``tracked`` of all lines. A track is reported when
    its estimate reaches the share less that error, so every track at or above the share
    is found and none far below it is. No more than 1 / ``share`` tracks can reach the
    share; the sketch is asked for twice as many.
    """
    s = Store.of(spark, store)
    top = F.expr(f"approx_top_k(track_id, {math.ceil(2 / share)}, {tracked})")
    found = s.lines().agg(F.count(F.lit(1)).alias("lines"), top.alias("top"))
    return (found.select("lines", F.explode("top").alias("t"))
            .filter(F.col("t.count") >= F.col("lines") * (share - 3.5 / tracked))
            .select(F.col("t.item").alias("track_id"), F.col("t.count").alias("line_count_estimate")))
