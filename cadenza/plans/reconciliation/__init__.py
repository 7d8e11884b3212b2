"""Reconciling the store's money and timing: header totals against their lines,
prices against the catalogue, arrival delays of invoice rows, and daily sales per
track (including the one track on a tenth of all lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import day_of, month_start, paid_amount
from cadenza.sources.store import Store

MONEY_SUM = T.DecimalType(38, 2)
MICROS_PER_DAY = 86_400_000_000


def invoice_total_reconciliation(spark: SparkSession, store: Store | str) -> DataFrame:
    """Current invoices whose header total differs from the sum of their lines'
    paid amounts (0.00 for an invoice without lines). Lines are summed per invoice first,
    in as many tasks as they fill, so the join to the headers sees one row per invoice."""
    s = Store.of(spark, store)
    per_invoice = (s.lines().repartition(s.parts("invoice_line"), "invoice_id").groupBy("invoice_id")
                   .agg(F.sum(paid_amount()).alias("_paid"), F.count(F.lit(1)).alias("_n")))
    joined = s.invoices().select("invoice_id", "total").join(per_invoice, "invoice_id", "left")
    line_total = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM)
    return (joined.withColumn("line_total", line_total)
            .filter(F.col("total") != F.col("line_total"))
            .select("invoice_id", "total", "line_total",
                    (F.col("total") - F.col("line_total")).cast(MONEY_SUM).alias("difference"),
                    F.coalesce(F.col("_n"), F.lit(0)).alias("line_count")))


def price_deviation_lines(spark: SparkSession, store: Store | str) -> DataFrame:
    """Lines sold at a price other than the track's list price, with the discount
    (list - paid) x quantity; negative when the buyer paid more than list."""
    s = Store.of(spark, store)
    tracks = s.tracks().select("track_id", F.col("unit_price").alias("list_price"))
    return (s.lines().join(tracks, "track_id")
            .filter(F.col("unit_price") != F.col("list_price"))
            .select("invoice_line_id", "invoice_id", "track_id", "unit_price", "list_price",
                    "quantity",
                    ((F.col("list_price") - F.col("unit_price")) * F.col("quantity"))
                    .cast(MONEY_SUM).alias("discount")))


def late_arrival_report(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per arrival month of raw invoice rows: rows received, rows more than one and
    more than thirty days after their invoice date, and the largest delay in
    whole days (fractions dropped)."""
    s = Store.of(spark, store)
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("recorded_at"))
    return (s.raw("invoice").select(month_start("recorded_at").alias("arrival_month"),
                                    delay.alias("_delay"))
            .groupBy("arrival_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > MICROS_PER_DAY).alias("late_1d"),
                 F.count_if(F.col("_delay") > 30 * MICROS_PER_DAY).alias("late_30d"),
                 F.max("_delay").alias("_max"))
            .withColumn("max_delay_days", F.expr(f"_max div {MICROS_PER_DAY}"))
            .drop("_max"))


def track_sales_by_day(spark: SparkSession, store: Store | str) -> DataFrame:
    """Units, paid revenue and distinct invoices per (track_id, invoice day).
    Keying on the day as well spreads the hottest track over many groups."""
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", day_of("invoice_date").alias("day"))
    return (s.lines().join(invoices, "invoice_id").groupBy("track_id", "day")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(paid_amount()).cast(MONEY_SUM).alias("revenue"),
                 F.count_distinct("invoice_id").alias("invoices")))
