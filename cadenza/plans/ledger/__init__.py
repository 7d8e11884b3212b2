"""Booking changes of revenue in the month they became known.

Invoices arrive late and are corrected, so the revenue of a past month keeps moving. The ledger
leaves reported months alone: whatever a new version of an invoice changes is booked in the
month that version was recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import month_start
from cadenza.session import stable_output_dir
from cadenza.sources.files import finished_folders
from cadenza.sources.store import Store

SCHEMA = T.StructType([
    T.StructField("booked_month", T.DateType()), T.StructField("invoice_month", T.DateType()),
    T.StructField("new_invoices", T.LongType()), T.StructField("corrections", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 2))])
# Every run writes the months that were still open, below a folder named after the first one.
OPEN_FROM = "open_from="
EVER = dt.date(1000, 1, 1)


def restatements(invoices: DataFrame) -> DataFrame:
    """The ledger that follows from all versions of all invoices, as received.

    The first version of an invoice adds its total to its month. Each later one takes the total
    before it off that version's month and adds its own to its own; exact copies count once."""
    versions = invoices.dropDuplicates(["invoice_id", "recorded_at"]).select(
        "invoice_id", "recorded_at", month_start("recorded_at").alias("booked_month"),
        month_start("invoice_date").alias("invoice_month"), "total")
    in_order = Window.partitionBy("invoice_id").orderBy("recorded_at")
    before = F.lag(F.struct("invoice_month", "total")).over(in_order)
    entry = lambda month, amount, new, corrected: F.struct(
        month.alias("invoice_month"), amount.cast("decimal(18,2)").alias("amount"),
        new.cast("long").alias("new"), corrected.cast("long").alias("corrected"))
    first, none = F.col("before").isNull(), F.lit(0)
    added = entry(F.col("invoice_month"), F.col("total"), first, ~first)
    taken = entry(F.col("before.invoice_month"), -F.col("before.total"), none, none)
    return (versions.withColumn("before", before)
            .select("booked_month", F.explode(F.when(first, F.array(added)).otherwise(
                F.array(added, taken))).alias("e"))
            .groupBy("booked_month", "e.invoice_month")
            .agg(F.sum("e.new").alias("new_invoices"), F.sum("e.corrected").alias("corrections"),
                 F.sum("e.amount").cast("decimal(38,2)").alias("amount")))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All booked months of a written ledger, each from the last run that found it open."""
    runs = _runs(spark, ledger)
    if not runs:
        return spark.createDataFrame([], SCHEMA)
    parts = []
    for start, following in zip(runs, [*runs[1:], dt.date.max]):
        rows = spark.read.schema(SCHEMA).parquet(f"{ledger}/{OPEN_FROM}{start}")
        parts.append(rows.filter((F.col("booked_month") >= start) & (F.col("booked_month") < following)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _runs(spark: SparkSession, ledger: str) -> list[dt.date]:
    """First open months of the finished runs, ascending: at most one run per calendar month."""
    return sorted(dt.date.fromisoformat(name.removeprefix(OPEN_FROM))
                  for name in finished_folders(spark, ledger) if name.startswith(OPEN_FROM))


def revenue_restatement_ledger(spark: SparkSession, store: Store | str,
                               ledger: str | None = None) -> DataFrame:
    """Bring the written ledger up to date and return all of it.

    Books the months from the last one of the run before, which may have been incomplete; all
    earlier months stay as they were written. A run that stops half-way leaves them alone too,
    and the next one books its months again. ``ledger`` defaults to a folder below the
    checkpoint root that belongs to the store. Rows that were recorded in a closed month but
    delivered after it was closed can't be booked any more."""
    s = Store.of(spark, store)
    ledger = ledger or stable_output_dir(spark, "restatement-ledger", s.folder or "tables")
    start = read_ledger(spark, ledger).agg(F.max("booked_month")).first()[0] or EVER
    (restatements(s.raw("invoice")).filter(F.col("booked_month") >= start)
     .write.mode("overwrite").parquet(f"{ledger}/{OPEN_FROM}{start}"))
    return read_ledger(spark, ledger)
