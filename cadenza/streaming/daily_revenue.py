"""Daily revenue per billing country, kept current from the invoice stream.

The latest version of every invoice is kept in a table of its own
(:class:`~cadenza.streaming.versions.VersionTable`). A micro-batch takes what each replaced version
had counted off its country and day, adds what the new one counts, and adds these differences to
the result so far, giving ``result/version=N``. A batch that is played again finds the same
differences and writes the same version, so a restart neither loses nor double-counts anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.sources.files import finished_folders
from cadenza.sources.schemas import SCHEMAS
from cadenza.streaming.versions import VersionTable

RESULT_SCHEMA = T.StructType([
    T.StructField("billing_country", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])
# What the result needs to know of an invoice.
COUNTED = T.StructType([SCHEMAS["invoice"][name] for name in (
    "invoice_id", "recorded_at", "billing_country", "invoice_date", "total")])


def differences(changes: DataFrame) -> DataFrame:
    """What new versions add to each country and day, and the versions they replace take off."""
    counts = lambda row, sign: F.struct(
        row["billing_country"].alias("billing_country"), row["invoice_date"].cast("date").alias("day"),
        F.lit(sign).cast("long").alias("invoices"), (row["total"] * sign).cast("decimal(38,2)").alias("revenue"))
    added = counts({name: F.col(name) for name in COUNTED.fieldNames()}, 1)
    taken = F.when(F.col("was").isNotNull(), counts(F.col("was"), -1))
    return (changes.select(F.explode(F.array_compact(F.array(added, taken))).alias("d"))
            .groupBy("d.billing_country", "d.day")
            .agg(F.sum("d.invoices").alias("invoices"), F.sum("d.revenue").alias("revenue")))


def start_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping ``target`` up to date from invoice files landing in ``source``."""
    reader = spark.readStream.schema(SCHEMAS["invoice"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionTable(spark, f"{target}/invoices", COUNTED)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        changes = differences(table.merge(batch, batch_id))
        so_far = _result(spark, target, [v for v in _versions(spark, target) if v < batch_id])
        (so_far.unionByName(changes).groupBy("billing_country", "day")
         .agg(F.sum("invoices").alias("invoices"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
         .filter("invoices != 0")
         .write.mode("overwrite").parquet(f"{target}/result/version={batch_id}"))

    writer = (reader.parquet(source).writeStream.foreachBatch(add_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(int(name.removeprefix("version="))
                  for name in finished_folders(spark, f"{target}/result"))


def _result(spark: SparkSession, target: str, versions: list[int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{target}/result/version={versions[-1]}")


def daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The latest finished version of the daily revenue table."""
    return _result(spark, target, _versions(spark, target))
