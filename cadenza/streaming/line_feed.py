"""Stream raw invoice lines into a de-duplicated line table and a quarantine.

Redelivered lines (same invoice_line_id) are dropped by Spark's streaming
de-duplication, whose state of seen ids is checkpointed with each batch. Lines
naming a track absent from the static track table go to the quarantine instead
of the result; lines are not checked against invoice headers, which may arrive
later. Each batch is written to ``batches/batch_id=N`` with a
``kind`` partition (lines or quarantine), overwritten on replay, so the two tables are disjoint
and hold every distinct line exactly once whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.sources.schemas import SCHEMAS

LINE_COLUMNS = SCHEMAS["invoice_line"].fieldNames()


def start_line_feed(spark: SparkSession, source: str, tracks: DataFrame, target: str,
                    checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest of invoice-line files landing in ``source`` into ``target``."""
    reader = spark.readStream.schema(SCHEMAS["invoice_line"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).dropDuplicates(["invoice_line_id"])
    known = tracks.select(F.col("track_id").alias("_known_track")).distinct()
    checked = lines.join(known, lines.track_id == known._known_track, "left")

    kind = F.when(F.col("_known_track").isNotNull(), "lines").otherwise("quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One write per batch: the batch (and its de-duplication state) is
        # evaluated once, and both tables of the batch commit together.
        (batch.withColumn("kind", kind).select(*LINE_COLUMNS, "kind")
         .write.mode("overwrite").partitionBy("kind")
         .parquet(f"{target}/batches/batch_id={batch_id}"))

    writer = (checked.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _kind(spark: SparkSession, target: str, kind: str) -> DataFrame:
    batches = spark.read.option("basePath", f"{target}/batches").parquet(f"{target}/batches")
    return batches.filter(F.col("kind") == kind).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["invoice_line"].fields])


def ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    """The de-duplicated lines with a known track."""
    return _kind(spark, target, "lines")


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines whose track_id named no track, once per invoice_line_id."""
    return _kind(spark, target, "quarantine")
