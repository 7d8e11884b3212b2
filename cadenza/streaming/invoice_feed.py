"""Keep a current invoice table from the stream of invoice header versions.

Headers arrive in ``recorded_at`` order but late rows (even months late) and corrections keep
coming. Each micro-batch is merged into a :class:`~cadenza.streaming.versions.VersionTable`, so
an exact repeat changes nothing, an older version never wins, and the result does not depend
on how arrivals were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadenza.sources.schemas import SCHEMAS
from cadenza.streaming.versions import VersionTable


def start_invoice_feed(spark: SparkSession, source: str, target: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest of invoice files landing in ``source`` into ``target``."""
    reader = spark.readStream.schema(SCHEMAS["invoice"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionTable(spark, target, SCHEMAS["invoice"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = (reader.parquet(source).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_invoice_table(spark: SparkSession, target: str) -> DataFrame:
    """One row per invoice_id: its latest version so far, values as received."""
    return VersionTable(spark, target, SCHEMAS["invoice"]).read()
