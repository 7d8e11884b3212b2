"""A table that holds the latest version of every invoice, merged batch by batch.

The table is stored in buckets of neighbouring invoice ids. A micro-batch rewrites only the
buckets it touches, which are few, as new invoices have new ids. The merged buckets are first
written aside and then put in place. If a batch stops between the two and is played again, the
finished merge is put in place once more, so no version is lost or applied twice. Reading the
table opens one set of files per bucket and never goes through past changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.files import exists, finished_folders, remove
from cadenza.sources.store import latest_version

# Invoice ids per bucket; a bucket is merged by one task.
BUCKET_IDS = 1_000_000
BUCKET = T.StructField("bucket", T.LongType())


class VersionTable:
    """The latest versions of rows with ``schema`` (at least ``invoice_id, recorded_at``) below
    the folder ``target``."""

    def __init__(self, spark: SparkSession, target: str, schema: T.StructType):
        self.spark, self.target, self.schema = spark, target, schema
        self._merged_here: list[str] = []

    def read(self) -> DataFrame:
        """One row per invoice_id: its latest version so far, values as received."""
        return self._buckets().drop("bucket")

    def _buckets(self) -> DataFrame:
        if not exists(self.spark, f"{self.target}/current"):
            return self.spark.createDataFrame([], T.StructType([*self.schema, BUCKET]))
        return (self.spark.read.schema(T.StructType([*self.schema, BUCKET]))
                .parquet(f"{self.target}/current"))

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch and return what it changed: the new versions, each with the version
        it replaced in the column ``was`` (null for a new invoice). Exact repeats and versions
        older than the stored one change nothing."""
        merged, name = f"{self.target}/merged", f"batch_id={batch_id}"
        if name not in finished_folders(self.spark, merged):
            self._forget_merges()
            self._write_merged(batch, f"{merged}/{name}")
            self._merged_here.append(f"{merged}/{name}")
        fields = [*self.schema, T.StructField("was", self.schema),
                  T.StructField("changed", T.BooleanType()), BUCKET]
        rows = self.spark.read.schema(T.StructType(fields)).parquet(f"{merged}/{name}")
        (rows.drop("was", "changed").write.mode("overwrite").partitionBy("bucket")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{self.target}/current"))
        return rows.filter("changed").drop("changed", "bucket")

    def _write_merged(self, batch: DataFrame, path: str) -> None:
        columns = self.schema.fieldNames()
        new = (latest_version(batch.select(columns), "invoice_id", F.col("recorded_at"))
               .select("invoice_id", F.struct(*columns).alias("new"))).persist()
        bucket = F.floor(F.col("invoice_id") / BUCKET_IDS).cast("long")
        touched = [b for b, in new.select(bucket).distinct().collect()]  # named in the file filter
        old = (self._buckets().filter(F.col("bucket").isin(touched))
               .select("invoice_id", F.struct(*columns).alias("old")))
        changed = F.col("new").isNotNull() & (
            F.col("old").isNull() | (F.col("new.recorded_at") > F.col("old.recorded_at")))
        (old.join(new, "invoice_id", "full")
         .select(F.when(changed, F.col("new")).otherwise(F.col("old")).alias("row"),
                 F.when(changed, F.col("old")).alias("was"), changed.alias("changed"),
                 bucket.alias("bucket"))
         .select("row.*", "was", "changed", "bucket").repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        new.unpersist()

    def _forget_merges(self) -> None:
        """Remove the merges that this run wrote for earlier batches: those have ended."""
        for folder in self._merged_here:
            remove(self.spark, folder)
        self._merged_here.clear()
