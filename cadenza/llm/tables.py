"""Reading input tables and cutting lineage for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_checkpoint_dir

# Bits of the filter of ``narrowed``: for each id, in one of Spark's bitmaps, and at most.
BITS_PER_ID, BITMAP_BITS, MOST_BITS = 16, 32_768, 1 << 28


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to the cluster's shared checkpoint folder and read
    back, so that later steps neither recompute them nor depend on any executor."""
    path = new_checkpoint_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrowed(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the same column of ``ids``, and few others, so that
    a join with ``ids`` shuffles little else. Tasks get two bytes for each id: a bitmap of hashes.
    Rows with a null key are dropped."""
    bitmaps = min(ids.count() * BITS_PER_ID, MOST_BITS) // BITMAP_BITS + 1
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    marks = ids.filter(F.col(key).isNotNull()).groupBy(bitmap.alias("_bitmap")).agg(
        F.bitmap_construct_agg(bit).alias("_marks"))
    at = F.floor(F.col("_bit") / 8).cast("int") + 1
    byte = F.conv(F.hex(F.substring("_marks", at, F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    return (df.filter(F.col(key).isNotNull()).withColumn("_bitmap", bitmap).withColumn("_bit", bit)
            .join(F.broadcast(marks), "_bitmap").filter(marked).select(*df.columns))
