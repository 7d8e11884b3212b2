"""Load a snapshot of the eleven raw store tables into curated current tables.

Each raw file's schema must match the declared one exactly (names, order and
types; extra columns fail too). Curated ``invoice`` keeps, per invoice_id, the
version with the latest recorded_at; curated ``invoice_line`` keeps one row per
invoice_line_id; the other tables are written as read. Rows whose key (first
column) is NULL are quarantined instead of written; dangling references are
kept. When a key repeats with differing rows, the kept row is chosen by a total
order on all columns, so a rerun (also after a stop part-way) writes the same
tables and the same summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.schemas import KEYS, SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Raise SchemaMismatch unless the file at ``path`` has exactly ``expected``."""
    actual = spark.read.parquet(path).schema
    found = [(f.name, f.dataType) for f in actual.fields]
    wanted = [(f.name, f.dataType) for f in expected.fields]
    if found != wanted:
        raise SchemaMismatch(f"{path}: expected {expected.simpleString()}, "
                             f"found {actual.simpleString()}")


def _keep_one(df: DataFrame, key: str, first: list[Column]) -> DataFrame:
    """One row per key: the first by ``first`` and then by every column."""
    order = first + [F.col(c).asc_nulls_first() for c in df.columns]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_keep", F.row_number().over(w)).filter(F.col("_keep") == 1)
            .drop("_keep"))


def curate(name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows, quarantined rows) of one raw table."""
    key = KEYS[name]
    valid = raw.filter(F.col(key).isNotNull())
    quarantine = raw.filter(F.col(key).isNull())
    if name == "invoice":
        valid = _keep_one(valid, key, [F.col("recorded_at").desc_nulls_last()])
    elif name == "invoice_line":
        valid = _keep_one(valid, key, [])
    return valid, quarantine


def load_snapshot(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate and curate every table of ``source`` into ``output``.

    Writes ``output/curated/<table>``, ``output/quarantine/<table>`` and
    ``output/summary``, and returns the summary: per table the raw rows, the
    rows written, the rows superseded by another row of the same key, and the
    rows quarantined for a NULL key.
    """
    source = source.rstrip("/")
    for name in TABLES:
        check_schema(spark, f"{source}/{name}.parquet", SCHEMAS[name])
    summary = []
    for name in TABLES:
        raw = spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
        curated, quarantine = curate(name, raw)
        curated.write.mode("overwrite").parquet(f"{output}/curated/{name}")
        quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/{name}")
        read = raw.count()
        written = spark.read.parquet(f"{output}/curated/{name}").count()
        null_keys = spark.read.parquet(f"{output}/quarantine/{name}").count()
        summary.append((name, read, written, read - null_keys - written, null_keys))
    schema = ("table_name string, rows_read bigint, rows_written bigint, "
              "superseded_rows bigint, null_key_rows bigint")
    spark.createDataFrame(summary, schema).coalesce(1).write.mode("overwrite") \
        .parquet(f"{output}/summary")
    return spark.read.parquet(f"{output}/summary")
