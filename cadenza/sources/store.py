"""The Store: the eleven raw tables of one store, and their current views.

Raw data arrives dirty: invoice headers are re-sent when corrected, some are
delivered twice, and invoice lines are sometimes redelivered. Every analysis reads
through two views defined here:

* ``invoices()`` keeps, per ``invoice_id``, the version with the latest
  ``recorded_at`` (exact copies count once);
* ``lines()`` keeps one row per ``invoice_line_id``.

Both views shuffle the raw rows on their key first and drop repeats after it. A file
may hold millions of invoices that only one task can read, so a reading task keeps
no keys in memory: it passes rows on, and each shuffle partition drops the repeats
of its own keys. There is a partition for every ``TASK_ROWS`` rows, so a task takes the
same memory however large the table is; counting the rows for that reads only the
footers of Parquet files. The line view is keyed on the line as well as the invoice,
because one invoice can hold a large share of all lines. Where an analysis joins or
groups by invoice, adaptive execution splits an oversized partition (skew join) or the
partial aggregate collapses it. Nothing is cached: each analysis is one lazy plan
that Catalyst optimises as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.schemas import SCHEMAS, TABLES

# Raw rows that one task frees of repeats.
TASK_ROWS = 200_000


class Store:
    """Named DataFrames of one store, read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 current: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames = dict(frames or {})
        self._current = dict(current or {})
        self._rows: dict[str, int] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Store | str) -> Store:
        """Accept a Store or the folder holding ``<table>.parquet`` files."""
        if isinstance(source, Store):
            return source
        return cls(spark, source)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Store:
        """A store over in-memory DataFrames; absent tables are empty."""
        return cls(spark, None, frames)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Store:
        """A store over the tables of a catalog database; tables it lacks are empty."""
        names = [name for name in TABLES if spark.catalog.tableExists(f"{database}.{name}")]
        return cls(spark, None, {name: spark.table(f"{database}.{name}") for name in names})

    def with_current(self, invoices: DataFrame, lines: DataFrame) -> Store:
        """The same store with its two current views read from given tables, so that many
        analyses share one cleaning of the raw ones."""
        return Store(self.spark, self.folder, self._frames, {"invoice": invoices, "line": lines})

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError("this store has no folder")
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """One raw table as stored, repeats and all, with its declared schema."""
        if name not in SCHEMAS:
            raise KeyError(f"unknown store table {name!r}; known: {', '.join(TABLES)}")
        if name in self._frames:
            return self._frames[name]
        if self.folder is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    # Current views -----------------------------------------------------------------

    def invoices(self) -> DataFrame:
        """Current invoice headers: per invoice_id the row with the latest recorded_at."""
        if "invoice" in self._current:
            return self._current["invoice"]
        return latest_version(self._dealt("invoice", "invoice_id"), "invoice_id",
                              F.col("recorded_at"))

    def lines(self) -> DataFrame:
        """Invoice lines, one row per invoice_line_id.

        Redelivered lines are exact copies, so the copy kept, the last one read, does
        not matter. They meet in a shuffle keyed on the line as well as the invoice,
        so an invoice with a large share of all lines does not land whole in one task.
        A line delivered many times does, but takes the memory of one row there.
        """
        if "line" in self._current:
            return self._current["line"]
        key = ["invoice_id", "invoice_line_id"]
        lines = self._dealt("invoice_line", *key)
        return (lines.groupBy(*key)
                .agg(*[F.last(c).alias(c) for c in lines.columns if c not in key])
                .select(*lines.columns))

    def _dealt(self, name: str, *key: str) -> DataFrame:
        """A raw table shuffled on ``key`` into partitions of about ``TASK_ROWS`` rows."""
        return self.raw(name).repartition(self.parts(name), *key)

    def parts(self, name: str, rows: int | None = None) -> int:
        """How many partitions of about ``rows``, or ``TASK_ROWS``, rows a raw table fills."""
        if name not in self._rows:
            self._rows[name] = self.raw(name).count()
        return self._rows[name] // (rows or TASK_ROWS) + 1

    def customers(self) -> DataFrame:
        return self.raw("store_customer")

    def tracks(self) -> DataFrame:
        return self.raw("track")

    def albums(self) -> DataFrame:
        return self.raw("album")

    def artists(self) -> DataFrame:
        return self.raw("artist")

    def genres(self) -> DataFrame:
        return self.raw("genre")

    def employees(self) -> DataFrame:
        return self.raw("employee")


def latest_version(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Keep, per ``key``, the row with the largest ``order``.

    Shuffle large tables on the key before, so that no task sorts all rows of a large
    file. Written as ``row_number() = 1`` over a window, so that Spark stops at the
    first row of each key.
    """
    w = Window.partitionBy(key).orderBy(order.desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))
