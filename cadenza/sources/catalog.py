"""The store's tables in a catalog database: registering, publishing and altering by name.

A published table is external: every run writes its rows to a new folder of the database and
then points the table there. Readers see the old rows or the new ones, never a mixture, and a
run that stops half-way leaves the table as it was. Folders of earlier runs stay until their
owner removes them, so queries that are still reading them finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.session import stable_output_dir
from cadenza.sources.schemas import SCHEMAS, TABLES


def store_database(spark: SparkSession, folder: str) -> str:
    """The database for the tables of a folder, created if it is missing; the same name for the
    same folder. Its own tables go below the shared checkpoint folder."""
    location = stable_output_dir(spark, "store_database", folder.rstrip("/"))
    name = location.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def register_files(spark: SparkSession, folder: str, database: str,
                   tables: Sequence[str] = TABLES) -> None:
    """Make ``folder``'s Parquet files known in ``database`` under the tables' own names. A table
    registered before is registered anew; the files themselves are never changed."""
    for name in tables:
        _point(spark, f"{database}.{name}", f"{folder.rstrip('/')}/{name}.parquet", SCHEMAS[name])


def _point(spark: SparkSession, table: str, path: str, schema: T.StructType) -> None:
    """Let ``table`` read ``path``. With unchanged columns this is one change of its location."""
    if spark.catalog.tableExists(table):
        kept = [(f.name, f.dataType) for f in spark.table(table).schema]
        if kept == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")  # external: its files stay
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def publish(df: DataFrame, database: str, name: str) -> DataFrame:
    """Replace table ``name`` of ``database`` by the rows of ``df`` and return it, read by name.

    ``df`` may read the table that it replaces."""
    spark = df.sparkSession
    path = f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _point(spark, f"{database}.{name}", path, df.schema)
    return spark.table(f"{database}.{name}")


def add_table_column(spark: SparkSession, table: str, column: str, data_type: str) -> None:
    """Add a nullable last column to a stored table; rows already there read NULL in it. Fails,
    and changes nothing, if there is a column of that name in whatever case."""
    if column.lower() in (c.lower() for c in spark.table(table).columns):
        raise ValueError(f"{table} already has a column {column!r}")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{column}` {data_type})")
