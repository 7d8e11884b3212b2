"""Published tables: right rows, whole replacement on a rerun, and schema change in place."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cadenza.plans import check_sql
from cadenza.plans import mart
from cadenza.sources import catalog
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sales_table_equals_its_statement(spark, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert_same_rows(mart.sales_mart_publish(spark, folder), check_sql("sales_mart_publish"), folder)


def test_rerun_after_a_stop_replaces_the_sales_table(spark, sf0001, monkeypatch):
    database = catalog.store_database(spark, f"{sf0001}/")
    first = mart.sales_mart_publish(spark, sf0001)
    lines = first.count()
    stale = first.withColumn("invoice_line_id", F.col("invoice_line_id") + 10**9)
    catalog.publish(stale, database, "sales")

    def stopped(*_):
        raise RuntimeError("stopped after the rows were written")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(catalog, "_point", stopped)
        mart.publish_sales(spark, database)
    assert spark.table(f"{database}.sales").filter("invoice_line_id < 1000000000").isEmpty()
    mart.publish_sales(spark, database)
    again = spark.table(f"{database}.sales")
    assert again.count() == lines == again.select("invoice_line_id").distinct().count()
    assert again.filter("invoice_line_id >= 1000000000").isEmpty()


def test_release_years_are_stored_in_place(spark, sf0001):
    ids = spark.read.parquet(f"{sf0001}/album.parquet").select("album_id")
    delivery = ids.filter("album_id % 2 = 0").withColumn("year", F.lit(1970)).unionByName(
        spark.createDataFrame([(-5, 1999)], "album_id long, year int"))
    table = mart.load_release_years(spark, sf0001, delivery)
    name = f"{catalog.store_database(spark, sf0001)}.album"
    assert table.columns == ["album_id", "title", "artist_id", "ReleaseYear"]
    assert table.exceptAll(mart.store_release_years(spark, name.split(".")[0], delivery)).isEmpty()
    old = spark.read.parquet(f"{sf0001}/album.parquet")
    assert spark.table(name).select(old.columns).exceptAll(old).isEmpty()
    for column in ("ReleaseYear", "releaseyear"):
        with pytest.raises(ValueError):
            catalog.add_table_column(spark, name, column, "int")
    first = ids.orderBy("album_id").filter("album_id % 2 = 0").first()[0]
    later = spark.createDataFrame([(first, 1980)], "album_id long, year int")
    years = {r.album_id: r.ReleaseYear
             for r in mart.store_release_years(spark, name.split(".")[0], later).collect()}
    assert len(years) == ids.count() and years.pop(first) == 1980
    assert all(year == (1970 if i % 2 == 0 else None) for i, year in years.items())
