"""Tables published for others in the store's catalog database.

One wide sales table saves every report the same eight joins; the album table gains the
release years that the store buys in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import paid_amount
from cadenza.operators.ranking import first_per_group
from cadenza.sources.catalog import add_table_column, publish, register_files, store_database
from cadenza.sources.store import Store

RELEASE_YEAR = "ReleaseYear"


def _by_key(table: DataFrame, key: str, **columns: str) -> DataFrame:
    """One row per non-null ``key`` with the chosen columns under their new names. Of rows that
    repeat a key the first in column order stays, so a join on the key never repeats a line."""
    chosen = table.filter(F.col(key).isNotNull()).select(
        key, *[F.col(old).alias(new) for new, old in columns.items()])
    return first_per_group(chosen, [key], [F.col(c).asc_nulls_last() for c in columns])


def sales_lines(store: Store) -> DataFrame:
    """Every invoice line once, with its current invoice, buyer, track, album, artist, genre and
    media type. What a line doesn't name, or names in vain, is NULL."""
    albums = (_by_key(store.albums(), "album_id", album_title="title", artist_id="artist_id")
              .join(_by_key(store.artists(), "artist_id", artist_name="name"), "artist_id", "left"))
    # Attributes are gathered per track and per invoice first, as lines are many more.
    tracks = (_by_key(store.tracks(), "track_id", track_name="name", album_id="album_id",
                      genre_id="genre_id", media_type_id="media_type_id", list_price="unit_price")
              .join(albums, "album_id", "left")
              .join(_by_key(store.genres(), "genre_id", genre_name="name"), "genre_id", "left")
              .join(_by_key(store.raw("media_type"), "media_type_id", media_type_name="name"),
                    "media_type_id", "left"))
    invoices = (store.invoices().filter("invoice_id is not null")
                .select("invoice_id", "invoice_date", "customer_id", "billing_city",
                        "billing_state", "billing_country")
                .join(_by_key(store.customers(), "customer_id", home_country="country"),
                      "customer_id", "left"))
    money = T.DecimalType(38, 2)
    return (store.lines().join(invoices, "invoice_id", "left").join(tracks, "track_id", "left")
            .select("invoice_line_id", "invoice_id", "invoice_date", "customer_id", "home_country",
                    "billing_city", "billing_state", "billing_country", "track_id", "track_name",
                    "album_id", "album_title", "artist_id", "artist_name", "genre_id", "genre_name",
                    "media_type_name", "quantity", "unit_price", "list_price",
                    paid_amount().cast(money).alias("paid_revenue"),
                    paid_amount("list_price").cast(money).alias("list_revenue")))


def publish_sales(spark: SparkSession, database: str, table: str = "sales") -> DataFrame:
    """Build the wide sales table from the store tables of ``database`` and publish it there,
    replacing the one of an earlier run whole."""
    return publish(sales_lines(Store.from_catalog(spark, database)), database, table)


def sales_mart_publish(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Register the store tables of ``folder`` in a catalog database (default: one named after the
    folder), publish the wide sales table there, and return it as read by name."""
    database = database or store_database(spark, folder)
    register_files(spark, folder, database)
    return publish_sales(spark, database)


def store_release_years(spark: SparkSession, database: str, delivery: DataFrame) -> DataFrame:
    """Store the years of ``delivery`` (``album_id, year``, an album at most once) in the album
    table of ``database`` and return the table. Albums that the delivery doesn't name keep their
    year, ids without an album are ignored, and the same delivery again changes nothing."""
    albums = spark.table(f"{database}.album")
    years = delivery.select(F.col("album_id").alias("_id"), F.col("year").cast("int").alias("_year"))
    stored = albums.join(years, albums["album_id"] == years["_id"], "left").withColumn(
        RELEASE_YEAR, F.when(F.col("_id").isNull(), F.col(RELEASE_YEAR)).otherwise(F.col("_year")))
    return publish(stored.select(albums.columns), database, "album")


def load_release_years(spark: SparkSession, folder: str, delivery: DataFrame,
                       database: str | None = None) -> DataFrame:
    """Register the album table of ``folder`` anew, add the column ReleaseYear to it in place and
    store a first delivery of years."""
    database = database or store_database(spark, folder)
    register_files(spark, folder, database, ["album"])
    add_table_column(spark, f"{database}.album", RELEASE_YEAR, "int")
    return store_release_years(spark, database, delivery)
