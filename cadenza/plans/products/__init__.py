"""How the catalogue sells: media formats, playlists and track lengths.

Each analysis first reduces the invoice lines to one row per track (or per
track and buyer), with the partial aggregate running map-side, so a track on a
large share of all lines is one row before anything meets the catalogue. Only
then are the catalogue tables (track, media type, genre, playlists) joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import paid_amount, rounded_ratio
from cadenza.sources.store import Store

MONEY_SUM = T.DecimalType(38, 2)


def _track_sales(s: Store) -> DataFrame:
    """(track_id, units, revenue, lines) over every line, one row per track."""
    return (s.lines().groupBy("track_id")
            .agg(F.sum("quantity").alias("units"), F.sum(paid_amount()).alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def media_type_revenue(spark: SparkSession, store: Store | str) -> DataFrame:
    """Paid revenue, units, lines and distinct buyers per media type of the tracks
    sold, highest revenue first. A track's media type id counts whether or not the
    media type has a row (its name is then NULL); lines of unknown tracks drop out."""
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", "customer_id")
    per_buyer = (s.lines().join(invoices, "invoice_id", "left")
                 .groupBy("track_id", "customer_id")
                 .agg(F.sum("quantity").alias("qty"), F.sum(paid_amount()).alias("paid"),
                      F.count(F.lit(1)).alias("n")))
    tracks = s.tracks().select("track_id", "media_type_id")
    media = s.raw("media_type").select("media_type_id", F.col("name").alias("media_type"))
    return (per_buyer.join(tracks, "track_id")
            .groupBy("media_type_id")
            .agg(F.sum("paid").cast(MONEY_SUM).alias("revenue"),
                 F.sum("qty").cast("bigint").alias("units"),
                 F.sum("n").cast("bigint").alias("lines"),
                 F.count_distinct("customer_id").alias("buyers"))
            .join(media, "media_type_id", "left")
            .select("media_type_id", "media_type", "revenue", "units", "lines", "buyers")
            .orderBy(F.col("revenue").desc(), F.col("media_type_id")))


def playlist_sales_coverage(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per playlist of the playlist table: its tracks, how many of them ever sold,
    that share (2 places, NULL for an empty playlist), and the paid revenue and
    units of its tracks over all sales. A track on several playlists counts on
    each."""
    s = Store.of(spark, store)
    sales = _track_sales(s).select("track_id", "units", "revenue")
    per_playlist = (s.raw("playlist_track").join(sales, "track_id", "left")
                    .groupBy("playlist_id")
                    .agg(F.count(F.lit(1)).alias("tracks"),
                         F.count("units").alias("tracks_sold"),
                         F.sum("revenue").alias("revenue"),
                         F.sum("units").alias("units")))
    playlists = s.raw("playlist").select("playlist_id", F.col("name").alias("playlist_name"))
    out = playlists.join(per_playlist, "playlist_id", "left")
    return out.select(
        "playlist_id", "playlist_name",
        F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce(F.col("tracks_sold"), F.lit(0)).cast("bigint").alias("tracks_sold"),
        rounded_ratio(F.col("tracks_sold") * 100, "tracks", 2, 0).alias("sold_share_pct"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))


def track_length_sales(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per genre and whole-minute length band of the catalogue: tracks, tracks
    sold, units and paid revenue, and revenue per catalogued track (2 places), to
    see whether long tracks sell less. Genre ids without a genre row keep their
    id with a NULL name."""
    s = Store.of(spark, store)
    sales = _track_sales(s).select("track_id", "units", "revenue")
    tracks = s.tracks().select(
        "track_id", "genre_id",
        F.floor(F.col("milliseconds") / 60000).cast("int").alias("length_minutes"))
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name"))
    per_band = (tracks.join(sales, "track_id", "left")
                .groupBy("genre_id", "length_minutes")
                .agg(F.count(F.lit(1)).alias("tracks"),
                     F.count("units").alias("tracks_sold"),
                     F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                     F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))
    return (per_band.join(genres, "genre_id", "left")
            .select("genre_id", "genre_name", "length_minutes", "tracks", "tracks_sold", "units",
                    "revenue", rounded_ratio("revenue", "tracks", 2).alias("revenue_per_track")))
