"""Sales rankings: best-selling tracks, genres, albums, artists and customers.

Line-level money comes in two measures. *Paid* revenue is the line's
``unit_price x quantity``; *catalogue* revenue is the track's list price times the
quantity. Some of the store's rankings also sum invoice header totals per line,
which counts an invoice once per line it has; the functions say which they use.

Plans pre-aggregate the invoice lines per track (or per track and customer or
country) before they join the catalogue, so the heavy-tailed track popularity,
including a track on a tenth of all lines, collapses to one row per key in the
map-side partial aggregate before anything is shuffled on ``track_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import full_name, paid_amount, rounded_ratio
from cadenza.operators.ranking import distributed_rank, first_per_group, rank_within, top_n
from cadenza.session import ensure_checkpoint_dir, new_checkpoint_dir
from cadenza.sources.store import Store

MONEY_SUM = T.DecimalType(38, 2)


def _market_lines(s: Store, market: str) -> DataFrame:
    """Lines of current invoices billed exactly to ``market``, with the header total."""
    invoices = (s.invoices().filter(F.col("billing_country") == market)
                .select("invoice_id", "total"))
    return s.lines().join(invoices, "invoice_id")


def _line_value(measure: str) -> Column:
    """Money of a line joined with its track's ``list_price``: 'catalogue' or 'paid'."""
    if measure not in ("catalogue", "paid"):
        raise ValueError("measure is 'catalogue' or 'paid'")
    return paid_amount("list_price" if measure == "catalogue" else "unit_price")


def _track_names(s: Store) -> DataFrame:
    """track_id with its track, artist and genre names; missing dimensions give NULL."""
    tracks = s.tracks().select("track_id", F.col("name").alias("track_name"), "album_id",
                               "genre_id")
    albums = s.albums().select("album_id", "artist_id")
    artists = s.artists().select("artist_id", F.col("name").alias("artist_name"))
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name"))
    return (tracks.join(albums, "album_id", "left").join(artists, "artist_id", "left")
            .join(genres, "genre_id", "left")
            .select("track_id", "track_name", "artist_name", "genre_name"))


def _top_track_names(s: Store, per_track: DataFrame, n: int, score: str) -> DataFrame:
    named = per_track.join(_track_names(s), "track_id")
    grouped = (named.groupBy(F.col("track_name").alias("Top_selling_track"),
                             F.col("artist_name").alias("Top_artist"),
                             F.col("genre_name").alias("Top_genre"))
               .agg(F.sum(score).alias(score)))
    return top_n(grouped, n, score, ["Top_selling_track", "Top_artist", "Top_genre"])


def top_tracks_in_market(spark: SparkSession, store: Store | str, market: str = "USA",
                         n: int = 10) -> DataFrame:
    """The n best (track, artist, genre) name groups in a market, scored as the store
    scores them: the invoice header total summed once per line. Namesake tracks
    merge; ties go to the names in ascending order, NULL first."""
    s = Store.of(spark, store)
    per_track = (_market_lines(s, market).groupBy("track_id")
                 .agg(F.sum("total").alias("score")))
    return _top_track_names(s, per_track, n, "score").select(
        "Top_selling_track", "Top_artist", "Top_genre")


def top_tracks_by_paid_revenue(spark: SparkSession, store: Store | str, market: str = "USA",
                               n: int = 10) -> DataFrame:
    """As :func:`top_tracks_in_market`, scored by the money paid on the lines."""
    s = Store.of(spark, store)
    per_track = (_market_lines(s, market).groupBy("track_id")
                 .agg(F.sum(paid_amount()).alias("total_revenue")))
    out = _top_track_names(s, per_track, n, "total_revenue")
    return out.select("Top_selling_track", "Top_artist", "Top_genre",
                      F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"))


def _market_genre_sales(s: Store, market: str, measure: str) -> DataFrame:
    """Per track.genre_id: market sales at list price ('catalogue') or as paid."""
    lines = _market_lines(s, market)
    if measure == "paid":
        per_track = lines.groupBy("track_id").agg(F.sum(paid_amount()).alias("amount"))
        value = F.col("amount")
    elif measure == "catalogue":
        per_track = lines.groupBy("track_id").agg(F.sum("quantity").alias("units"))
        value = F.col("list_price") * F.col("units")
    else:
        raise ValueError("measure is 'catalogue' or 'paid'")
    tracks = s.tracks().select("track_id", "genre_id", F.col("unit_price").alias("list_price"))
    return (per_track.join(tracks, "track_id").groupBy("genre_id")
            .agg(F.sum(value).cast(MONEY_SUM).alias("sale_performance")))


def genre_sales_rank(spark: SparkSession, store: Store | str, market: str = "USA",
                     measure: str = "catalogue") -> DataFrame:
    """Genres of a market's sales, dense-ranked by revenue (list price by default).

    Groups on the track's genre id, so an id without a genre row stays its own
    group with a NULL name; the id is not shown, so names can repeat.
    """
    s = Store.of(spark, store)
    genres = s.genres().select("genre_id", "name")
    per_genre = _market_genre_sales(s, market, measure).join(genres, "genre_id", "left")
    ranked = rank_within(per_genre, [], [F.col("sale_performance").desc()], dense=True)
    return ranked.select("name", "sale_performance", "rank")


def genre_sales_rank_paid(spark: SparkSession, store: Store | str,
                          market: str = "USA") -> DataFrame:
    """Genres of a market, dense-ranked by the money actually paid, with genre_id."""
    s = Store.of(spark, store)
    genres = s.genres().select("genre_id", "name")
    per_genre = _market_genre_sales(s, market, "paid").join(genres, "genre_id", "left")
    ranked = rank_within(per_genre, [], [F.col("sale_performance").desc()], dense=True)
    return ranked.select("genre_id", "name", "sale_performance", "rank")


def genre_share_in_market(spark: SparkSession, store: Store | str, market: str = "USA",
                          measure: str = "catalogue") -> DataFrame:
    """Each genre's share of a market, with every artist who has a track in it.

    Share = 100 x the genre's sales in the market (at list price, or as paid with the
    measure ``paid``) / the market's summed header totals, to 2 places, dense-ranked.
    Sales and totals differ, so shares need not sum to 100. Unknown and NULL genre ids
    form one NULL genre, listed once with a NULL artist.
    """
    s = Store.of(spark, store)
    denominator = (s.invoices().filter(F.col("billing_country") == market)
                   .agg(F.sum("total").alias("d")).scalar())
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name"))
    per_track_genre = (_market_genre_sales(s, market, measure)
                       .withColumnRenamed("genre_id", "track_genre_id"))
    per_genre = (per_track_genre
                 .join(genres, per_track_genre.track_genre_id == genres.genre_id, "left")
                 .groupBy("genre_id", "genre_name")
                 .agg(F.sum("sale_performance").alias("genre_sales")))
    share = per_genre.withColumn(
        "percentage_contribution",
        rounded_ratio(F.col("genre_sales") * 100, denominator, 2, 2, 2))
    ranked = rank_within(share, [], [F.col("percentage_contribution").desc()], name="rk",
                         dense=True)
    # Distinct (genre, artist name) pairs over the whole catalogue, sold or not;
    # reduced to distinct pairs before they meet the ranking.
    artists = (s.tracks().select("genre_id", "album_id")
               .join(s.albums().select("album_id", "artist_id"), "album_id", "left")
               .join(s.artists().select("artist_id", F.col("name").alias("artist_name")),
                     "artist_id", "left")
               .select("genre_id", "artist_name").distinct())
    return (ranked.join(artists, "genre_id", "left")
            .select("genre_id", "genre_name", "artist_name", "percentage_contribution", "rk"))


def genre_sales_outside_market(spark: SparkSession, store: Store | str, market: str = "USA",
                               measure: str = "catalogue") -> DataFrame:
    """Revenue (at list price, or as paid with the measure ``paid``), units and invoices
    per genre outside one market.

    Invoices with a NULL billing country are not outside; the comparison is on
    exact strings. Unknown and NULL track genres merge into one NULL genre.
    """
    s = Store.of(spark, store)
    invoices = (s.invoices()
                .filter(F.col("billing_country").isNotNull() & (F.col("billing_country") != market))
                .select("invoice_id"))
    tracks = s.tracks().select("track_id", F.col("genre_id").alias("track_genre_id"),
                               F.col("unit_price").alias("list_price"))
    genres = s.genres().select("genre_id", "name")
    lines = (s.lines().join(invoices, "invoice_id").join(tracks, "track_id")
             .join(genres, F.col("track_genre_id") == F.col("genre_id"), "left"))
    return (lines.groupBy("genre_id", "name")
            .agg(F.sum(_line_value(measure)).cast(MONEY_SUM)
                 .alias("total_revenue_for_genre"),
                 F.sum("quantity").cast("bigint").alias("total_tracks_sold"),
                 F.count_distinct("invoice_id").alias("total_invoices"))
            .orderBy(F.col("total_revenue_for_genre").desc()))


def albums_to_promote(spark: SparkSession, store: Store | str, market: str = "USA",
                      top_genres: int = 2, n: int = 3) -> DataFrame:
    """The n best-selling albums worldwide within the market's top genres.

    Genres are ranked (with gaps) by the money paid in the market; those ranked
    ``top_genres`` or better are kept, ties included. Album sales are then paid
    revenue over every line worldwide, grouped by album title, genre name and
    artist name (namesakes merge); ties go to the names ascending.
    """
    s = Store.of(spark, store)
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name"))
    genre_rank = rank_within(
        _market_genre_sales(s, market, "paid").join(genres.select("genre_id"), "genre_id"),
        [], [F.col("sale_performance").desc()], name="genre_rank", keep=top_genres)
    kept = genre_rank.select("genre_id")
    per_track = s.lines().groupBy("track_id").agg(F.sum(paid_amount()).alias("sales"))
    tracks = (s.tracks().select("track_id", "album_id", "genre_id")
              .join(kept, "genre_id", "left_semi"))
    albums = s.albums().select("album_id", F.col("title").alias("album_name"), "artist_id")
    artists = s.artists().select("artist_id", F.col("name").alias("artist_name"))
    grouped = (per_track.join(tracks, "track_id").join(albums, "album_id")
               .join(artists, "artist_id").join(genres, "genre_id")
               .groupBy("album_name", "genre_name", "artist_name")
               .agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales")))
    return top_n(grouped, n, "total_sales", ["album_name", "artist_name", "genre_name"]).select(
        "album_name", "artist_name", "genre_name", "total_sales")


def promotion_audience(spark: SparkSession, store: Store | str, market: str = "USA",
                       output: str | None = None) -> DataFrame:
    """Whom to write to about each album to promote in a market: its customers who buy the
    album's genre but own no track of the album, with what they spent on the genre.

    Albums, artists and genres are compared by name, so namesakes count as the same. The
    contact lists are written to ``output`` (by default a new folder below the checkpoint
    root), one folder ``list=N`` per album, and returned together.
    """
    s = Store.of(spark, store)
    ensure_checkpoint_dir(spark)
    promoted = (albums_to_promote(spark, s, market).drop("total_sales")
                .withColumn("list", F.monotonically_increasing_id()).checkpoint())
    buyers = s.customers().filter(F.col("country") == market).select(
        "customer_id", full_name().alias("name_of_customer"), "email")
    invoices = s.invoices().select("invoice_id", "customer_id").join(
        buyers.select("customer_id"), "customer_id", "left_semi")
    per_track = (s.lines().join(invoices, "invoice_id").groupBy("customer_id", "track_id")
                 .agg(F.sum(paid_amount()).alias("paid"))
                 .join(s.tracks().select("track_id", "album_id", "genre_id"), "track_id"))
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name")).join(
        promoted.select("genre_name"), "genre_name", "left_semi")
    audience = (per_track.join(genres, "genre_id").groupBy("customer_id", "genre_name")
                .agg(F.sum("paid").cast(MONEY_SUM).alias("genre_spend"))
                .join(promoted, "genre_name"))
    titles = (s.albums().select("album_id", F.col("title").alias("title"), "artist_id")
              .join(s.artists().select("artist_id", "name"), "artist_id")
              .join(promoted, (F.col("title") == F.col("album_name"))
                    & F.col("name").eqNullSafe(F.col("artist_name"))).select("album_id", "list"))
    owned = per_track.join(titles, "album_id").select("customer_id", "list").distinct()
    path = output or new_checkpoint_dir(spark, "promotion-audience")
    (audience.join(owned, ["customer_id", "list"], "left_anti").join(buyers, "customer_id")
     .select("album_name", "artist_name", "genre_name", "customer_id", "name_of_customer", "email",
             "genre_spend", "list").write.partitionBy("list").parquet(path))
    columns = ("album_name string, artist_name string, genre_name string, customer_id long, "
               "name_of_customer string, email string, genre_spend decimal(38,2)")
    return spark.read.schema(columns).parquet(path).drop("list")


def top_customers_per_country(spark: SparkSession, store: Store | str, n: int = 5,
                              measure: str = "catalogue") -> DataFrame:
    """The top n (first name, last name) per home country by revenue at list price, or as
    paid with the measure ``paid``.

    Namesakes within a country merge. A group with no priced line, such as a
    customer who never bought, has NULL revenue and ranks after all others; ranks
    have gaps, so ties can give more than n rows.
    """
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", "customer_id")
    per_pair = (s.lines().join(invoices, "invoice_id")
                .groupBy("customer_id", "track_id", "unit_price")
                .agg(F.sum("quantity").alias("quantity")))
    tracks = s.tracks().select("track_id", F.col("unit_price").alias("list_price"))
    per_customer = (per_pair.join(tracks, "track_id").groupBy("customer_id")
                    .agg(F.sum(_line_value(measure)).alias("revenue")))
    groups = (s.customers().select("customer_id", "country", "first_name", "last_name")
              .join(per_customer, "customer_id", "left")
              .groupBy("country", "first_name", "last_name")
              .agg(F.sum("revenue").alias("revenue")))
    ranked = rank_within(groups, ["country"], [F.col("revenue").desc_nulls_last()], keep=n)
    return ranked.select("country", "first_name", "last_name")


def top_track_per_customer(spark: SparkSession, store: Store | str) -> DataFrame:
    """For each buying customer, the track name with the most money paid.

    Tracks sharing a name merge; a tie goes to the first name in ascending order.
    Ordered by customer_id.
    """
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", "customer_id")
    per_pair = (s.lines().join(invoices, "invoice_id")
                .groupBy("customer_id", "track_id").agg(F.sum(paid_amount()).alias("paid")))
    tracks = s.tracks().select("track_id", F.col("name").alias("track_name"))
    per_name = (per_pair.join(tracks, "track_id").groupBy("customer_id", "track_name")
                .agg(F.sum("paid").alias("total_revenue")))
    best = first_per_group(per_name, ["customer_id"],
                           [F.col("total_revenue").desc(), F.col("track_name").asc()])
    customers = s.customers().select(
        "customer_id", full_name().alias("customer_full_name"))
    return (best.join(customers, "customer_id")
            .select("customer_id", "customer_full_name", "track_name",
                    F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy("customer_id"))


def top_genres_per_country(spark: SparkSession, store: Store | str, n: int = 3) -> DataFrame:
    """The n best-selling genre names in every billing country, by money paid.

    Genres sharing a name merge; lines without a genre row are left out; the NULL
    country is a market of its own. Ranks have gaps, so ties can give more rows.
    """
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", "billing_country")
    per_pair = (s.lines().join(invoices, "invoice_id")
                .groupBy("billing_country", "track_id")
                .agg(F.sum(paid_amount()).alias("paid"), F.sum("quantity").alias("qty")))
    tracks = s.tracks().select("track_id", "genre_id")
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name"))
    grouped = (per_pair.join(tracks, "track_id").join(genres, "genre_id")
               .groupBy("billing_country", "genre_name")
               .agg(F.sum("paid").cast(MONEY_SUM).alias("revenue"),
                    F.sum("qty").cast("bigint").alias("units")))
    ranked = rank_within(grouped, ["billing_country"], [F.col("revenue").desc()], keep=n)
    return ranked.select("billing_country", "genre_name", "revenue", "units", "rank")


def artist_revenue_rank(spark: SparkSession, store: Store | str) -> DataFrame:
    """Every artist with a sale, ranked (with gaps) by paid revenue; with units and
    distinct buyers. Artists are told apart by id."""
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", "customer_id")
    per_pair = (s.lines().join(invoices, "invoice_id", "left")
                .groupBy("track_id", "customer_id")
                .agg(F.sum(paid_amount()).alias("paid"), F.sum("quantity").alias("qty")))
    tracks = s.tracks().select("track_id", "album_id")
    albums = s.albums().select("album_id", "artist_id")
    artists = s.artists().select("artist_id", F.col("name").alias("artist_name"))
    grouped = (per_pair.join(tracks, "track_id").join(albums, "album_id")
               .join(artists, "artist_id")
               .groupBy("artist_id", "artist_name")
               .agg(F.sum("paid").cast(MONEY_SUM).alias("revenue"),
                    F.sum("qty").cast("bigint").alias("units"),
                    F.count_distinct("customer_id").alias("buyers")))
    ranked = distributed_rank(grouped, "revenue")
    return ranked.select("artist_id", "artist_name", "revenue", "units", "buyers", "rank")


def album_revenue_rank(spark: SparkSession, store: Store | str) -> DataFrame:
    """Every album with a sale, ranked (with gaps) by paid revenue; with units and the
    number of its tracks sold. Albums are told apart by id."""
    s = Store.of(spark, store)
    per_track = (s.lines().groupBy("track_id")
                 .agg(F.sum(paid_amount()).alias("paid"), F.sum("quantity").alias("qty")))
    tracks = s.tracks().select("track_id", "album_id")
    albums = s.albums().select("album_id", "title", "artist_id")
    grouped = (per_track.join(tracks, "track_id").join(albums, "album_id")
               .groupBy("album_id", "title", "artist_id")
               .agg(F.sum("paid").cast(MONEY_SUM).alias("revenue"),
                    F.sum("qty").cast("bigint").alias("units"),
                    F.count("track_id").alias("tracks_sold")))
    ranked = distributed_rank(grouped, "revenue")
    return ranked.select("album_id", "title", "artist_id", "revenue", "units", "tracks_sold",
                         "rank")
