"""Where customers live and where invoices are billed.

Two geographies run through the store's data: a customer's home address and an
invoice's billing address. Place names are compared as exact strings unless a
function says otherwise; ``text_variant_report`` and
``customers_by_country_normalized`` show what case and blank variants do to the
groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import month_start, rounded_ratio
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources.store import Store

MONEY_SUM = T.DecimalType(38, 2)


def customers_by_city(spark: SparkSession, store: Store | str) -> DataFrame:
    """Registered customers per home (city, country), non-buyers included; by country."""
    s = Store.of(spark, store)
    return (s.customers().groupBy("city", "country")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("country").asc_nulls_first()))


def customers_by_country(spark: SparkSession, store: Store | str) -> DataFrame:
    """Registered customers per home country, exact strings; ordered by country."""
    s = Store.of(spark, store)
    return (s.customers().groupBy("country")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("country").asc_nulls_first()))


def country_count(spark: SparkSession, store: Store | str) -> DataFrame:
    """Number of distinct non-NULL home countries, exact strings (0 when empty)."""
    s = Store.of(spark, store)
    return s.customers().agg(F.count_distinct("country").alias("country_count"))


def revenue_by_location(spark: SparkSession, store: Store | str) -> DataFrame:
    """Invoice count and header-total revenue per billing (city, state, country)."""
    s = Store.of(spark, store)
    return (s.invoices().groupBy("billing_city", "billing_state", "billing_country")
            .agg(F.count(F.lit(1)).alias("num_of_invoices"),
                 F.sum("total").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.col("num_of_invoices").desc(), F.col("total_revenue").desc()))


def revenue_rollup_by_location(spark: SparkSession, store: Store | str) -> DataFrame:
    """Invoice count and revenue per country, state within country, city within
    state, and overall, in one result; ``level`` tells a rolled-up NULL from a
    NULL place name."""
    s = Store.of(spark, store)
    places = ("billing_country", "billing_state", "billing_city")
    per_city = s.invoices().groupBy(*places).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("sum"))
    totals = (F.coalesce(F.sum("n"), F.lit(0)).alias("num_of_invoices"),
              F.sum("sum").cast(MONEY_SUM).alias("total_revenue"))
    level = (F.when(F.grouping_id() == 0, "city").when(F.grouping_id() == 1, "state")
             .when(F.grouping_id() == 3, "country"))
    rolled = per_city.rollup(*places).agg(level.alias("level"), *totals).filter("level is not null")
    # An aggregate without keys has its row even if there are no invoices.
    overall = per_city.agg(*totals).withColumn("level", F.lit("all"))
    return rolled.unionByName(overall, allowMissingColumns=True).select(
        "level", *places, "num_of_invoices", "total_revenue")


def invoice_stats_by_country(spark: SparkSession, store: Store | str) -> DataFrame:
    """Invoices and mean header total (6 places) per billing country; invoices
    without lines count."""
    s = Store.of(spark, store)
    grouped = (s.invoices().groupBy("billing_country")
               .agg(F.count(F.lit(1)).alias("num_invoices"), F.sum("total").alias("_sum")))
    return (grouped.select("billing_country", "num_invoices",
                           rounded_ratio("_sum", "num_invoices", 6).alias("avg_sales"))
            .orderBy(F.col("num_invoices").desc(), F.col("avg_sales").desc()))


def country_spend_profile(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per home country, over invoices that have lines and a customer row: mean
    lines per invoice (named ``average_tracks_per_customer``, whole number), total
    spent, buying customers and spend per customer (2 places)."""
    s = Store.of(spark, store)
    per_invoice = s.lines().groupBy("invoice_id").agg(F.count(F.lit(1)).alias("line_count"))
    invoices = s.invoices().select("invoice_id", "customer_id", "total")
    customers = s.customers().select("customer_id", "country")
    joined = per_invoice.join(invoices, "invoice_id").join(customers, "customer_id")
    grouped = (joined.groupBy("country")
               .agg(F.sum("line_count").alias("_lines"), F.count(F.lit(1)).alias("_invoices"),
                    F.sum("total").alias("_total"),
                    F.count_distinct("customer_id").alias("no_of_customers")))
    return (grouped.select(
        "country",
        rounded_ratio("_lines", "_invoices", 0, 0, 0).cast("bigint")
        .alias("average_tracks_per_customer"),
        F.col("_total").cast(MONEY_SUM).alias("total_spent"),
        "no_of_customers",
        rounded_ratio("_total", "no_of_customers", 2).alias("avg_total_spent"))
        .orderBy(F.col("avg_total_spent").desc()))


def monthly_revenue_by_country(spark: SparkSession, store: Store | str) -> DataFrame:
    """Invoices, revenue and distinct buyers per billing country and calendar month."""
    s = Store.of(spark, store)
    return (s.invoices().withColumn("month", month_start("invoice_date"))
            .groupBy("billing_country", "month")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("total").cast(MONEY_SUM).alias("revenue"),
                 F.count_distinct("customer_id").alias("buyers")))


def billing_home_mismatch(spark: SparkSession, store: Store | str) -> DataFrame:
    """Current invoices billed to a country other than the buyer's home country,
    per (home, billing) pair of exact strings: invoices, customers and total."""
    s = Store.of(spark, store)
    invoices = s.invoices().select("customer_id", "billing_country", "total")
    customers = s.customers().select("customer_id", F.col("country").alias("home_country"))
    joined = (invoices.join(customers, "customer_id")
              .filter(F.col("home_country").isNotNull() & F.col("billing_country").isNotNull()
                      & (F.col("home_country") != F.col("billing_country"))))
    return (joined.groupBy("home_country", "billing_country")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("total").cast(MONEY_SUM).alias("total")))


def market_genre_similarity(spark: SparkSession, store: Store | str) -> DataFrame:
    """How alike the tastes of two billing countries are: the cosine of their
    catalogue-priced sales per genre (NULL if a market has no sales), and how many genres
    are in the top three of both. Markets and genres are few, so only the sales per market
    and genre are compared, never lines."""
    s = Store.of(spark, store)
    markets = s.invoices().filter(F.col("billing_country").isNotNull()).select(
        "invoice_id", F.col("billing_country").alias("market"))
    tracks = s.tracks().select("track_id", "genre_id", F.col("unit_price").alias("list_price"))
    per_track = (s.lines().join(markets, "invoice_id").groupBy("market", "track_id")
                 .agg(F.sum("quantity").alias("units")))
    sales = (per_track.join(tracks, "track_id").join(s.genres().select("genre_id"), "genre_id")
             .groupBy("market", "genre_id")
             .agg(F.sum(F.col("list_price") * F.col("units")).alias("sales")))
    ranked = sales.select(
        "market", "genre_id", F.col("sales").cast("double").alias("sales"),
        (F.rank().over(Window.partitionBy("market").orderBy(F.desc("sales"))) <= 3).alias("top"))
    ensure_checkpoint_dir(spark)
    ranked = ranked.checkpoint()
    norms = ranked.groupBy("market").agg(F.sqrt(F.sum(F.col("sales") * F.col("sales"))).alias("norm"))
    a = norms.select(F.col("market").alias("market_a"), F.col("norm").alias("norm_a"))
    b = norms.select(F.col("market").alias("market_b"), F.col("norm").alias("norm_b"))
    both = (ranked.select(F.col("market").alias("market_a"), "genre_id",
                          F.col("sales").alias("sales_a"), F.col("top").alias("top_a"))
            .join(ranked.select(F.col("market").alias("market_b"), "genre_id",
                                F.col("sales").alias("sales_b"), F.col("top").alias("top_b")),
                  "genre_id")
            .filter("market_a < market_b").groupBy("market_a", "market_b")
            .agg(F.sum(F.col("sales_a") * F.col("sales_b")).alias("product"),
                 F.count_if(F.col("top_a") & F.col("top_b")).alias("shared")))
    # Markets without a common genre are pairs too.
    return (a.join(b, F.col("market_a") < F.col("market_b"))
            .join(both, ["market_a", "market_b"], "left")
            .select("market_a", "market_b",
                    F.try_divide(F.coalesce("product", F.lit(0.0)), F.col("norm_a") * F.col("norm_b"))
                    .alias("similarity"),
                    F.coalesce("shared", F.lit(0)).alias("shared_top_genres")))
