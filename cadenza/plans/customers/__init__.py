"""Customer behaviour and value: cadence, tenure, lifetime totals, inactivity,
cohorts, RFM scores and the support team hierarchy.

Per-customer figures are aggregated from current invoices before any customer
attribute is joined, so a customer with a large share of the invoices (such as
a reseller account) is reduced to one row by the map-side partial aggregate.
Dates relative to "now" take an ``as_of`` date; left as ``None`` it is the day
after the last current invoice date, which keeps a run over a historical
snapshot reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import (days_between, full_name, month_start, paid_amount, rounded_ratio,
                               whole_months)
from cadenza.operators.ranking import count_below
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources.store import Store

MONEY_SUM = T.DecimalType(38, 2)


def as_of_date(s: Store, as_of: dt.date | str | None) -> Column:
    """The reference date as a column: a given date, or the day after the last
    current invoice date (a scalar subquery, evaluated once)."""
    if as_of is not None:
        return F.lit(as_of).cast("date")
    last = s.invoices().agg(F.max("invoice_date").alias("last")).scalar()
    return F.date_add(last.cast("date"), 1)


def _per_customer(s: Store) -> DataFrame:
    """Current invoices reduced to one row per customer_id."""
    return (s.invoices().groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.min("invoice_date").alias("first_date"),
                 F.max("invoice_date").alias("last_date"),
                 F.sum("total").alias("spent"),
                 F.max("total").alias("max_total"),
                 F.min("total").alias("min_total")))


def purchase_cadence(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per buying customer: invoices, mean days between consecutive purchases
    (4 places; NULL with one invoice), and total, mean (6 places), largest and
    smallest header totals. Customers with total_spent > 0.

    The mean of the gaps to the next purchase telescopes to (last - first) /
    (invoices - 1), so no per-customer sort is needed.
    """
    s = Store.of(spark, store)
    customers = s.customers().select("customer_id", full_name().alias("customer_name"))
    per = _per_customer(s).join(customers, "customer_id")
    gap = F.when(F.col("invoices") > 1,
                 rounded_ratio(days_between("first_date", "last_date"),
                               F.col("invoices") - 1, 4, 0, 0))
    return (per.filter(F.col("spent") > 0).select(
        "customer_id", "customer_name",
        F.col("invoices").alias("total_purchases"),
        gap.alias("avg_days_between_purchases"),
        F.col("spent").cast(MONEY_SUM).alias("total_spent"),
        rounded_ratio("spent", "invoices", 6).alias("avg_order_value"),
        F.col("max_total").alias("max_order_value"),
        F.col("min_total").alias("min_order_value"))
        .orderBy(F.col("avg_days_between_purchases").asc_nulls_first(),
                 F.col("total_spent").desc(), F.col("total_purchases").desc()))


def customer_lifetime_value(spark: SparkSession, store: Store | str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Per buying customer: tenure in days, purchases, total and mean spend
    (2 places) and days from the last purchase to ``as_of``. Historical totals,
    not a forecast; see ``lifetime_value_forecast`` for one."""
    s = Store.of(spark, store)
    customers = s.customers().select("customer_id", full_name().alias("customer"))
    per = _per_customer(s).join(customers, "customer_id")
    return (per.select(
        "customer_id", "customer",
        days_between("first_date", "last_date").alias("tenure_days"),
        F.col("invoices").alias("purchase_frequency"),
        F.col("spent").cast(MONEY_SUM).alias("total_spent"),
        rounded_ratio("spent", "invoices", 2).alias("avg_order_value"),
        days_between("last_date", as_of_date(s, as_of)).alias("days_since_last_purchase"))
        .orderBy(F.col("days_since_last_purchase").desc()))


def inactive_customers(spark: SparkSession, store: Store | str,
                       as_of: dt.date | str | None = None, months: int = 3) -> DataFrame:
    """Customers with no invoice dated after ``as_of`` minus ``months`` months
    (non-buyers included), with contact details and lifetime purchases.

    The anti join is folded into the per-customer aggregate: a customer is
    inactive when their last invoice is not after the cut.
    """
    s = Store.of(spark, store)
    cut = F.add_months(as_of_date(s, as_of), -months).cast("timestamp_ntz")
    per = _per_customer(s).select("customer_id", "invoices", "last_date")
    joined = s.customers().join(per, "customer_id", "left")
    return (joined.filter(F.col("last_date").isNull() | (F.col("last_date") <= cut))
            .select("customer_id", full_name().alias("name_of_customer"), "email", "phone",
                    F.coalesce(F.col("invoices"), F.lit(0)).alias("total_purchases"))
            .orderBy(F.col("total_purchases").desc()))


def customer_spend_by_date(spark: SparkSession, store: Store | str) -> DataFrame:
    """Header totals and invoice counts per (customer_id, billing country, exact
    invoice timestamp); invoices without a customer row stay, with a NULL name."""
    s = Store.of(spark, store)
    grouped = (s.invoices().groupBy("customer_id", "billing_country", "invoice_date")
               .agg(F.sum("total").cast(MONEY_SUM).alias("total_spending"),
                    F.count(F.lit(1)).alias("num_of_orders")))
    customers = s.customers().select("customer_id", full_name().alias("name"))
    return (grouped.join(customers, "customer_id", "left")
            .select("customer_id", "name", "billing_country", "invoice_date",
                    "total_spending", "num_of_orders")
            .orderBy(F.col("name").asc_nulls_first()))


def multi_genre_customers(spark: SparkSession, store: Store | str,
                          min_genres: int = 3) -> DataFrame:
    """Full names that bought from at least ``min_genres`` distinct genre names.

    Customers sharing a full name merge, and so do genres sharing a name. Lines
    are reduced to distinct (customer, genre name) pairs before names are joined.
    """
    s = Store.of(spark, store)
    invoices = s.invoices().select("invoice_id", "customer_id")
    pairs = (s.lines().join(invoices, "invoice_id").select("customer_id", "track_id")
             .distinct())
    tracks = s.tracks().select("track_id", "genre_id")
    genres = s.genres().select("genre_id", F.col("name").alias("genre_name"))
    customer_genres = (pairs.join(tracks, "track_id").join(genres, "genre_id")
                       .select("customer_id", "genre_name").distinct())
    customers = s.customers().select("customer_id", full_name().alias("name_of_customer"))
    return (customer_genres.join(customers, "customer_id")
            .groupBy("name_of_customer").agg(F.count_distinct("genre_name").alias("_genres"))
            .filter(F.col("_genres") >= min_genres).select("name_of_customer"))


def tenure_segments(spark: SparkSession, store: Store | str,
                    measure: str = "header") -> DataFrame:
    """Long-term versus short-term buyers by whole months from first to last invoice.

    Groups are invoice customer ids (NULL is one group). Sales sum the header
    total once per line (once for an invoice without lines) or, with the measure
    ``paid``, the money paid on the lines; ``basket_size`` is
    total units and ``frequency`` the number of customers in the segment. A group
    is long-term when its tenure is above the mean tenure of all groups.
    """
    if measure not in ("header", "paid"):
        raise ValueError("measure is 'header' or 'paid'")
    s = Store.of(spark, store)
    per_invoice = (s.lines().groupBy("invoice_id")
                   .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("qty"),
                        F.sum(paid_amount()).alias("paid")))
    joined = s.invoices().join(per_invoice, "invoice_id", "left")
    repeats = F.greatest(F.coalesce(F.col("line_count"), F.lit(0)), F.lit(1))
    sales = F.col("total") * repeats if measure == "header" else F.coalesce("paid", F.lit(0))
    groups = (joined.groupBy("customer_id")
              .agg(whole_months(F.min("invoice_date"), F.max("invoice_date")).alias("tenure"),
                   F.sum(sales).alias("sales"),
                   F.sum("qty").alias("items")))
    # One row per customer feeds both the mean and the split.
    ensure_checkpoint_dir(spark)
    groups = groups.checkpoint()
    stats = groups.agg(F.struct(F.sum("tenure").alias("sum"), F.count(F.lit(1)).alias("n"))).scalar()
    # tenure > mean tenure, compared exactly in integers: tenure * n > sum of tenures.
    category = F.when(F.col("tenure") * stats["n"] > stats["sum"], "Long-term Customer") \
        .otherwise("Short-term Customer")
    return (groups.withColumn("category", category).groupBy("category")
            .agg(F.sum("sales").cast(MONEY_SUM).alias("total_spending"),
                 F.sum("items").cast("bigint").alias("basket_size"),
                 F.count(F.lit(1)).alias("frequency")))


def cohort_retention(spark: SparkSession, store: Store | str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again k months later.

    Each customer's active months are gathered into one small array (bounded by
    the months of history), so a single shuffle on customer_id finds the cohort
    and every offset.
    """
    s = Store.of(spark, store)
    months = (s.invoices().filter(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("invoice_date").alias("m"))
              .groupBy("customer_id").agg(F.collect_set("m").alias("ms")))
    offsets = (months.select(F.array_min("ms").alias("cohort_month"), F.explode("ms").alias("m"))
               .withColumn("month_offset",
                           ((F.year("m") - F.year("cohort_month")) * 12
                            + F.month("m") - F.month("cohort_month")).cast("int")))
    active = (offsets.groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = active.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def frequency_value_correlation(spark: SparkSession, store: Store | str) -> DataFrame:
    """Pearson and Spearman correlation, across customers, of invoice count and mean
    header total; NULL with fewer than two customers or a constant variable."""
    s = Store.of(spark, store)
    per = (s.invoices().filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("x"), F.sum("total").alias("_sum")))
    # The mean is ranked as an exact decimal quotient, so ties are exact; the
    # correlations themselves are taken on doubles.
    per = per.withColumn("y", F.try_divide(F.col("_sum").cast(T.DecimalType(20, 2)),
                                           F.col("x").cast(T.DecimalType(20, 0))))
    ensure_checkpoint_dir(spark)
    per = per.checkpoint()
    ranked = count_below(count_below(per, "x", "_bx", "_tx"), "y", "_by", "_ty")
    ranked = ranked.select(
        F.col("y").alias("exact"), F.col("x").cast("double").alias("x"),
        (F.col("_sum").cast("double") / F.col("x")).alias("y"),
        (F.col("_bx") + (F.col("_tx") + 1) / 2).alias("rx"),
        (F.col("_by") + (F.col("_ty") + 1) / 2).alias("ry"))

    def correlation(a: str, b: str) -> Column:
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    stats = ranked.agg(F.count(F.lit(1)).alias("customers"),
                       (F.min("x") < F.max("x")).alias("x_varies"),
                       (F.min("exact") < F.max("exact")).alias("y_varies"),
                       correlation("x", "y").alias("p"), correlation("rx", "ry").alias("r"))
    defined = (F.col("customers") >= 2) & F.col("x_varies") & F.col("y_varies")
    return stats.select("customers", F.when(defined, F.col("p")).alias("pearson_r"),
                        F.when(defined, F.col("r")).alias("spearman_rho"))


def customer_rfm_segments(spark: SparkSession, store: Store | str,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buying customer.

    A score is 1 + floor(5 c / n), where c counts customers with a strictly worse
    value (larger recency, smaller frequency or spend), so ties share a score.
    """
    s = Store.of(spark, store)
    per = (s.invoices().filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.max("invoice_date").alias("last_date"),
                F.count(F.lit(1)).alias("frequency"),
                F.sum("total").cast(MONEY_SUM).alias("monetary"))
           .withColumn("recency_days", days_between("last_date", as_of_date(s, as_of))))
    # The per-customer rows feed three rank counts and their joins; checkpointing
    # them runs the invoice aggregation once instead of once per use.
    ensure_checkpoint_dir(spark)
    per = per.checkpoint()
    n = per.agg(F.count(F.lit(1)).alias("n")).scalar()
    scored = count_below(count_below(count_below(per, "recency_days", "_br", "_tr"),
                                     "frequency", "_bf", "_tf"), "monetary", "_bm", "_tm")

    def score(worse: Column) -> Column:
        return (F.floor(worse * 5 / n) + 1).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score(n - F.col("_br") - F.col("_tr")).alias("r_score"),
        score(F.col("_bf")).alias("f_score"),
        score(F.col("_bm")).alias("m_score"))


def _management_chains(employees: DataFrame) -> DataFrame:
    """(member, leader, steps): every employee paired with itself and each manager
    above it by repeated reports_to steps, found by iterated joins until no new
    pair appears (a cycle ends the walk). Each round is checkpointed to cut the
    lineage; the loop only checks, per round, whether anything new was found."""
    ensure_checkpoint_dir(employees.sparkSession)
    edges = employees.select("employee_id", "reports_to").filter(F.col("reports_to").isNotNull())
    pairs = employees.select(F.col("employee_id").alias("member"),
                             F.col("employee_id").alias("leader"), F.lit(0).alias("steps"))
    frontier = pairs
    while True:
        step = (frontier.join(edges, frontier.leader == edges.employee_id)
                .select("member", F.col("reports_to").alias("leader"),
                        (F.col("steps") + 1).alias("steps")))
        new = step.join(pairs, ["member", "leader"], "left_anti").checkpoint()
        if new.isEmpty():
            return pairs
        pairs = pairs.unionByName(new).checkpoint()
        frontier = new


def support_hierarchy_revenue(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per employee: depth in the management chain, customers looked after directly,
    and customers and header-total revenue of everyone in their team (themselves
    and all who report to them, directly or not).

    depth counts steps up to the employee with no manager; it is NULL when the
    chain reaches a missing id or a cycle. Customers without a rep count for
    nobody. Revenue is reduced to one row per rep before it meets the hierarchy.
    """
    s = Store.of(spark, store)
    employees = s.employees().select("employee_id", "reports_to")
    chains = _management_chains(employees)
    tops = employees.filter(F.col("reports_to").isNull()).select(
        F.col("employee_id").alias("leader"))
    depth = (chains.join(tops, "leader").groupBy("member").agg(F.min("steps").alias("depth"))
             .withColumnRenamed("member", "employee_id"))
    customers = s.customers().select("customer_id", "support_rep_id")
    revenue = (s.invoices().select("customer_id", "total").join(customers, "customer_id")
               .groupBy("support_rep_id").agg(F.sum("total").alias("revenue")))
    per_rep = (customers.groupBy("support_rep_id").agg(F.count(F.lit(1)).alias("direct"))
               .join(revenue, "support_rep_id", "left")
               .withColumnRenamed("support_rep_id", "member"))
    teams = (chains.join(per_rep, "member").groupBy("leader")
             .agg(F.sum("direct").alias("team_customers"), F.sum("revenue").alias("team_revenue"))
             .withColumnRenamed("leader", "employee_id"))
    direct = per_rep.select(F.col("member").alias("employee_id"), "direct")
    return (employees.select("employee_id").join(depth, "employee_id", "left")
            .join(direct, "employee_id", "left").join(teams, "employee_id", "left")
            .select("employee_id", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("direct", F.lit(0)).alias("direct_customers"),
                    F.coalesce("team_customers", F.lit(0)).cast("bigint").alias("team_customers"),
                    F.coalesce(F.col("team_revenue"), F.lit(0)).cast(MONEY_SUM)
                    .alias("team_revenue")))


def employee_sales_performance(spark: SparkSession, store: Store | str) -> DataFrame:
    """Per support representative and calendar year of the invoice date: current
    invoices of the customers they look after, those buying customers, and the
    header-total revenue. Customers without a representative form the NULL
    representative; invoices whose customer has no row are left out.

    Invoices are reduced to one row per (customer, year) before meeting the
    customer table, so a customer with a large share of the invoices is one row
    in that join; each customer has one representative, so the buyers of a
    (representative, year) are those rows counted.
    """
    s = Store.of(spark, store)
    per_customer_year = (s.invoices().filter(F.col("customer_id").isNotNull())
                         .groupBy("customer_id", F.year("invoice_date").alias("year"))
                         .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("spent")))
    reps = s.customers().select("customer_id", F.col("support_rep_id").alias("employee_id"))
    staff = s.employees().select("employee_id",
                                 full_name("first_name", "last_name").alias("employee_name"))
    per_rep = (per_customer_year.join(reps, "customer_id")
               .groupBy("employee_id", "year")
               .agg(F.sum("n").cast("bigint").alias("invoices"),
                    F.count(F.lit(1)).alias("customers"),
                    F.sum("spent").cast(MONEY_SUM).alias("revenue")))
    return (per_rep.join(staff, "employee_id", "left")
            .select("employee_id", "employee_name", "year", "invoices", "customers", "revenue"))


def genre_next_purchase(spark: SparkSession, store: Store | str) -> DataFrame:
    """Which genres follow which from one purchase day of a customer to the next: how often,
    with what probability and lift, and after how many days on average. Days on which no
    track of a known genre was bought are passed over."""
    s = Store.of(spark, store)
    invoices = s.invoices().filter(F.col("customer_id").isNotNull()).select(
        "invoice_id", "customer_id", F.to_date("invoice_date").alias("day"))
    tracks = s.tracks().filter(F.col("genre_id").isNotNull()).select("track_id", "genre_id")
    # Every step gets as many tasks as the lines fill, so that none grows with the table.
    parts = s.parts("invoice_line")
    bought = (s.lines().join(tracks, "track_id").select("invoice_id", "genre_id")
              .repartition(parts, "invoice_id", "genre_id").distinct())
    # A day's genres are bounded by the genre table, which does not grow.
    days = (bought.repartition(parts, "invoice_id").join(invoices, "invoice_id")
            .repartition(parts, "customer_id").groupBy("customer_id", "day")
            .agg(F.collect_set("genre_id").alias("genres")))
    following = Window.partitionBy("customer_id").orderBy("day")
    steps = (days.select("day", "genres", F.lead("day").over(following).alias("next_day"),
                         F.lead("genres").over(following).alias("next_genres"))
             .filter(F.col("next_day").isNotNull()))
    ensure_checkpoint_dir(spark)
    steps = steps.checkpoint()
    total = steps.agg(F.count(F.lit(1))).scalar()
    before = (steps.select(F.explode("genres").alias("from_genre")).groupBy("from_genre")
              .agg(F.count(F.lit(1)).alias("n_from")))
    after = (steps.select(F.explode("next_genres").alias("to_genre")).groupBy("to_genre")
             .agg(F.count(F.lit(1)).alias("n_to")))
    pairs = (steps.select(F.datediff("next_day", "day").alias("gap"), "next_genres",
                          F.explode("genres").alias("from_genre"))
             .select("gap", "from_genre", F.explode("next_genres").alias("to_genre"))
             .groupBy("from_genre", "to_genre")
             .agg(F.count(F.lit(1)).alias("transitions"), F.avg("gap").alias("mean_gap_days")))
    probability = F.col("transitions") / F.col("n_from")
    return (pairs.join(before, "from_genre").join(after, "to_genre")
            .select("from_genre", "to_genre", "transitions", probability.alias("probability"),
                    (probability / (F.col("n_to") / total)).alias("lift"), "mean_gap_days"))


def discount_acquisition_impact(spark: SparkSession, store: Store | str, days: int = 180,
                                as_of: dt.date | str = "2021-01-01") -> DataFrame:
    """Do customers won with a discount come back? Per year of the first purchase and
    whether any of its lines was below list price: new customers, how many bought again
    within ``days`` days, and what they spent first and then. Customers whose follow-up
    does not end before ``as_of`` are left out."""
    s = Store.of(spark, store)
    invoices = s.invoices().filter(F.col("customer_id").isNotNull()).select(
        "invoice_id", "customer_id", F.to_date("invoice_date").alias("day"), "total")
    first = (invoices.groupBy("customer_id").agg(F.min("day").alias("first_day"))
             .filter(F.date_add("first_day", days) < F.lit(as_of).cast("date")))
    known = (invoices.join(first, "customer_id")
             .filter(F.col("day") <= F.date_add("first_day", days)))
    prices = s.tracks().select("track_id", F.col("unit_price").alias("list_price"))
    cheaper = (s.lines().select("invoice_id", "track_id", "unit_price").join(prices, "track_id")
               .filter("unit_price < list_price").select("invoice_id").distinct()
               .withColumn("cheaper", F.lit(True)))
    starts = F.col("day") == F.col("first_day")
    per = (known.join(cheaper, "invoice_id", "left").groupBy("customer_id", "first_day")
           .agg(F.coalesce(F.bool_or(starts & F.col("cheaper")), F.lit(False)).alias("discounted"),
                F.bool_or(~starts).alias("returned"),
                F.sum(F.when(starts, F.col("total"))).alias("first_spend"),
                F.sum(F.when(~starts, F.col("total"))).alias("later_spend")))
    return (per.groupBy(F.year("first_day").alias("first_year"), "discounted")
            .agg(F.count(F.lit(1)).alias("new_customers"), F.count_if("returned").alias("returned"),
                 F.sum("first_spend").alias("first_spend"), F.sum("later_spend").alias("later_spend"))
            .select("first_year", "discounted", "new_customers", "returned",
                    (F.col("returned") / F.col("new_customers")).alias("return_rate"),
                    *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c)
                      for c in ("first_spend", "later_spend")]))
