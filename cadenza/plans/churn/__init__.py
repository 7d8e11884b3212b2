"""Churn between an early and a late period of the store's history.

The store measures churn as the fall in *invoices* (with a customer) from the
first three months of 2017 to the last two months of 2020: 100 x (E - L) / E,
rounded to 4 places, negative when the late period is busier, NULL when E = 0.
Periods are inclusive and end at 00:00 of their last day. The regional variants
compare a region's early and late counts; a NULL region never matches its late
count (so it shows 100) unless ``null_safe`` is set. Every variant is a single
pass over the current invoices, with both counts taken by conditional
aggregates in one map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import rounded_ratio
from cadenza.sources.store import Store

Period = tuple[dt.datetime | str, dt.datetime | str]

EARLY: Period = ("2017-01-01 00:00:00", "2017-03-31 00:00:00")
LATE: Period = ("2020-11-01 00:00:00", "2020-12-31 00:00:00")


def _within(period: Period) -> Column:
    start, end = period
    return F.col("invoice_date").between(F.lit(start).cast("timestamp_ntz"),
                                         F.lit(end).cast("timestamp_ntz"))


def churn_expression(early: str | Column, late: str | Column) -> Column:
    e = F.col(early) if isinstance(early, str) else early
    l_ = F.col(late) if isinstance(late, str) else late
    return rounded_ratio((e - l_) * 100, e, 4, 0, 0)


def churn_rate(spark: SparkSession, store: Store | str, early: Period = EARLY,
               late: Period = LATE) -> DataFrame:
    """The store's churn rate, as one row."""
    s = Store.of(spark, store)
    counts = (s.invoices().filter(F.col("customer_id").isNotNull())
              .agg(F.count_if(_within(early)).alias("e"), F.count_if(_within(late)).alias("l")))
    return counts.select(churn_expression("e", "l").alias("churn_rate"))


def churn_rate_distinct_customers(spark: SparkSession, store: Store | str,
                                  early: Period = EARLY, late: Period = LATE) -> DataFrame:
    """Churn on distinct customers: buyers in each period, those in both, and the rate."""
    s = Store.of(spark, store)
    flags = (s.invoices().filter(F.col("customer_id").isNotNull()
                                 & (_within(early) | _within(late)))
             .groupBy("customer_id")
             .agg(F.max(_within(early).cast("int")).alias("in_early"),
                  F.max(_within(late).cast("int")).alias("in_late")))
    counts = flags.agg(F.coalesce(F.sum("in_early"), F.lit(0)).alias("early_customers"),
                       F.coalesce(F.sum("in_late"), F.lit(0)).alias("late_customers"),
                       F.count_if((F.col("in_early") == 1) & (F.col("in_late") == 1))
                       .alias("retained"))
    return counts.select(
        F.col("early_customers").cast("bigint").alias("early_customers"),
        F.col("late_customers").cast("bigint").alias("late_customers"),
        "retained",
        churn_expression("early_customers", "late_customers").alias("churn_rate"))


def _regional_counts(s: Store, key: str, early: Period, late: Period, null_safe: bool,
                     distinct_customers: bool = False) -> DataFrame:
    """Per region with an early invoice: E and L (invoices with a customer, or the
    distinct customers on them)."""
    rows = (s.invoices().filter(_within(early) | _within(late))
            .select(key, "customer_id", _within(early).alias("_early"), _within(late).alias("_late")))
    if distinct_customers:
        rows = rows.groupBy(key, "customer_id").agg(F.bool_or("_early").alias("_early"),
                                                    F.bool_or("_late").alias("_late"))
    has_customer = F.col("customer_id").isNotNull()
    counts = (rows.groupBy(key)
              .agg(F.count_if("_early").alias("_any_early"),
                   F.count_if(F.col("_early") & has_customer).alias("early_invoices"),
                   F.count_if(F.col("_late") & has_customer).alias("late_invoices"))
              .filter(F.col("_any_early") > 0))
    if not null_safe:
        counts = counts.withColumn(
            "late_invoices",
            F.when(F.col(key).isNull(), F.lit(0).cast("bigint")).otherwise(F.col("late_invoices")))
    return counts.withColumn("churn_rate", churn_expression("early_invoices", "late_invoices"))


def churn_by_region(spark: SparkSession, store: Store | str, key: str,
                    early: Period = EARLY, late: Period = LATE,
                    null_safe: bool = False, distinct_customers: bool = False) -> DataFrame:
    """Churn per value of a billing column (billing_country, billing_city, billing_state),
    on invoices or, with ``distinct_customers``, on the customers who bought."""
    s = Store.of(spark, store)
    return _regional_counts(s, key, early, late, null_safe, distinct_customers).select(
        key, "churn_rate")


def churn_by_country(spark: SparkSession, store: Store | str, early: Period = EARLY,
                     late: Period = LATE, distinct_customers: bool = False) -> DataFrame:
    """Churn per billing country seen in the early period."""
    return churn_by_region(spark, store, "billing_country", early, late,
                           distinct_customers=distinct_customers)


def churn_by_city(spark: SparkSession, store: Store | str, early: Period = EARLY,
                  late: Period = LATE, distinct_customers: bool = False) -> DataFrame:
    """Churn per billing city name; namesake cities in different countries merge."""
    return churn_by_region(spark, store, "billing_city", early, late,
                           distinct_customers=distinct_customers)


def churn_by_state(spark: SparkSession, store: Store | str, early: Period = EARLY,
                   late: Period = LATE, distinct_customers: bool = False) -> DataFrame:
    """Churn per billing state; the NULL state always shows 100 when it has buyers."""
    return churn_by_region(spark, store, "billing_state", early, late,
                           distinct_customers=distinct_customers)


def churn_by_state_null_safe(spark: SparkSession, store: Store | str, early: Period = EARLY,
                             late: Period = LATE) -> DataFrame:
    """Churn per billing state, with invoices lacking a state compared to each other."""
    s = Store.of(spark, store)
    return _regional_counts(s, "billing_state", early, late, True).select(
        "billing_state", "early_invoices", "late_invoices", "churn_rate")
