"""Who stops buying, and what they were worth: customers compared before and after a date.

Both analyses look at the registered customers with an invoice before the cut-off and ask
what they bought from then on. Invoices are reduced to one row per customer in a single
pass, which holds the history before the cut-off and the spend of later periods side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import days_between
from cadenza.operators.ranking import count_below
from cadenza.plans.models import HABITS
from cadenza.session import ensure_checkpoint_dir, new_checkpoint_dir
from cadenza.sources.store import Store

MONEY_SUM = T.DecimalType(38, 2)
CUTOFF = dt.date(2020, 7, 1)
MONTHS = 6


def _day(day: dt.date, months: int = 0) -> Column:
    """Midnight of the date ``months`` after ``day``."""
    return F.add_months(F.lit(day), months).cast("timestamp_ntz")


def _spend(start: Column, end: Column) -> Column:
    """Header totals dated from ``start`` until before ``end``, 0 if there are none."""
    dated = (F.col("invoice_date") >= start) & (F.col("invoice_date") < end)
    return F.coalesce(F.sum(F.when(dated, F.col("total"))), F.lit(0)).cast(MONEY_SUM)


def _before_and_after(s: Store, cutoff: dt.date, months: int) -> DataFrame:
    """Per registered customer with an invoice before ``cutoff``: the invoices, spend, first
    and last date before it, and the spend in the ``months`` after it, in the same months a
    year earlier, and in the two years before each of these two periods."""
    cut, year_ago = _day(cutoff), _day(cutoff, -12)
    before = F.col("invoice_date") < cut
    per = (s.invoices().filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count_if(before).alias("frequency"),
                F.sum(F.when(before, F.col("total"))).cast(MONEY_SUM).alias("monetary"),
                F.min("invoice_date").alias("first_date"),
                F.max(F.when(before, F.col("invoice_date"))).alias("last_date"),
                F.max("invoice_date").alias("latest_date"),
                F.count_if(~before & (F.col("invoice_date") < _day(cutoff, months)))
                .alias("later_invoices"),
                _spend(cut, _day(cutoff, months)).alias("later_spend"),
                _spend(year_ago, _day(cutoff, months - 12)).alias("year_ago_spend"),
                _spend(_day(cutoff, -24), cut).alias("spend_two_years"),
                _spend(_day(cutoff, -36), year_ago).alias("spend_two_years_before"))
           .filter("frequency > 0"))
    return s.customers().select("customer_id", "country").join(per, "customer_id")


def churn_risk_factors(spark: SparkSession, store: Store | str, cutoff: dt.date = CUTOFF,
                       months: int = MONTHS) -> DataFrame:
    """Which customer profiles stop buying or spend less after ``cutoff``.

    One row per factor and level: home country as stored (NULL is a level), and scores 1-5
    of recency, frequency, spend and tenure before the cut-off, where 1 + floor(5 c / n)
    counts the c customers with a strictly worse value, so ties share a score. Churned are
    those without any invoice from the cut-off on. Spend in the ``months`` after it stands
    beside that of the same months a year earlier.
    """
    s = Store.of(spark, store)
    cut = _day(cutoff)
    ensure_checkpoint_dir(spark)
    # One row per customer, read by four rank counts and their joins.
    per = (_before_and_after(s, cutoff, months)
           .withColumn("recency", -days_between("last_date", cut))
           .withColumn("tenure", days_between("first_date", "last_date"))
           .withColumn("churned", F.col("latest_date") < cut).checkpoint())
    n = per.agg(F.count(F.lit(1))).scalar()
    scores = ("recency", "frequency", "monetary", "tenure")
    for name in scores:
        per = count_below(per, name, f"{name}_below", f"{name}_ties")
    levels = [F.struct(F.lit("country").alias("factor"), F.col("country").alias("level"))]
    levels += [F.struct(F.lit(name).alias("factor"), (F.floor(F.col(f"{name}_below") * 5 / n) + 1)
                        .cast("int").cast("string").alias("level")) for name in scores]
    return (per.select(F.explode(F.array(*levels)).alias("of"), "churned", "year_ago_spend",
                       "later_spend")
            .groupBy("of.factor", "of.level")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned"),
                 F.sum("year_ago_spend").cast(MONEY_SUM).alias("year_ago_spend"),
                 F.sum("later_spend").cast(MONEY_SUM).alias("later_spend"))
            .select("factor", "level", "customers", "churned",
                    (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "year_ago_spend", "later_spend"))
