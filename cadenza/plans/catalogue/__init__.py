"""Store-wide jobs: loading a snapshot, and running every analysis into folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import approximate, baskets, churn, customers, geography, models, quality
from cadenza.plans import products, rankings, reconciliation, retention
from cadenza.session import stable_output_dir
from cadenza.sources.schemas import TABLES
from cadenza.sources.snapshot import load_snapshot
from cadenza.sources.store import Store

Analysis = Callable[[SparkSession, Store], DataFrame]

# Every batch analysis of the store, run with its default parameters.
ANALYSES: dict[str, Analysis] = {
    "customers_by_city": geography.customers_by_city,
    "customers_by_country": geography.customers_by_country,
    "country_count": geography.country_count,
    "revenue_by_location": geography.revenue_by_location,
    "revenue_rollup_by_location": geography.revenue_rollup_by_location,
    "invoice_stats_by_country": geography.invoice_stats_by_country,
    "country_spend_profile": geography.country_spend_profile,
    "monthly_revenue_by_country": geography.monthly_revenue_by_country,
    "billing_home_mismatch": geography.billing_home_mismatch,
    "top_tracks_in_market": rankings.top_tracks_in_market,
    "top_tracks_by_paid_revenue": rankings.top_tracks_by_paid_revenue,
    "top_customers_per_country": rankings.top_customers_per_country,
    "top_track_per_customer": rankings.top_track_per_customer,
    "genre_share_in_market": rankings.genre_share_in_market,
    "genre_sales_rank": rankings.genre_sales_rank,
    "genre_sales_rank_paid": rankings.genre_sales_rank_paid,
    "albums_to_promote": rankings.albums_to_promote,
    "genre_sales_outside_market": rankings.genre_sales_outside_market,
    "top_genres_per_country": rankings.top_genres_per_country,
    "artist_revenue_rank": rankings.artist_revenue_rank,
    "album_revenue_rank": rankings.album_revenue_rank,
    "purchase_cadence": customers.purchase_cadence,
    "multi_genre_customers": customers.multi_genre_customers,
    "tenure_segments": customers.tenure_segments,
    "customer_spend_by_date": customers.customer_spend_by_date,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "inactive_customers": customers.inactive_customers,
    "cohort_retention": customers.cohort_retention,
    "frequency_value_correlation": customers.frequency_value_correlation,
    "customer_rfm_segments": customers.customer_rfm_segments,
    "support_hierarchy_revenue": customers.support_hierarchy_revenue,
    "employee_sales_performance": customers.employee_sales_performance,
    "media_type_revenue": products.media_type_revenue,
    "playlist_sales_coverage": products.playlist_sales_coverage,
    "track_length_sales": products.track_length_sales,
    "churn_rate": churn.churn_rate,
    "churn_rate_distinct_customers": churn.churn_rate_distinct_customers,
    "churn_by_country": churn.churn_by_country,
    "churn_by_city": churn.churn_by_city,
    "churn_by_state": churn.churn_by_state,
    "churn_by_state_null_safe": churn.churn_by_state_null_safe,
    "invoice_total_reconciliation": reconciliation.invoice_total_reconciliation,
    "price_deviation_lines": reconciliation.price_deviation_lines,
    "late_arrival_report": reconciliation.late_arrival_report,
    "track_sales_by_day": reconciliation.track_sales_by_day,
    "approx_distinct_buyers_by_country": approximate.approx_distinct_buyers_by_country,
    "approx_invoice_total_quantiles": approximate.approx_invoice_total_quantiles,
    "approx_top_tracks": approximate.approx_top_tracks,
    "market_genre_similarity": geography.market_genre_similarity,
    "genre_next_purchase": customers.genre_next_purchase,
    "discount_acquisition_impact": customers.discount_acquisition_impact,
    "churn_risk_factors": retention.churn_risk_factors,
    "promotion_audience": rankings.promotion_audience,
}


def store_snapshot_load(spark: SparkSession, store: str, output: str | None = None) -> DataFrame:
    """Validate and curate the store's raw tables (see :mod:`cadenza.sources.snapshot`);
    ``output`` defaults to a folder below the checkpoint root named after the store."""
    target = output or stable_output_dir(spark, "store-snapshot", store)
    return load_snapshot(spark, store, target)


def _done(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(marker)


def _input_version(s: Store) -> str:
    """A name for the present state of the store's files, from their paths, sizes and
    modification times; a new name each time for a store that is not read from files."""
    files = [file for name in TABLES for file in s.raw(name).inputFiles()]
    if not files:
        return uuid.uuid4().hex
    # Only the listing is read: the files' content is not selected.
    listed = s.spark.read.format("binaryFile").load(files)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return f"input{listed.agg(F.sum(mark)).first()[0]}"


def _written(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> bool:
    """Write ``make()`` to ``folder`` unless a finished result is there; whether it ran."""
    if _done(spark, folder):
        return False
    make().write.mode("overwrite").parquet(folder)
    return True


def analysis_report_run(spark: SparkSession, store: Store | str, output: str | None = None,
                        analyses: Mapping[str, Analysis] | None = None) -> DataFrame:
    """Run every analysis and write each result as Parquet to a folder of its own.

    The folders lie below one that stands for the present state of the input files. A run
    that was stopped resumes where it stopped as long as the files are the same; once a
    table has changed, every analysis runs again and earlier results stay as they are. The
    current invoices and lines are cleaned once and shared. Returns one row per analysis:
    its name, whether it ran now or was already written, its folder and its rows.
    """
    s = Store.of(spark, store)
    target = output or stable_output_dir(spark, "analysis-report", s.folder or "tables")
    target = f"{target}/{_input_version(s)}"
    _written(spark, f"{target}/current/invoice", s.invoices)
    _written(spark, f"{target}/current/line", s.lines)
    shared = s.with_current(spark.read.parquet(f"{target}/current/invoice"),
                            spark.read.parquet(f"{target}/current/line"))
    status = []
    for name, analysis in (analyses or ANALYSES).items():
        folder = f"{target}/{name}"
        ran = _written(spark, folder, lambda: analysis(spark, shared))
        status.append((name, "written" if ran else "already written", folder,
                       spark.read.parquet(folder).count()))
    return spark.createDataFrame(status, "analysis string, status string, folder string, rows long")
