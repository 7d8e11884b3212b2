"""Snapshot loads validate schemas and rerun identically; report runs resume."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadenza.plans import check_sql, geography, rankings
from cadenza.plans.catalogue import analysis_report_run, store_snapshot_load
from cadenza.sources.schemas import TABLES
from cadenza.sources.snapshot import SchemaMismatch, check_schema, load_snapshot
from cadenza.sources.schemas import SCHEMAS
from tests.oracle import assert_same_rows


def test_snapshot_summary_matches_statement(spark, sf001, scratch):
    summary = store_snapshot_load(spark, sf001, f"{scratch}/out")
    assert_same_rows(summary, check_sql("store_snapshot_load"), sf001)


def test_snapshot_rerun_writes_identical_tables(spark, sf0001, scratch):
    first = sorted(tuple(r) for r in load_snapshot(spark, sf0001, f"{scratch}/a").collect())
    second = sorted(tuple(r) for r in load_snapshot(spark, sf0001, f"{scratch}/a").collect())
    other = sorted(tuple(r) for r in load_snapshot(spark, sf0001, f"{scratch}/b").collect())
    assert first == second == other
    for name in TABLES:
        a = spark.read.parquet(f"{scratch}/a/curated/{name}")
        b = spark.read.parquet(f"{scratch}/b/curated/{name}")
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_schema_check_rejects_extra_and_retyped_columns(spark, scratch):
    extra = os.path.join(scratch, "genre_extra.parquet")
    pq.write_table(pa.table({"genre_id": pa.array([1], pa.int64()), "name": ["Rock"],
                             "extra": [1]}), extra)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, extra, SCHEMAS["genre"])
    retyped = os.path.join(scratch, "genre_int.parquet")
    pq.write_table(pa.table({"genre_id": pa.array([1], pa.int32()), "name": ["Rock"]}), retyped)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, retyped, SCHEMAS["genre"])
    good = os.path.join(scratch, "genre_ok.parquet")
    pq.write_table(pa.table({"genre_id": pa.array([1], pa.int64()), "name": ["Rock"]}), good)
    check_schema(spark, good, SCHEMAS["genre"])


def test_report_run_resumes(spark, sf0001, scratch):
    subset = {"country_count": geography.country_count,
              "genre_sales_rank": rankings.genre_sales_rank}
    out = f"{scratch}/report"
    first = {r.analysis: r for r in analysis_report_run(spark, sf0001, out, subset).collect()}
    assert {r.status for r in first.values()} == {"written"}
    assert first["country_count"].rows == 1
    again = {r.analysis: r for r in analysis_report_run(spark, sf0001, out, subset).collect()}
    assert {r.status for r in again.values()} == {"already written"}
    assert {k: r.rows for k, r in again.items()} == {k: r.rows for k, r in first.items()}


def test_report_run_follows_changed_tables(spark, sf0001, scratch):
    store = f"{scratch}/store"
    os.makedirs(store)
    for name in os.listdir(sf0001):  # contents only, as the stored files may be read-only
        shutil.copyfile(f"{sf0001}/{name}", f"{store}/{name}")
    subset = {"country_count": geography.country_count}
    first = analysis_report_run(spark, store, f"{scratch}/report", subset).first()
    customers = pq.read_table(f"{store}/store_customer.parquet")
    pq.write_table(customers.slice(0, 0), f"{store}/store_customer.parquet")
    second = analysis_report_run(spark, store, f"{scratch}/report", subset).first()
    assert second.status == "written" and second.folder != first.folder
    assert spark.read.parquet(first.folder).first()[0] > 0
    assert spark.read.parquet(second.folder).first()[0] == 0


def test_report_run_resumes_after_a_failed_analysis(spark, sf0001, scratch):
    def fails(*_):
        raise RuntimeError("stopped")

    subset = {"country_count": geography.country_count, "genre_sales_rank": fails}
    with pytest.raises(RuntimeError):
        analysis_report_run(spark, sf0001, f"{scratch}/report", subset)
    subset["genre_sales_rank"] = rankings.genre_sales_rank
    states = {r.analysis: r.status
              for r in analysis_report_run(spark, sf0001, f"{scratch}/report", subset).collect()}
    assert states == {"country_count": "already written", "genre_sales_rank": "written"}
