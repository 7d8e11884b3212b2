"""The current views on small hand-built tables: copies, versions and a hot invoice."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from cadenza.plans import customers, geography, reconciliation
from cadenza.sources import store
from cadenza.sources.schemas import SCHEMAS
from cadenza.sources.store import Store


def _invoice(invoice_id, recorded_day, total, country="USA", customer_id=1):
    return (invoice_id, customer_id, dt.datetime(2020, 1, 1), None, "City", None, country, None,
            Decimal(total), dt.datetime(2020, 1, recorded_day))


def _store(spark):
    lines = [(line_id, 1, 10 + line_id % 3, Decimal("0.99"), 1) for line_id in range(1, 301)]
    # Invoice 1 holds almost every line; line 7 is delivered fifty times.
    lines += [(7, 1, 17, Decimal("0.99"), 1)] * 50
    lines += [(1000, 2, 10, Decimal("1.99"), 2), (1001, 3, None, Decimal("0.50"), -1)]
    invoices = [
        _invoice(1, 1, "1.00"), _invoice(1, 3, "297.00"), _invoice(1, 2, "5.00"),
        _invoice(2, 5, "3.98", "Canada"), _invoice(2, 5, "3.98", "Canada"),
        _invoice(3, 1, "-0.50", None, None),
    ]
    frames = {"invoice_line": spark.createDataFrame(lines, SCHEMAS["invoice_line"]).repartition(4),
              "invoice": spark.createDataFrame(invoices, SCHEMAS["invoice"]).repartition(3)}
    return Store.from_frames(spark, frames)


def test_lines_keep_one_row_per_line_id(spark):
    s = _store(spark)
    rows = s.lines().collect()
    assert len(rows) == 302
    assert len({r.invoice_line_id for r in rows}) == 302
    # The line delivered fifty times keeps its own values, once.
    assert [r.track_id for r in rows if r.invoice_line_id == 7] == [17]
    # The NULL track survives: de-duplication drops copies, nothing else.
    assert any(r.track_id is None for r in rows)


def test_invoices_keep_latest_version(spark):
    s = _store(spark)
    got = {r.invoice_id: (r.total, r.billing_country) for r in s.invoices().collect()}
    assert got == {1: (Decimal("297.00"), "USA"), 2: (Decimal("3.98"), "Canada"),
                   3: (Decimal("-0.50"), None)}


def test_hot_invoice_joins_whole(spark):
    s = _store(spark)
    joined = s.lines().join(s.invoices(), "invoice_id")
    per_invoice = {r.invoice_id: r["count"] for r in joined.groupBy("invoice_id").count().collect()}
    assert per_invoice == {1: 300, 2: 1, 3: 1}


def test_store_reads_catalog_tables(spark, sf0001):
    folder = Store.of(spark, sf0001)
    spark.sql("CREATE DATABASE IF NOT EXISTS music_shop")
    spark.sql("CREATE OR REPLACE VIEW music_shop.genre AS SELECT 1L AS genre_id, 'Rock' AS name")
    store = Store.from_catalog(spark, "music_shop")
    assert store.genres().collect() == [(1, "Rock")]
    assert store.raw("invoice").isEmpty() and store.invoices().columns == folder.invoices().columns


def test_rollup_of_no_invoices_has_its_total(spark):
    empty = Store.from_frames(spark, {})
    rows = geography.revenue_rollup_by_location(spark, empty).collect()
    assert [(r.level, r.num_of_invoices) for r in rows] == [("all", 0)]


def steps_before_shuffles(df) -> str:
    """The steps of the plan that run in the tasks which read the files."""
    lines, found = df._jdf.queryExecution().executedPlan().toString().splitlines(), []
    assert any("FileScan" in line for line in lines)
    for at, line in enumerate(lines):
        if "FileScan" in line:
            while at and "Exchange" not in lines[at - 1]:
                at -= 1
                found.append(lines[at])
    return "\n".join(found)


# A file with one row group is read by one task, however many rows it has.
@pytest.mark.parametrize("analysis", [
    reconciliation.track_sales_by_day,
    reconciliation.invoice_total_reconciliation,
    # What customers.genre_next_purchase reads before it writes its steps down.
    lambda spark, folder: Store.of(spark, folder).lines().join(Store.of(spark, folder).invoices(), "invoice_id"),
])
def test_reading_tasks_keep_no_rows(spark, sf0001, analysis):
    steps = steps_before_shuffles(analysis(spark, sf0001))
    assert not any(step in steps for step in ("Aggregate", "Sort", "Window"))


# A task's memory must not grow with the table: more rows make more tasks, not larger ones.
@pytest.mark.parametrize("analysis", [
    # What customers.genre_next_purchase reads before it writes its steps down.
    lambda spark, folder: Store.of(spark, folder).lines().join(Store.of(spark, folder).invoices(), "invoice_id"),
    reconciliation.invoice_total_reconciliation,
])
def test_tasks_drop_the_repeats_of_so_many_rows(spark, sf0001, monkeypatch, analysis):
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    parts = Store.of(spark, sf0001).raw("invoice_line").count() // 100 + 1
    plan = analysis(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(invoice_id#\d+L, invoice_line_id#\d+L, {parts}\), "
                     "REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("analysis", [
    reconciliation.invoice_total_reconciliation,
])
def test_tasks_pair_the_items_of_so_many_lines(spark, sf0001, monkeypatch, analysis):
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    parts = Store.of(spark, sf0001).raw("invoice_line").count() // 100 + 1
    plan = analysis(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(invoice_id#\d+L, {parts}\), REPARTITION_BY_NUM", plan)


def test_tasks_gather_the_genres_of_so_many_lines(spark, sf0001, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    parts = Store.of(spark, sf0001).raw("invoice_line").count() // 100 + 1
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def watched(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args)

    monkeypatch.setattr(frame, "checkpoint", watched)
    customers.genre_next_purchase(spark, sf0001)
    for key in ("invoice_id", "customer_id"):
        assert re.search(rf"hashpartitioning\({key}#\d+L, {parts}\), REPARTITION_BY_NUM", plans[0])
