"""Streaming jobs: exact results, independent of batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from cadenza.sources.schemas import SCHEMAS
from cadenza.streaming import versions
from cadenza.streaming.daily_revenue import daily_revenue, start_daily_revenue
from cadenza.streaming.invoice_feed import current_invoice_table, start_invoice_feed
from cadenza.streaming.line_feed import ingested_lines, quarantined_lines, start_line_feed

T0 = dt.datetime(2020, 1, 1)


def _invoice(invoice_id, customer, day, country, total, recorded_hours):
    # Made-up invoice header versions for the test.
    date = T0 + dt.timedelta(days=day)
    return (invoice_id, customer, date, "1 Road", "Town", None, country, "000",
            Decimal(total), date + dt.timedelta(hours=recorded_hours))


# Arrivals in recorded_at order: corrections, an exact repeat, a months-late row
# and an older version that arrives after its successor.
ARRIVALS = [
    [_invoice(1, 10, 0, "USA", "5.00", 1), _invoice(2, 11, 0, "France", "3.00", 2),
     _invoice(3, None, 1, None, "1.50", 3)],
    [_invoice(1, 10, 0, "USA", "7.00", 30), _invoice(2, 11, 0, "France", "3.00", 2),
     _invoice(4, 12, 2, "USA", "2.00", 40)],
    [_invoice(5, 10, 3, "Canada", "9.99", 24 * 90), _invoice(4, 12, 2, "USA", "2.00", 20),
     _invoice(2, 11, 5, "Spain", "4.00", 24 * 8)],
]


def _write_slices(spark, rows_per_slice, schema, folder, start=0):
    for i, rows in enumerate(rows_per_slice, start):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/slice={i:04d}")


def _run_all(spark, start, rows_per_slice, schema, root, restart_each):
    src, ckpt = f"{root}/src", f"{root}/ckpt"
    if restart_each:
        for i, rows in enumerate(rows_per_slice):
            _write_slices(spark, [rows], schema, src, i)
            start(src, ckpt).awaitTermination()
    else:
        _write_slices(spark, rows_per_slice, schema, src)
        start(src, ckpt).awaitTermination()


def _expected_current():
    latest = {}
    for rows in ARRIVALS:
        for r in rows:
            if r[0] not in latest or r[-1] > latest[r[0]][-1]:
                latest[r[0]] = r
    return sorted(latest.values())


def test_invoice_feed_keeps_latest_version(spark, scratch):
    for restart_each, name in ((True, "restarts"), (False, "one-batch")):
        root = os.path.join(scratch, name)
        target = f"{root}/target"
        _run_all(spark, lambda s, c: start_invoice_feed(spark, s, target, c),
                 ARRIVALS, SCHEMAS["invoice"], root, restart_each)
        got = sorted(tuple(r) for r in current_invoice_table(spark, target).collect())
        assert got == _expected_current()


def test_invoice_feed_replay_of_a_finished_stream_changes_nothing(spark, scratch):
    target, src, ckpt = f"{scratch}/t", f"{scratch}/src", f"{scratch}/ck"
    _write_slices(spark, ARRIVALS, SCHEMAS["invoice"], src)
    start_invoice_feed(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    start_invoice_feed(spark, src, target, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in current_invoice_table(spark, target).collect())
    assert got == _expected_current()


def test_daily_revenue_replaces_corrected_versions(spark, scratch):
    expected = {}
    for r in _expected_current():
        key = (r[6], r[2].date())
        n, total = expected.get(key, (0, Decimal("0")))
        expected[key] = (n + 1, total + r[8])
    for restart_each, name in ((True, "restarts"), (False, "one-batch")):
        root = os.path.join(scratch, name)
        target = f"{root}/target"
        _run_all(spark, lambda s, c: start_daily_revenue(spark, s, target, c),
                 ARRIVALS, SCHEMAS["invoice"], root, restart_each)
        got = {(r.billing_country, r.day): (r.invoices, r.revenue)
               for r in daily_revenue(spark, target).collect()}
        assert got == expected


def test_a_batch_played_again_after_a_stop_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "BUCKET_IDS", 2)
    schema = SCHEMAS["invoice"]
    batches = [spark.createDataFrame(rows, schema) for rows in ARRIVALS]
    table = versions.VersionTable(spark, f"{scratch}/t", schema)
    for batch_id, batch in enumerate(batches[:2]):
        table.merge(batch, batch_id)
    first = sorted(map(tuple, table.merge(batches[2], 2).collect()))
    # Stopped while buckets were being put in place: one of them is gone.
    shutil.rmtree(f"{scratch}/t/current/bucket=1")
    again = versions.VersionTable(spark, f"{scratch}/t", schema)
    assert sorted(map(tuple, again.merge(batches[2], 2).collect())) == first
    assert sorted(map(tuple, again.read().collect())) == _expected_current()
    assert len(first) == 2 and {r[0]: r[-1] and r[-1].total for r in first} == {2: Decimal("3.00"), 5: None}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "BUCKET_IDS", 2)
    table = versions.VersionTable(spark, f"{scratch}/t", SCHEMAS["invoice"])
    table.merge(spark.createDataFrame(ARRIVALS[0], SCHEMAS["invoice"]), 0)
    files = lambda bucket: set(os.listdir(f"{scratch}/t/current/bucket={bucket}"))
    before = {bucket: files(bucket) for bucket in (0, 1)}
    table.merge(spark.createDataFrame([ARRIVALS[1][0]], SCHEMAS["invoice"]), 1)
    assert files(0) != before[0] and files(1) == before[1]
    assert os.listdir(f"{scratch}/t/merged") == ["batch_id=1"]


def _line(line_id, invoice_id, track_id, price="0.99", qty=1):
    # Made-up invoice lines for the test.
    return (line_id, invoice_id, track_id, Decimal(price), qty)


def test_line_feed_deduplicates_and_quarantines(spark, scratch):
    tracks = spark.createDataFrame([(1, "A"), (2, "B")], "track_id bigint, name string")
    slices = [[_line(1, 1, 1), _line(2, 1, 2), _line(3, 2, 99)],
              [_line(1, 1, 1), _line(4, 2, 2, "1.99", 2), _line(3, 2, 99)],
              [_line(5, 3, 1, "0.99", -1), _line(4, 2, 2, "1.99", 2), _line(6, 3, 77)]]
    for restart_each, name in ((True, "restarts"), (False, "one-batch")):
        root = os.path.join(scratch, name)
        target = f"{root}/target"
        _run_all(spark, lambda s, c: start_line_feed(spark, s, tracks, target, c),
                 slices, SCHEMAS["invoice_line"], root, restart_each)
        kept = sorted(r.invoice_line_id for r in ingested_lines(spark, target).collect())
        held = sorted(r.invoice_line_id for r in quarantined_lines(spark, target).collect())
        assert kept == [1, 2, 4, 5]
        assert held == [3, 6]
        assert ingested_lines(spark, target).filter(F.col("invoice_line_id") == 5) \
            .first().quantity == -1
