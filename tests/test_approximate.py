"""Approximate analyses stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from cadenza.plans import approximate as A
from tests.oracle import duckdb_rows

CURRENT = """WITH cur AS (
    SELECT * FROM invoice
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1
)"""


def test_distinct_buyers_within_five_percent(spark, sf001):
    got = {r.billing_country: r for r in A.approx_distinct_buyers_by_country(spark, sf001).collect()}
    _, exact = duckdb_rows("SELECT billing_country, count(*), count(DISTINCT customer_id) "
                           "FROM invoice GROUP BY 1", sf001)
    assert len(got) == len(exact)
    for country, invoices, buyers in exact:
        row = got[country]
        assert row.invoices == invoices
        if buyers == 0:
            assert row.buyers_estimate == 0
        else:
            assert abs(row.buyers_estimate - buyers) <= 0.05 * buyers


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.billing_country: r for r in A.approx_invoice_total_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(CURRENT + " SELECT billing_country, list(total ORDER BY total) "
                          "FROM cur GROUP BY 1", sf001)
    assert len(got) == len(rows)
    for country, totals in rows:
        n = len(totals)
        row = got[country]
        assert row.invoices == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [j + 1 for j, t in enumerate(totals) if t == value]
            assert positions, (country, q, value)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_top_tracks_bounds(spark, sf001):
    got = {r.track_id: r.line_count_estimate for r in A.approx_top_tracks(spark, sf001).collect()}
    _, rows = duckdb_rows("SELECT track_id, count(*) FROM (SELECT DISTINCT * FROM invoice_line) "
                          "GROUP BY 1", sf001)
    m = sum(n for _, n in rows)
    exact = dict(rows)
    assert 1 in got
    for track, n in exact.items():
        if n >= 0.01 * m:
            assert track in got
        if n < 0.005 * m:
            assert track not in got
    for track, estimate in got.items():
        assert abs(estimate - exact[track]) <= 0.001 * m
