"""Segment value on stored tables, and the optional measures on a small hand-built store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cadenza.plans import churn, customers, rankings
from cadenza.sources.schemas import SCHEMAS
from cadenza.sources.store import Store

LATER = """WITH cur AS (
    SELECT * FROM invoice
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1
)
SELECT customer_id, count(*) FILTER (WHERE invoice_date >= TIMESTAMP '2020-07-01') = 0 AS churned,
       coalesce(sum(total) FILTER (WHERE invoice_date >= TIMESTAMP '2020-07-01'), 0) AS later_spend
FROM cur JOIN store_customer USING (customer_id) GROUP BY customer_id
HAVING min(invoice_date) < TIMESTAMP '2020-07-01'"""


@pytest.fixture(scope="module")
def store(spark):
    """Made up for the test: two customers, and a track with list price 2 sold for 1 or 2."""
    def invoice(number, customer, day, total):
        return (number, customer, day, None, "Town", None, "Canada", None, Decimal(total), day)

    early, late = dt.datetime(2017, 2, 1), dt.datetime(2020, 12, 1)
    tables = {
        "invoice": [invoice(1, 1, early, 5), invoice(2, 1, early, 5), invoice(3, 2, early, 5),
                    invoice(4, 1, late, 5)],
        "invoice_line": [(1, 1, 1, Decimal(1), 3), (2, 3, 1, Decimal(2), 2)],
        "track": [(1, "Song", 1, 1, 1, None, 1000, 1, Decimal(2))],
        "genre": [(1, "Rock")],
        "album": [(1, "Album", 1)],
        "artist": [(1, "Artist")],
        "store_customer": [(i, name, "Doe", None, None, "Town", None, "Canada", None, None, None,
                            f"{i}@example.org", None) for i, name in ((1, "Ann"), (2, "Bob"))],
    }
    return Store.from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name])
                                     for name, rows in tables.items()})


def test_regional_churn_on_invoices_or_customers(spark, store):
    for by in (churn.churn_by_country, churn.churn_by_city):
        assert float(by(spark, store).first().churn_rate) == pytest.approx(66.6667)
        assert float(by(spark, store, distinct_customers=True).first().churn_rate) == 50
    # Buyers without a state never meet their later purchases.
    assert float(churn.churn_by_state(spark, store, distinct_customers=True)
                 .first().churn_rate) == 100


def test_sales_at_list_price_or_as_paid(spark, store):
    def outside(**measure):
        return rankings.genre_sales_outside_market(spark, store, **measure).first()

    assert outside().total_revenue_for_genre == 10
    assert outside(measure="paid").total_revenue_for_genre == 7
    share = rankings.genre_share_in_market(spark, store, "Canada").first()
    assert float(share.percentage_contribution) == 50
    share = rankings.genre_share_in_market(spark, store, "Canada", measure="paid").first()
    assert float(share.percentage_contribution) == 35
    # Ann bought more at list price, Bob paid more.
    best = [rankings.top_customers_per_country(spark, store, 1, measure).first().first_name
            for measure in ("catalogue", "paid")]
    assert best == ["Ann", "Bob"]
    with pytest.raises(ValueError):
        outside(measure="other")


def test_tenure_segments_as_paid(spark, store):
    spent = {r.category: r.total_spending
             for r in customers.tenure_segments(spark, store, "paid").collect()}
    assert spent == {"Long-term Customer": 3, "Short-term Customer": 4}
