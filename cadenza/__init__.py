"""cadenza: sales analytics for an online music store, written as Spark jobs.

The library reads the store's raw tables (catalogue, customers, invoices and their
lines, staff, playlists), builds the current view of them (latest invoice version,
one row per invoice line) and answers the store's questions about revenue,
rankings, churn, customer value and baskets as lazy Spark DataFrames.
"""

from cadenza.session import build_session, checkpoint_root
from cadenza.sources.store import Store

__all__ = ["Store", "build_session", "checkpoint_root"]
