"""Does any table have missing values or duplicates, and how are they handled?

NULL counts per column, repeated keys, per-column profiles of all raw tables,
dangling references between tables, NULL replacement with defaults, and adding
a column to a stored table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from cadenza.session import new_checkpoint_dir
from cadenza.sources.schemas import REFERENCES, TABLES
from cadenza.sources.store import Store

# NULL defaults the store proposes for its customer table.
CUSTOMER_DEFAULTS = {"company": "N/A", "state": "N/A", "fax": "N/A", "postal_code": "N/A"}
