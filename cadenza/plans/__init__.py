"""The store's analyses, grouped by subject.

Each analysis is a function ``f(spark, store, **parameters) -> DataFrame`` where
``store`` is a :class:`~cadenza.sources.store.Store` or the folder holding the
store's Parquet tables. Parameters default to the store's own questions (market
'USA', the 2017 and 2020 churn periods, and so on). Beside each analysis lies a
``.sql`` file: a DuckDB statement over the raw tables, registered as views under
their table names, that states the same result and is used to check it.
"""

from __future__ import annotations

from importlib import resources

_SUBJECTS = ("geography", "rankings", "customers", "churn", "baskets", "quality",
             "reconciliation", "approximate", "catalogue", "products", "retention", "mart",
             "ledger")


def check_sql(name: str) -> str:
    """The DuckDB statement that states what analysis ``name`` returns."""
    for subject in _SUBJECTS:
        try:
            ref = resources.files(f"cadenza.plans.{subject}").joinpath(f"{name}.sql")
        except ModuleNotFoundError:
            continue
        if ref.is_file():
            return ref.read_text(encoding="utf-8")
    raise KeyError(f"no check statement for {name!r}")


def check_sql_names() -> list[str]:
    """Names of all analyses that have a check statement."""
    names = []
    for subject in _SUBJECTS:
        try:
            folder = resources.files(f"cadenza.plans.{subject}")
        except ModuleNotFoundError:
            continue
        names += [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(names)
