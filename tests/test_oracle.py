"""Each query against an independent DuckDB statement of its result, on the smallest
scale and on the dirty copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_views

SQL_DIR = Path(__file__).resolve().parents[1] / "tapline" / "plans" / "sql"
MODULES = ("silver", "gold", "landing_checks", "api_log", "run_history", "tasks", "breweries", "run_copy", "directory", "slots", "unprocessed")


def library_query(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(f"tapline.plans.{module}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))

# Per-id results whose newest version is open when two fetches of an id carry the same stamps.
PER_VERSION = {
    "brewery_change_history",
    "brewery_churn_by_country",
    "brewery_type_transitions",
    "brewery_contact_completeness",
    "brewery_neighbors_100m",
    "silver_upsert_latest",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder, unambiguous_dirs):
    from tests.conftest import data_root

    root = unambiguous_dirs[folder] if name in PER_VERSION else f"{data_root()}/{folder}"
    result = library_query(name)(spark, root).toPandas()
    expected = duck_views(root).execute((SQL_DIR / f"{name}.sql").read_text()).fetchdf()
    assert_same_rows(result, expected, name)
