"""Test that each query with reference SQL returns the same columns, types and rows as that SQL."""

import re
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_physical_plan

QUERY_PACKAGES = [
    "plans.retail",
    "plans.auctions",
    "plans.ingest",
    "plans.bidding",
    "plans.layout",
]
QUERY_PACKAGES += ["streaming"]

FULLY_SORTED_QUERIES = {
    "monthly_share_by_type",
    "top_departments_by_area",
    "department_monthly_trend",
    "quarterly_sales_by_type",
}
SKEW_HANDLING_QUERIES = [
    "bid_history",
    "audit_loaded_bids",
    "category_market_summary",
    "running_store_sales",
    "stream_unique_bids",
]


def _build_cases() -> dict:
    cases = {}
    for package in QUERY_PACKAGES:
        queries, sql = (
            import_module(f"gavelmart.{package}.{name}") for name in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if (
                callable(query)
                and name.islower()
                and hasattr(sql, name.upper())
                and name[0] != "_"
            ):
                cases[name] = query, getattr(sql, name.upper())
    return cases


CASES = _build_cases()


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = CASES[name]
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir, sql, ordered=name in FULLY_SORTED_QUERIES)


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_hot_key_splitting_preserves_results(spark, rough_dir, splitting, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, rough_dir), rough_dir, sql)
