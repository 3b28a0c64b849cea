"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import SQL_DEFINITIONS, assert_same_rows, run_sql
from tillstar.catalog import get_all_queries

QUERIES = {
    name: query for name, query in get_all_queries().items() if name in SQL_DEFINITIONS
}

# Queries that salt hot keys or number rows across partitions once their tables are large.
SIZE_DEPENDENT_QUERIES = (
    "campaign_attribution",
    "customer_value_scores",
    "dim_device_stable_keys",
    "dim_location",
    "fact_rate_backfill",
    "fact_sales_order_detail",
    "identity_stitching",
    "join_fanout_audit",
    "map_ip_locations",
    "products_bought_together",
    "sales_with_email_as_of",
    "stream_sales_fact",
    "top_products_per_country",
)


def check(spark, data_dir, name):
    expected = run_sql(data_dir, SQL_DEFINITIONS.statement(name))
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run all selected comparisons concurrently, since each small query leaves most cores idle."""
    tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    )
    selected_cases = [
        (test.callspec.params["folder"], test.callspec.params["name"]) for test in tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (folder, name): pool.submit(
                check, spark, request.getfixturevalue(folder), name
            )
            for folder, name in selected_cases
        }


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_its_definition(checks, folder, name):
    checks[folder, name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_its_definition_without_broadcasts(
    spark, awkward_dir, as_if_large, name
):
    check(spark, awkward_dir, name)
