"""Check that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendlake.cli import discover_queries
from lendlake.queries.definitions import has_definition
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, settings

QUERIES = discover_queries()


def compare(spark, data, name):
    assert_same_rows(QUERIES[name](spark, data.path), data.defined(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, landed):
    """Run the selected comparisons concurrently, since jobs this small leave most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, landed, name) for name in selected_names
        }


@pytest.mark.parametrize("name", list(filter(has_definition, QUERIES)))
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "incremental_metrics_refresh",
        "merge_loss_audit",
        "transform_restart_repair",
        "upsert_silver_corrections",
    ],
)
def test_large_table_plan_matches_sql_definition(spark, landed, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        compare(spark, landed, name)
