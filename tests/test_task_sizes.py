"""Check that the number of tasks scales with table size, keeping the data per task bounded."""

import re

import pytest

from lendlake.jobs import marts
from lendlake.plans import sizes
from lendlake.queries import cash_flow, models, quality
from lendlake.queries.inputs import Inputs
from lendlake.queries.loading import silver_with_status
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_bronze_rows,
    get_final_plan,
    settings,
)


@pytest.fixture
def large(spark, own_data, monkeypatch):
    """Return a data folder, with bytes per task lowered so that bronze needs two tasks per core."""
    lines = (
        {
            "request_id": f"R{n}",
            "login_id": f"L{n}",
            "date": day,
            "deposits": "5",
            "balance": "7",
        }
        for n in range(40)
        for day in ("2023-01-03", "2023-01-09")
    )
    own_data.land("bronze_transactions", make_bronze_rows(*lines))
    table_bytes = sizes.estimated_bytes(Inputs(spark, own_data.path).bronze())
    bytes_per_task = table_bytes // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(sizes, "_STORED_BYTES_PER_TASK", bytes_per_task, raising=False)
    return own_data


def get_parallel_shuffle_keys(df) -> set[str]:
    """Return the last partitioning key of each explicit repartition with more partitions than cores."""
    shuffles = re.findall(r"(\w+)#\d+, (\d+)\), REPARTITION_BY_NUM", get_final_plan(df))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return {key for key, num_partitions in shuffles if int(num_partitions) > num_cores}


def test_rolling_revenue_partitions_scale_with_table_size(spark, large):
    result_df = cash_flow.rolling_revenue(spark, large.path)
    assert get_parallel_shuffle_keys(result_df) == {"_salt", "request_id"}
    assert_same_rows(result_df, large.defined("rolling_revenue"))


def test_silver_ledger_join_partitions_scale_with_table_size(spark, lake, large):
    silver_df = lake.silver.replace(Inputs(spark, large.path).bronze().repartition(2))
    lake.ledger.replace(
        silver_df.selectExpr("email", "request_id", "'SENT' AS status").distinct()
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = silver_with_status(lake, "seq")
        assert get_parallel_shuffle_keys(result_df) == {"request_id"}
        assert [row.ledger_status for row in result_df.collect()] == ["SENT"] * 80


def test_coverage_partitions_scale_with_table_size(spark, large):
    result_df = quality.statement_coverage(spark, large.path)
    assert get_parallel_shuffle_keys(result_df) == {"_salt", "account_number"}
    assert_same_rows(result_df, large.defined("statement_coverage"))


@pytest.fixture
def large_summaries(large, monkeypatch):
    """Return `large` with bytes per task halved, so even daily summaries exceed one task per core."""
    monkeypatch.setattr(
        sizes, "_STORED_BYTES_PER_TASK", sizes._STORED_BYTES_PER_TASK // 2
    )
    return large


def assert_written_by_many_tasks(df) -> None:
    assert len(df.inputFiles()) > min(
        df.sparkSession.sparkContext.defaultParallelism, 16
    )
    assert df.count() == 40 * 9


def test_adopt_silver_writes_daily_table_in_parallel(lake, large_summaries):
    tables = marts.adopt_silver(
        lake, f"{large_summaries.path}/bronze_transactions.parquet"
    )
    assert_written_by_many_tasks(tables[marts.DAILY])


def test_daily_table_is_written_in_parallel(spark, large):
    assert_written_by_many_tasks(models.daily_transactions(spark, large.path))


def test_full_refresh_writes_daily_table_in_parallel(spark, lake, large_summaries):
    lake.silver.replace(Inputs(spark, large_summaries.path).bronze())
    assert_written_by_many_tasks(marts.materialize_marts(lake)[marts.DAILY])


def test_profile_partitions_scale_with_table_size(spark, large_summaries):
    profile_df = models.profile_marts(spark, large_summaries.path, (marts.DAILY,))
    assert get_parallel_shuffle_keys(profile_df) == {"_salt", "request_id"}


def test_closing_balance_partitions_scale_with_table_size(spark, large):
    result_df = cash_flow.daily_balance_across_accounts(spark, large.path)
    assert get_parallel_shuffle_keys(result_df) == {
        "_salt",
        "account_number",
        "request_id",
    }
    assert_same_rows(result_df, large.defined("daily_balance_across_accounts"))
