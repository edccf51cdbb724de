"""Check that merges limit input scans, even when the tables are too large to broadcast."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from lendlake.jobs import transform
from lendlake.plans import joins
from lendlake.queries import loading, streams
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    bronze,
    make_bronze_rows,
    make_df,
    count_rows_per_partition,
    settings,
    collect_sorted_values,
)


def track_scans(df):
    """Return an instrumented DataFrame with the same rows and a function to get its scan count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_row():
        rows_read.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean", useArrow=False).asNondeterministic()
    return df.filter(count_row_udf()), lambda: rows_read.value / row_count


def make_edge_case_loads() -> list[dict]:
    """Build three batches with null, empty and duplicate keys, plus rows unique to each batch."""
    return make_bronze_rows(
        *(
            {
                "batch_no": batch_no,
                "email": email,
                "date": None,
                "description": description,
            }
            for batch_no in (9, -1, 4)
            for email in (None, "", f"only-{batch_no}@shop.example")
            for description in (None, "", "rent", "rent", f"only {batch_no}")
        )
    )


def test_upsert_finds_applications_and_hot_keys_in_one_scan(spark, lake):
    transform.upsert_corrections(
        lake, bronze({"description": "rent"}, {"description": "fee"})
    )
    transactions = (
        {"batch_no": 2, "description": description} for description in ("rent", "wage")
    )
    batch_df, get_scan_count = track_scans(bronze(*transactions))
    with settings(spark, LARGE_DATA_SETTINGS):
        transform.upsert_corrections(lake, batch_df)
    assert get_scan_count() == 3
    silver_rows = collect_sorted_values(
        lake.silver.read(), "description", "batch_no", "first_batch_no"
    )
    assert silver_rows == [("fee", 1, 1), ("rent", 2, 1), ("wage", 2, 2)]


@pytest.mark.parametrize(
    ("broadcast_limit", "expected_scans"), [("100k", 2), ("-1", 3)]
)
def test_anti_join_limits_scans_and_keeps_bloom_filter_false_positives(
    spark, monkeypatch, broadcast_limit, expected_scans
):
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 1)
    keys = [(a, b) for a in ("x", None) for b in (None, *range(200))]
    source_df = make_df(
        "`own.note` string, a string, b int", [("note", *key) for key in keys * 2]
    )
    unmatched_keys_df = spark.range(20_000, numPartitions=1).selectExpr(
        "'y' AS a", "int(id) AS b"
    )
    excluded_keys_df = make_df("a string, b int", keys[::3]).union(unmatched_keys_df)
    tracked_df, get_scan_count = track_scans(source_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_sorted_values(
            joins.anti_join_keys(tracked_df, excluded_keys_df, ["a", "b"]), "*"
        )
    assert actual == collect_sorted_values(
        source_df.join(excluded_keys_df, ["a", "b"], "left_anti"),
        "`own.note`",
        "a",
        "b",
    )
    assert get_scan_count() == expected_scans


def test_estimated_key_counts_cover_every_group_and_enable_hot_key_salting(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id % 2 = 0, 0, id) AS key"
    )
    skewed_df = skewed_df.withColumn("owner", F.expr("key div 4"))
    join_keys = ["owner", "key"]
    counts_df = joins.estimate_key_counts(skewed_df, join_keys, ["owner"])
    assert skewed_df.select("owner").subtract(counts_df.select("owner")).isEmpty()
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = joins.salted_join(
            skewed_df,
            skewed_df.select(join_keys).distinct(),
            join_keys,
            counts=counts_df,
        )
        partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 4


def test_anti_join_salts_false_positive_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 1)
    skewed_df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id % 2 = 0, 0, id) AS key"
    )
    excluded_keys_df = spark.range(-5_000, 0).toDF("key")
    with settings(spark, LARGE_DATA_SETTINGS), mock.patch.object(
        joins, "_join", wraps=joins._join
    ) as join_spy:
        assert (
            joins.anti_join_keys(skewed_df, excluded_keys_df, ["key"]).count() == 90_000
        )
    assert (
        join_spy.call_args.args[0].filter("key = 0").select("_salt").distinct().count()
        == 64
    )


@pytest.mark.parametrize("rows", [make_edge_case_loads() * 2, []], ids=["odd", "none"])
def test_large_table_upsert_handles_edge_case_rows(spark, own_data, rows):
    own_data.land("bronze_transactions", rows)
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = loading.upsert_silver_corrections(spark, own_data.path)
        assert_same_rows(result_df, own_data.defined("upsert_silver_corrections"))


def test_merge_backlog_computes_applications_once_for_silver_and_ledger(spark, lake):
    lake.ledger.replace(
        make_df("application_ledger", [("ada@shop.example", "R1", "SENT")])
    )
    transactions = (
        {"batch_no": batch_no, "request_id": request_id, "description": "rent"}
        for batch_no in (2, 3)
        for request_id in ("R1", "R2")
    )
    backlog_df, get_scan_count = track_scans(bronze(*transactions))
    with settings(spark, LARGE_DATA_SETTINGS):
        transform.merge_backlog(lake, backlog_df)
    assert get_scan_count() <= 4
    assert collect_sorted_values(lake.silver.read(), "request_id", "batch_no") == [
        ("R1", 2),
        ("R2", 2),
    ]
    statuses = collect_sorted_values(lake.ledger.read(), "request_id", "status")
    assert statuses == [("R1", "SENT"), ("R2", "PENDING")]


@pytest.mark.parametrize("rows", [make_edge_case_loads() * 2, []], ids=["odd", "none"])
def test_large_table_incremental_transform_handles_edge_case_rows(
    spark, own_data, rows
):
    own_data.land("bronze_transactions", rows)
    own_data.land("application_ledger", [("", "R1", "FAILED")])
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = streams.incremental_transform(spark, own_data.path)
        assert_same_rows(result_df, own_data.defined("incremental_transform"))
