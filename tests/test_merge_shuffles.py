"""Check that merges of tables too large to broadcast shuffle keys but few full rows."""

from unittest import mock

import pytest

from lendlake.jobs import transform
from lendlake.operators import merge
from lendlake.plans import joins
from tests.support import (
    LARGE_DATA_SETTINGS,
    bronze,
    make_df,
    settings,
    collect_sorted_values,
)


@pytest.fixture
def shuffled_lines(spark):
    """Yield a function that returns the largest left-side row count of any salted join so far."""
    patcher = mock.patch.object(joins, "_join", wraps=joins._join)
    with settings(spark, LARGE_DATA_SETTINGS), patcher as join_spy:
        yield lambda: max(call.args[0].count() for call in join_spy.call_args_list)


def make_overlapping_loads():
    """Build two batches (seq 1-100 and 101-200) where 101 and 102 repeat the keys of 99 and 100."""
    keys_by_batch = {1: range(100), 2: range(98, 198)}
    return bronze(
        *(
            {"batch_no": n, "description": str(key)}
            for n in keys_by_batch
            for key in keys_by_batch[n]
        )
    )


def collect_sequence_numbers(df) -> list[int]:
    return [seq for (seq,) in collect_sorted_values(df, "seq")]


def test_backlog_is_deduplicated_without_shuffling_rows(shuffled_lines):
    assert collect_sequence_numbers(merge.collapse_loads(make_overlapping_loads())) == [
        *range(1, 101),
        *range(103, 201),
    ]
    assert shuffled_lines() == 0


def test_joins_are_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 1)
    rows = [(a, b) for a in ("x", None) for b in (None, *range(200))]
    source_df = make_df("a string, b int", rows * 2)
    lookup_df = make_df("a string, b int", rows[::3]).selectExpr("*", "1 AS value")
    with settings(spark, LARGE_DATA_SETTINGS):
        results = {
            "left_anti": joins.anti_join_keys(source_df, lookup_df, ["a", "b"]),
            "left": joins.sparse_join(source_df, lookup_df, ["a", "b"], "left"),
        }
        for how, result_df in results.items():
            assert collect_sorted_values(result_df, "*") == collect_sorted_values(
                source_df.join(lookup_df, ["a", "b"], how), "*"
            )


def test_batch_is_merged_and_replayed_without_shuffling_rows(shuffled_lines):
    transactions_df = make_overlapping_loads()
    first_batch_df = transactions_df.filter("batch_no = 1")
    second_batch_df = transactions_df.filter("batch_no = 2")
    assert collect_sequence_numbers(
        merge.merge_transactions(first_batch_df, second_batch_df)
    ) == [*range(103, 201)]
    assert (
        collect_sequence_numbers(
            merge.merge_transactions(transactions_df, second_batch_df)
        )
        == []
    )
    assert shuffled_lines() == 0


def test_upsert_corrections_shuffles_only_rows_with_existing_keys(lake, shuffled_lines):
    for batch_no in (1, 2):
        transform.upsert_corrections(
            lake, make_overlapping_loads().filter(f"batch_no = {batch_no}")
        )
    assert collect_sorted_values(lake.silver.read(), "seq", "first_batch_no") == [
        (seq, 1 if seq <= 102 else 2) for seq in (*range(1, 99), *range(101, 201))
    ]
    assert shuffled_lines() == 2


def test_loss_audit_shuffles_only_rows_with_duplicate_keys(shuffled_lines):
    changed_df = bronze(
        {"seq": 201, "batch_no": 3, "description": "0", "deposits": "1"}
    )
    losses_df = merge.merge_losses(make_overlapping_loads().union(changed_df))
    assert collect_sorted_values(losses_df, "seq", "kept_batch_no", "reason") == [
        (201, 1, "amount_changed")
    ]
    assert shuffled_lines() == 6
