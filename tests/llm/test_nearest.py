import numpy as np
import pytest

from lendlake.llm import nearest, queries
from lendlake.llm.nearest import PartitionConfig, top_inner_products
from tests.llm.support import defined
from tests.support import assert_same_rows, make_df, collect_sorted_values

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, cell string, score string"
SMALL_BLOCKS = PartitionConfig(
    max_pivots=12, sample_rows=200, block_queries=8, block_vectors=50
)


def brute_force(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        neighbors += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(neighbors)


def search(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    top_k_df = top_inner_products(
        make_df(VECTOR_SCHEMA, query_rows),
        make_df(VECTOR_SCHEMA, rows),
        k,
        layout=SMALL_BLOCKS,
    )
    return collect_sorted_values(top_k_df, "query_id", "rank", "vec_id", "score")


def test_clustered_vector_search_is_exact_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(6, dtype=int)[np.arange(600) % 6] + rng.integers(
        -30, 30, (600, 6)
    )
    rows = list(enumerate(points.tolist()))
    row_counts = {}
    original_in_blocks = nearest._in_blocks

    def in_blocks_spy(df, block_col, *args):
        row_counts[block_col] = df.count()
        return original_in_blocks(df, block_col, *args)

    monkeypatch.setattr(nearest, "_in_blocks", in_blocks_spy)
    assert search(rows[::13], rows, 5) == brute_force(rows[::13], rows, 5)
    assert row_counts["shard"] < 2 * len(rows)


def test_handles_ties_skew_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (300, 4)) * rng.integers(0, 9, (300, 1))
    points[::3] = [7, 7, -7, 0]
    rows = list(enumerate(points.tolist()))
    assert search(rows[::7], rows, 4) == brute_force(rows[::7], rows, 4)


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, []),
        (5, [1]),
        (6, [0, 1, 9]),
    ]
    edge_case_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (9, [2**62, 0]),
        (5, [1]),
        (5, [3]),
    ]
    assert search(
        valid_rows + edge_case_rows, valid_rows + edge_case_rows, 9
    ) == brute_force(valid_rows, valid_rows, 9)


@pytest.mark.parametrize(
    "asking, rows", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])],) * 2]
)
def test_returns_no_neighbors_without_queries_or_candidates(spark, asking, rows):
    assert search(asking, rows, 5) == []


def test_excludes_null_and_non_finite_embeddings(spark, own_data):
    invalid_rows = [
        (50, [float("nan"), 1]),
        (3, [float("-inf"), 1]),
        (4, None),
        (5, [None, 1]),
    ]
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), *invalid_rows]
    embeddings_df = make_df("vec_id bigint, embedding array<float>", rows)
    embeddings_df.write.parquet(f"{own_data.path}/embeddings.parquet")
    result_df = queries.nearest_embeddings(spark, own_data.path)
    assert [tuple(row) for row in result_df.collect()] == [(0, 1, 1, 128 * 256 - 256)]


def test_query_matches_reference_sql(spark, landed):
    result_df = queries.nearest_embeddings(spark, landed.path)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, defined(landed, "nearest_embeddings"))
