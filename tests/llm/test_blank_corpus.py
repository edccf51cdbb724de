"""Test that every query handles tables whose non-ID columns are all null."""

import pytest

from lendlake.llm import queries
from tests.support import make_df, collect_sorted_values


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("blank")
    schemas = {
        "documents": "doc_id bigint, text string, source string",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in schemas.items():
        make_df(schema, [(0,), (1,)]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.nearest_embeddings, "score", []),
        (queries.quality_scores, "score", [0, 0]),
        (queries.toxicity_scores, "score", [0, 0]),
        (queries.secret_findings, "n_secrets", [0, 0]),
        (queries.token_counts, "n_tokens", [0, 0]),
        (queries.packed_pieces, "offset", [0, 1]),
        (queries.near_duplicate_components, "component_id", [0, 1]),
        (queries.benchmark_contamination, "contaminated", [False, False]),
        (queries.language_model_scores, "n_tokens", [1, 1]),
        (queries.deduplicated_passages, "text", ["", ""]),
    ],
)
def test_query_handles_all_null_columns(spark, data_dir, query, column, expected):
    assert [
        value for (value,) in collect_sorted_values(query(spark, data_dir), column)
    ] == expected
