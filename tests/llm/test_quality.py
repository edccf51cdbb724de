import zlib

import numpy as np
import pytest

from lendlake.llm import queries
from lendlake.llm.quality import fit_hinge, train_quality_model
from lendlake.llm.training import SampleSize, collect_labelled_sample
from tests.llm.support import (
    make_corpus,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_rows, collect_sorted_values

LABEL_SCHEMA = "doc_id bigint, label int"


def make_sample_text(n: int) -> str:
    """Return clean text for even `n`, or text corrupted in one of three ways for odd `n`."""
    words = generate_words(20 + 7 * n, n)
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words * 6)),
    ]
    return corrupted_texts[n % 3] if n % 2 else " ".join(words)


def test_dual_coordinate_descent_finds_maximum_margin():
    rows = [
        (np.arange(2), np.array(point))
        for point in ([2.0, 0], [5.0, 3], [-2.0, 0], [-4.0, 1])
    ]
    weights, bias = fit_hinge(
        rows, np.array([1, 1, -1, -1]), 2, 100, 1000, tolerance=1e-9
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=1e-6)


def test_sample_respects_size_limits_and_skips_invalid_labels(spark):
    docs_df = make_corpus([(n, f"text {n:03d}") for n in range(200)] * 2)
    labels_df = make_df(LABEL_SCHEMA, [(n, n % 2) for n in range(200)])
    assert np.bincount(
        collect_labelled_sample(docs_df, labels_df, SampleSize(30, 10**6))[1]
    ).tolist() == [30, 30]
    assert np.bincount(
        collect_labelled_sample(docs_df, labels_df, SampleSize(30, 85))[1]
    ).tolist() == [10, 10]
    edge_case_labels_df = make_df(
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (999, 0)],
    )
    assert collect_labelled_sample(docs_df, edge_case_labels_df, SampleSize())[
        0
    ].to_pylist() == ["text 001"]


def test_rejects_unseen_low_quality_text_and_scores_edge_case_rows(spark):
    docs_df = make_corpus(
        [(n, make_sample_text(n)) for n in range(90)] + make_edge_case_rows()
    )
    model = train_quality_model(
        docs_df, make_df(LABEL_SCHEMA, [(n, 1 - n % 2) for n in [*range(60), 9000]])
    )
    scored_df = docs_df.withColumn("score", model.score())
    assert scored_df.columns == docs_df.columns
    scores = collect_sorted_values(scored_df, "doc_id", "score")
    assert len(scores) == 90 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert [scores_by_id[n] >= 0.5 for n in range(60, 90)] == [
        n % 2 == 0 for n in range(60, 90)
    ]
    assert (
        scores_by_id[9000] == scores_by_id[9001] == scores_by_id[9002] == 0
        and scores_by_id[9006] >= 0.5
    )


def test_handles_empty_training_data_and_input(spark):
    model = train_quality_model(make_corpus([]), make_df(LABEL_SCHEMA, []))
    assert make_corpus([]).select(model.score()).collect() == []
    assert (
        make_corpus([(1, generate_text(9, 1))]).select(model.score()).first()[0] == 0.5
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, landed, own_data
):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, landed.path))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in rows_by_id.items()
    )
    labels = [
        (r["doc_id"], r["quality"])
        for r in landed.rows("labels")
        if r["quality"] in (0, 1)
    ]
    is_correct = [
        rows_by_id[n]["predicted"] == label
        for n, label in labels
        if rows_by_id[n]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97

    (own_data.folder / "documents.parquet").symlink_to(
        landed.folder / "documents.parquet"
    )
    flipped_labels = [(n, label ^ rows_by_id[n]["held_out"]) for n, label in labels]
    make_df("doc_id bigint, quality int", flipped_labels).write.parquet(
        f"{own_data.path}/labels.parquet"
    )
    assert {
        r["doc_id"]: r
        for r in collect_rows(queries.quality_scores(spark, own_data.path))
    } == rows_by_id
