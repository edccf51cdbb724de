import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lendlake.llm import language_model, queries
from lendlake.llm.language_model import score_texts
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    collect_sorted_values,
)


def decisions(text: str, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, preceding context bytes, bit) for each bit of a text."""
    data = b"\xff" * depth + b" ".join(text.encode().lower().split()) + b"\xff"
    return [
        (f"{data[pos]:08b}"[:n], data[pos - depth : pos], int(f"{data[pos]:08b}"[n]))
        for pos in range(depth, len(data))
        for n in range(8)
    ]


def weighted(events: list[tuple[bytes, int]]) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability of (context, bit) events."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[-1]].append((context[:-1], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize("depth", [2, 4, 7])
def test_scores_match_exact_ctw_reference(spark, depth):
    texts = ["abra cad abra", "Abba  abra\n", "cadé cadé", "", "abra cadé", "zz"]
    trees = defaultdict(list)
    for bit_prefix, context, bit in (
        event for text in texts[:4] for event in decisions(text, depth)
    ):
        trees[bit_prefix].append((context, bit))
    expected = [
        sum(
            math.log10(
                weighted([*trees[bit_prefix], event]) / weighted(trees[bit_prefix])
            )
            for bit_prefix, *event in decisions(text, depth)
        )
        for text in texts
    ]
    scored_df = score_texts(make_corpus(enumerate(texts)), F.col("doc_id") >= 4, depth)
    assert [
        score for _, score in collect_sorted_values(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def compute_expected_scores(rows: list[tuple], is_held_out) -> list[dict]:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": denominator - len(counts) - 1,
            "base_score": sum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        }
        for doc_id, tokens in tokenized_docs
    ]


def test_edge_case_scores_are_independent_of_block_size(spark, monkeypatch):
    rows = make_edge_case_rows() + [(n, generate_text(100, n)) for n in range(30)]
    scored_df = score_texts(make_corpus(rows), F.col("doc_id") % 2 == 1)
    expected = compute_expected_scores(
        rows, lambda doc_id: doc_id is None or doc_id % 2 == 1
    )
    assert_same_rows(scored_df.drop("score", "bits_per_byte"), expected)
    large_block_scores = sorted(row["score"] for row in collect_rows(scored_df))

    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 2000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        scored_df = score_texts(make_corpus(rows), F.col("doc_id") % 2 == 1)
    assert sorted(row["score"] for row in collect_rows(scored_df)) == pytest.approx(
        large_block_scores
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(make_corpus([(1, "any text")]), F.lit(True)).collect()
    assert (row.bits_per_byte, row.base_score, row.n_known) == pytest.approx((8, 0, 0))


def test_empty_input_returns_no_scores(spark):
    assert score_texts(make_corpus([]), F.lit(False)).collect() == []


def test_query_matches_unigram_baseline_and_compresses_held_out_text(spark, landed):
    rows = [(doc["doc_id"], doc["text"]) for doc in landed.rows("documents")]
    scored_df = queries.language_model_scores(spark, landed.path)
    expected = compute_expected_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(scored_df.drop("score", "bits_per_byte"), expected)
    assert (
        mean(row["bits_per_byte"] for row in collect_rows(scored_df.filter("held_out")))
        < 3.2
    )
