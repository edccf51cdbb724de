import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from lendlake.llm import jaccard, queries
from lendlake.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from lendlake.llm.segments import Scheme
from tests.llm.support import (
    make_corpus,
    defined,
    replace_words,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    settings,
    collect_sorted_values,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + n]) for pos in range(max(len(words) - n, 0) + 1)
    } - {()}


def find_similar_pairs(
    shingle_sets: list[set], min_similarity: float
) -> dict[tuple[int, int], float]:
    threshold = Fraction(str(min_similarity))
    pairs = {}
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and Fraction(overlap, len(a) + len(b) - overlap) >= threshold:
            pairs[i, j] = overlap / len(a | b)
    return pairs


def brute_force(rows: list[tuple], shingle_size: int, min_similarity: float) -> Counter:
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in find_similar_pairs(shingle_sets, min_similarity):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids_by_label = defaultdict(set)
    for label, (doc_id, _) in zip(labels, rows):
        doc_ids_by_label[label] |= {doc_id} - {None}
    component_ids = [min(doc_ids_by_label[label], default=None) for label in labels]
    return Counter(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


def make_near_threshold_rows(seed: int) -> list[tuple]:
    """Generate clusters of texts of varying length.

    Vocabularies are small so that many pairs fall on a similarity threshold.
    """
    rng, rows = random.Random(seed), []
    for size in (1, 2, 4, 7, 11, 17, 26, 40, 61, 140):
        vocabulary = [f"w{n}" for n in range(size + size // 4 + 2)]
        for _ in range(30):
            count = rng.randint(max(1, size - size // 6 - 1), size + size // 6 + 1)
            rows.append((len(rows), " ".join(rng.sample(vocabulary, count))))
    return rows


@pytest.mark.parametrize(
    "similarity, deletion_segments", [(0.8, 8), (0.75, 1000), (0.5, 0)]
)
def test_similar_pairs_match_brute_force(
    spark, monkeypatch, similarity, deletion_segments
):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 16)
    rows = make_near_threshold_rows(1)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected = [
        (i, j, score)
        for (i, j), score in find_similar_pairs(
            [shingles(text, 1) for _, text in rows], similarity
        ).items()
        if (i, j) == (first_id_by_text[rows[i][1]], first_id_by_text[rows[j][1]])
    ]
    pairs_df, members_df = similar_pairs(
        make_corpus(rows), Scheme(1, similarity, deletion_segments)
    )
    assert any(score == similarity for *_, score in expected)
    assert (
        collect_sorted_values(pairs_df, "text_id", "other_text_id", "similarity")
        == expected
    )
    assert collect_sorted_values(members_df, "doc_id", "text_id") == [
        (n, first_id_by_text[text]) for n, text in rows
    ]


def test_components_of_dense_clusters_match_brute_force(spark):
    rows = make_near_threshold_rows(2)
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_sorted_values(
            similarity_components(make_corpus(rows), Scheme(1, 0.85)), *COLUMNS
        )
    assert Counter(actual) == brute_force(rows, 1, 0.85)


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(30, "no id").upper()),
        (2, replace_words(generate_text(60_000, "long"), range(0, 60_000, 100))),
        (3, "Two\twords"),
        (4, "two words"),
        (5, "École"),
        (6, "école"),
    ]
    actual = collect_sorted_values(similarity_components(make_corpus(rows)), *COLUMNS)
    assert Counter(actual) == brute_force(rows, 5, 0.8)


def test_connects_large_near_duplicate_cluster_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_text = generate_text(300, "original")
    rows = [
        (n, replace_words(original_text, [n % 300], mark=f"v{n}-")) for n in range(600)
    ]
    candidate_counts = []
    original_links = jaccard._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    assert (
        collect_sorted_values(similarity_components(make_corpus(rows)), "component_id")
        == [(0,)] * 600
    )
    assert sum(candidate_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_all_blank_rows(spark):
    words = generate_words(130, "chain")
    chain = [(n, " ".join(words[8 * n : 100 + 8 * n])) for n in (3, 1, 2)]
    docs_df = make_corpus(
        [*make_edge_case_rows(), *chain, (7, generate_text(30, "no id"))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {*make_edge_case_rows(), chain[1], (7, generate_text(30, "no id"))} - {
        (None, generate_text(30, "no id"))
    }
    assert Counter(collect_sorted_values(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )


def test_empty_input_returns_no_components(spark):
    assert similarity_components(make_corpus([])).collect() == []


def test_query_matches_brute_force_and_reference_sql(spark, landed):
    rows = [(doc["doc_id"], doc["text"]) for doc in landed.rows("documents")]
    result_df = queries.near_duplicate_components(spark, landed.path)
    assert Counter(collect_sorted_values(result_df, *COLUMNS)) == brute_force(
        rows, 4, 0.85
    )
    assert_same_rows(result_df, defined(landed, "near_duplicate_components"))
