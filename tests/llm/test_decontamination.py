import random
import re
from collections import Counter

import pytest

from lendlake.llm import queries
from lendlake.llm.decontamination import (
    MatchConfig,
    benchmark_overlap,
    drop_contaminated,
)
from tests.llm.support import (
    make_corpus,
    defined,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_rows,
    settings,
)

ITEM_SCHEMA = "item_id bigint, text string, words string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        n = min(ngram_size, len(item))
        ngrams = (
            {tuple(item[pos : pos + n]) for pos in range(len(item) - n + 1)}
            if item
            else ()
        )
        for pos in range(len(words) - n + 1):
            if tuple(words[pos : pos + n]) in ngrams:
                matched_positions.update(range(pos, pos + n))
                item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(matched_positions)),
        len(matched_positions),
        tuple(sorted(item_ids - {None})),
    )


def assert_equals_brute_force(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> None:
    actual = Counter()
    for row in collect_rows(
        benchmark_overlap(
            make_corpus(rows), make_df(ITEM_SCHEMA, items), MatchConfig(ngram_size)
        )
    ):
        matched_positions = tuple(
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        )
        actual[
            row["doc_id"],
            row["n_words"],
            matched_positions,
            row["n_hit"],
            tuple(row["item_ids"]),
        ] += 1
    assert actual == Counter(
        (doc_id, *brute_force(text, items, ngram_size)) for doc_id, text in rows
    )


def test_small_vocabulary_overlap_matches_brute_force(spark):
    rng = random.Random(0)

    def make_random_text(max_words: int) -> str:
        count = rng.randint(2, max_words)
        return "".join(rng.choice("aAbcd") + rng.choice(" ,\n") for _ in range(count))

    with settings(spark, LARGE_DATA_SETTINGS):
        rows = [(n, make_random_text(40)) for n in range(200)]
        items = [(n, make_random_text(12)) for n in range(12)]
        assert_equals_brute_force(rows, items, 5)


EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ... "),
    (3, "ÉCOLE"),
    (3, "ÉCOLE"),
    (4, "école 東京"),
    (None, generate_text(12, "no id")),
    (5, generate_text(14, "twice").upper()),
    (6, generate_text(10, "one version")),
    (7, " ".join(generate_text(60_000, "long").split()[-11:])),
]


def test_edge_case_rows_and_items_match_brute_force(spark):
    assert_equals_brute_force(make_edge_case_rows(), EDGE_CASE_ITEMS, 10)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = make_corpus(make_edge_case_rows())
    clean_rows = [
        row
        for row in collect_rows(docs_df)
        if not brute_force(row["text"], EDGE_CASE_ITEMS, 10)[1]
    ]
    assert len(clean_rows) == 6
    assert_same_rows(
        drop_contaminated(docs_df, make_df(ITEM_SCHEMA, EDGE_CASE_ITEMS)), clean_rows
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_equals_brute_force(rows, items, 10)


def test_fuzzy_matching_allows_up_to_max_changed_words(spark):
    item = generate_text(10, "item")
    edit_positions = [(a, b) for a in range(10) for b in range(a + 1)] + [(0, 4, 9)]
    rows = [
        (n, f"before {replace_words(item, positions)} after")
        for n, positions in enumerate(edit_positions)
    ]
    config = MatchConfig(max_changed_words=2)
    overlap_df = benchmark_overlap(
        make_corpus(rows), make_df(ITEM_SCHEMA, [(1, item)]), config
    )
    assert [row.n_hit for row in overlap_df.orderBy("doc_id").collect()] == [
        10
    ] * 55 + [0]


def test_query_matches_reference_sql_without_python_udfs(spark, landed):
    result_df = queries.benchmark_contamination(spark, landed.path)
    assert_same_rows(result_df, defined(landed, "benchmark_contamination"))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(result_df)
    )
