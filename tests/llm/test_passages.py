import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm import queries
from lendlake.llm.chaining import align, score_chains, lcs_length
from lendlake.llm.passages import SearchConfig, remove_repeated_passages
from tests.llm.support import (
    make_corpus,
    replace_words,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_rows,
    settings,
    collect_sorted_values,
)

short_lists = st.lists(st.integers(0, 3), max_size=12)


def longest_common_subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


@given(short_lists, short_lists)
def test_lcs_length_matches_reference(a, b):
    assert lcs_length(a, b) == longest_common_subsequence(a, b)


@given(st.dictionaries(st.integers(0, 80), st.integers(0, 80), max_size=30))
def test_chain_scores_match_brute_force(points):
    anchors, expected = sorted(points.items()), []
    for x, y in anchors:
        predecessor_scores = (
            s - 0.03 * (x - u + y - v) for (u, v), s in zip(anchors, expected) if v < y
        )
        expected.append(1 + max([0, *predecessor_scores]))
    assert score_chains(anchors, 0.03)[0] == pytest.approx(expected)


def test_align_splits_chain_at_low_identity_region():
    a = list(range(100))
    b = a[:30] + [-1] * 40 + a[70:]
    chain = [(pos, pos) for pos in (5, 20, 75, 90)]
    assert sorted(align(a, b, chain, 50, 0.8)) == [
        (0, 30, 0, 30, 1),
        (70, 100, 70, 100, 1),
    ]


def collect_spans_by_id(cleaned_df) -> dict:
    return {
        row["doc_id"]: [
            (p["start"], p["end"], p["source_doc_id"]) for p in row["passages"]
        ]
        for row in collect_rows(cleaned_df)
        if row["passages"]
    }


def test_removes_exact_and_fuzzy_duplicates_but_keeps_short_matches(spark):
    passage = generate_text(120, "passage")
    edited_words = replace_words(passage, [25, 50, 100]).split()
    edited_words[75:77] = ["three", "new", "words"]
    variants = [
        passage,
        passage.upper(),
        " ".join(edited_words),
        generate_text(50, "passage"),
        generate_text(49, "passage"),
    ]
    rows = [
        (n, f"{generate_text(30, n)}\n{text} {generate_text(30, -n - 1)}")
        for n, text in enumerate(variants)
    ]
    rows.append((5, f"{generate_text(80, 'own')} {generate_text(80, 'own')}"))
    with settings(spark, LARGE_DATA_SETTINGS):
        cleaned_df = remove_repeated_passages(make_corpus(rows))
        assert collect_spans_by_id(cleaned_df) == {
            1: [(30, 150, 0)],
            2: [(30, 151, 0)],
            3: [(30, 80, 0)],
        }
        assert collect_sorted_values(
            cleaned_df, "doc_id", "shares_passage", "text"
        ) == [
            (
                n,
                n <= 3,
                (
                    f"{generate_text(30, n)}\n{generate_text(30, -n - 1)}"
                    if 1 <= n <= 3
                    else text
                ),
            )
            for n, text in rows
        ]


def test_detects_duplicate_when_all_ngrams_first_occur_in_other_documents(spark):
    words = generate_words(60, "pieced")
    rows = [
        (pos, f"{generate_text(40, pos)} {' '.join(words[pos : pos + 20])}")
        for pos in range(41)
    ]
    rows += [
        (n, f"{generate_text(10, n)} {' '.join(words)} {generate_text(10, -n)}")
        for n in (100, 101)
    ]
    assert collect_spans_by_id(remove_repeated_passages(make_corpus(rows))) == {
        101: [(10, 70, 100)]
    }


def test_detects_fuzzy_duplicate_when_all_ngrams_first_occur_in_other_documents(spark):
    words = generate_words(60, "pieced")
    rows = [
        (pos, f"{generate_text(40, pos)} {' '.join(words[pos : pos + 20])}")
        for pos in range(41)
    ]
    # The synthetic edit ensures there is no exact 50-word match.
    versions = {100: " ".join(words), 101: replace_words(" ".join(words), [30])}
    rows += [
        (n, f"{generate_text(10, n)} {text} {generate_text(10, -n)}")
        for n, text in versions.items()
    ]
    assert collect_spans_by_id(remove_repeated_passages(make_corpus(rows))) == {
        101: [(10, 70, 100)]
    }


@pytest.mark.parametrize("in_parts", [False, True])
def test_detects_fuzzy_duplicates_down_to_min_identity(spark, monkeypatch, in_parts):
    if in_parts:
        monkeypatch.setattr("lendlake.llm.passages._ONE_PART_BYTES", 0)
    # Synthetic edits: a substitution, deletion or insertion at every n-th word.
    cases = [
        *product([54, 60, 99, 400], [5, 6, 8, 10, 12], ["x", "", "{} x"]),
        (99, 4, "x"),
    ]
    rows, expected = [], []
    for n, (size, step, edit) in enumerate(cases):
        words = [f"w{n}.{pos}" for pos in range(size)]
        edit_positions = range(4, size - 4, step)
        source = " ".join(
            edit.format(w) if pos in edit_positions else w
            for pos, w in enumerate(words)
        )
        duplicate = f"start{n} {' '.join(words)} end{n}"
        rows += [(2 * n, source), (2 * n + 1, duplicate)]
        expected += [
            (2 * n, source),
            (2 * n + 1, f"start{n} end{n}" if step >= 5 else duplicate),
        ]
    assert (
        collect_sorted_values(
            remove_repeated_passages(make_corpus(rows)), "doc_id", "text"
        )
        == expected
    )


def test_keeps_only_first_occurrence_of_frequent_and_periodic_passages(spark):
    rows = [(n, f"start{n} {generate_text(60, 'hot')} end{n}") for n in range(300)]
    rows += [(n, f"start{n} {'la di ' * 200}end{n}") for n in (300, 301)]
    expected = [(n, text if n in (0, 300) else f"start{n} end{n}") for n, text in rows]
    assert (
        collect_sorted_values(
            remove_repeated_passages(make_corpus(rows)), "doc_id", "text"
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(generate_words(60_000, "long")[-25:])
    duplicate_rows = [
        (9100, generate_text(30, "twice")),
        (9101, suffix),
        (9102, generate_text(30, "another version")),
    ]
    rows = [*make_edge_case_rows(), *duplicate_rows, (9103, generate_text(30, "no id"))]
    cleaned_df = remove_repeated_passages(make_corpus(rows), SearchConfig(min_words=20))
    expected_empty = {*duplicate_rows, (None, generate_text(30, "no id"))}
    assert Counter(collect_sorted_values(cleaned_df, "doc_id", "text")) == Counter(
        (doc_id, "" if (doc_id, text) in expected_empty else text or "")
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus([])).collect() == []


def assert_repeats_removed_without_false_positives(
    rows: list[tuple], result_df
) -> None:
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    cleaned_rows = collect_rows(result_df)
    cleaned_rows.sort(key=lambda row: row["doc_id"])
    assert [row["doc_id"] for row in cleaned_rows] == sorted(words_by_id)
    seen_hashes = set()
    for row in cleaned_rows:
        words = words_by_id[row["doc_id"]]
        ngram_hashes = [
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        ]
        match_starts = [
            pos
            for pos, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
        ]
        duplicate_positions = {pos + i for pos in match_starts for i in range(50)}
        seen_hashes.update(ngram_hashes)
        removed_positions = {
            pos for p in row["passages"] for pos in range(p["start"], p["end"])
        }
        missed_positions = duplicate_positions - removed_positions
        assert not any(
            missed_positions.issuperset(range(pos, pos + 16))
            for pos in missed_positions
        )
        assert row["n_removed_words"] == len(removed_positions)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert row["text"].encode().lower().split() == remaining_words
        for p in (p for p in row["passages"] if p["end"] - p["start"] < 300):
            a = words[p["start"] : p["end"]]
            b = words_by_id[p["source_doc_id"]][p["source_start"] : p["source_end"]]
            assert p["source_doc_id"] < row["doc_id"] and len(a) >= 50
            assert longest_common_subsequence(a, b) >= 0.8 * max(len(a), len(b))


def test_repetitive_texts_match_brute_force(spark):
    rng = random.Random(0)
    phrases = ["la ", "di ", "la di ", "do re mi ", f"{generate_text(7, 1)} "]

    def repeat_phrase() -> str:
        return rng.choice(phrases) * rng.choice([3, 10, 25, 49, 70])

    rows = [
        (
            n,
            f"{repeat_phrase()}{repeat_phrase()}{generate_text(n % 9, n)} {repeat_phrase()}",
        )
        for n in range(80)
    ]
    cleaned_df = remove_repeated_passages(make_corpus(rows))
    assert_repeats_removed_without_false_positives(rows, cleaned_df)


def test_query_matches_brute_force(spark, landed):
    rows = [(doc["doc_id"], doc["text"]) for doc in landed.rows("documents")]
    cleaned_df = queries.deduplicated_passages(spark, landed.path)
    assert_repeats_removed_without_false_positives(rows, cleaned_df)
