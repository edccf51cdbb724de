"""Tests for the final pass of the repeated-passage search. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import passages, seed_pairs, shared_seeds
from lendlake.llm.arrays import might_contain
from lendlake.llm.chaining import lcs_length
from lendlake.llm.exchange import key_bits
from lendlake.llm.seed_pairs import (
    EARLIER,
    HEAD,
    LATER,
    STEM_SHIFT,
    WORD_HASH_DTYPE,
    PassageRule,
)
from tests.llm.support import make_corpus
from tests.support import make_df, collect_sorted_values

RULE = PassageRule(min_words=50, min_identity=0.8, seed_words=4, max_gap=50)


def test_common_phrases_alone_produce_no_spans_to_shuffle(spark):
    rng = random.Random(0)

    def make_text(n: int) -> str:
        phrases = (
            f"{rng.choice(['one', 'some', 'any'])} of the very best" for _ in range(20)
        )
        unique_phrases = (
            " ".join(f"w{n}.{pos}.{i}" for i in range(5)) for pos in range(20)
        )
        return " ".join(map(" ".join, zip(unique_phrases, phrases)))

    rows = [(n, make_text(n)) for n in range(30)]
    span_counts, original_staged = [], passages.staged

    def staged_spy(df, purpose):
        df = original_staged(df, purpose)
        if purpose in ("askers", "sources"):
            span_counts.append(df.count())
        return df

    with mock.patch.object(passages, "staged", staged_spy):
        assert (
            collect_sorted_values(
                passages.remove_repeated_passages(make_corpus(rows)), "doc_id", "text"
            )
            == rows
        )
    assert span_counts == [0]


def test_near_duplicates_stage_only_compared_sources(spark):
    def make_variant(doc_id: int, edited_positions: range) -> tuple[int, str]:
        return doc_id, " ".join(
            f"new{doc_id}" if pos in edited_positions else f"w{pos}"
            for pos in range(149)
        )

    # The last text has no five consecutive unedited words, so only the final pass can detect it.
    rows = [make_variant(n, range(20 + 2 * n, 21 + 2 * n)) for n in range(50)]
    rows = [make_variant(-1, range(0)), *rows, make_variant(50, range(4, 149, 5))]
    staged_counts = Counter()
    original_staged = passages.staged

    def staged_spy(df, purpose):
        df = original_staged(df, purpose)
        staged_counts[purpose] += df.count()
        return df

    with mock.patch.object(passages, "staged", staged_spy):
        cleaned = collect_sorted_values(
            passages.remove_repeated_passages(make_corpus(rows)), "doc_id", "text"
        )
    assert sorted(cleaned) == [rows[0], *((n, "") for n in range(51))]
    assert 0 < staged_counts["sources"] + staged_counts["offers"] < 10 * len(rows)


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_bitset_has_no_false_negatives_and_few_false_positives(spark, count):
    keys = np.random.default_rng(count).integers(-(1 << 63), 1 << 63, count + 5000)
    with key_bits(make_df("key bigint", zip(keys[:count].tolist()))) as bitset:
        maybe_present = might_contain(bitset.value, keys)
    assert maybe_present[:count].all() and maybe_present[count:].mean() < 0.01


@pytest.mark.parametrize("at_once", [1, 3000, 1 << 20])
def test_offers_retain_every_text_and_earliest_text_per_key(monkeypatch, at_once):
    monkeypatch.setattr(seed_pairs, "_OFFERS_AT_ONCE", at_once)
    rng = np.random.default_rng(0)
    marks = bytes([LATER | HEAD | LATER << STEM_SHIFT]) * 90
    texts = [
        dict.fromkeys(seed_pairs.TEXT_KEY_COLUMNS, age)
        | {"marks": marks, "head_keys": rng.integers(0, 40, 90).tobytes()}
        for age in rng.permutation(30).tolist()
    ]
    batches = pa.Table.from_pylist(texts).to_batches(2)
    match_all_bitset = np.uint8([255])

    def summarize(output_batches) -> tuple[dict, set]:
        columns = (
            pa.Table.from_batches(output_batches)
            .sort_by([("age", "descending")])
            .to_pydict()
        )
        return dict(zip(columns["key"], columns["age"])), set(columns["age"])

    expected = summarize(seed_pairs.stretches(RULE, False, batches))
    assert summarize(seed_pairs.offers(RULE, batches, match_all_bitset)) == expected


@pytest.mark.parametrize("parts", [1, 3])
def test_seed_marks_across_blocks_match_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(shared_seeds, "_BLOCK_BYTES", 200)
    rng = random.Random(parts)
    texts = [rng.choices(range(1, 13), k=rng.randrange(40, 90)) for _ in range(60)]
    texts += [texts[3][:45], [20, *texts[7]]]
    # Handle order differs from ID order, pairs of texts share an ID, and the last ID is null.
    handles = [-100 * (n // 2) + n % 2 for n in range(len(texts))]
    ids = [*(n // 2 for n in range(len(texts) - 1)), None]
    packed = [np.array(text, WORD_HASH_DTYPE).tobytes() for text in texts]
    texts_df = make_df(
        "handle bigint, first_id bigint, words binary", zip(handles, ids, packed)
    )
    blocks_df = shared_seeds.assign_blocks(
        texts_df.selectExpr("*", "length(words) DIV 4 AS bytes")
    )
    words_df = blocks_df.join(texts_df.drop("first_id"), "handle")
    marks_by_handle = dict(
        collect_sorted_values(
            shared_seeds.mark_shared_seeds(words_df, 4000, parts, RULE),
            "handle",
            "marks",
        )
    )

    texts_by_kmer = defaultdict(set)
    preceding_words = defaultdict(set)
    for (n, text), k in product(enumerate(texts), (3, 4)):
        for pos in range(len(text) - k + 1):
            texts_by_kmer[tuple(text[pos : pos + k])].add(n)
            preceding_words[tuple(text[pos : pos + k])].add(
                text[pos - 1] if pos else -n
            )

    def get_occurrence_flags(n: int, kmer: list[int], k: int) -> int:
        text_indices = texts_by_kmer[tuple(kmer)] if len(kmer) == k else {n}
        return EARLIER * (min(text_indices) < n) | LATER * (max(text_indices) > n)

    def get_expected_mark(n: int, seed: list[int]) -> int:
        is_head = (
            get_occurrence_flags(n, seed, 4) > 0
            and len(preceding_words[tuple(seed)]) > 1
        )
        return (
            get_occurrence_flags(n, seed, 4)
            | HEAD * is_head
            | get_occurrence_flags(n, seed[:3], 3) << STEM_SHIFT
        )

    for n, text in enumerate(texts):
        assert list(marks_by_handle[handles[n]]) == [
            get_expected_mark(n, text[pos : pos + 4]) for pos in range(len(text))
        ]


@given(
    st.lists(
        st.sampled_from([0, 1, 2, 1 << 40, (1 << 40) + 1, (1 << 64) - 1]), max_size=20
    )
)
def test_sorts_hashes_differing_only_in_low_bits(keys):
    keys = np.array(keys, np.uint64)
    assert (
        shared_seeds._sort_hashes(keys)[1].tolist()
        == np.argsort(keys, kind="stable").tolist()
    )


@pytest.mark.parametrize(("k", "identity"), [(1, 0.5), (2, 0.6), (4, 0.8), (5, 0.9)])
def test_min_edits_is_lower_bound_on_actual_edits(k, identity):
    rule = PassageRule(50, identity, k, 50)
    rng = np.random.default_rng(k)
    size = 512
    for edit_rate in rng.uniform(0, 0.3, 40):
        is_changed, has_insertion, spurious_seed, spurious_stem = (
            rng.random((4, size)) < edit_rate
        )
        has_seed, has_stem = (
            np.array(
                [
                    not (
                        is_changed[pos : pos + n].any()
                        or has_insertion[pos : pos + n - 1].any()
                    )
                    for pos in range(size)
                ]
            )
            for n in (k, rule.stem_words)
        )
        has_seed |= spurious_seed
        has_stem |= has_seed | spurious_stem
        positions = np.flatnonzero(has_seed[:-k])
        min_edits = seed_pairs._cumulative_min_edits(rule, has_seed, has_stem)[
            positions
        ]
        costs = np.cumsum([0, *(is_changed + identity * has_insertion)])
        actual_edits = (
            costs[positions + k] - identity * has_insertion[positions + k - 1]
        ) - costs[positions, None]
        assert np.triu(min_edits - min_edits[:, None] - actual_edits).max() < 1e-9


short_word_lists = st.lists(st.integers(0, 2), min_size=2, max_size=24)


@settings(deadline=None)
@given(short_word_lists, short_word_lists, st.integers(0, 24))
def test_new_passages_match_brute_force(a, b, removed_start):
    rule = PassageRule(min_words=6, min_identity=0.7, seed_words=2, max_gap=50)
    pairs = product(range(len(a) - 1), range(len(b) - 1))
    matches = [(x, y) for x, y in pairs if a[x : x + 2] == b[y : y + 2]]
    starts = [(x, y) for x, y in matches if (x - 1, y - 1) not in matches]
    ends = [(x + 2, y + 2) for x, y in matches if (x + 1, y + 1) not in matches]
    removed = np.arange(len(a)) >= removed_start
    expected = []
    actual = list(
        seed_pairs._find_new_passages(rule, np.array(a), np.array(b), removed.copy())
    )
    for (x0, y0), (x1, y1) in product(starts, ends[::-1]):
        if x1 - x0 >= 6 and not removed[x0:x1].all():
            identity = lcs_length(a[x0:x1], b[y0:y1]) / max(x1 - x0, y1 - y0)
            if identity >= 0.7:
                removed[x0:x1] = True
                expected.append((x0, x1, y0, y1, identity))
    assert actual == expected


@settings(deadline=None)
@given(short_word_lists, short_word_lists, st.integers(1, 5))
def test_long_and_short_span_matchers_agree(a, b, k):
    args = min(k, len(a), len(b)), np.array(a), np.array(b)
    assert np.array_equal(
        seed_pairs._find_exact_matches(*args),
        seed_pairs._find_matches_by_sorting(*args),
    )


def test_dissimilar_repetitive_texts_are_never_aligned():
    a = np.repeat([1, 2], [60, 10])
    b = np.repeat([1, 2], [10, 60])
    assert not list(seed_pairs._find_candidate_passages(RULE, a, b, np.zeros(70, bool)))
