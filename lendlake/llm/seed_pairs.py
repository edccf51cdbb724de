"""Find duplicate passages missed by sparse seeding with one match per seed. Runs inside tasks.

Here every k-mer is a seed. A passage begins and ends with seeds that also occur in its source, so
that seed pair is the join key for the two texts. A common phrase that is too short forms no pair
by itself. A query is a text being checked for passages that duplicate an earlier source text.

A seed is a head unless all its occurrences are preceded by the same word. Texts that share a
non-head seed also share the preceding head, so only heads are paired, each representing the seeds
up to the next head.

In a large corpus, common phrases alone produce a shared seed every few words. Between them,
however, are stems (k-mers without their last word) that occur in no other text. Each of these
implies an edit, which prunes most such spans before the shuffle.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import and_, attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    might_contain,
    concat_ranges,
    reduce_rows,
    run_bounds,
    splitmix64,
)
from lendlake.llm.chaining import Passage, build_prefix_lcs_lookup
from lendlake.llm.words import rolling_hashes, iter_text_slices

TEXT_KEY_COLUMNS = ["handle", "first_id", "age"]
SPAN_SCHEMA = pa.schema(
    dict.fromkeys([*TEXT_KEY_COLUMNS, "key", "start", "end"], pa.int64())
)
SOURCE_KEY_SCHEMA = pa.schema(dict.fromkeys(["key", "age"], pa.int64()))
WORD_HASH_DTYPE = np.dtype("u4")

# Bit flags for the seed starting at a word: occurs in an earlier text, in a later text, is a head.
EARLIER, LATER, HEAD = np.uint8([1, 2, 4])
# EARLIER and LATER are also stored for the seed's stem, shifted left by this many bits.
STEM_SHIFT = 3

# Prevents rounding errors from rejecting a passage that is exactly on a threshold.
_EPSILON = 1e-6
# These limit the size of the working arrays. Any excess is processed in later batches.
_HEAD_BATCH_SIZE = 2048
_SOURCE_BATCH_SIZE = 256
_WORD_BATCH_SIZE = 1 << 19
_COUNT_BATCH_SIZE = 1 << 15
_OFFERS_AT_ONCE = 3 << 18
# Up to this many word pairs, an all-pairs comparison is faster than sorting the seeds.
_WORD_PAIR_THRESHOLD = 1 << 18
# Up to this many exact matches, aligning directly is faster than prefiltering by word counts.
_MATCH_COUNT_THRESHOLD = 16
# Texts are split into lanes of this many words, and processing is vectorized across lanes.
_LANE_WORDS = 256


class PassageRule(NamedTuple):
    """Passage criteria: a seed at each end, and at most `max_gap` words from seed to seed."""

    min_words: int
    min_identity: float
    seed_words: int
    max_gap: int

    @property
    def min_source_words(self) -> float:
        return self.min_words * self.min_identity - _EPSILON

    @property
    def stem_words(self) -> int:
        return max(self.seed_words - 1, 1)

    @property
    def piece_words(self) -> int:
        """Length above which a passage can be split at a seed, leaving at least one valid part."""
        return 2 * self.min_words + self.max_gap


def _removed_word_mask(spans: list[dict] | None, start: int, end: int) -> np.ndarray:
    """Return a mask of the words from `start` to `end` that are covered by any span."""
    removed = np.zeros(end - start, bool)
    for span in spans or []:
        removed[max(span["start"] - start, 0) : max(span["end"] - start, 0)] = True
    return removed


def _uncovered_seed_mask(removed: np.ndarray, seed_words: int) -> np.ndarray:
    """Return a mask of the k-mers with at least one word that has not been removed."""
    cum_remaining = lengths_to_bounds(~removed)
    return cum_remaining[seed_words:] > cum_remaining[:-seed_words]


def _cumulative_min_edits(
    rule: PassageRule, has_seed: np.ndarray, has_stem: np.ndarray
) -> np.ndarray:
    """Return prefix sums whose difference between two shared seeds is a lower bound on edit cost.

    The inputs must consist of whole lanes. Every unshared seed and stem must have been broken by an
    edit. They are weighted greedily from left to right, such that no edit breaks more weight than
    it costs: 1 for an unmatched word, and `min_identity` for a word found only in the other text.
    """
    k, stem_words = rule.seed_words, rule.stem_words
    is_seed_only_miss = ~has_seed & has_stem & np.roll(has_stem, -1)
    lanes = (
        flags.reshape(-1, _LANE_WORDS).T.copy()
        for flags in (is_seed_only_miss, is_seed_only_miss | ~has_stem)
    )
    is_seed_only_miss, is_miss = lanes
    weights, loads = np.zeros((2, *is_miss.shape))
    for pos in range(_LANE_WORDS - k):
        weights[pos] = (
            np.minimum(1 - loads[pos], rule.min_identity - loads[pos + 1])
            * is_miss[pos]
        )
        loads[pos : pos + stem_words] += weights[pos]
        loads[pos + stem_words : pos + k] += weights[pos] * is_seed_only_miss[pos]
    return np.cumsum(weights.T)


class _SharedSeeds(NamedTuple):
    """The shared seeds of a batch, in order. `heads` indexes the seeds, with one of `keys` each."""

    text_no: np.ndarray
    at: np.ndarray
    edits: np.ndarray
    is_open: np.ndarray
    heads: np.ndarray
    keys: np.ndarray


def _extract_shared_seeds(
    rule: PassageRule, asking: bool, texts: pa.RecordBatch
) -> _SharedSeeds:
    """Return the seeds shared with an earlier text if `asking`, otherwise with a later text."""
    raw_flags, bounds = flatten_bytes(texts["marks"])
    starts = lengths_to_bounds((np.diff(bounds) // _LANE_WORDS + 1) * _LANE_WORDS)
    flags = np.zeros(starts[-1], np.uint8)
    shared_bit = EARLIER if asking else LATER
    flags[concat_ranges(starts[:-1], np.diff(bounds))] = raw_flags
    has_seed = (flags & shared_bit) > 0
    positions = np.flatnonzero(has_seed)

    is_uncovered = np.ones(len(positions), bool)
    if asking:
        offsets = np.repeat(
            starts[:-1], pc.list_value_length(texts["spans"]).fill_null(0)
        )
        spans = (
            offsets + field.to_numpy() for field in texts["spans"].flatten().flatten()
        )
        removed = np.zeros(len(flags), bool)
        for start, end in zip(*spans):
            removed[start:end] = True
        is_uncovered = _uncovered_seed_mask(removed, rule.seed_words)[positions]

    text_idx = np.searchsorted(starts, positions, "right") - 1
    edits = _cumulative_min_edits(
        rule, has_seed, (flags >> STEM_SHIFT & shared_bit) > 0
    )[positions]
    keys = flatten_bytes(texts["head_keys"])[0].view(np.int64)[
        has_seed[(flags & HEAD) > 0]
    ]
    heads = np.flatnonzero(flags[positions] & HEAD)
    return _SharedSeeds(
        text_idx, positions - starts[text_idx], edits, is_uncovered, heads, keys
    )


def _find_head_pairs(
    rule: PassageRule, asking: bool, seeds: _SharedSeeds, wanted: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the join keys and first and last seed indices of candidate spans between two heads.

    Every span contains an uncovered seed. With both insertions and deletions, the alignment allows
    slightly more than the `edits` bound does. A span with k non-head seeds, which rarely occurs by
    chance, is therefore also accepted on its missing seed count alone, given that one edit breaks
    at most k seeds.
    """
    text_idx, positions, edits, is_uncovered, heads, keys = seeds
    k, identity = rule.seed_words, rule.min_identity
    min_len = rule.min_words
    max_len = rule.piece_words
    if not asking:
        min_len = math.ceil(rule.min_source_words)
        max_len = int(max_len / identity + _EPSILON)
    global_pos = positions + text_idx * (positions.max() + max_len + 1)
    gaps = np.maximum(np.diff(positions, prepend=positions[0]) - 1, 0)
    gap_edits = np.cumsum(np.maximum(gaps / k, identity * np.ceil(gaps / k)))
    chain_ids = np.cumsum(gaps >= rule.max_gap)
    cum_uncovered = lengths_to_bounds(is_uncovered)
    tails = np.append(heads[1:], len(positions)) - 1
    head_idx = np.arange(len(heads))
    right_start = np.maximum(
        np.searchsorted(global_pos[tails] + k, global_pos[heads] + min_len), head_idx
    )
    right_start = np.maximum(
        right_start,
        np.searchsorted(cum_uncovered[tails + 1], cum_uncovered[heads], "right"),
    )
    right_end = np.searchsorted(
        global_pos[heads] + k, global_pos[tails] + max_len, "right"
    )
    right_end = np.minimum(
        right_end, np.searchsorted(chain_ids[tails], chain_ids[heads], "right")
    )
    pair_counts = np.maximum(right_end - right_start, 0)

    # Split each text at the same heads regardless of the other texts in the batch.
    idx_in_text = head_idx - np.searchsorted(text_idx[heads], text_idx[heads])
    left_keys = splitmix64(keys).view(np.int64)
    for start, end in pairwise(
        run_bounds((head_idx - idx_in_text % _HEAD_BATCH_SIZE) // _HEAD_BATCH_SIZE)
    ):
        chunk = head_idx[start:end]
        left = np.repeat(chunk, pair_counts[chunk])
        right = concat_ranges(right_start[chunk], pair_counts[chunk])
        pair_keys = left_keys[left] + keys[right]
        if wanted is not None:
            hits = np.flatnonzero(might_contain(wanted, pair_keys))
            left = left[hits]
            right = right[hits]
            pair_keys = pair_keys[hits]
        first, last = heads[left], tails[right]
        max_edits = (1 - identity) * (positions[last] + k - positions[first]) + _EPSILON
        accepted = (last - first - (right - left) >= k) & (
            gap_edits[last] - gap_edits[first] <= max_edits
        )
        accepted = np.flatnonzero(accepted | (edits[last] - edits[first] <= max_edits))
        if len(accepted):
            yield pair_keys[accepted], first[accepted], last[accepted]


def _iter_batches_with_seeds(
    rule: PassageRule, asking: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, _SharedSeeds]]:
    for batch in batches:
        for texts in (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["marks"], _WORD_BATCH_SIZE)
        ):
            seeds = _extract_shared_seeds(rule, asking, texts)
            if len(seeds.heads):
                yield texts.select(TEXT_KEY_COLUMNS), seeds


def stretches(
    rule: PassageRule,
    asking: bool,
    batches: Iterator[pa.RecordBatch],
    wanted: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield candidate spans for new passages if `asking`, otherwise for their sources.

    Each input row has one `marks` byte per word, its `head_keys`, and the `spans` already removed.
    If `wanted` is given, this bit set of keys filters out most spans with other keys.
    """
    for texts, seeds in _iter_batches_with_seeds(rule, asking, batches):
        for pair_keys, first, last in _find_head_pairs(rule, asking, seeds, wanted):
            # Repetitive text produces the same pair many times, so merge nearby occurrences.
            group_keys = (
                pair_keys
                + (seeds.text_no[first] << 32)
                + seeds.at[first] // rule.piece_words
            )
            order = np.argsort(group_keys)
            bounds = run_bounds(group_keys[order])
            columns = [
                *texts.take(seeds.text_no[first[order[bounds[:-1]]]]).columns,
                pair_keys[order[bounds[:-1]]],
                reduce_rows(np.minimum, seeds.at[first[order]], bounds),
                reduce_rows(
                    np.maximum, seeds.at[last[order]] + rule.seed_words, bounds
                ),
            ]
            yield pa.record_batch(columns, schema=SPAN_SCHEMA)


def _min_age_by_key(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum age per key. Only the high 32 bits are sorted, so a few keys repeat."""
    keys, ages = map(np.concatenate, zip(*chunks))
    order = np.sort(keys & -1 << 32 | np.arange(len(keys))).astype(np.uint32)
    keys = keys.take(order)
    starts = run_bounds(keys)[:-1]
    return keys[starts], np.minimum.reduceat(ages.take(order), starts)


def offers(
    rule: PassageRule, batches: Iterator[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield (key, age) for source spans, keeping at least the earliest per key and one per text.

    This pre-aggregation helps with clusters of near-duplicates, where almost every seed is a head
    and all texts have mostly the same keys.
    """
    buffer, n_pending = [], 0
    for texts, seeds in _iter_batches_with_seeds(rule, False, batches):
        ages = texts["age"].to_numpy()
        key_per_text = np.zeros(len(texts), np.int64)
        has_key = np.zeros(len(texts), bool)
        for pair_keys, first, _ in _find_head_pairs(rule, False, seeds, wanted):
            text_idx = seeds.text_no[first]
            key_per_text[text_idx], has_key[text_idx] = pair_keys, True
            buffer.append((pair_keys, ages[text_idx]))
            n_pending += len(pair_keys)
            if n_pending > _OFFERS_AT_ONCE:
                buffer, n_pending = [_min_age_by_key(buffer)], 0
                if len(buffer[0][0]) > _OFFERS_AT_ONCE:
                    yield pa.record_batch(list(buffer.pop()), schema=SOURCE_KEY_SCHEMA)
        yield pa.record_batch(
            [key_per_text[has_key], ages[has_key]], schema=SOURCE_KEY_SCHEMA
        )
    if buffer:
        yield pa.record_batch(list(_min_age_by_key(buffer)), schema=SOURCE_KEY_SCHEMA)


def _find_match_starts(
    a: np.ndarray, b: np.ndarray, seeds_a: np.ndarray, seeds_b: np.ndarray
) -> tuple:
    """Return the sorted x and y positions where the texts share a seed after different words."""

    def pack_with_prev_word(
        words: np.ndarray, seeds: np.ndarray, sentinel: int
    ) -> np.ndarray:
        return seeds << 32 | np.concatenate([[sentinel], words[: len(seeds) - 1] + 2])

    keys_a = pack_with_prev_word(a, seeds_a, 0)
    keys_b = pack_with_prev_word(b, seeds_b, 1)
    order = np.argsort(keys_b)
    bounds = np.searchsorted(
        keys_b[order], [seeds_a << 32, keys_a + 1, keys_a, (seeds_a + 1) << 32]
    )
    lows, highs = bounds.reshape(2, -1)
    xs = np.repeat(np.arange(len(lows)) % len(keys_a), highs - lows)
    return np.divmod(
        np.sort(xs * len(b) + order[concat_ranges(lows, highs - lows)]), len(b)
    )


def _find_matches_by_sorting(k: int, a: np.ndarray, b: np.ndarray) -> tuple:
    word_ids = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    seed_ids = np.unique(rolling_hashes(splitmix64(word_ids), k), return_inverse=True)[
        1
    ]
    (a, b), seeds_a, seeds_b = (
        np.split(word_ids, [len(a)]),
        seed_ids[: len(a) - k + 1],
        seed_ids[len(a) :],
    )
    rev_x, rev_y = _find_match_starts(a[::-1], b[::-1], seeds_a[::-1], seeds_b[::-1])
    return (
        *_find_match_starts(a, b, seeds_a, seeds_b),
        len(a) - rev_x[::-1],
        len(b) - rev_y[::-1],
    )


def _find_exact_matches(k: int, a: np.ndarray, b: np.ndarray) -> tuple:
    """Return the sorted (x, y) starts and (x, y) ends of exact matches of at least k words."""
    if len(a) * len(b) > _WORD_PAIR_THRESHOLD:
        return _find_matches_by_sorting(k, a, b)
    # In the flattened, padded matrix, one `stride` advances both texts by a word.
    width, stride = len(b) + 1, len(b) + 2
    is_equal = np.zeros((len(a) + 3, width), bool)
    np.equal(a[:, None], b, out=is_equal[1:-2, 1:])
    is_seed = is_equal.ravel()
    for _ in range(k - 1):
        is_seed = is_seed[:-stride] & is_seed[stride:]
    edges = np.flatnonzero(is_seed[:-stride] != is_seed[stride:])
    is_end = is_seed[edges]
    return *np.divmod(edges[~is_end], width), *np.divmod(
        edges[is_end] + (k - 1) * stride, width
    )


def _cumulative_word_counts(k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return cumulative counts of shared words over `a` followed by `b`.

    Each word that occurs more than k times in both texts has its own row. The rest share one row.
    """
    word_ids = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    counts_a, counts_b = (
        np.bincount(text, minlength=len(word_ids))
        for text in np.split(word_ids, [len(a)])
    )
    shared_counts = np.minimum(counts_a, counts_b)
    buckets = np.where(
        shared_counts > k, np.cumsum(shared_counts > k) + 1, shared_counts > 0
    )
    in_bucket = buckets[word_ids] == np.arange(1, buckets.max() + 1)[:, None]
    counts = np.zeros((len(in_bucket), len(word_ids) + 1), np.int32)
    np.cumsum(in_bucket, axis=1, out=counts[:, 1:])
    return counts


def _find_candidate_passages(
    rule: PassageRule, a: np.ndarray, b: np.ndarray, removed: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the start of each exact match with the end positions that could meet `min_identity`.

    Repetitive text has a match at every word. In that case a bag-of-words overlap filter avoids
    aligning every pair. The caller may mark more words in `removed` between yields.
    """
    x0, y0, x1, y1 = _find_exact_matches(rule.seed_words, a, b)
    in_range = (x1 >= rule.min_words) & (y1 >= rule.min_source_words)
    has_few_matches = len(x0) <= _MATCH_COUNT_THRESHOLD
    x1 = x1[in_range]
    y1 = y1[in_range]
    if not len(x1):
        return
    in_range = (x0 <= x1[-1] - rule.min_words) & (y0 <= len(b) - rule.min_source_words)
    x0, y0 = x0[in_range], y0[in_range]

    counts = () if has_few_matches else _cumulative_word_counts(rule.seed_words, a, b)
    batch_size = _COUNT_BATCH_SIZE // (len(x1) * len(counts) + 1) + 1
    for offset in range(0, len(x0), batch_size):
        if removed[x0[offset] : x1[-1]].all():
            return
        xs = x0[offset : offset + batch_size, None]
        ys = y0[offset : offset + batch_size, None]
        cum_remaining = lengths_to_bounds(~removed)
        sizes = x1 - xs
        source_sizes = y1 - ys
        if has_few_matches:
            max_matches = np.minimum(sizes, source_sizes)
        else:
            counts_a = counts.take(x1[None], 1) - counts.take(xs, 1)
            counts_b = counts.take(y1[None] + len(a), 1) - counts.take(ys + len(a), 1)
            max_matches = np.minimum(counts_a, counts_b).sum(axis=0, dtype=np.int32)
        is_candidate = max_matches + _EPSILON >= rule.min_identity * np.maximum(
            sizes, source_sizes
        )
        is_candidate &= (sizes >= rule.min_words) & (
            cum_remaining[x1] > cum_remaining[xs]
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)).tolist():
            yield xs.item(i), ys.item(i), x1[is_candidate[i]], y1[is_candidate[i]]


def _find_new_passages(
    rule: PassageRule, a: np.ndarray, b: np.ndarray, removed: np.ndarray
) -> Iterator[Passage]:
    """Yield the longest passage from each exact match if it covers new words. Updates `removed`."""
    for x0, y0, xs, ys in _find_candidate_passages(rule, a, b, removed):
        if removed[x0 : xs[-1]].all():
            continue
        prefix_lcs = build_prefix_lcs_lookup(
            a[x0 : xs[-1]].tolist(), b[y0 : ys.max()].tolist()
        )
        for x1, y1 in zip(xs[::-1].tolist(), ys[::-1].tolist()):
            matches = prefix_lcs(x1 - x0, y1 - y0)
            length = max(x1 - x0, y1 - y0)
            if matches / length >= rule.min_identity:
                if not removed[x0:x1].all():
                    removed[x0:x1] = True
                    yield Passage(x0, x1, y0, y1, matches / length)
                break


def _alignable_mask(
    rule: PassageRule, has_word: np.ndarray, has_seed: np.ndarray
) -> np.ndarray:
    """Return a mask of sources (columns) that would yield a passage if all shared words aligned."""
    k = rule.seed_words
    min_distance = rule.min_words - rule.seed_words
    scores = np.zeros((len(has_word) + 1, has_word.shape[1]))
    np.cumsum(has_word - rule.min_identity, axis=0, out=scores[1:])
    running_min = np.minimum.accumulate(np.where(has_seed, scores[:-k], np.inf))
    meets_identity = (
        scores[k + min_distance :] + _EPSILON
        >= running_min[: len(running_min) - min_distance]
    )
    return (meets_identity & has_seed[min_distance:]).any(axis=0)


class _TextSpan(NamedTuple):
    """A query or source span. Only query spans have a `removed` word mask."""

    key: int
    salt: int
    is_source: bool
    handle: int
    first_id: int | None
    age: int
    start: int
    words: bytes
    removed: np.ndarray | None


def _iter_text_spans(batch: pa.RecordBatch) -> Iterator[_TextSpan]:
    """Iterate over a batch as `_TextSpan` rows. Converting via NumPy is many times faster."""
    columns = (
        column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
        for column in batch.select(_TextSpan._fields[:-1]).columns
    )
    removed = [None] * len(batch)
    query_idx = np.flatnonzero(~batch["is_source"].to_numpy(False))
    for i, query in zip(
        query_idx, batch.select(["spans", "start", "end"]).take(query_idx).to_pylist()
    ):
        removed[i] = _removed_word_mask(**query)
    return map(_TextSpan._make, zip(*columns, removed))


def _align_with_sources(
    rule: PassageRule,
    query: _TextSpan,
    sources: tuple[_TextSpan, ...],
    has_word: np.ndarray,
) -> Iterator[tuple[_TextSpan, Passage]]:
    """Align `query` with each source sharing an uncovered seed. `has_word` is (words, sources)."""
    k = rule.seed_words
    words = np.frombuffer(query.words, WORD_HASH_DTYPE)
    has_seed = reduce(and_, (has_word[i : len(words) - k + 1 + i] for i in range(k)))
    candidates = np.flatnonzero(
        has_seed[_uncovered_seed_mask(query.removed, k)].any(axis=0)
    )
    is_first = True
    while len(candidates):
        source, candidates = sources[candidates[0]], candidates[1:]
        source_words = np.frombuffer(source.words, WORD_HASH_DTYPE)
        matches = [
            (source, passage)
            for passage in _find_new_passages(rule, words, source_words, query.removed)
        ]
        yield from matches
        if matches and len(candidates):
            candidates = candidates[
                has_seed[_uncovered_seed_mask(query.removed, k)].any(axis=0)[candidates]
            ]
        # The first source usually covers everything, so defer pruning the others until after it.
        if is_first and len(candidates):
            candidates = candidates[
                _alignable_mask(rule, has_word[:, candidates], has_seed[:, candidates])
            ]
        is_first = False


def _match_earlier_sources(
    rule: PassageRule, queries: list[_TextSpan], sources: tuple[_TextSpan, ...]
) -> Iterator[dict]:
    """Yield the passages that each query shares with earlier sources."""
    ages = [source.age for source in sources]
    texts = [row.words for row in (*sources, *queries)]
    lengths = np.fromiter(map(len, texts), np.int64) // WORD_HASH_DTYPE.itemsize
    bounds = lengths_to_bounds(lengths)[len(sources) :].tolist()
    # IDs are assigned in order of first appearance, so query-only words get the highest IDs.
    words = pa.array(np.frombuffer(b"".join(texts), WORD_HASH_DTYPE))
    word_ids = words.dictionary_encode().indices.to_numpy()
    source_word_ids = word_ids[: bounds[0]]
    in_source = np.zeros((source_word_ids.max() + 2, len(sources)), bool)
    in_source[
        source_word_ids, np.arange(len(sources)).repeat(lengths[: len(sources)])
    ] = True

    for query, (start, end) in zip(queries, pairwise(bounds)):
        if n_earlier := bisect_left(ages, query.age):
            has_word = in_source.take(word_ids[start:end], 0, mode="clip")[
                :, :n_earlier
            ]
            for source, passage in _align_with_sources(rule, query, sources, has_word):
                x0, y0 = query.start, source.start
                yield Passage(
                    *map(sum, zip(passage, (x0, x0, y0, y0, 0)))
                )._asdict() | {
                    "handle": query.handle,
                    "source": source.handle,
                    "source_doc_id": source.first_id,
                }


def find_duplicate_passages(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the duplicate passages in each (`key`, `salt`) group.

    Each group must be contiguous, with its queries first and then its sources sorted by age.
    """
    rows = (row for batch in batches for row in _iter_text_spans(batch))
    for _, group in groupby(rows, attrgetter("key", "salt")):
        queries = []
        for is_source, spans in groupby(group, attrgetter("is_source")):
            if not is_source:
                queries = list(spans)
                continue
            for sources in batched(spans, _SOURCE_BATCH_SIZE):
                if queries := [query for query in queries if not query.removed.all()]:
                    yield from _match_earlier_sources(rule, queries, sources)
