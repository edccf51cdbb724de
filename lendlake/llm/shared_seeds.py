"""Flag each word by whether the k-mer starting there also occurs in an earlier or a later text.

Texts are partitioned into blocks ordered by `age`. Each block sends one lookup per distinct k-mer,
so frequent k-mers cause no task skew, and the k-mer's bucket returns one byte of flags.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
)
from lendlake.llm.exchange import apply_per_group, unpack
from lendlake.llm.seed_pairs import (
    EARLIER,
    HEAD,
    LATER,
    STEM_SHIFT,
    TEXT_KEY_COLUMNS,
    WORD_HASH_DTYPE,
    PassageRule,
)
from lendlake.llm.words import rolling_hashes
from lendlake.plans.sizes import shuffle_partitions
from lendlake.plans.staging import staged

# Target text size per block. Each bucket receives roughly as many k-mers as one block contains.
_BLOCK_BYTES = 4 << 20
# Words hashed per batch, sized to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14
# Sentinel previous word for a k-mer that starts a text or follows several different words.
_NO_UNIQUE_WORD = 0

_LOOKUP_REQUEST_SCHEMA = "bucket bigint, block bigint, keys binary, before binary"
_LOOKUP_RESULT_SCHEMA = "bucket bigint, block bigint, marks binary"
_MARKED_TEXT_SCHEMA = (
    "handle bigint, first_id bigint, age bigint, marks binary, head_keys binary"
)


def _sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and their stable `argsort`, packing indices into low bits for speed."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        by_low_bits = np.argsort(keys, kind="stable")
        return keys[by_low_bits], order[by_low_bits]
    return keys, order


class _KeyGroups:
    """Groups equal keys, given in age order. Most keys are unique and only incur the sort cost."""

    def __init__(self, keys: np.ndarray):
        keys, self._order = _sort_hashes(keys)
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self._is_first = is_boundary[:-1]
        self.distinct = keys[self._is_first]
        self._repeated = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        self._places, self._bounds = self._order[self._repeated], run_bounds(
            keys[self._repeated]
        )

    def _one_word(self, before: np.ndarray) -> np.ndarray:
        before = before[self._places]
        min_word, max_word = (
            reduce_rows(ufunc, before, self._bounds)
            for ufunc in (np.minimum, np.maximum)
        )
        return np.repeat(
            np.where(min_word == max_word, min_word, _NO_UNIQUE_WORD),
            np.diff(self._bounds),
        )

    def words_before(self, before: np.ndarray) -> np.ndarray:
        """Return the word that always precedes each distinct key, or `_NO_UNIQUE_WORD`."""
        words = before[self._order]
        words[self._repeated] = self._one_word(before)
        return words[self._is_first]

    def marks(self, ages: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Return each input key's flags, based on its duplicates. `HEAD` requires `before`."""
        ages = ages[self._places]
        group_sizes = np.diff(self._bounds)
        flags = (np.repeat(ages[self._bounds[:-1]], group_sizes) < ages) * EARLIER
        flags |= (np.repeat(ages[self._bounds[1:] - 1], group_sizes) > ages) * LATER
        marks = np.zeros(len(self._order), np.uint8)
        if before is not None:
            flags |= (self._one_word(before) == _NO_UNIQUE_WORD) * HEAD
        marks[self._places] = flags
        return marks

    def for_each_key(self, group_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = group_values[np.cumsum(self._is_first) - 1]
        return values


def _unpack_word_hashes(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(texts["words"])
    return data.view(WORD_HASH_DTYPE), bounds // WORD_HASH_DTYPE.itemsize


def _hash_kmers(
    words: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the k-mer starting at each word, and whether it fits within its text."""
    keys = np.zeros(len(words), np.uint64)
    is_complete = np.ones(len(words), bool)
    for start in range(0, len(words), _HASH_BATCH_SIZE):
        batch_hashes = rolling_hashes(
            words[start : start + _HASH_BATCH_SIZE + k - 1].astype(np.uint64), k
        )
        keys[start : start + len(batch_hashes)] = batch_hashes
    tail_lengths = np.minimum(np.diff(bounds), k - 1)
    is_complete[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    return keys, is_complete


def _previous_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    before = np.insert(words, 0, _NO_UNIQUE_WORD)
    before[bounds] = _NO_UNIQUE_WORD
    return before[:-1]


def _build_seed_lookups(
    rule: PassageRule, buckets: int, part: range, block: pa.Table
) -> pa.Table:
    """Build lookup requests for a block's distinct seeds, then stems, in the bucket range `part`.

    Buckets are key ranges, so sorting the results by bucket also sorts them by key.
    """
    words, requests = _unpack_word_hashes(block), []
    bucket_width = (1 << 64) // buckets + 1
    for is_stem, k in enumerate((rule.seed_words, rule.stem_words)):
        keys, is_complete = _hash_kmers(*words, k)
        indices = np.flatnonzero(
            is_complete
            & (keys >= part.start * bucket_width)
            & (keys < part.stop * bucket_width)
        )
        groups = _KeyGroups(keys[indices])
        bucket_ids = (groups.distinct // bucket_width).view(
            np.int64
        ) + is_stem * buckets
        bounds = run_bounds(bucket_ids)
        if is_stem:
            before = pa.nulls(len(bounds) - 1, pa.binary())
        else:
            before = to_binary_array(
                groups.words_before(_previous_words(*words)[indices]), bounds
            )
        columns = {
            "bucket": bucket_ids[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block["block"][0].as_py()),
            "keys": to_binary_array(groups.distinct, bounds),
            "before": before,
        }
        requests.append(pa.table(columns))
    return pa.concat_tables(requests)


def _resolve_seed_lookups(questions: pa.Table) -> pa.Table:
    questions = questions.sort_by("block")
    keys, bounds = flatten_bytes(questions["keys"])
    keys, bounds = keys.view(np.uint64), bounds // 8
    before = (
        None
        if questions["before"].null_count
        else unpack(questions["before"], WORD_HASH_DTYPE)
    )
    marks = _KeyGroups(keys).marks(bounds_to_row_indices(bounds), before)
    return questions.select(["bucket", "block"]).append_column(
        "marks", to_binary_array(marks, bounds)
    )


def _mark_block(
    rule: PassageRule, block: pa.Table, lookup_results: pa.Table
) -> pa.Table:
    """Combine matches within a block with the lookup results for matches in other blocks."""
    block = block.sort_by("age")
    words, bounds = _unpack_word_hashes(block)
    ages = bounds_to_row_indices(bounds)
    marks = np.zeros(len(words), np.uint8)
    lookup_flags = unpack(lookup_results.sort_by("bucket")["marks"], np.uint8)

    keys, is_complete = _hash_kmers(words, bounds, rule.seed_words)
    groups = _KeyGroups(keys[is_complete])
    before = _previous_words(words, bounds)[is_complete]
    flags = groups.marks(ages[is_complete], before) | groups.for_each_key(lookup_flags)
    marks[is_complete] = flags * (flags != HEAD)
    heads = np.flatnonzero(marks > HEAD)
    head_bounds = np.searchsorted(heads, bounds)
    head_keys = to_binary_array(keys[heads], head_bounds)
    lookup_flags = lookup_flags[len(groups.distinct) :]

    keys, is_complete = _hash_kmers(words, bounds, rule.stem_words)
    groups = _KeyGroups(keys[is_complete])
    flags = groups.marks(ages[is_complete]) | groups.for_each_key(lookup_flags)
    marks[is_complete] |= flags << STEM_SHIFT

    marked = block.select(TEXT_KEY_COLUMNS).append_column(
        "marks", to_binary_array(marks, bounds)
    )
    return marked.append_column("head_keys", head_keys).filter(np.diff(head_bounds) > 0)


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Assign a `block` (sized by `bytes`) and an `age`, both ordered by `first_id`, nulls last."""
    sort_keys = [F.asc_nulls_last("first_id"), "handle"]
    range_window = Window.partitionBy("range").orderBy(*sort_keys)
    range_offset = F.shiftleft("range", 32)
    return (
        texts.repartitionByRange(shuffle_partitions(texts), *sort_keys)
        .withColumn("range", F.spark_partition_id().cast("bigint"))
        .withColumn("age", range_offset + F.row_number().over(range_window))
        .withColumn(
            "block",
            range_offset + F.floor(F.sum("bytes").over(range_window) / _BLOCK_BYTES),
        )
        .select(*TEXT_KEY_COLUMNS, "block")
        .transform(staged, "blocks")
    )


def mark_shared_seeds(
    words: DataFrame, size: int, num_parts: int, rule: PassageRule
) -> DataFrame:
    """Return the texts that share a seed, with one `marks` byte per word and their `head_keys`.

    `words` holds the staged word hashes of texts partitioned by `assign_blocks`, and `size` is the
    total size of those texts in bytes. The k-mers are shuffled in `num_parts` sequential passes.
    """
    min_words = max(rule.min_source_words, rule.seed_words)
    words = words.filter(F.length("words") >= min_words * WORD_HASH_DTYPE.itemsize)
    buckets_per_part = (
        words.sparkSession.sparkContext.defaultParallelism
        + size // _BLOCK_BYTES // num_parts
        + 1
    )

    def run_lookups(part: int) -> DataFrame:
        build_requests = partial(
            _build_seed_lookups,
            rule,
            num_parts * buckets_per_part,
            range(part * buckets_per_part, (part + 1) * buckets_per_part),
        )
        requests = apply_per_group(
            "block",
            words.select("block", "words"),
            build_requests,
            _LOOKUP_REQUEST_SCHEMA,
        )
        return staged(
            apply_per_group(
                "bucket", requests, _resolve_seed_lookups, _LOOKUP_RESULT_SCHEMA
            ),
            "answers",
        )

    def mark(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _mark_block(rule, block, lookup_results)

    lookup_results = reduce(DataFrame.union, map(run_lookups, range(num_parts)))
    return (
        words.groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(mark, _MARKED_TEXT_SCHEMA)
    )
