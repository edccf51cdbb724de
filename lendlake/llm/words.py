"""Vectorized word splitting and n-gram hashing, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendlake.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds, splitmix64

# Intermediate arrays are tens of times larger than the text, so tasks process slices of this size.
SLICE_BYTES = 2 << 20

# Odd multiplier for polynomial hashing.
HASH_FACTOR = np.uint64(0xD1342543DE82EF95)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each holding at most `max_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices by the size of their `text` column."""
    for batch in batches:
        yield from (batch[text_slice] for text_slice in iter_text_slices(batch["text"]))
    # Python workers are reused across tasks and would otherwise retain this task's memory.
    pa.default_memory_pool().release_unused()


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of up to `max_bytes`. A larger slice forms its own batch."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches):
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: ragged rows of indices (`places`) into the `distinct` words.

    Anything that depends only on a word's characters is computed once per distinct word.
    """

    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word in the texts."""
        return hash_strings(self.distinct)[self.places]


def word_lists(texts: pa.Array, keep_case: bool = False) -> pa.ListArray:
    """Split on ASCII whitespace, lowercasing A-Z unless `keep_case`. Blank texts return null."""
    texts = pc.ascii_trim_whitespace(texts if keep_case else pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))


def split_words(texts: pa.Array, keep_case: bool = False) -> EncodedWords:
    rows = word_lists(texts, keep_case)
    encoded = rows.flatten().dictionary_encode()
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_bounds(lengths)
    )


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one combined hash for each sliding window of `n` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= HASH_FACTOR
        combined += hashes[offset : offset + count]
    return splitmix64(combined)


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's n-gram hashes in order, with row bounds. Rows shorter than `n` have none."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return rolling_hashes(hashes, n)[
        concat_ranges(bounds[:-1], counts)
    ], lengths_to_bounds(counts)
