"""Partition-based signatures for an exact Jaccard similarity join on shingle sets.

The scheme follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins" (2015). Similar sets differ in at most H shingles, where H is derived from their
sizes. All sets in a size band are hash-partitioned into the same segments. Give each segment of a
set a budget of 0, 1 or 2, summing to H + 1: by the pigeonhole principle, a similar set has some
segment with fewer differences than its budget. With no differences the two segments are equal. With
one, one segment is in the other's deletion neighbourhood: it equals the other minus one shingle.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lendlake.errors import InvalidInput
from lendlake.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    splitmix64,
)
from lendlake.llm.words import ngram_hashes, split_batches, split_words

# A posting's role packs its capped segment index above these two flag bits.
IN_LOWER_BAND, IS_DELETION, ROLE_BITS = 1, 2, 2

PARITY_WORDS = 8

# With wider bands fewer sets probe a second band, but small sets are over-partitioned.
_BAND_RATIO = Fraction(3, 2)
# Add one extra segment per this many differences, so even a band's largest sets can skip some.
_SPARE_SHARE = 16


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of each text's distinct shingles.

    A non-empty text shorter than `shingle_words` is padded to a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes, bounds = ngram_hashes(
        padded, lengths_to_bounds(lengths + padding), shingle_words
    )
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[run_bounds(hashes)] = is_run_start[bounds] = True
    distinct_idx = np.flatnonzero(is_run_start)
    return hashes[distinct_idx[:-1]], np.searchsorted(distinct_idx, bounds)


class Scheme:
    """Partitions sets of `shingle_words`-word shingles to find all pairs that reach `similarity`.

    Deletion neighbourhoods are indexed for the first `deletion_segments` segments of each set, and
    only those can have a budget of 2. Indexing all segments would cost one posting per shingle,
    and it is short, boilerplate-heavy texts that need the flexibility. The same pairs are found
    for any value of `deletion_segments`.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.8,
        deletion_segments: int = 8,
    ):
        if not 0 < similarity <= 1 or shingle_words < 1:
            raise InvalidInput(
                "Shingles need a word, and a similarity above 0 and up to 1"
            )
        self.shingle_words = shingle_words
        self.deletion_segments = deletion_segments
        self.shared, self.of_all = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )
        role_type = np.min_scalar_type(-(deletion_segments + 1) << ROLE_BITS)
        self.posting_type = np.dtype(
            [("key", "i8"), ("handle", "i8"), ("role", role_type)]
        )

        # Any smaller set that matches a given set is in the same band or the one below.
        ratio = max(_BAND_RATIO, Fraction(self.of_all, self.shared))
        limits = [0]
        while limits[-1] < 2**31:
            limits.append(int(limits[-1] * ratio) + 1)
        self._limits = np.array(limits)
        max_differences = self._limits * (self.of_all - self.shared) // self.shared
        self._segments = max_differences + max_differences // _SPARE_SHARE + 1

    def _spare(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum budget minus that required to find a band's sets up to each size."""
        combined_sizes = sizes + np.minimum(sizes, self._limits[bands])
        required_budget = (
            combined_sizes * (self.of_all - self.shared) // (self.of_all + self.shared)
            + 1
        )
        n_segments = self._segments[bands]
        return (
            n_segments
            + np.minimum(n_segments, self.deletion_segments)
            - required_budget
        )

    def describe(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each set's `size`, spare budget in its own and the lower band, and `parity` bits.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the number of shingles in which the sets differ.
        """
        hashes, bounds = shingle_sets(texts, self.shingle_words)
        sizes = np.diff(bounds)
        parity = np.zeros(len(texts) * PARITY_WORDS, np.uint64)
        word_idx = (hashes >> np.uint64(32)).astype(np.int64) % PARITY_WORDS
        bits = np.uint64(1) << (hashes >> np.uint64(58))
        np.bitwise_xor.at(
            parity, bounds_to_row_indices(bounds) * PARITY_WORDS + word_idx, bits
        )
        bands = np.searchsorted(self._limits, sizes)
        return {
            "size": sizes,
            "spare": self._spare(sizes, bands),
            "spare_below": self._spare(sizes, np.maximum(bands - 1, 0)),
            "parity": to_list_array(
                parity.view(np.int64), PARITY_WORDS * np.arange(len(bounds))
            ),
        }

    def _in_bands(
        self,
        hashes: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        handles: np.ndarray,
    ) -> np.ndarray:
        """Build the segment and deletion postings for each set in its given band.

        A segment's key is a sum over its shingle hashes, so deleting a shingle is a subtraction.
        """
        n_segments = self._segments[bands]
        segment_ids = concat_ranges(np.zeros_like(n_segments), n_segments)
        keys = splitmix64(np.repeat(bands, n_segments) << 40 | segment_ids)
        shingle_segment_ids = (
            hashes % np.repeat(n_segments.astype(np.uint64), sizes)
        ).view(np.int64)
        posting_idx = (
            np.repeat(lengths_to_bounds(n_segments)[:-1], sizes) + shingle_segment_ids
        )
        np.add.at(keys, posting_idx, hashes)

        segment_postings = np.empty(len(keys), self.posting_type)
        segment_postings["key"], segment_postings["handle"] = keys.view(
            np.int64
        ), np.repeat(handles, n_segments)
        segment_postings["role"] = (
            np.minimum(segment_ids, self.deletion_segments) << ROLE_BITS
        )
        deleted_idx = np.flatnonzero(shingle_segment_ids < self.deletion_segments)
        deletion_postings = segment_postings.take(posting_idx[deleted_idx])
        deletion_postings["key"] -= hashes[deleted_idx].view(np.int64)
        deletion_postings["role"] |= IS_DELETION
        return np.concatenate([segment_postings, deletion_postings])

    def postings(self, texts: pa.RecordBatch) -> np.ndarray:
        """Return postings for each `text` in its own band, and the one below if it could match."""
        chunks = []
        for batch in split_batches([texts]):
            hashes, bounds = shingle_sets(batch["text"], self.shingle_words)
            sizes = np.diff(bounds)
            handles = batch["handle"].to_numpy()
            sizes, handles = sizes[sizes > 0], handles[sizes > 0]
            bands = np.searchsorted(self._limits, sizes)
            probes_lower = sizes * self.shared <= self._limits[bands - 1] * self.of_all
            lower_postings = self._in_bands(
                hashes[np.repeat(probes_lower, sizes)],
                sizes[probes_lower],
                bands[probes_lower] - 1,
                handles[probes_lower],
            )
            lower_postings["role"] |= IN_LOWER_BAND
            chunks += [self._in_bands(hashes, sizes, bands, handles), lower_postings]
        return np.concatenate(chunks)
