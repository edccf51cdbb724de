"""Score toxicity with a recurrent network applied to overlapping windows of each text.

The network (`lendlake.llm.recurrent`) receives two learned vectors per word: a word embedding, and
the sum of its character n-gram embeddings, which generalizes to unseen word forms. A text is toxic
if one window scores high, or two non-overlapping windows score moderately high. An insult is
therefore not diluted by a long text, while a single ambiguous word isn't enough.

Labels apply to whole texts, not to windows (multiple-instance learning). Training therefore
alternates between finding each text's top-scoring window and fitting the network to those windows.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm import recurrent
from lendlake.llm.arrays import (
    lengths_to_bounds,
    find_key_indices,
    flatten_bytes,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
    splitmix64,
)
from lendlake.llm.corpus import sanitize_text
from lendlake.llm.training import SampleSize, collect_labelled_sample, sigmoid
from lendlake.llm.words import (
    HASH_FACTOR,
    EncodedWords,
    hash_strings,
    ngram_hashes,
    iter_text_slices,
    split_words,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24

_EMBEDDING_SIZE, _HIDDEN_SIZE = 8, 16
# A word's character n-grams are its prefixes and suffixes of these lengths, plus all its 5-grams.
_EDGE_BYTES, _INNER_BYTES = range(3, 11), 5
# Embedded features: those most predictive of toxicity, plus the most frequent words for context.
_TELLING_INPUTS, _COMMON_WORDS = 2048, 128
_SLOT_BITS = 22
_SLICE_BYTES = 4 << 20
_WINDOW_BATCH_SIZE = 512

_SEARCHES = 3
_STEPS_PER_SEARCH = 100
_BATCH_WINDOWS = 96
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.5
_CANDIDATE_THRESHOLDS = np.arange(-6, 6.1, 0.25)


def _split_normalized_words(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    return words._replace(
        distinct=pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    )


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature hashes, with one entry per feature."""
    return np.arange(len(words)), hash_strings(words)


def _extract_character_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(words)
    inner_hashes, inner_bounds = ngram_hashes(
        data.astype(np.uint64), bounds, _INNER_BYTES
    )
    word_indices = [bounds_to_row_indices(inner_bounds)]
    hashes = [inner_hashes]
    lengths = np.diff(bounds)
    for edge, direction in ((bounds[:-1], 1), (bounds[1:] - 1, -1)):
        active = np.arange(len(words))
        affix_hashes = np.full(len(words), 257 + direction, np.uint64)
        for length in range(1, _EDGE_BYTES.stop):
            is_long_enough = lengths[active] >= length
            active = active[is_long_enough]
            affix_hashes = affix_hashes[is_long_enough]
            affix_hashes = (
                affix_hashes * HASH_FACTOR
                + data[edge[active] + direction * (length - 1)]
            )
            if length in _EDGE_BYTES:
                word_indices.append(active)
                hashes.append(splitmix64(affix_hashes))
    return np.concatenate(word_indices), np.concatenate(hashes)


_FEATURE_EXTRACTORS = {
    "words": _extract_word_features,
    "characters": _extract_character_features,
}


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class _Spelling(NamedTuple):
    """A ragged array of the embedding table `rows` to sum for each distinct word."""

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, kind: str, known: np.ndarray) -> "_Spelling":
        """Map words to their `known` features, appending a featureless word to pad short windows."""
        word_indices, hashes = _FEATURE_EXTRACTORS[kind](words)
        is_occupied = np.zeros(1 << _SLOT_BITS, bool)
        is_occupied[_hashes_to_slots(known)] = True
        candidates = np.flatnonzero(is_occupied[_hashes_to_slots(hashes)])
        rows = find_key_indices(known, hashes[candidates])
        word_indices = word_indices[candidates][rows < len(known)]
        rows = rows[rows < len(known)]
        counts = np.bincount(word_indices, minlength=len(words) + 1)
        return cls(
            rows[np.argsort(word_indices, kind="stable")], lengths_to_bounds(counts)
        )

    def take(self, words: np.ndarray) -> "_Spelling":
        counts = self.bounds[words + 1] - self.bounds[words]
        return _Spelling(
            self.rows[concat_ranges(self.bounds[words], counts)],
            lengths_to_bounds(counts),
        )

    def _scales(self) -> np.ndarray:
        return np.maximum(np.diff(self.bounds), 1).astype(np.float32)[:, None] ** -0.5

    def embed(self, table: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, table[self.rows], self.bounds) * self._scales()

    def gradient(self, table: np.ndarray, d_vectors: np.ndarray) -> np.ndarray:
        d_table = np.zeros_like(table)
        np.add.at(
            d_table,
            self.rows,
            (d_vectors * self._scales())[bounds_to_row_indices(self.bounds)],
        )
        return d_table


class _SlidingWindows:
    """Overlapping windows covering every word. Each text's last window is aligned to its end."""

    def __init__(self, words: EncodedWords, known: dict[str, np.ndarray]):
        self.spellings = {
            kind: _Spelling.of(words.distinct, kind, known[kind])
            for kind in _FEATURE_EXTRACTORS
        }
        self.padding = len(words.distinct)
        lengths = np.diff(words.bounds)
        max_offsets = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = (lengths > 0) + -(-max_offsets // STRIDE_WORDS)
        self.bounds = lengths_to_bounds(counts)
        self.text_no = bounds_to_row_indices(self.bounds)
        offsets = STRIDE_WORDS * concat_ranges(np.zeros_like(counts), counts)
        self._starts = words.bounds[self.text_no] + np.minimum(
            offsets, max_offsets[self.text_no]
        )
        self._ends = words.bounds[self.text_no + 1]
        self._places = words.places

    def words(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word indices of the given windows, with shape (steps, windows)."""
        positions = self._starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._ends[window_indices],
            self._places.take(positions, mode="clip"),
            self.padding,
        )

    def in_batches(self) -> Iterator[np.ndarray]:
        for start in range(0, self.bounds[-1], _WINDOW_BATCH_SIZE):
            yield self.words(slice(start, start + _WINDOW_BATCH_SIZE))

    def logits(self, weights: recurrent.Parameters) -> np.ndarray:
        vectors = np.hstack(
            [self.spellings[kind].embed(weights[kind]) for kind in _FEATURE_EXTRACTORS]
        )
        logits = [np.zeros(0)]
        for words in self.in_batches():
            inputs = np.ascontiguousarray(vectors.take(words, axis=0).mT)
            logits.append(recurrent.run(weights, inputs, words != self.padding)[0])
        return np.concatenate(logits)

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of the highest-logit window in each text that has a window."""
        return np.lexsort((-logits, self.text_no))[run_bounds(self.text_no)[:-1]]

    def two_worst(self, logits: np.ndarray) -> np.ndarray:
        """Return two rows: each text's top logit, and the top logit of a non-overlapping window."""
        top_logits = np.full((2, len(self.bounds) - 1), -np.inf)
        top_windows = self.worst(logits)
        text_indices = self.text_no[top_windows]
        distance = self._starts - np.repeat(
            self._starts[top_windows], np.diff(self.bounds)[text_indices]
        )
        masked_logits = np.where(abs(distance) < WINDOW_WORDS, -np.inf, logits)
        top_logits[:, text_indices] = (
            logits[top_windows],
            masked_logits[self.worst(masked_logits)],
        )
        return top_logits


class ToxicityModel(NamedTuple):
    """The `known` feature hashes and the network's weights, both of bounded size.

    `limits` are the logit thresholds for a text's top two non-overlapping windows. A text is toxic
    if either threshold is reached.
    """

    known: dict[str, np.ndarray]
    weights: recurrent.Parameters
    limits: np.ndarray = np.zeros((2, 1))

    def predict(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            windows = _SlidingWindows(
                _split_normalized_words(texts[text_slice]), self.known
            )
            margins = windows.two_worst(windows.logits(self.weights)) - self.limits
            scores[text_slice] = sigmoid(margins.max(axis=0))
        return scores

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1, where 0.5 or more means the text is toxic.

        The score depends only on the text and covers all its windows, so identical texts score the
        same to single precision. Null or blank texts score 0. No shuffle is required and other
        columns are unaffected.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        return F.arrow_udf(toxicity, "double")(sanitize_text(text))


def _count_features_by_label(
    words: EncodedWords, kind: str, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all feature hashes and their document frequencies in clean and in toxic texts."""
    word_indices, hashes = _FEATURE_EXTRACTORS[kind](words.distinct)
    hashes, rows = np.unique(hashes, return_inverse=True)
    bounds = lengths_to_bounds(np.bincount(word_indices, minlength=len(words.distinct)))
    features = _Spelling(rows[np.argsort(word_indices, kind="stable")], bounds)
    counts = np.zeros((2, len(hashes)), np.int32)
    for label, text_words in zip(is_toxic, np.split(words.places, words.bounds[1:-1])):
        # With fancy indexing, += increments a repeated index only once.
        counts[int(label), features.take(text_words).rows] += 1
    return hashes, counts


def _g_test_scores(counts: np.ndarray) -> np.ndarray:
    """Return each feature's association with toxic texts as a z-score (root of the G statistic)."""
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = class_shares * counts.sum(axis=0)
    statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    return np.sqrt(np.maximum(statistic, 0)) * (counts[1] > expected[1])


def _select_features(
    words: EncodedWords, kind: str, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features to embed, and their initial toxicity scores."""
    hashes, counts = _count_features_by_label(words, kind, is_toxic)
    z_scores = _g_test_scores(counts)
    # Given the number of features tested, only a few would reach this score by chance.
    noise_threshold = np.sqrt(
        1.5 * np.log(1 + np.count_nonzero(counts.sum(axis=0) > 3))
    )
    predictive = np.argsort(-z_scores, kind="stable")[:_TELLING_INPUTS]
    predictive = predictive[
        z_scores[predictive] > min(noise_threshold, 0.7 * z_scores.max(initial=0))
    ]
    frequent = np.argsort(-counts.sum(axis=0), kind="stable")[
        : _COMMON_WORDS * (kind == "words")
    ]
    initial_scores = np.zeros(len(hashes))
    rates = (counts[:, predictive] + 1) / (counts.sum(axis=1, keepdims=True) + 1)
    # The exponent keeps the score high only for features that rarely occur in clean texts.
    initial_scores[predictive] = (rates[1] / rates.sum(axis=0)) ** 8
    selected = np.union1d(predictive, frequent)
    return hashes[selected], initial_scores[selected]


def _compute_gradients(
    weights: recurrent.Parameters,
    windows: _SlidingWindows,
    window_indices: np.ndarray,
    targets: np.ndarray,
) -> recurrent.Parameters:
    """Compute the gradients of the mean cross-entropy loss over the given windows."""
    words = windows.words(window_indices)
    features = {
        kind: windows.spellings[kind].take(words.ravel())
        for kind in _FEATURE_EXTRACTORS
    }
    vectors = np.hstack(
        [features[kind].embed(weights[kind]) for kind in _FEATURE_EXTRACTORS]
    )
    inputs = np.ascontiguousarray(vectors.reshape(*words.shape, -1).mT)
    logits, backward = recurrent.run(weights, inputs, words != windows.padding)
    gradients, d_inputs = backward((sigmoid(logits) - targets) / len(window_indices))
    d_vectors = np.hsplit(d_inputs.mT.reshape(vectors.shape), len(_FEATURE_EXTRACTORS))
    for kind, d_kind in zip(_FEATURE_EXTRACTORS, d_vectors):
        gradients[kind] = features[kind].gradient(weights[kind], d_kind)
    return gradients


def _fit_thresholds(top_logits: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Grid-search the pair of thresholds that minimizes cross-entropy over the texts."""
    has_words = np.isfinite(top_logits[0])
    top_logits, signs = top_logits[:, has_words], np.where(is_toxic[has_words], 1, -1)
    grid = (
        np.array([[high], [low]])
        for high in _CANDIDATE_THRESHOLDS
        for low in _CANDIDATE_THRESHOLDS
        if low <= high
    )
    return min(
        grid,
        key=lambda thresholds: np.logaddexp(
            0, -signs * (top_logits - thresholds).max(axis=0)
        ).sum(),
    )


def fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, seed: int = 0
) -> ToxicityModel:
    """Fit a toxicity model on in-memory texts."""
    rng = np.random.default_rng(seed)
    words = _split_normalized_words(texts)
    weights = recurrent.init_parameters(
        len(_FEATURE_EXTRACTORS) * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng
    )
    # Initialize the output layer so the untrained network classifies every text as clean.
    weights["output"] *= 0.1
    weights["output_bias"] -= 1
    known, initial_scores = {}, {}
    for kind in _FEATURE_EXTRACTORS:
        known[kind], initial_scores[kind] = _select_features(words, kind, is_toxic)
        weights[kind] = rng.normal(0, 0.02, (len(known[kind]), _EMBEDDING_SIZE)).astype(
            np.float32
        )
        weights[kind][:, 0] += initial_scores[kind]
    windows = _SlidingWindows(words, known)
    in_toxic_text = is_toxic[windows.text_no]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(known, weights)

    # The network is still untrained, so the first iteration ranks windows by the initial scores.
    word_scores = sum(
        windows.spellings[kind].embed(initial_scores[kind][:, None])[:, 0]
        for kind in _FEATURE_EXTRACTORS
    )
    logits = np.concatenate(
        [(word_scores[batch] ** 2).sum(axis=0) for batch in windows.in_batches()]
    )
    optimizer = recurrent.Adam(weights, _LEARNING_RATE, _WEIGHT_DECAY)
    negatives = np.flatnonzero(~in_toxic_text)
    hard_negatives = np.zeros(0, int)
    for iteration in range(_SEARCHES):
        top_windows = windows.worst(windows.logits(weights) if iteration else logits)
        positives = top_windows[in_toxic_text[top_windows]]
        hard_negatives = np.union1d(
            hard_negatives, top_windows[~in_toxic_text[top_windows]]
        )
        for _ in range(_STEPS_PER_SEARCH):
            pools = positives, hard_negatives, negatives
            window_indices = np.concatenate(
                [rng.choice(pool, _BATCH_WINDOWS // len(pools)) for pool in pools]
            )
            optimizer.step(
                _compute_gradients(
                    weights, windows, window_indices, in_toxic_text[window_indices]
                )
            )
    thresholds = _fit_thresholds(windows.two_worst(windows.logits(weights)), is_toxic)
    return ToxicityModel(known, weights, thresholds)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample: SampleSize = SampleSize(1500, 4 << 20)
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose `label` is 1 (toxic) or 0 (clean).

    See `collect_labelled_sample` for how invalid or conflicting labels are handled. If either class
    has no words, training is skipped and every text scores below 0.5.
    """
    return fit_toxicity_model(*collect_labelled_sample(docs, labels, sample))
