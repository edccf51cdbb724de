"""Text quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

The model follows Wang and Manning, "Baselines and bigrams" (2012): each n-gram is a binary feature,
scaled by its log-count ratio between high-quality and low-quality texts. It is fitted by dual
coordinate descent on the hinge loss (Hsieh et al., 2008).

Features are n-grams of words and of word shapes. Shapes generalize across languages and topics, so
a few examples are enough to detect navigation menus, all-caps text, symbol noise and repeated words.
"""

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    reduce_rows,
    bounds_to_row_indices,
    splitmix64,
    sorted_distinct,
)
from lendlake.llm.corpus import sanitize_text
from lendlake.llm.training import SampleSize, collect_labelled_sample, sigmoid
from lendlake.llm.words import (
    hash_strings,
    rolling_hashes,
    iter_text_slices,
    split_words,
)

_FEATURE_BITS = 20
_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3, 4)
# Minimum document frequency. Rarer n-grams would only cause overfitting.
_MIN_DOCUMENTS = 3
# Maps a margin of 1, where the hinge loss reaches zero, to a score of 0.95.
_MARGIN_TO_LOGIT = 3.0


def _character_classes() -> np.ndarray:
    """Map each byte to a class bit: lowercase or non-ASCII, uppercase, digit, or punctuation.

    Each punctuation character has its own bit.
    """
    classes = np.ones(256, np.uint64)
    for bit, characters in enumerate(
        [string.ascii_uppercase, string.digits, *string.punctuation], 1
    ):
        classes[list(characters.encode())] = 1 << bit
    return classes


_BYTE_CLASSES = _character_classes()
_REPEATED_WORD = np.uint64(0)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two ragged rows per text: its distinct hashed word n-grams and shape n-grams.

    A word's shape is the set of its character classes, or a sentinel if it repeats the previous word.
    """
    words = split_words(texts, keep_case=True)
    text_indices = bounds_to_row_indices(words.bounds)
    word_hashes = hash_strings(pc.ascii_lower(words.distinct))[words.places]
    characters, bounds = flatten_bytes(words.distinct)
    shapes = reduce_rows(np.bitwise_or, _BYTE_CLASSES[characters], bounds)[words.places]
    shapes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = _REPEATED_WORD

    key_arrays = []
    for row_offset, tokens, ngram_sizes in (
        (0, word_hashes, _WORD_NGRAMS),
        (1, splitmix64(shapes), _SHAPE_NGRAMS),
    ):
        for n in ngram_sizes:
            features = (
                rolling_hashes(tokens, n) >> np.uint64(64 - _FEATURE_BITS)
            ).view(np.int64)
            start_text_indices = text_indices[: len(features)]
            keys = (2 * start_text_indices + row_offset) << _FEATURE_BITS | features
            key_arrays.append(keys[start_text_indices == text_indices[n - 1 :]])
    keys = sorted_distinct(np.concatenate(key_arrays))
    bounds = np.searchsorted(keys, np.arange(2 * len(texts) + 1) << _FEATURE_BITS)
    return (keys & (1 << _FEATURE_BITS) - 1).astype(np.int32), bounds


def log_count_ratios(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Compute each n-gram's naive Bayes log-count ratio from its labelled occurrences."""
    pos_counts = np.bincount(features[is_positive], minlength=1 << _FEATURE_BITS)
    neg_counts = np.bincount(features[~is_positive], minlength=1 << _FEATURE_BITS)
    is_frequent = pos_counts + neg_counts >= _MIN_DOCUMENTS
    ratios = np.zeros(len(pos_counts))
    pos_counts = pos_counts[is_frequent] + 1
    neg_counts = neg_counts[is_frequent] + 1
    ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_features: int,
    cost: float,
    max_epochs: int = 50,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse `(indices, values)` rows and return its weights and bias.

    Each step optimizes one row's dual variable in closed form, clipped to `[0, cost]`. The bias
    is the weight of a constant feature.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diagonal = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = targets[i] * (weights[indices] @ values + bias) - 1
            step = (
                min(max(duals[i] - gradient / hessian_diagonal[i], 0), cost) - duals[i]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += step
                weights[indices] += step * targets[i] * values
                bias += step * targets[i]
        if max_violation < tolerance:
            break
    return weights, bias


def _l2_normalize_rows(
    ratios: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """L2-normalize each row's feature values so that word features don't dominate shape features."""
    values = ratios[features].astype(float)
    norms = np.sqrt(reduce_rows(np.add, values**2, bounds))
    return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(bounds))


class QualityModel(NamedTuple):
    """Fitted NBSVM, serialized with each task. Its size is fixed regardless of the corpus."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for text_slice in iter_text_slices(texts):
            features, bounds = ngram_indicators(texts[text_slice])
            terms = (
                _l2_normalize_rows(self.ratios, features, bounds)
                * self.weights[features]
            )
            margins = reduce_rows(np.add, terms, bounds[::2]) + self.bias
            scores[text_slice] = sigmoid(_MARGIN_TO_LOGIT * margins) * (
                np.diff(bounds[::2]) > 0
            )
        return scores

    def score(self, text: Column | str = "text") -> Column:
        """Return a score column from 0 to 1, where 0.5 or more predicts high quality.

        The score depends only on the full text, so identical texts get identical scores. A null or
        blank text scores 0. Scoring requires no shuffle and touches no other column.
        """

        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        return F.arrow_udf(quality, "double")(sanitize_text(text))


def fit_texts(
    texts: pa.Array, is_positive: np.ndarray, cost: float = 10.0
) -> QualityModel:
    """Fit the model on in-memory texts. `cost` trades off hinge loss against L2 regularization."""
    chunks = [
        ngram_indicators(texts[text_slice])
        for text_slice in [slice(0, 0), *iter_text_slices(texts)]
    ]
    features = np.concatenate([features for features, _ in chunks])
    bounds = lengths_to_bounds(
        np.concatenate([np.diff(bounds) for _, bounds in chunks])
    )
    in_positive_text = np.repeat(is_positive, np.diff(bounds[::2]))
    ratios = log_count_ratios(features, in_positive_text).astype(np.float32)
    values = _l2_normalize_rows(ratios, features, bounds)
    rows = [
        (features[start:end], values[start:end]) for start, end in pairwise(bounds[::2])
    ]
    weights, bias = fit_hinge(rows, np.where(is_positive, 1.0, -1.0), len(ratios), cost)
    return QualityModel(ratios, weights.astype(np.float32), float(bias))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample: SampleSize = SampleSize()
) -> QualityModel:
    """Train on a bounded sample of documents with `label` 1 (high quality) or 0 (low quality).

    See `collect_labelled_sample` for how invalid labels are handled. With no labels, every
    non-blank text scores 0.5.
    """
    return fit_texts(*collect_labelled_sample(docs, labels, sample))
