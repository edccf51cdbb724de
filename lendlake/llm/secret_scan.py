"""Find and redact credentials. Regexes match candidates, and a random forest drops false positives.

The forest is fitted on labelled findings, with the features of `lendlake.llm.secret_features`. The
vocabulary is learned from the corpus itself, so the scanner needs no external word list.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lendlake.errors import InvalidInput
from lendlake.llm.corpus import select_id_and_text, sanitize_text
from lendlake.llm.forest import RandomForest, fit_forest
from lendlake.llm.secret_examples import generate_synthetic_findings
from lendlake.llm.secret_features import (
    CONTEXT_CHARACTERS,
    Candidate,
    Dictionary,
    features,
    find_candidates,
)
from lendlake.llm.training import stratified_hash_sample
from lendlake.llm.words import rebatch, word_lists
from lendlake.plans.staging import staged

REDACTED = "[REDACTED]"

_WORD_COUNT_BATCH_BYTES = 8 << 20
_CANDIDATE_BATCH_SIZE = 8192

_FINDING_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_candidates": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "redacted": pa.string(),
    }
)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _WORD_COUNT_BATCH_BYTES):
        words, counts = word_lists(batch["text"]).flatten().value_counts().flatten()
        has_valid_length = pc.is_in(pc.utf8_length(words), pa.array(range(4, 25)))
        is_valid_word = pc.and_(pc.utf8_is_alpha(words), has_valid_length)
        yield pa.record_batch({"word": words, "count": counts}).filter(is_valid_word)


def find_common_words(docs: DataFrame, size: int = 30_000) -> list[str]:
    """Return the `size` most frequent words of 4 to 24 letters across all documents."""
    counts_df = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(_count_words, "word string, count bigint")
    )
    totals_df = staged(
        counts_df.groupBy("word").agg(F.sum("count").alias("uses")), "word-counts"
    )
    # Prune rare words with a frequency histogram, so that not every task has to send its top N.
    bucket = F.floor(16 * F.log2("uses"))
    min_bucket = 0
    cumulative_count = 0
    for min_bucket, n_words in sorted(
        totals_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + n_words) >= size:
            break
    top_words_df = (
        totals_df.where(bucket >= min_bucket)
        .orderBy(F.desc("uses"), "word")
        .limit(size)
    )
    return top_words_df.toArrow()["word"].to_pylist()


def generate_starter_findings(
    spark: SparkSession, words: list[str], count: int = 8000
) -> DataFrame:
    """Generate synthetic labelled findings for `train_scanner`. Add reviewed ones with a union."""
    findings = generate_synthetic_findings(words, count)
    rows = [candidate._asdict() | {"is_secret": label} for candidate, label in findings]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class SecretScanner(NamedTuple):
    """A vocabulary and a random forest, both bounded in size and serialized with the tasks."""

    words: list[str]
    forest: RandomForest

    def _scan(
        self,
        texts: pa.Array,
        paths: pa.Array,
        dictionary: Dictionary,
        min_probability: float,
    ) -> pa.Array:
        results = [{"n_candidates": 0, "findings": []} for _ in range(len(texts))]
        candidates = (
            (result, start, candidate)
            for result, text, path in zip(results, texts, paths.to_pylist())
            for start, candidate in find_candidates(text.as_py(), path)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            probabilities = self.forest.predict(
                np.array([features(c, dictionary) for _, _, c in batch])
            )
            for (result, start, candidate), probability in zip(
                batch, probabilities.tolist()
            ):
                result["n_candidates"] += 1
                if probability >= min_probability:
                    result["findings"].append(
                        (start, start + len(candidate.value), probability)
                    )

        for result, text in zip(results, texts):
            if result["findings"]:
                text, (starts, ends, _) = text.as_py(), zip(*result["findings"])
                clean_parts = (
                    text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
                )
                result["redacted"] = REDACTED.join(clean_parts)
        return pa.array(results, _SCAN_RESULT_TYPE)

    def scan(
        self,
        text: Column | str = "text",
        path: Column | str | None = None,
        min_probability: float = 0.5,
    ) -> Column:
        """Return a struct column with `n_candidates`, `findings` and the `redacted` text.

        A finding is a candidate scoring at least `min_probability`, with `start` and `end`
        character offsets (zero-based, end exclusive). `redacted` is null if there are no findings.
        A null text or path is treated as empty, texts are never truncated, and results are
        deterministic. The scan requires no shuffle and leaves other columns unchanged.
        """

        def scan_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            dictionary = Dictionary(self.words)
            for texts, paths in batches:
                yield self._scan(texts, paths, dictionary, min_probability)

        path_col = F.lit("") if path is None else sanitize_text(path)
        return F.arrow_udf(scan_batches, from_arrow_type(_SCAN_RESULT_TYPE))(
            sanitize_text(text), path_col
        )


def train_scanner(
    findings: DataFrame, words: list[str], max_findings: int = 20_000
) -> SecretScanner:
    """Train a scanner on up to `max_findings` distinct findings per label.

    `words` is the corpus vocabulary from `find_common_words`. A finding has a `value`, the text
    `before` and `after` it, a `path`, and a boolean `is_secret`. Rows without a value or label are
    ignored, as are other columns. Raises `InvalidInput` if no rows remain.
    """
    valid_df = findings.where("value != '' AND is_secret IS NOT NULL").select(
        sanitize_text("value").alias("value"),
        F.right(sanitize_text("before"), F.lit(CONTEXT_CHARACTERS)).alias("before"),
        F.left(sanitize_text("after"), F.lit(CONTEXT_CHARACTERS)).alias("after"),
        sanitize_text("path").alias("path"),
        "is_secret",
    )
    sample = stratified_hash_sample(
        valid_df.distinct(), "is_secret", Candidate._fields, max_findings
    ).toArrow()
    if not len(sample):
        raise InvalidInput("There are no labelled findings to learn from")
    sample = sample.sort_by([("place", "ascending"), ("is_secret", "ascending")])
    dictionary = Dictionary(words)
    columns = (sample[name].to_pylist() for name in Candidate._fields)
    feature_matrix = np.array(
        [features(candidate, dictionary) for candidate in map(Candidate, *columns)]
    )
    return SecretScanner(
        words, fit_forest(feature_matrix, sample["is_secret"].to_numpy())
    )


def train_corpus_scanner(docs: DataFrame) -> SecretScanner:
    """Train a scanner for `docs` using only synthetic starter findings."""
    words = find_common_words(docs)
    return train_scanner(generate_starter_findings(docs.sparkSession, words), words)
