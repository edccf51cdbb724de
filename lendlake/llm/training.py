"""Collect a bounded sample of labelled texts for training a classifier."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.corpus import select_id_and_text
from lendlake.plans.ordering import top_n_per_group
from lendlake.plans.staging import staged


class SampleSize(NamedTuple):
    """The maximum number of documents and bytes of text to sample per label."""

    documents: int = 2000
    text_bytes: int = 8 << 20


def stratified_hash_sample(
    df: DataFrame, label_col: str, key_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows per label, adding the hash of their unique key as `place`.

    Intended for low-cardinality labels. Counting rows first gives a hash cutoff for each label, so
    the tasks emit only about twice the sample size in total, however many tasks there are.
    """
    df = df.withColumn(
        "place", F.shiftrightunsigned(F.xxhash64(*key_cols), 1) / 2.0**63
    )
    samples = (
        df.filter(
            (F.col(label_col) == label)
            & (F.col("place") <= (2 * max_rows + 50) / total)
        )
        .orderBy("place", *key_cols)
        .limit(max_rows)
        for label, total in df.groupBy(label_col).count().collect()
    )
    return reduce(DataFrame.union, samples, df.limit(0))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, size: SampleSize
) -> tuple[pa.Array, np.ndarray]:
    """Collect distinct, untruncated texts and their labels, given `doc_id` and a 0 or 1 `label`.

    Documents are sampled by a hash of their id, so the sample doesn't depend on partitioning. Other
    label values are ignored, as are documents with conflicting labels. The sampled ids are
    broadcast, so the corpus is scanned but not shuffled.
    """
    consistent_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    sampled_labels = stratified_hash_sample(
        consistent_labels, "label", ["doc_id"], size.documents
    )
    candidates = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    candidates = candidates.withColumn("bytes", F.octet_length("text")).filter(
        F.col("bytes") <= size.text_bytes
    )
    candidates = staged(
        top_n_per_group(candidates, ["doc_id"], [F.xxhash64("text")], 1, "version"),
        "sample",
    )

    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("place"))
    ids_within_limit = candidates.select(
        "doc_id", (cumulative_bytes <= size.text_bytes).alias("fits")
    ).filter("fits")
    sample = (
        candidates.join(F.broadcast(ids_within_limit), "doc_id")
        .select("text", "label", "place")
        .toArrow()
    )
    deduplicated = sample.group_by(["text", "label"]).aggregate([("place", "min")])
    deduplicated = deduplicated.sort_by(
        [("place_min", "ascending"), ("label", "ascending")]
    )
    return deduplicated["text"].combine_chunks(), deduplicated["label"].to_numpy() == 1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
