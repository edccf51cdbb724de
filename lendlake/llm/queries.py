"""Corpus operators exposed as `(spark, data_dir)` queries with their production settings.

`data_dir` contains the tables `documents`, `labels`, `benchmark` and `embeddings`.
"""

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.decontamination import benchmark_overlap
from lendlake.llm.jaccard import similarity_components
from lendlake.llm.language_model import score_texts
from lendlake.llm.nearest import top_inner_products
from lendlake.llm.packing import pack_along_curve
from lendlake.llm.passages import remove_repeated_passages
from lendlake.llm.quality import train_quality_model
from lendlake.llm.secret_scan import train_corpus_scanner
from lendlake.llm.segments import Scheme
from lendlake.llm.token_counts import count_tokens
from lendlake.llm.toxicity import train_toxicity_model
from lendlake.sources.tables import read_table

END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048
SHORT_CONTEXT_TOKENS = 512


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def definition(name: str) -> str:
    """Load the reference DuckDB SQL that the tests validate a query against."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold` of `n_folds`, assigned by the CRC32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _classify_documents(
    spark: SparkSession, data_dir: str, train: Callable, label: str, held_out: Column
) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train(
        docs, labels.filter(~held_out).select("doc_id", F.col(label).alias("label"))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the labels for evaluation."""
    return _classify_documents(
        spark, data_dir, train_quality_model, "quality", _in_fold(1, 3)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    return _classify_documents(
        spark, data_dir, train_toxicity_model, "toxic", _in_fold(0, 5)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, excluding itself.

    Vector components are quantized to steps of 1/256.
    """

    def quantize(x: Column) -> Column:
        scaled = 256 * x.cast("double")
        # Spark orders NaN above every number, so this also rules out NaN.
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a short context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences. Return each chunk's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_along_curve(
        docs, vocabulary_path(), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near duplicates at 85% Jaccard similarity of 4-word shingles."""
    scheme = Scheme(shingle_words=4, similarity=0.85)
    return similarity_components(read_table(spark, data_dir, "documents"), scheme)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, 7)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn(
        "source_doc_ids", F.array_distinct("passages.source_doc_id")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, and return its redacted text if any are found."""
    docs = read_table(spark, data_dir, "documents")
    scanned = docs.select(
        "doc_id", train_corpus_scanner(docs).scan("text", "source").alias("scan")
    )
    return scanned.select(
        "doc_id", F.size("scan.findings").alias("n_secrets"), "scan.*"
    )
