"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. The cheap filter runs
first, and secret redaction runs after the matching stages that need the original text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.decontamination import drop_contaminated
from lendlake.llm.jaccard import drop_near_duplicates
from lendlake.llm.packing import pack_along_curve
from lendlake.llm.quality import train_quality_model
from lendlake.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_LENGTH, vocabulary_path
from lendlake.llm.secret_scan import train_corpus_scanner
from lendlake.llm.segments import Scheme
from lendlake.plans.staging import staged
from lendlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents; drop null/blank text."""
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = train_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return docs.filter(model.score() >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near-duplicates and repeated rows, keeping the lowest ID."""
    return drop_near_duplicates(docs, Scheme(shingle_words=5, similarity=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows are unchanged."""
    redacted = train_corpus_scanner(docs).scan("text", "source")["redacted"]
    return docs.withColumns(
        {
            "text": F.coalesce(redacted, "text"),
            "n_chars": F.coalesce(F.length(redacted), "n_chars"),
        }
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence chunks with their token IDs and a CRC32 of the IDs."""
    chunks = pack_along_curve(
        docs, vocabulary_path(), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is stored under `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
