"""Shared helpers for keying and joining document tables.

A text is identified by its `digest`, so exact duplicates count as one text regardless of their ids,
and ids may be duplicated or null. Tables with many rows per text use its 64-bit `handle` as a more
compact key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import quoted
from lendlake.plans.barriers import with_computed_once
from lendlake.plans.joins import salted_join, bloom_filter_rows
from lendlake.plans.ordering import top_n_per_group

# Cap Arrow batch size: Spark's default batch of 10,000 texts is held in several off-heap copies.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3800k"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 as a hex string."""
    return F.substring(F.sha2(sanitize_text(text), 256), 1, 32)


def handle(digest_col: Column | str = "digest") -> Column:
    return F.xxhash64(digest_col)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so input columns can't collide with intermediate ones.

    As a side effect, sets the session's Arrow batch byte limit if it isn't already set.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_LIMIT, conf.get(_BATCH_LIMIT, None) or _BATCH_BYTES)
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def with_text_keys(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with the `digest` and `handle` key columns."""
    return with_computed_once(select_id_and_text(docs), digest=digest()).withColumn(
        "handle", handle()
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest`, and a `row` struct containing all input columns."""
    row = F.struct(*(F.col(quoted(name)) for name in docs.columns))
    rows = docs.select(F.col("doc_id").cast("bigint"), row.alias("row"))
    return with_computed_once(rows, digest=digest("row.text"))


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def lookup_texts(docs: DataFrame, handles: DataFrame) -> DataFrame:
    """Return one row of `handle`, `digest` and `text` for each requested handle.

    Texts are Bloom-filtered before the shuffle, and each task shuffles at most one copy of a text.
    """
    prefiltered = bloom_filter_rows(with_text_keys(docs), handles, ["handle"])
    deduplicated = top_n_per_group(prefiltered, ["handle"], ["digest"], 1, "copy_no")
    return deduplicated.join(handles, "handle", "left_semi").select(
        "handle", "digest", "text"
    )


def with_text_columns(
    pairs: DataFrame, texts: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Join both texts' columns onto staged handle pairs, prefixed with the key column's name.

    The joins are salted, so a text that appears in many pairs is spread across all tasks.
    """
    joined = pairs
    for key, other_key in ((left_key, right_key), (right_key, left_key)):
        names = [key if name == "handle" else f"{key}_{name}" for name in texts.columns]
        prefiltered = bloom_filter_rows(texts.toDF(*names), pairs, [key])
        joined = salted_join(
            joined, prefiltered, [key], row_id=other_key, sampled_from=pairs
        )
    return joined
