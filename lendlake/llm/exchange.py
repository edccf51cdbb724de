"""Shuffle many small numpy records by packing them into one binary value per sender and bucket.

A corpus has hundreds of signatures or n-grams per document. Packing reduces the cost of each from
a full row to a few bytes, while Spark still handles partitioning, transfer and fault recovery.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    reduce_rows,
    run_bounds,
    splitmix64,
)
from lendlake.llm.words import rebatch

PACKED_SCHEMA = "bucket int, records binary"

# Target bucket size. A task holds one bucket in memory at a time.
_RECORDS_PER_BUCKET = 400_000
# Bytes of text whose postings are sorted and shuffled as one batch.
_SHUFFLE_BATCH_BYTES = 6 << 20
# Maximum size of a key bitset in 64-bit words, regardless of data size.
_FILTER_WORDS = 1 << 21


def bucket_count(df: DataFrame, expected_records: float) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism + int(expected_records // _RECORDS_PER_BUCKET)


def bucket_of(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (splitmix64(keys) % np.uint64(num_buckets)).astype(np.int32)


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, preserving their order within each bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    bounds = run_bounds(bucket_ids)
    packed = to_binary_array(records.take(order), bounds)
    return pa.record_batch({"bucket": bucket_ids[bounds[:-1]], "records": packed})


def unpack(column: pa.Array | pa.ChunkedArray, record_type: np.dtype) -> np.ndarray:
    return flatten_bytes(column)[0].view(record_type)


def apply_per_group(
    key: str, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each group. Unlike `applyInArrow`, this also accepts a `partial`."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(key).applyInArrow(apply, schema)


@contextmanager
def key_bits(wanted: DataFrame) -> Iterator[Broadcast]:
    """Broadcast a bitset of the hashes in `key`, so tasks can filter records before emitting rows.

    `might_contain` is true for every key in `wanted`. The false positive rate grows with the
    number of keys.
    """
    word_index = F.shiftright("key", 6).bitwiseAND(_FILTER_WORDS - 1).alias("word")
    words = (
        wanted.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))"))
        .toArrow()
    )
    indices, values = (column.to_numpy() for column in words.columns)
    bitset = np.zeros(min(16 << len(indices).bit_length(), _FILTER_WORDS), "<i8")
    np.bitwise_or.at(bitset, indices % len(bitset), values)
    broadcast_bitset = wanted.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))
    try:
        yield broadcast_bitset
    finally:
        broadcast_bitset.destroy()


def _sort_postings_by_key(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings sorted by key, plus the min and max handle of each posting's key."""
    postings = postings.take(np.argsort(postings["key"]))
    bounds = run_bounds(postings["key"])
    handles = postings["handle"].copy()
    extrema = (
        reduce_rows(ufunc, handles, bounds) for ufunc in (np.minimum, np.maximum)
    )
    return postings, *(np.repeat(values, np.diff(bounds)) for values in extrema)


def _partition_postings(postings: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Partition postings into buckets by key, spreading out hot keys to avoid skew.

    If a key occurs in several texts of this batch, all its postings are known to be shared. Its
    bucket needs only two texts, the min and max handle, to detect that. The rest go to pass-through
    buckets, which have negative ids and are assigned by handle.
    """
    postings, min_handle, max_handle = _sort_postings_by_key(postings)
    is_passthrough = (min_handle < postings["handle"]) & (
        postings["handle"] < max_handle
    )
    bucket_ids = bucket_of(postings["key"], num_buckets)
    bucket_ids[is_passthrough] = -1 - bucket_of(
        postings["handle"][is_passthrough], num_buckets
    )
    return pack(postings, bucket_ids)


def _filter_shared_postings(record_type: np.dtype, bucket: pa.Table) -> pa.Table:
    postings = unpack(bucket["records"], record_type)
    if bucket["bucket"][0].as_py() >= 0:
        postings, min_handle, max_handle = _sort_postings_by_key(postings)
        postings = postings[min_handle < max_handle]
    return pa.table({name: postings[name].copy() for name in record_type.names})


def find_shared_postings(
    texts: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], np.ndarray],
    record_type: np.dtype,
    expected_postings: float,
    has_copies: bool = True,
) -> DataFrame:
    """Return one row per distinct posting whose `key` occurs under more than one `handle`.

    `extract_postings` converts a batch of texts to records of signed integers that include those
    two fields. Most keys occur in only one text and are never materialized as rows. `texts` must be
    read from storage, so that a retried task sees the same batches and partitions them identically.
    Set `has_copies` to False if handles are unique: postings then can't repeat, so the
    deduplication shuffle is skipped.
    """
    num_buckets = bucket_count(texts, expected_postings)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SHUFFLE_BATCH_BYTES):
            _, first_indices = np.unique(batch["handle"].to_numpy(), return_index=True)
            yield _partition_postings(
                extract_postings(batch.take(first_indices)), num_buckets
            )

    sql_types = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}
    schema = ", ".join(
        f"{n} {sql_types[record_type[n].itemsize]}" for n in record_type.names
    )
    packed = texts.select("handle", "text").mapInArrow(pack_postings, PACKED_SCHEMA)
    shared = apply_per_group(
        "bucket", packed, partial(_filter_shared_postings, record_type), schema
    )
    return shared.distinct() if has_copies else shared
