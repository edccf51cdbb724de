"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed word counts are randomly projected into a low-dimensional space. Documents
are sorted by their Hilbert curve index in that space, and the resulting stream of token IDs is
split into sequences. Texts are tokenized once, and their token IDs are shuffled once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
)
from lendlake.llm.corpus import select_id_and_text
from lendlake.llm.hilbert import hilbert_keys
from lendlake.llm.vocabulary import (
    ChunkEncoder,
    Vocabulary,
    load_vocabulary,
    split_chunks,
)
from lendlake.llm.words import rebatch, hash_strings, iter_text_slices
from lendlake.plans.staging import staged

_KEY_BITS = 60
# Bytes of text per batch. Each distinct chunk is tokenized once per batch.
_SLICE_BYTES = 32 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


def _build_projection_matrix(chunks: pa.Array, dimensions: int) -> np.ndarray:
    """Build a random sign matrix with one row per chunk, derived from the chunk's hash bits."""
    bits = hash_strings(chunks)[:, None] >> np.arange(
        dimensions, dtype=np.uint64
    ) & np.uint64(1)
    return 2 * bits.astype(np.int32) - 1


def _compute_curve_keys(projected: np.ndarray) -> np.ndarray:
    """Compute Hilbert sort keys, normalizing first so document length doesn't affect the order."""
    bits = _KEY_BITS // projected.shape[1]
    normalized = projected / np.maximum(
        np.linalg.norm(projected, axis=1, keepdims=True), 1
    )
    cells = ((normalized + 1) * 2 ** (bits - 1)).astype(np.int64)
    return hilbert_keys(np.minimum(cells, 2**bits - 1), bits)


def _encode_documents(
    vocabulary: Vocabulary,
    end_id: int,
    id_type: np.dtype,
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = ChunkEncoder(vocabulary, id_type)
    for batch in rebatch(batches, _SLICE_BYTES):
        chunks = split_chunks(batch["text"], vocabulary)
        chunk_token_ids = encoder.encode(chunks.distinct)
        projection_matrix = _build_projection_matrix(chunks.distinct, dimensions)
        for row_slice in iter_text_slices(batch["text"]):
            bounds = chunks.bounds[row_slice.start : row_slice.stop + 1]
            chunk_indices = chunks.places[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            ordered_ids = chunk_token_ids.take(chunk_indices)
            id_bounds = ordered_ids.offsets.to_numpy()[bounds].astype(np.int64)
            ids = np.insert(ordered_ids.values.to_numpy(), id_bounds[1:], end_id)
            lengths = np.diff(id_bounds) + 1
            projected = reduce_rows(
                np.add, projection_matrix.take(chunk_indices, axis=0), bounds
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "curve_key": _compute_curve_keys(projected),
                    "doc_tokens": lengths,
                    "ids": to_binary_array(ids, lengths_to_bounds(lengths)),
                }
            )


def _compute_stream_positions(encoded_docs: DataFrame) -> DataFrame:
    """Return each `row_no` with the `position` of its first token in the Hilbert-ordered stream.

    This is a distributed prefix sum: each range partition computes its own running total, and only
    the partition totals are collected on the driver. The partitions are staged because their bounds
    are sampled and could change on recomputation. Ties on the curve key are broken by ID, so a
    large group of duplicates can span multiple partitions.
    """
    sort_keys = ["curve_key", "doc_id", "doc_tokens", "row_no"]
    partitioned = encoded_docs.select(sort_keys).repartitionByRange(*sort_keys)
    partitioned = staged(
        partitioned.withColumn("range_no", F.spark_partition_id()), "curve"
    )

    totals = sorted(partitioned.groupBy("range_no").sum("doc_tokens").collect())
    range_starts = encoded_docs.sparkSession.createDataFrame(
        pa.table(
            {
                "range_no": pa.array([range_no for range_no, _ in totals], pa.int32()),
                "range_start": lengths_to_bounds([total for _, total in totals])[:-1],
            }
        )
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range_no").orderBy(sort_keys)
    )
    position = F.col("range_start") + running_total - F.col("doc_tokens")
    with_range_start = partitioned.join(F.broadcast(range_starts), "range_no")
    return with_range_start.select("row_no", position.alias("position"))


def _split_at_sequence_boundaries(
    sequence_length: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in iter_text_slices(input_batch["ids"])
    ):
        position = batch["position"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        first_sequence = position // sequence_length
        piece_counts = (
            (position + doc_tokens - 1) // sequence_length - first_sequence + 1
        )
        row_indices = bounds_to_row_indices(lengths_to_bounds(piece_counts))
        sequence_ids = concat_ranges(first_sequence, piece_counts)
        piece_start = np.maximum(position[row_indices], sequence_ids * sequence_length)
        piece_end = np.minimum(
            (position + doc_tokens)[row_indices], (sequence_ids + 1) * sequence_length
        )
        ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": piece_start - position[row_indices],
                "length": piece_end - piece_start,
                "doc_tokens": doc_tokens[row_indices],
                "sequence_id": sequence_ids,
                "offset": piece_start % sequence_length,
                "curve_key": batch["curve_key"].take(row_indices),
                "ids": to_binary_array(ids, lengths_to_bounds(piece_end - piece_start)),
            }
        )


def pack_along_curve(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Pack documents in Hilbert order, returning one row per piece of a document in a sequence.

    Each piece has its token `ids` as little-endian 32-bit integers, their `length`, its `start`
    within the document's `doc_tokens` tokens, and its `offset` within `sequence_id`. Sequences are
    numbered from 0 in curve order, and all but the last are full.

    Every document ends with `end_id`, so a null or empty text produces only that token. Long
    documents span as many sequences as needed. Every row is packed, including duplicates and null
    IDs. Ties on the curve key are broken by `doc_id`, nulls first. Other columns are ignored.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(vocabulary.definition).get_vocab().values()
    )
    id_type = np.min_scalar_type(max_token_id)
    encoded_docs = select_id_and_text(docs).mapInArrow(
        partial(_encode_documents, vocabulary, end_id, id_type, dimensions),
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    encoded_docs = staged(
        encoded_docs.withColumn("row_no", F.monotonically_increasing_id()), "token-ids"
    )
    with_position = encoded_docs.join(_compute_stream_positions(encoded_docs), "row_no")
    return with_position.mapInArrow(
        partial(_split_at_sequence_boundaries, sequence_length, id_type), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' combined `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
