"""Score documents with a byte-level context-tree model and a unigram word baseline.

Both models are tables that grow with the corpus, so neither is collected or broadcast. Documents
are stored in compressed blocks. Each block emits its distinct n-grams and words with their counts,
looks up one model value per key, and uses those values to score its documents. Pre-aggregating by
block limits skew: each block emits a key only once, regardless of its frequency.

The `lendlake.llm.context_tree` trees are partitioned by the last two bytes of the context. Only
the top two levels, at most 65,535 nodes, are computed on the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.llm import context_tree
from lendlake.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    reduce_rows,
    sorted_distinct,
)
from lendlake.llm.corpus import total_bytes, sanitize_text
from lendlake.llm.exchange import (
    PACKED_SCHEMA,
    bucket_count,
    bucket_of,
    apply_per_group,
    pack,
    unpack,
)
from lendlake.llm.words import (
    rebatch,
    hash_strings,
    split_batches,
    iter_text_slices,
    split_words,
    word_lists,
)
from lendlake.plans.staging import run_concurrently, staged

_BLOCK_BYTES = 16 << 20
# Estimated bytes of text per distinct word or n-gram in a block. Only used to size the buckets.
_BYTES_PER_KEY = 40
_SUBTREE_DEPTH = 2
# End-of-text marker, also used to pad the initial context. This byte never occurs in UTF-8.
_BOUNDARY = 0xFF

_COUNT_DTYPE = np.dtype([("key", "u8"), ("value", "u4")])
_VALUE_DTYPE = np.dtype([("key", "u8"), ("value", "f8")])
_TOKEN_KINDS = ("words", "grams")
_CONTENT_KINDS = ("documents", *_TOKEN_KINDS)

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
    "n_bytes bigint, score double"
)


class _EncodedTexts(NamedTuple):
    """Dictionary-encoded texts, stored as ragged rows of indices (`places`) into `keys`."""

    keys: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def _words(texts: pa.Array) -> _EncodedTexts:
    words = split_words(texts, keep_case=True)
    # Words are never empty, so the empty string is safe to use as the end-of-text token.
    keys = np.append(hash_strings(words.distinct), hash_strings(pa.array([""])))
    indices = np.insert(words.places, words.bounds[1:], len(words.distinct))
    return _EncodedTexts(keys, indices, lengths_to_bounds(np.diff(words.bounds) + 1))


def _encode_ngrams(depth: int, texts: pa.Array) -> _EncodedTexts:
    data, bounds = flatten_bytes(texts)
    padded = np.pad(np.insert(data, np.repeat(bounds, depth), _BOUNDARY), (0, 8))
    byte_windows = np.ndarray(len(padded) - 8, ">u8", padded, strides=(1,))
    lengths = np.diff(bounds) + 1
    starts = concat_ranges(bounds[:-1] + depth * np.arange(len(texts)), lengths)
    ngrams = (byte_windows >> np.uint64(8 * (7 - depth)))[starts]
    encoded = pa.array(ngrams).dictionary_encode()
    return _EncodedTexts(
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        lengths_to_bounds(lengths),
    )


def _make_records(dtype: np.dtype, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    records = np.empty(len(keys), dtype)
    records["key"], records["value"] = keys, values
    return records


def _sum_by_key(records: np.ndarray, dtype: np.dtype) -> np.ndarray:
    keys, key_indices = np.unique(records["key"], return_inverse=True)
    return _make_records(dtype, keys, np.bincount(key_indices, records["value"]))


def _count_block_keys(
    block: pa.RecordBatch, encode: Callable[[pa.Array], _EncodedTexts]
) -> np.ndarray:
    """Return all of the block's keys, sorted, with their counts in the training documents."""
    partial_counts = []
    for batch in split_batches([block]):
        encoded = encode(batch["text"])
        is_training = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(encoded.bounds)
        )
        counts = np.bincount(encoded.places[is_training], minlength=len(encoded.keys))
        partial_counts.append(_make_records(_COUNT_DTYPE, encoded.keys, counts))
    return _sum_by_key(np.concatenate(partial_counts), _COUNT_DTYPE)


def _compress_block(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
        stream.write_batch(block)
    return sink.getvalue().to_pybytes()


def _make_blocks(
    depth: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row of compressed documents and per-bucket rows of key counts."""
    for block_index, block in enumerate(rebatch(batches, _BLOCK_BYTES)):
        doc_words = word_lists(block["text"].cast(pa.string()))
        normalized_text = pc.binary_join(doc_words, " ").fill_null("")
        block = block.drop_columns("text").append_column("text", normalized_text)
        contents = [
            {"bucket": pa.array([0], pa.int32()), "records": [_compress_block(block)]}
        ]
        for encode in (_words, partial(_encode_ngrams, depth)):
            counts = _count_block_keys(block, encode)
            contents.append(pack(counts, bucket_of(counts["key"], buckets)))
        for kind, packed in zip(_CONTENT_KINDS, contents):
            n_rows = len(packed["bucket"])
            block_id = np.full(
                n_rows, TaskContext.get().partitionId() << 32 | block_index
            )
            columns = dict.fromkeys(_CONTENT_KINDS, pa.nulls(n_rows, pa.binary()))
            columns[kind] = packed["records"]
            yield pa.record_batch(
                {"block": block_id, "bucket": packed["bucket"]} | columns
            )


def _aggregate_word_counts(requests: pa.Table) -> pa.Table:
    totals = _sum_by_key(unpack(requests["records"], _COUNT_DTYPE), _VALUE_DTYPE)
    counts = totals["value"]
    n_tokens = counts.sum()
    vocab_size = np.count_nonzero(counts)
    columns = [requests["bucket"][:1], [totals.tobytes()], [n_tokens], [vocab_size]]
    return pa.table(columns, ["bucket", "records", "tokens", "types"])


def _aggregate_ngram_counts(buckets: int, requests: pa.Table) -> pa.Table:
    """Sum one bucket's n-gram counts and re-bucket the totals by subtree."""
    totals = _sum_by_key(unpack(requests["records"], _COUNT_DTYPE), _VALUE_DTYPE)
    subtree_keys = context_tree.ancestors_at_depth(
        totals["key"], _SUBTREE_DEPTH
    ) >> np.uint64(8)
    return pa.table(pack(totals, bucket_of(subtree_keys, buckets)))


def _build_subtrees(
    totals: np.ndarray, depth: int
) -> Iterator[tuple[list[context_tree.Level], np.ndarray, np.ndarray]]:
    for nodes, bits in context_tree.decisions(totals["key"]):
        counts = np.stack([1 - bits, bits]) * totals["value"]
        depths = range(depth, _SUBTREE_DEPTH - 1, -1)
        yield context_tree.compute_weighted_levels(
            nodes, counts, None, depths
        ), nodes, bits


def _compute_subtree_roots(depth: int, totals: pa.Table) -> pa.Table:
    root_tables = []
    for (*_, roots), _, _ in _build_subtrees(
        unpack(totals["records"], _VALUE_DTYPE), depth
    ):
        parents = context_tree.ancestors_at_depth(
            roots.nodes, _SUBTREE_DEPTH - 1
        ).astype(np.int64)
        columns = [parents, *roots.counts, roots.log_weighted]
        root_tables.append(
            pa.table(columns, ["parent", "zeros", "ones", "log_weighted"])
        )
    return pa.concat_tables(root_tables)


def _score_ngrams(
    depth: int, top: list[context_tree.Level], buckets: int, totals: pa.Table
) -> pa.Table:
    """Return the log10 probability of each n-gram's last byte, bucketed by n-gram key."""
    totals = unpack(totals["records"], _VALUE_DTYPE)
    scores = sum(
        np.log10(context_tree.predict(levels + top, nodes, bits))
        for levels, nodes, bits in _build_subtrees(totals, depth)
    )
    ngrams = totals["key"]
    return pa.table(
        pack(_make_records(_VALUE_DTYPE, ngrams, scores), bucket_of(ngrams, buckets))
    )


def _build_ngram_model(requests: DataFrame, depth: int, buckets: int) -> DataFrame:
    totals = apply_per_group(
        "bucket", requests, partial(_aggregate_ngram_counts, buckets), PACKED_SCHEMA
    )
    subtree_counts = staged(totals, "gram-counts")
    roots = apply_per_group(
        "bucket",
        subtree_counts,
        partial(_compute_subtree_roots, depth),
        "parent bigint, zeros double, ones double, log_weighted double",
    )
    parent_totals = (
        roots.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    )
    parents, *counts, log_weighted = (
        column.to_numpy() for column in parent_totals.columns
    )
    depths = range(_SUBTREE_DEPTH - 1, -1, -1)
    top_levels = context_tree.compute_weighted_levels(
        parents.astype(np.uint64), np.stack(counts), log_weighted, depths
    )
    return apply_per_group(
        "bucket",
        subtree_counts,
        partial(_score_ngrams, depth, top_levels, buckets),
        PACKED_SCHEMA,
    )


def _lookup_model_values(requests: pa.Table, model: pa.Table) -> pa.Table:
    """Look up the model values for each request in a bucket, preserving its key order."""
    model_records = unpack(model["records"], _VALUE_DTYPE)
    sort_order = np.argsort(model_records["key"])
    keys = model_records["key"][sort_order]
    values = model_records["value"][sort_order]
    keys_per_request = (
        np.frombuffer(records.as_buffer(), _COUNT_DTYPE)["key"]
        for records in requests["records"]
    )
    packed_values = [
        values[np.searchsorted(keys, request_keys)].tobytes()
        for request_keys in keys_per_request
    ]
    responses = pa.array(packed_values, pa.binary())
    return requests.select(["block", "bucket"]).append_column("records", responses)


def _iter_token_values(
    texts: pa.Array,
    encode: Callable[[pa.Array], _EncodedTexts],
    responses: pa.Table,
    buckets: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-token model values and document bounds for each slice of `texts`."""
    encoded_slices = [
        encode(texts[text_slice]) for text_slice in iter_text_slices(texts)
    ]
    keys = sorted_distinct(np.concatenate([encoded.keys for encoded in encoded_slices]))
    values = np.empty(len(keys))
    request_order = np.argsort(bucket_of(keys, buckets), kind="stable")
    values[request_order] = unpack(
        responses.sort_by("bucket")["records"], np.dtype(float)
    )
    for encoded in encoded_slices:
        yield values[np.searchsorted(keys, encoded.keys)][
            encoded.places
        ], encoded.bounds


def _score_block(depth: int, buckets: int, rows: pa.Table) -> pa.Table:
    compressed_docs, word_responses, ngram_responses = (
        rows.filter(pc.field("kind") == kind) for kind in _CONTENT_KINDS
    )
    block = pa.ipc.open_stream(
        compressed_docs["records"][0].as_buffer()
    ).read_next_batch()
    word_metrics = [
        (
            np.diff(bounds),
            reduce_rows(np.add, (counts > 0).astype(np.int64), bounds),
            reduce_rows(np.add, np.log10(counts + 1), bounds),
        )
        for counts, bounds in _iter_token_values(
            block["text"], _words, word_responses, buckets
        )
    ]
    byte_metrics = [
        (np.diff(bounds), reduce_rows(np.add, scores, bounds))
        for scores, bounds in _iter_token_values(
            block["text"], partial(_encode_ngrams, depth), ngram_responses, buckets
        )
    ]
    metric_columns = map(np.concatenate, [*zip(*word_metrics), *zip(*byte_metrics)])
    column_names = [column.split()[0] for column in _SCORES_SCHEMA.split(",")]
    return pa.table([block["doc_id"], block["held_out"], *metric_columns], column_names)


def score_texts(docs: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Each text is split into words on ASCII whitespace, with A-Z lowercased and an end-of-text token
    appended. `score` is the log10 probability of the bytes of the space-joined words and the end
    token, each conditioned on up to `depth` preceding bytes. `bits_per_byte` expresses this as a
    code length. `base_score` is the log10 probability under a unigram model with add-one smoothing.
    `n_tokens` is the text's token count, `n_known` is how many of those were seen in training, and
    `train_tokens` is the total training token count. Words are identified by 64-bit hashes.

    Null or empty texts contain only the end token, and long texts are not truncated. Every row is
    counted and scored, including duplicates and null IDs. A null `held_out` is treated as true.
    With no training rows, every byte costs 8 bits. Other columns are ignored.
    """
    if not _SUBTREE_DEPTH <= depth <= 7:
        raise InvalidInput(f"The depth must be from {_SUBTREE_DEPTH} to 7 bytes")
    buckets = bucket_count(docs, total_bytes(docs) / _BYTES_PER_KEY)
    flagged_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    blocks = flagged_docs.mapInArrow(
        partial(_make_blocks, depth, buckets),
        "block bigint, bucket int, documents binary, words binary, grams binary",
    )
    blocks = staged(blocks, "blocks")
    compressed_docs, word_counts, ngram_counts = (
        blocks.selectExpr("block", "bucket", f"{kind} AS records").dropna()
        for kind in _CONTENT_KINDS
    )

    word_totals = apply_per_group(
        "bucket",
        word_counts,
        _aggregate_word_counts,
        f"{PACKED_SCHEMA}, tokens double, types bigint",
    )
    word_model, ngram_model = run_concurrently(
        docs.sparkSession,
        lambda: staged(word_totals, "word-counts"),
        lambda: _build_ngram_model(ngram_counts, depth, buckets),
    )
    train_tokens, vocab_size = (
        int(n or 0) for n in word_model.agg(F.sum("tokens"), F.sum("types")).first()
    )

    scoring_inputs = compressed_docs.withColumn("kind", F.lit("documents"))
    for kind, requests, model in zip(
        _TOKEN_KINDS, (word_counts, ngram_counts), (word_model, ngram_model)
    ):
        cogrouped = requests.groupBy("bucket").cogroup(
            model.toDF(*model.columns).groupBy("bucket")
        )
        responses = cogrouped.applyInArrow(
            _lookup_model_values, f"block bigint, {PACKED_SCHEMA}"
        )
        scoring_inputs = scoring_inputs.union(responses.withColumn("kind", F.lit(kind)))
    scored = apply_per_group(
        "block", scoring_inputs, partial(_score_block, depth, buckets), _SCORES_SCHEMA
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(train_tokens + vocab_size + 1)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.expr("-score * log2(10) / n_bytes AS bits_per_byte"),
    )
