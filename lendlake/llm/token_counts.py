"""Count BPE tokens by merging with a heap and a linked list, without producing token ids."""

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lendlake.llm.arrays import reduce_rows
from lendlake.llm.corpus import select_id_and_text
from lendlake.llm.vocabulary import Vocabulary, load_vocabulary, split_chunks
from lendlake.llm.words import rebatch

MergeRanks = dict[str, dict[str, int]]

# Each distinct chunk is tokenized once per batch of this size.
_SLICE_BYTES = 32 << 20


def build_merge_ranks(vocabulary: Vocabulary) -> MergeRanks:
    """Build a lookup of BPE merge ranks, keyed by left symbol and then by right symbol."""
    model = json.loads(vocabulary.definition)["model"]
    ranks: MergeRanks = {symbol: {} for symbol in model["vocab"]}
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks[left][right] = rank
    return ranks


def count_bpe_tokens(piece: str, ranks: MergeRanks) -> int:
    """Count the symbols left after all merges: the initial count minus the number of merges.

    The heap yields the lowest-ranked pair, leftmost first on ties. Entries are deleted lazily:
    an entry is stale if the pair now at its position has a different rank. This takes
    O(n log n) time for n symbols, so a very long word can't stall a task.
    """
    symbols: list[str | None] = [*piece, None]
    next_pos = list(range(1, len(piece) + 1))
    prev_pos = list(range(-1, len(piece)))
    heap = [
        (rank, pos)
        for pos, symbol in enumerate(piece)
        if (rank := ranks[symbol].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)

    num_merges = 0
    while heap:
        rank, pos = heappop(heap)
        left, right_pos = symbols[pos], next_pos[pos]
        if left is None or ranks[left].get(symbols[right_pos]) != rank:
            continue
        num_merges += 1
        merged = symbols[pos] = left + symbols[right_pos]
        symbols[right_pos] = None
        successor = next_pos[pos] = next_pos[right_pos]
        prev_pos[successor] = pos
        if (rank := ranks[merged].get(symbols[successor])) is not None:
            heappush(heap, (rank, pos))
        if pos and (rank := ranks[symbols[prev_pos[pos]]].get(merged)) is not None:
            heappush(heap, (rank, prev_pos[pos]))
    return len(piece) - num_merges


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using a byte-level BPE vocabulary.

    No special tokens are inserted, and an added token found in a text counts as one token. Null or
    empty texts have zero tokens, and long texts are never truncated. Every row gets a result,
    including duplicates and null ids. Other columns are ignored. No shuffle is required.
    """
    vocabulary = load_vocabulary(vocabulary_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranks = build_merge_ranks(vocabulary)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_chunk_tokens(chunk: str) -> int:
            if vocabulary.added_tokens.fullmatch(chunk.encode()):
                return 1
            return sum(
                [count_bpe_tokens(piece, ranks) for piece, _ in pre_tokenize(chunk)]
            )

        for batch in rebatch(batches, _SLICE_BYTES):
            chunks = split_chunks(batch["text"], vocabulary)
            distinct = chunks.distinct.to_numpy(zero_copy_only=False)
            counts = np.fromiter(
                map(count_chunk_tokens, distinct), np.int32, len(distinct)
            )
            totals = reduce_rows(np.add, counts[chunks.places], chunks.bounds)
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(totals, pa.int64())
            )

    sized_docs = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    return sized_docs.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
