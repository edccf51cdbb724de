import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlake.llm import queries
from lendlake.llm.hilbert import hilbert_keys
from lendlake.llm.packing import assemble_sequences, pack_along_curve
from tests.llm.support import (
    make_corpus,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_rows,
    settings,
    collect_sorted_values,
)

VOCABULARY_PATH = queries.vocabulary_path()
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
END = 1


def encode_reference(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, END]


def collect_in_stream_order(pieces_df) -> list[dict]:
    return sorted(
        collect_rows(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


def assert_contiguous(pieces: list[dict], sequence_length: int) -> None:
    position = 0
    for piece in pieces:
        assert divmod(position, sequence_length) == (
            piece["sequence_id"],
            piece["offset"],
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows() + [(n, generate_text(20, "copy")) for n in range(40)]
    with settings(spark, LARGE_DATA_SETTINGS):
        packed_df = pack_along_curve(
            make_corpus(rows), VOCABULARY_PATH, END, sequence_length=100
        )
        pieces = collect_in_stream_order(packed_df)
        sequences_df = assemble_sequences(packed_df)
        token_bytes = b"".join(
            ids for _, ids in collect_sorted_values(sequences_df, "sequence_id", "ids")
        )
    assert_contiguous(pieces, 100)
    assert token_bytes == b"".join(piece["ids"] for piece in pieces)
    assert [piece["curve_key"] for piece in pieces] == sorted(
        p["curve_key"] for p in pieces
    )

    token_ids = np.frombuffer(token_bytes, "<u4").tolist()
    unpacked_docs = Counter()
    for piece in (piece for piece in pieces if piece["start"] == 0):
        position = 100 * piece["sequence_id"] + piece["offset"]
        unpacked_docs[
            piece["doc_id"], *token_ids[position : position + piece["doc_tokens"]]
        ] += 1
    assert unpacked_docs == Counter(
        (doc_id, *encode_reference(text)) for doc_id, text in rows
    )


def test_packs_documents_by_topic_regardless_of_partitioning(spark):
    rows = [
        (n, " ".join(generate_words(5, n % 3) * 30 + generate_words(3, -n)))
        for n in range(90)
    ]
    pieces = collect_in_stream_order(
        pack_along_curve(make_corpus(rows), VOCABULARY_PATH, END)
    )
    assert sum(a["doc_id"] % 3 != b["doc_id"] % 3 for a, b in pairwise(pieces)) <= 6
    assert pieces == collect_in_stream_order(
        pack_along_curve(make_corpus(rows[::-1]).coalesce(1), VOCABULARY_PATH, END)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_along_curve(make_corpus([]), VOCABULARY_PATH, END).collect() == []


def test_query_assigns_each_token_to_exactly_one_piece(spark, landed):
    pieces = collect_in_stream_order(queries.packed_pieces(spark, landed.path))
    assert_contiguous(pieces, 2048)
    pieces_by_doc_id = defaultdict(list)
    for piece in pieces:
        pieces_by_doc_id[piece["doc_id"]].append(piece)
    for doc in landed.rows("documents"):
        token_ids = np.array(encode_reference(doc["text"]), "<u4")
        doc_offset = 0
        for piece in pieces_by_doc_id.pop(doc["doc_id"]):
            assert (piece["start"], piece["doc_tokens"]) == (doc_offset, len(token_ids))
            doc_offset += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[piece["start"] : doc_offset]
            )
        assert doc_offset == len(token_ids)
    assert not pieces_by_doc_id
