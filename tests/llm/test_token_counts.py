import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlake.errors import InvalidInput
from lendlake.llm import queries
from lendlake.llm.token_counts import count_bpe_tokens, count_tokens, build_merge_ranks
from lendlake.llm.vocabulary import ChunkEncoder, load_vocabulary, split_chunks
from tests.llm.support import make_corpus, make_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, collect_sorted_values

VOCABULARY_PATH = queries.vocabulary_path()
VOCABULARY = load_vocabulary(VOCABULARY_PATH)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = ChunkEncoder(VOCABULARY, np.dtype("u2"))
RANKS = build_merge_ranks(VOCABULARY)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,-<|>é東🙂«…1sa",
    "'ll",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["<|endof", "text|>"]
texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


def encode_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_chunking_preserves_tokens(batch: list[str]) -> None:
    chunks = split_chunks(pa.array(batch), VOCABULARY)
    chunk_texts = chunks.distinct.take(chunks.places).to_pylist()
    encoded = ENCODER.encode(chunks.distinct).take(chunks.places).to_pylist()
    assert encoded == [encode_reference(chunk) for chunk in chunk_texts]
    for text, start, end in zip(batch, chunks.bounds, chunks.bounds[1:]):
        assert [
            token
            for chunk in chunk_texts[start:end]
            for token in encode_reference(chunk)
        ] == encode_reference(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(texts, min_size=1, max_size=4))
def test_chunking_preserves_tokens(batch):
    assert_chunking_preserves_tokens(batch)


def test_added_token_does_not_span_two_texts():
    assert_chunking_preserves_tokens(["a <|endof", "text|>. b"])


@settings(max_examples=500, deadline=None)
@given(st.text("aaanet", max_size=60))
def test_bpe_token_count_matches_reference_tokenizer(piece):
    assert count_bpe_tokens(piece, RANKS) == len(
        REFERENCE_TOKENIZER.model.tokenize(piece)
    )


def test_counts_all_bytes_and_tokens_in_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "one  <|endoftext|> two's\n\nthree")]
    actual = collect_sorted_values(
        count_tokens(make_corpus(rows), VOCABULARY_PATH),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert Counter(actual) == Counter(
        (doc_id, len((text or "").encode()), len(encode_reference(text)))
        for doc_id, text in rows
    )


def test_empty_table_returns_no_counts(spark):
    assert count_tokens(make_corpus([]), VOCABULARY_PATH).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(InvalidInput, match="byte-level"):
        load_vocabulary(
            os.path.join(os.path.dirname(VOCABULARY_PATH), "word_bpe_49k.json")
        )


def test_query_matches_reference_tokenizer_without_shuffle(spark, landed):
    counts_df = queries.token_counts(spark, landed.path)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_tokens": (n_tokens := len(encode_reference(doc["text"]))),
            "over_limit": n_tokens > 512,
        }
        for doc in landed.rows("documents")
    ]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_final_plan(counts_df)
