"""Byte-level BPE vocabularies, and cutting texts into chunks that tokenize independently.

A corpus repeats its words endlessly, so the operators tokenize each distinct chunk once. A cut is
made only where the byte-level split pattern is sure to cut as well, whatever surrounds the place.
The vocabulary's own pre-tokenizer does the rest inside each chunk.
"""

import json
import os
import re
import string
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lendlake.errors import InvalidInput
from lendlake.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
)
from lendlake.llm.words import EncodedWords, iter_text_slices

# Kinds of byte, as bits. A solid byte starts a character that surely isn't white space.
_BLANK = 1
_SOLID = 2
_ALPHANUMERIC = 4
_PUNCTUATION = 8
# The first bytes in UTF-8 of all white space beyond ASCII.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_CHUNKS_PER_TEXT, _TEXTS_PER_CALL = 64, 256


def _build_byte_classes() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[ord("!") :] = _SOLID
    kinds[_MULTIBYTE_SPACE_LEAD_BYTES] = 0
    kinds[list(string.whitespace.encode())] = _BLANK
    kinds[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
    kinds[list(string.punctuation.encode())] |= _PUNCTUATION
    return kinds


_BYTE_CLASSES = _build_byte_classes()


class Vocabulary(NamedTuple):
    """The text of a `tokenizers` file, and a pattern for its added tokens."""

    definition: str
    added_tokens: re.Pattern[bytes]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a `tokenizers` JSON file. Only the submitting machine needs to have it."""
    definition = Path(path).read_text("utf-8")
    parts = json.loads(definition)
    model = parts["model"]
    splitter = parts["pre_tokenizer"] or {}
    added = parts["added_tokens"]
    extras = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or parts["normalizer"]
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(map(model.get, extras))
        or any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(" " in token["content"] for token in added)
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        raise InvalidInput(f"{path} is not a plain byte-level BPE vocabulary")
    longest_first = sorted(
        (token["content"].encode() for token in added), key=len, reverse=True
    )
    return Vocabulary(
        definition, re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    )


def _find_chunk_bounds(
    data: np.ndarray, bounds: np.ndarray, added_tokens: re.Pattern[bytes]
) -> np.ndarray:
    """The bounds of the chunks. An added token is a chunk of its own."""
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = True
    kinds = _BYTE_CLASSES.take(data)
    for start, end in pairwise(bounds.tolist()):
        for token in added_tokens.finditer(data.data, start, end):
            is_cut[list(token.span())] = True
            kinds[token.start() : token.end()] = 0

    this, following = kinds[:-1], kinds[1:]
    # The last white space before a word leaves its run: a space to join the word, others alone.
    last_blank = (this == _BLANK) & (following & _SOLID > 0) & ~is_cut[1:-1]
    is_cut[:-2] |= last_blank
    is_cut[1:-1] |= last_blank & (data[:-1] != ord(" "))
    is_cut[1:-1] |= (this & _ALPHANUMERIC > 0) & (following & _PUNCTUATION > 0)
    return np.flatnonzero(is_cut)


def split_chunks(texts: pa.Array, vocabulary: Vocabulary) -> EncodedWords:
    """Cut texts so that their tokens are those of their chunks, one after another."""
    chunks, counts = [], []
    for part in iter_text_slices(texts):
        data, bounds = flatten_bytes(texts[part])
        cuts = _find_chunk_bounds(data, bounds, vocabulary.added_tokens)
        chunks.append(to_binary_array(data, cuts))
        counts.append(np.diff(np.searchsorted(cuts, bounds)))
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    # The hash table was several times the size of the result.
    chunks.clear()
    pa.default_memory_pool().release_unused()
    distinct = encoded.dictionary.cast(pa.string())
    return EncodedWords(
        distinct, encoded.indices.to_numpy(), lengths_to_bounds(np.concatenate(counts))
    )


class ChunkEncoder:
    """Turns chunks into ids with the `tokenizers` library, inside a task."""

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype):
        # A task has one core, so the library mustn't start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self._token_bytes[list(tokens.values())] = list(map(len, tokens))
        for token_id, added in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added.content.encode())

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Each chunk's ids.

        The library is slow on tiny texts. A chunk that starts with a space and a word tokenizes
        alike after any other, so such chunks are strung together, and their ids parted by length.
        """
        data, bounds = flatten_bytes(chunks)
        starts = bounds[:-1]
        second = data.take(bounds[:-1] + 1, mode="clip")
        can_follow = (data[starts] == ord(" ")) & (_BYTE_CLASSES[second] & _SOLID > 0)
        can_follow[np.diff(bounds) < 2] = can_follow[::_CHUNKS_PER_TEXT] = False
        texts = to_binary_array(data, np.append(starts[~can_follow], len(data))).cast(
            pa.string()
        )

        ids = [np.zeros(0, self._id_type)]
        for some in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encoded), self._id_type)
            )
        ids = np.concatenate(ids)
        return to_list_array(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )
