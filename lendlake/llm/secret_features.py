"""Candidate detection and feature extraction for the secret classifier."""

import math
import re
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

CONTEXT_CHARACTERS = 48

# The patterns deliberately favour recall. When matches overlap, the one that starts first is kept.
_KEY_BLOCK = r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}(?:[^-]++|-(?!-))*+(?:-{5}END [A-Z ]+-{5})?)"
_URL_PASSWORD = r"://[^\s:/@]{1,64}:([^\s@/]{4,})@"
_ASSIGNED_VALUE = r"""[:=](?!//)[=>]?[ \t]{0,8}["'`]?((?:[^\s"'`,;&]|&(?!\w+=)){6,}+)"""
_LONG_TOKEN = (
    r"(?<![\w+/-])([A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+={0,2})(?!\w)"
)
_CANDIDATE_PATTERNS = list(
    map(re.compile, [_KEY_BLOCK, _URL_PASSWORD, _ASSIGNED_VALUE, _LONG_TOKEN])
)

# Keywords near a value that suggest a secret, a harmless identifier, or an example value.
_KEYWORD_PATTERNS = [
    re.compile(
        r"pass(?:word|wd|phrase)|pwd|secret|token|key|auth(?!or\b)|bearer|credential"
    ),
    re.compile(
        r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|(?<![a-z])id\b|version|integrity"
    ),
    re.compile(
        r"example|sample|dummy|placeholder|your[_-]|change_?me|redacted|xxxx|\*\*\*\*"
    ),
]
# Parts of a path that suggest tests and documentation, configuration, or generated files.
_PATH_PATTERNS = [
    re.compile(r"test|fixture|example|sample|docs?/|readme"),
    re.compile(r"\.env|config|settings|secret|credential|deploy|\.pem"),
    re.compile(r"lock|\.sum|\.log|vendor/|\.min\."),
]
# Syntax that immediately precedes an assigned value, a quoted value, or a URL password.
_SYNTAX_PATTERNS = [
    re.compile(r"[:=>]\s*[\"'`]?\Z"),
    re.compile(r"[\"'`]\Z"),
    re.compile(r"://[^\s/]*:\Z"),
]
# A variable reference, template placeholder or function call instead of a literal value.
_PLACEHOLDER_PATTERN = re.compile(r"\$[A-Z_]+|[$\w.]*+[(<{\[].*[)>}\]]")
_LAST_WORD_PATTERN = re.compile(r"\W*([\w-]*)")

_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_lowercase
    + string.ascii_uppercase
    + string.digits
    + string.punctuation,
    "a" * 26 + "A" * 26 + "0" * 10 + "." * len(string.punctuation),
)


class Candidate(NamedTuple):
    """A potential secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield (offset, candidate) for key blocks, URL passwords, assigned values and long tokens."""
    spans = (
        m.span(1) for pattern in _CANDIDATE_PATTERNS for m in pattern.finditer(text)
    )
    prev_end = 0
    for start, end in sorted(spans, key=lambda span: span[0]):
        if prev_end <= start < end:
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + CONTEXT_CHARACTERS]
            yield start, Candidate(text[start:end], before, after, path)
            prev_end = end


class Dictionary:
    """A substring matcher and byte bigram model built from a lowercase vocabulary."""

    def __init__(self, words: Sequence[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            self._automaton.add_word(word)
        self._automaton.make_automaton()
        encoded = np.frombuffer(" ".join(words).encode(), np.uint8)
        counts = np.full((256, 256), 0.1)
        np.add.at(counts, (encoded[:-1], encoded[1:]), 1)
        self._surprise = np.log2(counts.sum(axis=1, keepdims=True) / counts).tolist()

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        covered = bytearray(len(value))
        for last_idx, length in (
            self._automaton.iter(value) if len(self._automaton) else ()
        ):
            covered[last_idx + 1 - length : last_idx + 1] = b"\1" * length
        return covered.count(1) / len(value)

    def surprise(self, value: str) -> float:
        """Return the mean surprisal under the bigram model, in bits per byte."""
        data = value.encode()
        return math.fsum([self._surprise[a][b] for a, b in pairwise(data)]) / len(data)


def features(candidate: Candidate, dictionary: Dictionary) -> list[float]:
    """Extract length, character transition, dictionary coverage, path and context features."""
    length = len(candidate.value)
    char_classes = candidate.value.translate(_CHAR_CLASS_TABLE)
    value, before, after, path = map(str.lower, candidate)
    preceding_word = _LAST_WORD_PATTERN.match(before[::-1])[1][::-1]
    contexts = preceding_word, f"{before} {after}", value
    return [
        length,
        sum(map(str.__ne__, char_classes, char_classes[1:])) / length,
        sum(map(str.__eq__, value, value[1:])) / length,
        *(char_classes.count(char_class) / length for char_class in "aA0."),
        len(set(value)),
        bool(_PLACEHOLDER_PATTERN.fullmatch(candidate.value)),
        dictionary.surprise(value),
        dictionary.coverage(value),
        *(bool(pattern.search(path)) for pattern in _PATH_PATTERNS),
        *(bool(pattern.search(before)) for pattern in _SYNTAX_PATTERNS),
        *(
            bool(pattern.search(context))
            for context in contexts
            for pattern in _KEYWORD_PATTERNS
        ),
    ]
