"""Strict JSON reading on top of `from_json`.

On its own `from_json` returns the readable part of a cut-off body, ignores trailing junk and
respells numbers (`100.00` becomes `100.0`). None of that is acceptable for bank data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Numbers are marked with a Unicode noncharacter. Should a text have it too, it is escaped there.
_NUMBER_MARKER = chr(0xFDD0)
_NUMBER_MARK, _ESCAPED_MARK = f"{_NUMBER_MARKER}#", f"{_NUMBER_MARKER}!"
_MARKER_IN_JSON = rf"{_NUMBER_MARKER}|\\u(?i:fdd0)"
_UP_TO_NEXT_MARKER = (
    rf"\G(?:[^\\{_NUMBER_MARKER}]++|(?!{_MARKER_IN_JSON})\\.)*+(?:{_MARKER_IN_JSON})"
)

_STRING = r'"(?:[^"\\]+|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]+)*+)({_NUMBER})(?=\s*+[,}}\]])'


def is_json(text: Column | str) -> Column:
    """Whether text is exactly one complete JSON value. Never null.

    The text is placed inside a list, whose second element the parser reaches only if the text
    ended where it should. It is tried both as an object's member and as a list's element, because
    a text can continue or close either of these, but not both. No member is asked for, so the
    parser skips rather than builds values.
    """

    def parses_between(before: str, after: str) -> Column:
        wrapped = F.concat(
            F.lit('[{"document":' + before), text, F.lit(after + "},{}]")
        )
        return F.array_size(
            F.from_json(wrapped, "array<struct<absent int>>", STRICT_JSON_OPTIONS)
        ).eqNullSafe(2)

    return parses_between("", "") & parses_between("[", "]")


def is_json_object(text: Column) -> Column:
    return text.rlike(r"\A\s*\{") & is_json(text)


def mark_numbers(text: Column | str) -> Column:
    """Turn each number of a JSON text into a string that starts with a mark.

    Read as text afterwards, a number keeps its spelling and can still be told from a string.
    """
    text = F.col(text) if isinstance(text, str) else text
    may_have_mark = (
        text.contains(_NUMBER_MARKER) | text.contains(r"\uf") | text.contains(r"\uF")
    )
    escaped = F.when(
        may_have_mark, F.regexp_replace(text, _UP_TO_NEXT_MARKER, "$0!")
    ).otherwise(text)
    return F.regexp_replace(escaped, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def as_written(value: Column) -> Column:
    """A string, number or key from a marked document as its text; a list or object as JSON."""
    unmarked = F.regexp_replace(
        value, rf'\A{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*)"', "$1"
    )
    restored = F.replace(unmarked, F.lit(_ESCAPED_MARK), F.lit(_NUMBER_MARKER))
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def parse_marked_number(value: Column) -> Column:
    """A value from a marked document as a double, or null if it wasn't a JSON number."""
    digits = F.substr(value, F.lit(len(_NUMBER_MARK) + 1))
    return F.when(value.startswith(_NUMBER_MARK), digits.try_cast("double"))
