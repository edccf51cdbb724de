"""Parse and format CSV text stored in a column.

Spark's CSV reader matches columns across files by position, and reads files rather than column
values. Statements arrive inside tables and bundles, each with its own header, so they are parsed
with regexes instead. Repeated groups use possessive quantifiers, which keeps matching linear and
avoids stack overflows on long fields.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.plans.barriers import bind_once

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'"(?:[^"]+|"")*+"'
_AT_FIELD_START = rf"(?:(?<![^,\n])|(?<=\A{_BYTE_ORDER_MARK}))"
# A quote opens a quoted field only at the start of a field, and a CR ends a line only before an LF.
_RECORD = (
    rf'(?!\A{_BYTE_ORDER_MARK})(?:[^"\r\n]+|{_AT_FIELD_START}{_QUOTED}|"|\r(?!\n))++'
)
_UP_TO_SECOND_RECORD = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+{_RECORD}(?:\r?\n)++(?!\z)"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*)"


def records(text: Column | str) -> Column:
    """Split CSV text into records, header first, skipping empty lines and any byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the header record, or null if the text has no records."""
    return F.regexp_substr(text, F.lit(_RECORD))


def has_second_record(text: Column | str) -> Column:
    """Check whether a record follows the header, without scanning the remaining text."""
    return F.rlike(text, F.lit(_UP_TO_SECOND_RECORD))


def raw_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def has_value(field: Column) -> Column:
    """Check whether a raw field is non-empty. A quoted empty string counts as empty."""
    return ~field.isin("", '""')


def value_or_null(field: Column) -> Column:
    return F.when(has_value(field), unquoted(field))


def fields(record: Column) -> Column:
    """Split a record into field values, unquoted but otherwise unchanged."""
    return F.transform(raw_fields(record), unquoted)


def _quote_if_needed(value: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    needs_quoting = reduce(or_, map(value.contains, ',"\r\n'))
    return F.when(needs_quoting, quoted).otherwise(value)


def format_record(values: Column) -> Column:
    """Format a record with minimal quoting. Quote a single empty field to avoid a blank line."""
    joined = F.array_join(F.transform(values, _quote_if_needed), ",")
    return bind_once(joined, lambda line: F.when(line == "", '""').otherwise(line))
