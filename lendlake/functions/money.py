"""Exact money arithmetic.

Amounts are parsed directly to decimals, so sums don't depend on how the rows are partitioned.
For large shuffles and window operations they are represented as integer cents, which Spark sums
much faster than high-precision decimals. They are cast to doubles only when a result is
published.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(14,2)"

_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"


def _strip_commas(text: Column | str) -> Column:
    return F.replace(text, F.lit(","))


def is_money(text: Column | str) -> Column:
    """Check for an amount with up to 12 integer digits and 2 decimal places, ignoring commas."""
    return _strip_commas(text).rlike(_AMOUNT_PATTERN)


def to_money(text: Column) -> Column:
    """Cast text already validated by `is_money` to a decimal. Empty text becomes null."""
    return F.when(text != "", _strip_commas(text).try_cast(AMOUNT_TYPE))


def parse_money(text: Column) -> Column:
    """Parse text as a decimal amount, returning null if it is invalid."""
    return F.when(is_money(text), _strip_commas(text).try_cast(AMOUNT_TYPE))


def positive_or_null(col_name: str) -> Column:
    """Null out non-positive values. Reversals and zeros are neither revenue nor spending."""
    amount = F.col(col_name)
    return F.when(amount > 0, amount)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts in rows matching `where`, returning 0 if there are none."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return F.coalesce(F.sum(amount), F.lit(0))


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents * Decimal("0.01")


def divide_cents(cents: Column, count: Column) -> Column:
    """Return `cents / count` in whole cents, rounding half away from zero. Null if `count` <= 0."""
    half_count = F.shiftright(count, 1)
    adjusted_cents = F.when(cents < 0, cents - half_count).otherwise(cents + half_count)
    return F.when(count > 0, F.call_function("div", adjusted_cents, count))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding; return null for a zero divisor. Adding 0.0 normalizes -0.0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def round_down(amount: Column, unit: Column) -> Column:
    """Round toward zero to a multiple of `unit`. Return null unless `unit` is positive."""
    return F.when(unit > 0, amount - amount % unit)


def least_or_null(a: Column, b: Column) -> Column:
    """Like `least`, but propagates nulls so that a cap never replaces a missing value."""
    return F.when(a <= b, a).when(a > b, b)


def greatest_or_null(a: Column, b: Column) -> Column:
    """Like `greatest`, but propagates nulls."""
    return F.when(a >= b, a).when(a < b, b)


def format_dollars(amount: Column | str) -> Column:
    """Format as `$1,234.50` or `$-7.00`, regardless of locale."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type that downstream consumers expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
