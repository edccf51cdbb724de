"""Align records with varying schemas into one table.

The CSV and JSON readers both produce *records*: rows with a `values` array and a `layout` that maps
each column to its index in that array. A layout is computed once per document and stored on each
row, so no pass over the data is needed to infer a common schema, however many layouts there are.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import quoted
from lendlake.plans.barriers import bind_once
from lendlake.schemas import EXTRAS


def build_column_layout(names: Column, columns: Sequence[str]) -> Column:
    """Map each of `columns`, and any extra column name, to its index in `names`.

    The index is null for a missing column. For duplicate names, the last occurrence is used.
    """
    expected_names = F.expr(f"array({', '.join(map(repr, columns))})")

    def build_layout(reversed_names: Column) -> Column:
        def last_index_of(name: Column) -> Column:
            position_from_end = F.array_position(reversed_names, name).cast("int")
            return F.when(
                position_from_end > 0, F.array_size(reversed_names) - position_from_end
            )

        extra_names = F.array_except(reversed_names, expected_names)
        return F.struct(
            F.transform(expected_names, last_index_of).alias("places"),
            F.map_from_arrays(
                extra_names, F.transform(extra_names, last_index_of)
            ).alias("unlisted"),
        )

    return bind_once(F.reverse(names), build_layout)


def value_at(place: Column) -> Column:
    return F.get("values", place)


def align_columns(
    records: DataFrame, columns: Sequence[str], clean: Callable[[Column], Column]
) -> DataFrame:
    """Expand records into their layout's columns and collect other values in the `extras` map.

    `clean` is applied to each value. Columns that the caller has already derived are preserved.
    """
    # Use one loop over the indices, because cleaning each column separately would generate a method
    # too large for the JVM to compile.
    cleaned_values = F.transform(F.transform("layout.places", value_at), clean)
    extras = F.transform_values(
        "layout.unlisted", lambda _, place: clean(value_at(place))
    )
    passthrough_columns = [
        name for name in records.columns if name not in ("layout", "values")
    ]
    column_exprs = (
        f"_listed[{i}] AS {name}"
        for i, name in enumerate(columns)
        if name not in passthrough_columns
    )
    return records.withColumns({"_listed": cleaned_values, EXTRAS: extras}).selectExpr(
        *map(quoted, passthrough_columns), *column_exprs, EXTRAS
    )
