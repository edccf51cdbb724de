"""Helpers for building test tables and comparing results. All people and accounts are fictional."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake import schemas
from lendlake.functions.money import decimals_to_doubles
from lendlake.queries.definitions import definition
from lendlake.sources.lake import Table

NOON = datetime(2024, 3, 1, 12)

# Disable automatic broadcast joins and partition coalescing so small tables behave like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SCHEMAS = {
    "bronze_transactions": schemas.BRONZE_SCHEMA,
    "statement_responses": schemas.STATEMENT_RESPONSE_SCHEMA,
    "status_events": schemas.STATUS_EVENT_SCHEMA,
    "decision_responses": schemas.DECISION_REPLY_SCHEMA,
    "application_ledger": "email string, request_id string, status string",
    "statement_files": "file_name string, content string",
    "lookup_requests": "lookup_id bigint, kind string, lookup_key string",
    "transaction_feeds": """
        feed_id bigint, email string, fetched_at timestamp_ntz, http_status int, body string""",
    "statement_bundles": """
        bundle_id bigint, email string, statements array<struct<
            account_number string, account_type string, file_name string, content_base64 string
        >>""",
    "bank_accounts": """
        entry_no bigint, account_id string, account_number string, account_type string,
        balance struct<current double>, holder struct<name string, email string>,
        institution string, statement_file string""",
    "score_bands": """
        band_id bigint, policy string, factor string, lo double, hi double, label string,
        is_null_default boolean, score int""",
    "risk_tiers": """
        tier_id bigint, policy string, risk_tier string, lo double, hi double,
        capacity_pct decimal(5,4), debt_guardrail decimal(18,2), holdback_pct decimal(5,4),
        card_term_days int, length_multiplier_in_weeks int, repayment_frequency string,
        rounding_unit int""",
}


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame. `schema` is either a source table name or a DDL string."""
    return SparkSession.active().createDataFrame(_make_arrow_table(schema, rows))


def make_bronze_rows(*overrides: dict) -> list[dict]:
    """Build bronze rows in ingestion order. Rows share one application unless overridden."""
    defaults = {
        "batch_no": 1,
        "ingested_at": NOON,
        "email": "ada@shop.example",
        "request_id": "R1",
        "login_id": "L1",
        "account_number": "100",
        "date": "2024-01-15",
    }
    return [
        defaults | {"seq": seq} | override for seq, override in enumerate(overrides, 1)
    ]


def bronze(*overrides: dict) -> DataFrame:
    return make_df("bronze_transactions", make_bronze_rows(*overrides))


def seconds_later(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def collect_rows(df: DataFrame) -> list[dict]:
    return decimals_to_doubles(df).toArrow().to_pylist(maps_as_pydicts="strict")


def _sort_key(values: Iterable) -> list:
    return [(0, "") if value is None else (1, value) for value in values]


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = collect_rows(df.select(*columns))
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the DataFrame has the expected columns and rows, ignoring order."""
    actual = collect_rows(df)
    expected = list(expected)
    assert len(actual) == len(expected)
    float_columns = [
        name for name, dtype in df.dtypes if dtype.startswith(("double", "decimal"))
    ]
    exact_columns = [
        name
        for name, dtype in df.dtypes
        if name not in float_columns and "<" not in dtype
    ]

    # Floats may differ by rounding error, so they come last in the sort key.
    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: _sort_key(
                row[name] for name in exact_columns + float_columns
            ),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row.keys() == expected_row.keys()
            mismatches = {
                n: (actual_row[n], expected_row[n])
                for n in actual_row
                if not _values_equal(actual_row[n], expected_row[n])
            }
            assert not mismatches, f"(got, wanted) = {mismatches} in {actual_row}"


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def failing_writes_to(table: Table):
    """Simulate a job failure by raising OSError on writes to this table."""
    with mock.patch.object(table, "_write", side_effect=OSError("made-up outage")):
        yield


class DataFolder:
    """A folder of Parquet source tables, readable by Spark, by DuckDB and as Python rows."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def land(self, table: str, rows: Iterable[dict | tuple]) -> None:
        """Append rows to a table as a new Parquet file."""
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            _make_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )

    def defined(self, name: str) -> list[dict]:
        """Run the named SQL definition against these tables in DuckDB and return its rows."""
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
            return pa.table(connection.sql(definition(name))).to_pylist()
