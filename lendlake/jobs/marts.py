"""Build and inspect the five mart tables that analysts query."""

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.money import decimals_to_doubles
from lendlake.operators import enrich
from lendlake.operators.cleaning import normalize_column_names, require_columns
from lendlake.operators.days import anchor_days, login_days, login_uses
from lendlake.operators.metrics import credit_metrics
from lendlake.operators.quality import profile_table
from lendlake.operators.series import Calendar, calendar_dimension, daily_transactions
from lendlake.plans.sizes import with_known_size
from lendlake.plans.staging import run_concurrently, staged
from lendlake.schemas import APPLICATION_KEY, STATEMENT_COLUMNS
from lendlake.sources.lake import Lake, Table

STAGING = "stg_transactions"
CALENDAR = "dim_calendar"
ENRICHED = "int_transactions_enriched"
DAILY = "fct_daily_transactions_by_customer"
METRICS = "fct_credit_metrics_by_customer"
MARTS = (STAGING, CALENDAR, ENRICHED, DAILY, METRICS)

_DATE_COLUMNS = {CALENDAR: "date_day", ENRICHED: "date", DAILY: "date"}


def get_mart_table(lake: Lake, name: str) -> Table:
    if name not in MARTS:
        raise ValueError(f"{name!r} is not one of the model tables {MARTS}")
    return lake.table(f"marts/{name}")


def get_day_summaries_table(lake: Lake) -> Table:
    """Return the `login_days` state table used to compute the metrics.

    A full refresh overwrites it; an incremental load adds to it.
    """
    return lake.table("state/login_days")


def stage_transactions(lake: Lake) -> DataFrame:
    """Read the current silver snapshot, with all columns, as the input to the marts."""
    return lake.silver.read()


def quarantine_invalid_rows(lake: Lake, df: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows excluded from the marts."""
    return lake.quarantine("transactions").replace(enrich.unreadable_rows(df))


def refresh_enriched(lake: Lake, silver: DataFrame) -> DataFrame:
    """Refresh only the enriched and quarantine tables."""

    def write_enriched() -> DataFrame:
        anchor_dates = staged(
            enrich.latest_date_by_login(enrich.cast_statement_types(silver)), "anchors"
        )
        return get_mart_table(lake, ENRICHED).replace(
            _build_enriched(silver, anchor_dates)
        )

    return run_concurrently(
        lake.spark, write_enriched, lambda: quarantine_invalid_rows(lake, silver)
    )[0]


def _build_enriched(silver: DataFrame, anchor_dates: DataFrame) -> DataFrame:
    return enrich.transactions_enriched(enrich.with_anchors(silver, anchor_dates))


def write_daily(
    lake: Lake, days_df: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    return get_mart_table(lake, DAILY).replace(daily_transactions(days_df, calendar))


def write_metrics(
    lake: Lake, days_df: DataFrame, calendar: Calendar = Calendar(), tag: str = ""
) -> DataFrame:
    return get_mart_table(lake, METRICS).replace(
        decimals_to_doubles(credit_metrics(days_df, calendar)), tag
    )


def _build_models(
    lake: Lake, staging: DataFrame, calendar: Calendar, refresh_id: str
) -> None:
    def write_derived_tables() -> None:
        summaries = login_days(staging).withColumn("load", F.lit(refresh_id))
        summaries = get_day_summaries_table(lake).replace(summaries, refresh_id)
        days_df = anchor_days(summaries)
        anchor_dates = enrich.latest_date_by_login(summaries)
        run_concurrently(
            lake.spark,
            lambda: write_daily(lake, days_df, calendar),
            lambda: write_metrics(lake, days_df, calendar, refresh_id),
            lambda: get_mart_table(lake, ENRICHED).replace(
                _build_enriched(staging, anchor_dates)
            ),
        )

    run_concurrently(
        lake.spark,
        write_derived_tables,
        lambda: get_mart_table(lake, CALENDAR).replace(
            calendar_dimension(lake.spark, calendar)
        ),
        lambda: quarantine_invalid_rows(lake, staging),
    )


def _new_refresh_id() -> str:
    """Generate an ID that tags staging, day summaries and metrics as built from the same rows."""
    return f"full-{uuid.uuid4().hex[:12]}"


def materialize_marts(
    lake: Lake, calendar: Calendar = Calendar()
) -> dict[str, DataFrame]:
    """Fully refresh all five marts from silver, register them as temp views and return them."""
    silver = stage_transactions(lake)
    refresh_id = _new_refresh_id()
    run_concurrently(
        lake.spark,
        lambda: _build_models(lake, silver, calendar, refresh_id),
        lambda: get_mart_table(lake, STAGING).replace(silver, refresh_id),
    )
    return register_views(read_marts(lake))


def adopt_silver(
    lake: Lake, path: str, file_format: str = "parquet", calendar: Calendar = Calendar()
) -> dict[str, DataFrame]:
    """Like `materialize_marts`, but read from an external silver table, which is not modified.

    If `seq` is missing, it is generated during staging, so same-day ties are broken arbitrarily.
    """
    silver = normalize_column_names(
        lake.spark.read.load(path, file_format, header=True)
    )
    require_columns(silver, STATEMENT_COLUMNS)
    if "seq" not in silver.columns:
        silver = silver.withColumn("seq", F.monotonically_increasing_id())
    refresh_id = _new_refresh_id()
    _build_models(
        lake,
        get_mart_table(lake, STAGING).replace(silver, refresh_id),
        calendar,
        refresh_id,
    )
    return register_views(read_marts(lake))


def read_marts(lake: Lake) -> dict[str, DataFrame]:
    return {
        name: get_mart_table(lake, name).read()
        for name in MARTS
        if get_mart_table(lake, name).exists()
    }


def build_lazy_marts(
    silver: DataFrame, calendar: Calendar = Calendar()
) -> dict[str, DataFrame]:
    """Build the five marts as lazy DataFrames over silver, materializing the day summaries once."""
    summaries = staged(login_days(silver), "login-days")
    login_usage = with_known_size(login_uses(summaries), "login-uses")
    days_df = anchor_days(summaries, login_usage)
    return {
        STAGING: silver,
        CALENDAR: calendar_dimension(silver.sparkSession, calendar),
        ENRICHED: _build_enriched(silver, enrich.latest_date_by_login(login_usage)),
        DAILY: daily_transactions(days_df, calendar),
        METRICS: decimals_to_doubles(credit_metrics(days_df, calendar)),
    }


def register_views(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each mart as a session-scoped temp view under its table name."""
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    return marts


def profile_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's data type and completeness, excluding the ingestion sequence `seq`."""
    profiles = (profile_table(df.drop("seq"), name) for name, df in marts.items())
    return reduce(DataFrame.union, profiles)


def summarize_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count and, where applicable, application count and date range."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        date_col = F.expr(f"date({_DATE_COLUMNS.get(name, 'NULL')})")
        key_cols = [column for column in APPLICATION_KEY if column in df.columns]
        return (
            df.groupBy(key_cols)
            .agg(
                F.count("*").alias("rows"),
                F.min(date_col).alias("first"),
                F.max(date_col).alias("last"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.zeroifnull(F.sum("rows")).alias("row_count"),
                F.when(F.lit(bool(key_cols)), F.count("*")).alias("application_count"),
                F.min("first").alias("first_date"),
                F.max("last").alias("last_date"),
            )
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in marts.items())
    )


def trace_applications(lake: Lake) -> DataFrame:
    """Return each application's row count per stored table, joined with its main metrics."""
    tables = {
        "staged_rows": get_mart_table(lake, STAGING),
        "enriched_rows": get_mart_table(lake, ENRICHED),
        "quarantined_rows": lake.quarantine("transactions"),
        "daily_rows": get_mart_table(lake, DAILY),
    }
    key_dfs = (
        table.read().select(*APPLICATION_KEY, F.lit(name).alias("table")).na.fill("")
        for name, table in tables.items()
    )
    count_exprs = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    metric_cols = [
        "revenue_total",
        "debits_total",
        "average_daily_balance",
        "average_weekly_revenue",
    ]
    metrics = (
        get_mart_table(lake, METRICS).read().select(*APPLICATION_KEY, *metric_cols)
    )
    row_counts = (
        reduce(DataFrame.union, key_dfs).groupBy(APPLICATION_KEY).agg(*count_exprs)
    )
    return row_counts.join(metrics, APPLICATION_KEY, "left")
