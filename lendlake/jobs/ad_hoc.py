"""Ad hoc SQL queries against the mart tables."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.jobs.marts import register_views
from lendlake.plans.staging import staged


@dataclass(frozen=True)
class QueryPreview:
    """The available table names, plus either the first `rows` of a query result or an `error`."""

    tables: list[str]
    rows: DataFrame | None = None
    error: str | None = None

    def rows_or_raise(self) -> DataFrame:
        if self.rows is None:
            raise InvalidInput(
                f"{self.error}\nThe tables are: {', '.join(self.tables)}"
            )
        return self.rows

    def rows_or_report(self, spark: SparkSession) -> DataFrame:
        if self.rows is not None:
            return self.rows
        schema = "error string, tables array<string>"
        return spark.createDataFrame([(self.error, self.tables)], schema)


def query_marts(
    spark: SparkSession, marts: dict[str, DataFrame], query: str, size: int = 10
) -> QueryPreview:
    """Preview a query's first rows, numbered by `position`. Query errors are returned, not raised.

    The query is wrapped in a subquery, which rules out statements that modify tables.
    """
    tables = list(register_views(marts))
    try:
        result_df = spark.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
        position = (F.monotonically_increasing_id() + 1).cast("int").alias("position")
        head_df = result_df.limit(size).coalesce(1).select(position, "*")
        # Staging executes the query, so data-dependent errors are caught here as well.
        # Query results can have duplicate column names, but stored tables can't.
        staged_df = staged(
            head_df.toDF(*(f"c{n}" for n in range(len(head_df.columns)))), "preview"
        )
        return QueryPreview(tables, rows=staged_df.toDF(*head_df.columns))
    except (PySparkException, Py4JJavaError) as exc:
        return QueryPreview(tables, error=str(exc))
