"""Export results as CSV files that support lookup by customer.

Partitioning by email would create millions of small files. Customers are instead hashed into
buckets and sorted within them, so a lookup reads one bucket. Layout metadata is stored alongside.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.folders import read_text, write_text

_ROWS_PER_BUCKET = 250_000
# Spark's readers ignore file names that start with an underscore.
_LAYOUT_FILE = "_layout.json"

# Standard CSV, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ResultsExport:
    """The location, schema and bucket count of an export."""

    folder: str
    schema: StructType
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ResultsExport:
        """Open an existing export from its layout metadata."""
        layout = json.loads(read_text(spark, f"{folder}/{_LAYOUT_FILE}"))
        return cls(folder, StructType.fromJson(layout["schema"]), layout["buckets"])

    def bucket_of(self, email: Column) -> Column:
        return F.pmod(F.xxhash64(email), F.lit(self.buckets))

    def read(self, spark: SparkSession, email: str | None = None) -> DataFrame:
        """Read all rows, or one customer's. Empty fields become null, except in key columns."""
        read_schema = StructType(list(self.schema)).add("bucket", "long")
        rows = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
            self.folder, schema=read_schema
        )
        rows = rows.na.fill("", APPLICATION_KEY)
        if email is not None:
            rows = rows.filter(F.col("bucket") == self.bucket_of(F.lit(email)))
            rows = rows.filter(F.col("email") == email)
        return rows.drop("bucket")


def export_results_csv(
    results: DataFrame, folder: str, buckets: int | None = None
) -> ResultsExport:
    """Write results to a new folder. The default bucket count is derived from the row count."""
    if buckets is None:
        results = staged(results, "results")
        buckets = 1 + results.count() // _ROWS_PER_BUCKET
    export = ResultsExport(folder, results.schema, buckets)
    (
        results.withColumn("bucket", export.bucket_of(F.col("email")))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", *APPLICATION_KEY)
        .write.options(**_CSV_OPTIONS)
        .partitionBy("bucket")
        .csv(folder)
    )
    layout = json.dumps({"buckets": buckets, "schema": results.schema.jsonValue()})
    write_text(results.sparkSession, f"{folder}/{_LAYOUT_FILE}", layout)
    return export
