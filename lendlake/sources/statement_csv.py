"""Parse statement CSV files, whose headers vary by bank.

Each file is one row with its full text in `content`. Parsing doesn't require a shuffle.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import csv_text
from lendlake.functions.text import column_name, or_empty
from lendlake.plans.barriers import with_computed_once
from lendlake.schemas import STATEMENT_COLUMNS
from lendlake.sources.folders import glob_paths
from lendlake.sources.records import align_columns, build_column_layout

_CSV_GLOB = "*.[cC][sS][vV]"


def list_hidden_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the `.csv` file names that Spark ignores because they start with `_` or `.`."""
    return [
        path.rpartition("/")[2]
        for path in glob_paths(spark, f"{folder}/[_.]{_CSV_GLOB}")
    ]


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_name` and `content` of each UTF-8 `.csv` file in a folder.

    Warns about any files found by `list_hidden_csv_files`.
    """
    if hidden_files := list_hidden_csv_files(spark, folder):
        warnings.warn(
            f"Rename these files, or they stay unread: {', '.join(hidden_files)}",
            stacklevel=2,
        )
    return spark.read.text(
        str(folder), wholetext=True, pathGlobFilter=_CSV_GLOB
    ).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("content"),
    )


def header() -> Column:
    """Return a file's raw column names, or null if the file is empty."""
    return csv_text.fields(csv_text.first_record("content"))


def has_data() -> Column:
    return csv_text.has_second_record("content")


def column_names() -> Column:
    """Return a file's normalized column names, or null if the file is empty."""
    return F.transform(header(), column_name)


def get_extra_columns(files: DataFrame) -> list[str]:
    """Return the normalized column names, across all files, that aren't statement columns."""
    names = files.select(F.explode(column_names()).alias("name")).distinct()
    return sorted(
        name for (name,) in names.collect() if name not in ["", *STATEMENT_COLUMNS]
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one record per data line, with `record_no` and the file's other columns.

    `values` holds the raw fields, and `layout` maps the statement columns to their indices.
    """
    lines = (
        files.withColumn(
            "layout", build_column_layout(column_names(), STATEMENT_COLUMNS)
        )
        .select(
            "*", F.posexplode(csv_text.records("content")).alias("record_no", "_line")
        )
        .filter(F.col("record_no") > 0)
    )
    return with_computed_once(lines, values=csv_text.raw_fields("_line")).drop(
        "content", "_line"
    )


def read_statement_csvs(files: DataFrame) -> DataFrame:
    """Parse all files into one table of string values, aligned by normalized column name."""
    return align_columns(
        split_records(files), STATEMENT_COLUMNS, csv_text.value_or_null
    )


def build_header_inventory(files: DataFrame) -> DataFrame:
    """List each distinct header with its normalized name. Unknown headers indicate schema drift."""
    normalized_name = column_name(F.col("raw_name"))
    return (
        files.select(
            "file_name", F.explode(F.array_distinct(header())).alias("raw_name")
        )
        .groupBy("raw_name")
        .agg(F.count("*").alias("file_count"), F.min("file_name").alias("first_file"))
        .select(
            "raw_name",
            normalized_name.alias("column_name"),
            normalized_name.isin(STATEMENT_COLUMNS).alias("is_known"),
            "file_count",
            "first_file",
        )
    )


def normalize_statement_csvs(files: DataFrame) -> DataFrame:
    """Normalize each file's `content` and add its `record_count`, dropping files without data.

    Output uses CRLF line endings and minimal quoting. Records are padded or cut to header width.
    """

    def normalize_record(values: Column) -> Column:
        aligned_values = F.transform("_header", lambda _, i: or_empty(F.get(values, i)))
        return F.concat(csv_text.format_record(aligned_values), F.lit("\r\n"))

    lines = F.transform(
        F.transform(csv_text.records("content"), csv_text.fields), normalize_record
    )
    record_count = F.array_size("_lines").cast("bigint") - 1
    return (
        with_computed_once(files.filter(has_data()), _header=header())
        .withColumn("_lines", lines)
        .withColumns(
            {"record_count": record_count, "content": F.array_join("_lines", "")}
        )
        .drop("_header", "_lines")
    )
