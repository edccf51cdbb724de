"""Statement bundles: a customer's CSV files, base64-encoded, in one download."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans.ordering import number_rows, number_rows_within_groups
from lendlake.sources.statement_csv import read_statement_csvs

# Bundles are written with one file per line. Only a bundle's first line has this prefix.
_BUNDLE_PREFIX = '{"Email":'
_FILE_LINE_PATTERN = (
    r'(?s)\A(?:\{"Email":"(?:[^"\\]++|\\.)*+","Statements":\[)?(.*)(?:,|\]\})\z'
)
# Number of consecutive bundle lines per block. A block is never split across tasks.
_BLOCK_LINES = 256

# Maps the JSON fields of a bundled file to their source columns.
_FILE_MEMBERS = {
    "AccountNumber": "account_number",
    "AccountType": "account_type",
    "FileName": "file_name",
    "Content_Base64": "content_base64",
}


def encode_content(text: Column | str) -> Column:
    """Encode UTF-8 text as single-line base64. Spark's built-in encoder wraps at 76 characters."""
    return F.replace(F.base64(F.encode(text, "UTF-8")), F.lit("\r\n"))


def decode_content(encoded: Column | str) -> Column:
    """Decode padded, optionally line-wrapped base64. Return null for invalid base64 or UTF-8."""
    unwrapped = F.replace(F.replace(encoded, F.lit("\r")), F.lit("\n"))
    is_base64 = (F.octet_length(unwrapped) % 4 == 0) & unwrapped.rlike(
        r"\A[A-Za-z0-9+/]*={0,2}\z"
    )
    return F.when(is_base64, F.try_validate_utf8(F.unbase64(unwrapped).cast("string")))


def _explode_bundle_files(bundles: DataFrame) -> DataFrame:
    offset = "files_before" if "files_before" in bundles.columns else "0"
    return (
        bundles.select("*", F.posexplode("statements").alias("n", "file"))
        .selectExpr(
            "bundle_id",
            f"{offset} + n + 1 AS file_no",
            "email AS bundle_email",
            "file.*",
        )
        .withColumn("content", decode_content("content_base64"))
    )


def find_undecodable_files(bundles: DataFrame) -> DataFrame:
    """Return the files that `decode_statement_bundles` can't decode, with their raw content."""
    return (
        _explode_bundle_files(bundles).filter(F.col("content").isNull()).drop("content")
    )


def decode_statement_bundles(bundles: DataFrame) -> DataFrame:
    """Return one row per record of each decodable file. A corrupt file doesn't affect the rest."""
    files = _explode_bundle_files(bundles)
    return read_statement_csvs(
        files.select("bundle_id", "file_no", "bundle_email", "file_name", "content")
    )


def write_bundles(exported_files: DataFrame, output_dir: str) -> None:
    """Write the files from `export_account_statements` as one JSON document per customer.

    Documents are stored sequentially across the part files, in file name order. No document is
    assembled in memory: each bundled file is one line, and a customer's first and last lines open
    and close the document. A document that is too large for one task spans multiple part files.
    """
    entries = exported_files.select("holder_email", "entry_no")
    positions = number_rows_within_groups(
        entries, ["holder_email"], ["entry_no"], "place"
    ).drop("holder_email")
    file_struct = F.struct(
        *(F.col(column).alias(field) for field, column in _FILE_MEMBERS.items())
    )
    empty_bundle = F.expr(
        "to_json(struct(holder_email AS Email, array() AS Statements))"
    )
    line = F.concat(
        F.when(F.col("place") == 1, F.rtrim(empty_bundle, F.lit("]}"))).otherwise(""),
        F.to_json(file_struct, {"ignoreNullFields": "false"}),
        F.when(F.col("place") == F.col("group_size"), "]}").otherwise(","),
    )
    (
        exported_files.join(positions, "entry_no")
        .repartitionByRange("holder_email", F.expr(f"(place - 1) div {_BLOCK_LINES}"))
        .sortWithinPartitions("holder_email", "place")
        .select(line)
        .write.text(output_dir)
    )


def _read_bundle_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each line in a bundle directory, adding the `bundle_id` and `email` of its document."""
    lines = spark.read.text(input_dir).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    sort_keys = ["path", "split_start", "row_no"]
    lines = number_rows(lines.toDF("value", *sort_keys), sort_keys, "line_no").drop(
        *sort_keys
    )
    starts = lines.filter(F.col("value").startswith(_BUNDLE_PREFIX)).selectExpr(
        "line_no AS first_line",
        "from_json(concat(substring_index(value, ',\"Statements\":[', 1), '}'), 'Email string')"
        ".Email AS email",
    )
    starts = number_rows(starts, ["first_line"], "bundle_id")
    ends = starts.selectExpr(
        "bundle_id - 1 AS bundle_id", "first_line - 1 AS last_line"
    )
    block_ids = F.expr(
        f"sequence(first_line div {_BLOCK_LINES}, last_line div {_BLOCK_LINES})"
    )
    line_ranges = starts.join(ends, "bundle_id", "left").na.fill(
        lines.count(), ["last_line"]
    )
    return (
        lines.withColumn("block", F.expr(f"line_no div {_BLOCK_LINES}"))
        .join(line_ranges.withColumn("block", F.explode(block_ids)), "block")
        .filter("line_no BETWEEN first_line AND last_line")
    )


def read_bundles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_bundles` into the schema that `decode_statement_bundles` expects.

    Returns one row per bundled file, with its zero-based offset in the bundle as `files_before`.
    """
    json_schema = ", ".join(f"{field} string" for field in _FILE_MEMBERS)
    struct_fields = ", ".join(f"{column} string" for column in _FILE_MEMBERS.values())
    file_struct = F.from_json(
        F.regexp_extract("value", _FILE_LINE_PATTERN, 1), json_schema
    )
    return _read_bundle_lines(spark, input_dir).select(
        "bundle_id",
        "email",
        F.expr("int(line_no - first_line) AS files_before"),
        F.array(file_struct.cast(f"struct<{struct_fields}>")).alias("statements"),
    )
