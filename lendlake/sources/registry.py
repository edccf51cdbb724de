"""Read and write the account registry as JSON documents, each with an `accounts` list.

Order matters because the first entry for an account number takes precedence. Entries are ordered
by document path, then by position in the document's list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.json_text import is_json
from lendlake.plans.ordering import number_rows
from lendlake.sources.folders import glob_paths

REGISTRY_DOCUMENT_SCHEMA = """
    accounts array<struct<
        Id string, AccountNumber string, Type string, Balance struct<Current double>,
        Holder struct<Name string, Email string>, Institution string, statementFile string
    >>
"""


def write_account_registry(
    accounts: DataFrame, folder: str, per_document: int = 1000
) -> None:
    """Write the registry table as JSON documents of consecutive entries, one document per file."""
    entry = F.expr("""struct(
            account_id AS Id, account_number AS AccountNumber, account_type AS Type,
            CAST(balance AS struct<Current double>) AS Balance,
            CAST(holder AS struct<Name string, Email string>) AS Holder,
            institution AS Institution, statement_file AS statementFile
        )""")
    document_id = F.format_string("%012d", F.expr(f"(place - 1) div {per_document:d}"))
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", entry.alias("entry")))
    )
    (
        number_rows(accounts, ["entry_no"], "place")
        .groupBy(document_id.alias("document"))
        .agg(sorted_entries["entry"].alias("accounts"))
        .write.partitionBy("document")
        .json(folder)
    )


def read_registry_documents(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files or folders into one row per document: `path`, `accounts` and `problem`.

    A nonexistent path is flagged `missing`, and a document without a parseable list `malformed`.
    Neither raises an error; `accounts` is null in those rows.
    """
    existing_paths = [path for path in paths if glob_paths(spark, path)]
    accounts = F.when(
        is_json("value"), F.from_json("value", REGISTRY_DOCUMENT_SCHEMA)["accounts"]
    )
    documents = (
        spark.read.text(existing_paths, wholetext=True, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("path"), accounts.alias("accounts"))
        .withColumn("problem", F.when(F.col("accounts").isNull(), "malformed"))
    )
    missing_rows = [(path, "missing") for path in paths if path not in existing_paths]
    if not missing_rows:
        return documents
    missing_documents = spark.createDataFrame(
        missing_rows, "path string, problem string"
    )
    return documents.unionByName(missing_documents, allowMissingColumns=True)


def get_registry_errors(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("problem").isNotNull()).select("path", "problem")


def read_account_registry(documents: DataFrame) -> DataFrame:
    """Flatten the documents into the registry table, numbering entries from 1 in `entry_no`."""
    entries = documents.select("path", F.posexplode("accounts").alias("index", "entry"))
    return number_rows(entries, ["path", "index"], "entry_no").selectExpr(
        "entry_no",
        "entry.Id AS account_id",
        "entry.AccountNumber AS account_number",
        "entry.Type AS account_type",
        "CAST(entry.Balance AS struct<current double>) AS balance",
        "CAST(entry.Holder AS struct<name string, email string>) AS holder",
        "entry.Institution AS institution",
        "entry.statementFile AS statement_file",
    )
