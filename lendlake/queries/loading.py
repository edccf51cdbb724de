"""Queries that ingest responses into bronze and load bronze into silver and the ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.jobs import ingest, transform
from lendlake.operators import ingestion, merge, quality
from lendlake.operators.cleaning import dedupe_transactions, fill_missing_by_type
from lendlake.operators.ledger import with_previous_status
from lendlake.plans.joins import salted_join
from lendlake.queries.inputs import Inputs, run_numbers
from lendlake.schemas import APPLICATION_KEY, INGESTED_COLUMNS
from lendlake.session import default_settings
from lendlake.sources.lake import Lake


def _replay_loads(
    bronze: DataFrame, process_batch: Callable[[DataFrame], None]
) -> None:
    """Process each bronze batch, oldest first. An empty table is treated as one empty batch."""
    spark = bronze.sparkSession
    batch_numbers = run_numbers(bronze, "batch_no")
    batches = [
        bronze.filter(F.col("batch_no") == number) for number in batch_numbers
    ] or [bronze]
    # Each batch is a contiguous range of the table and should have one input split per core.
    min_partitions = len(batches) * spark.sparkContext.defaultParallelism
    with default_settings(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    ):
        for batch in batches:
            process_batch(batch)


def split_off_last_load(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_latest_batch = F.col("batch_no") == bronze.agg(F.max("batch_no")).first()[0]
    return bronze.filter(~is_latest_batch), bronze.filter(is_latest_batch)


def silver_with_status(lake: Lake, *leading_cols: str) -> DataFrame:
    statuses = lake.ledger.read().selectExpr(
        *APPLICATION_KEY, "status AS ledger_status"
    )
    silver = salted_join(
        lake.silver.read(), statuses, APPLICATION_KEY, "left", wide=True
    )
    return silver.selectExpr(*leading_cols, *INGESTED_COLUMNS, "ledger_status")


def read_ingested_rows(lake: Lake, inputs: Inputs, *extra_cols: str) -> DataFrame:
    """Read ingested bronze rows. Return no rows if nothing was ingested and no table exists."""
    if lake.bronze.exists():
        df = lake.bronze.read()
    else:
        df = ingestion.account_transactions(
            inputs.accounts(), inputs.responses()
        ).limit(0)
    seq_cols = ["seq.entry_no", "seq.response_id", "seq.position"]
    return df.selectExpr(*seq_cols, *extra_cols, *INGESTED_COLUMNS)


def ingest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses for all registered accounts and return the bronze rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.ingest_statements(lake, inputs.accounts(), inputs.responses())
    return read_ingested_rows(lake, inputs)


def ingest_account_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered account's ingestion outcome, with the reason if it isn't loaded."""
    inputs = Inputs(spark, data_dir)
    return ingestion.account_outcomes(inputs.accounts(), inputs.responses())


def pending_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial ledger for a full rebuild, with every bronze application as PENDING."""
    return merge.pending_applications(Inputs(spark, data_dir).bronze())


def append_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest batch to the earlier batches and return the bronze table."""
    source_df = Inputs(spark, data_dir).bronze()
    lake = Lake.scratch(spark)
    for df in split_off_last_load(source_df):
        ingest.append_bronze(lake, df)
    return lake.bronze.read() if lake.bronze.exists() else source_df.limit(0)


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a bronze table's data and schema with its deduplicated rows and return it."""
    table = Lake.scratch(spark).bronze
    existing_df = table.replace(Inputs(spark, data_dir).bronze())
    return table.replace(dedupe_transactions(existing_df))


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that merging the latest batch inserts into silver."""
    history, latest_batch = split_off_last_load(
        fill_missing_by_type(Inputs(spark, data_dir).bronze())
    )
    return merge.merge_transactions(history, latest_batch)


def merge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that merging bronze inserts into the input ledger."""
    inputs = Inputs(spark, data_dir)
    return merge.merge_ledger(inputs.ledger(), inputs.bronze())


def transform_statements(
    spark: SparkSession, data_dir: str, write_mode: str = transform.MERGE
) -> DataFrame:
    """Transform all of bronze in a single run and return silver with ledger statuses."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    transform.transform_statements(lake, write_mode, inputs.bronze())
    return silver_with_status(lake, "seq")


def transform_statements_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and the ledger from all of bronze and return silver with ledger statuses."""
    return transform_statements(spark, data_dir, transform.OVERWRITE)


def transform_statements_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze batches incrementally and return silver with ledger statuses."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    _replay_loads(
        inputs.bronze(),
        lambda batch: transform.transform_statements(lake, bronze=batch),
    )
    return silver_with_status(lake, "seq", "batch_no")


def transform_restart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the last merge's writes, rerun the merge and return the ledger."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_ledger()
    history, latest_batch = split_off_last_load(inputs.bronze())
    transform.merge_backlog(lake, history)
    transform.merge_into_silver(lake, latest_batch)

    restarted_lake = Lake(spark, lake.root)
    transform.transform_statements(restarted_lake, bronze=latest_batch)
    silver_counts = restarted_lake.silver.read().groupBy(APPLICATION_KEY).count()
    return (
        with_previous_status(inputs.ledger(), restarted_lake.ledger.read())
        .join(silver_counts, APPLICATION_KEY, "left")
        .selectExpr(
            *APPLICATION_KEY,
            "status",
            "previous_status IS NULL AS is_new",
            "zeroifnull(count) AS silver_rows",
        )
    )


def check_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, merge all of bronze twice, and check that the second merge inserts no rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.ingest_statements(lake, inputs.accounts(), inputs.responses())

    def merge_all() -> dict[str, DataFrame]:
        if not lake.bronze.exists():
            return {"silver": spark.range(0), "ledger": spark.range(0)}
        transform.transform_statements(lake, bronze=lake.bronze.read())
        return {"silver": lake.silver.read(), "ledger": lake.ledger.read()}

    first_run = merge_all()
    return quality.check_idempotency(first_run, merge_all())


def upsert_silver_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into silver, replacing the rows it corrects, and return silver."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze()
    _replay_loads(bronze, lambda batch: transform.upsert_corrections(lake, batch))
    return lake.silver.read().selectExpr(
        "seq", "batch_no", "first_batch_no", *INGESTED_COLUMNS
    )


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-duplicate transactions that the insert-only merge drops."""
    return merge.merge_losses(Inputs(spark, data_dir).bronze())
