"""Select the rows of a batch to merge into silver and the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.plans.joins import (
    estimate_key_counts,
    prefilter_multivalued_keys,
    prefilter_by_keys,
    salted_join,
    sparse_join,
    anti_join_keys,
)
from lendlake.plans.sizes import fits_broadcast, with_known_size
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY, PENDING, TRANSACTION_KEY


def merge_transactions(
    silver: DataFrame, batch: DataFrame, applications: DataFrame | None = None
) -> DataFrame:
    """Return the rows an insert-only merge adds: all batch rows whose key is not in silver.

    Passing the batch's `applications` avoids an extra scan of the batch.
    """
    candidate_rows = prefilter_by_keys(
        silver, batch if applications is None else applications, APPLICATION_KEY
    )
    existing_keys = candidate_rows.select(TRANSACTION_KEY).distinct()
    return anti_join_keys(
        batch, with_known_size(existing_keys, "stored-keys"), TRANSACTION_KEY
    )


def pending_applications(df: DataFrame) -> DataFrame:
    """Build a pending ledger row for each distinct application."""
    return (
        df.select(APPLICATION_KEY)
        .na.fill("")
        .distinct()
        .withColumn("status", F.lit(PENDING))
    )


def merge_ledger(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the ledger rows to insert for a batch. Existing applications keep their status."""
    pending = pending_applications(batch)
    return pending.join(
        prefilter_by_keys(ledger, pending, APPLICATION_KEY),
        APPLICATION_KEY,
        "left_anti",
    )


def applications_by_load(batches: DataFrame) -> DataFrame:
    """Return the distinct combinations of application key and `batch_no`."""
    return batches.select(*APPLICATION_KEY, "batch_no").distinct()


def _keys_in_multiple_loads(
    batches: DataFrame, *aggregates: Column, applications: DataFrame | None = None
) -> DataFrame:
    """Return keys that occur in multiple batches, with the earliest batch as `kept_batch_no`."""
    first_batch = F.min("batch_no")
    last_batch = F.max("batch_no")
    return (
        prefilter_multivalued_keys(batches, APPLICATION_KEY, "batch_no", applications)
        .groupBy(TRANSACTION_KEY)
        .agg(
            first_batch.alias("kept_batch_no"),
            last_batch.alias("last_batch_no"),
            *aggregates
        )
        .filter(F.col("last_batch_no") > F.col("kept_batch_no"))
        .drop("last_batch_no")
    )


def collapse_loads(
    batches: DataFrame, applications: DataFrame | None = None
) -> DataFrame:
    """Deduplicate across cleaned batches so that one merge equals merging them sequentially.

    Each key keeps the rows from its lowest `batch_no`, so a backlog needs one pass over silver.
    Passing the result of `applications_by_load` avoids an extra scan of the batches.
    """
    # Wrap `batch_no` in a struct so that a null batch number also identifies a batch.
    join_keys = [*TRANSACTION_KEY, "_load"]
    batches = batches.withColumn("_load", F.struct("batch_no"))
    duplicate_keys = (
        _keys_in_multiple_loads(
            batches, F.collect_set("_load").alias("_loads"), applications=applications
        )
        .withColumn("_load", F.explode("_loads"))
        .filter("_load.batch_no IS DISTINCT FROM kept_batch_no")
        .select(join_keys)
    )
    return anti_join_keys(
        batches, with_known_size(duplicate_keys, "relanded-keys"), join_keys
    ).drop("_load")


def with_first_batch(batch: DataFrame, history: DataFrame | None) -> DataFrame:
    """Add `first_batch_no`: the batch in which a row's key was first seen."""
    if history is None:
        return batch.withColumn("first_batch_no", F.col("batch_no"))
    if "first_batch_no" not in history.columns:
        history = with_first_batch(history, None)
    key_counts = estimate_key_counts(batch, TRANSACTION_KEY, APPLICATION_KEY)
    if not fits_broadcast(history.select(APPLICATION_KEY)):
        # Scan the batch once to find both the applications to look up and the keys to salt.
        key_counts = with_known_size(key_counts, "load-keys")
    first_seen = (
        prefilter_by_keys(history, key_counts, APPLICATION_KEY)
        .groupBy(TRANSACTION_KEY)
        .agg(F.min(F.coalesce("first_batch_no", "batch_no")).alias("first_batch_no"))
        .transform(with_known_size, "stored-keys")
    )
    return sparse_join(
        batch, first_seen, TRANSACTION_KEY, "left", key_counts
    ).withColumn("first_batch_no", F.least("first_batch_no", "batch_no"))


def merge_losses(bronze: DataFrame) -> DataFrame:
    """Return rows dropped by the insert-only merge that have no equivalent in silver.

    The merge key excludes account and amount, so a corrected amount, or a transaction with the same
    description on another account, is treated as a duplicate if it arrives in a later batch.
    """
    account_key = [*TRANSACTION_KEY, "account_number"]
    full_key = [*account_key, "withdrawals", "deposits"]
    transactions = bronze.select("seq", "batch_no", *full_key).na.fill("")
    duplicate_keys = with_known_size(
        _keys_in_multiple_loads(transactions), "relanded-keys"
    )
    # Few keys occur in multiple batches. Stage their rows, which are used three times below.
    candidate_rows = staged(
        sparse_join(transactions, duplicate_keys, TRANSACTION_KEY), "relanded"
    )

    is_inserted = F.col("batch_no") == F.col("kept_batch_no")
    inserted = candidate_rows.filter(is_inserted)
    dropped = salted_join(
        candidate_rows.filter(~is_inserted),
        inserted.select(full_key).distinct(),
        full_key,
        "left_anti",
    )
    inserted_accounts = (
        inserted.select(account_key)
        .distinct()
        .withColumn("reason", F.lit("amount_changed"))
    )
    return (
        salted_join(dropped, inserted_accounts, account_key, "left")
        .na.fill("other_account", ["reason"])
        .select("seq", "batch_no", "kept_batch_no", *full_key, "reason")
    )
