"""Transform bronze data into the silver table and the application ledger."""

from pyspark.sql import DataFrame

from lendlake.errors import InvalidInput
from lendlake.operators.cleaning import fill_missing_by_type, require_columns
from lendlake.operators.merge import (
    applications_by_load,
    collapse_loads,
    merge_ledger,
    merge_transactions,
    pending_applications,
    with_first_batch,
)
from lendlake.plans.sizes import with_known_size
from lendlake.plans.staging import run_concurrently
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake, Table

MERGE, OVERWRITE = "merge", "overwrite"
WRITE_MODES = (MERGE, OVERWRITE)

# A merge tags its writes with this prefix followed by the last bronze version it processed.
_PROGRESS_TAG = "through-bronze-"


def _clean_bronze(bronze: DataFrame) -> DataFrame:
    require_columns(bronze, APPLICATION_KEY)
    return fill_missing_by_type(bronze)


def merge_into_silver(
    lake: Lake, load: DataFrame, tag: str = "", applications: DataFrame | None = None
) -> None:
    """Insert rows whose key is not yet in silver. Existing rows are never updated."""
    transactions = _clean_bronze(load)
    if lake.silver.exists():
        transactions = merge_transactions(
            lake.silver.read(), transactions, applications
        )
    lake.silver.append(transactions, tag)


def merge_into_ledger(lake: Lake, load: DataFrame, tag: str = "") -> None:
    """Insert the load's new applications into the ledger as PENDING."""
    if lake.ledger.exists():
        lake.ledger.append(merge_ledger(lake.ledger.read(), load), tag)
    else:
        lake.ledger.append(pending_applications(load), tag)


def _get_last_merged_version(table: Table) -> int:
    tags = [tag for tag in table.tags() if tag.startswith(_PROGRESS_TAG)]
    return max((int(tag.removeprefix(_PROGRESS_TAG)) for tag in tags), default=0)


def _merge(lake: Lake, load: DataFrame, tag: str = "") -> None:
    # Update the ledger from the whole load, not just the rows new to silver, so that a retry
    # recovers from a failure after either write.
    applications = with_known_size(
        pending_applications(_clean_bronze(load)), "applications"
    )
    run_concurrently(
        lake.spark,
        lambda: merge_into_silver(lake, load, tag, applications),
        lambda: merge_into_ledger(lake, applications, tag),
    )


def _merge_new_bronze(lake: Lake) -> None:
    """Merge only unprocessed bronze versions, since merging earlier ones again is a no-op."""
    merged_version = min(
        _get_last_merged_version(lake.silver), _get_last_merged_version(lake.ledger)
    )
    latest_version = lake.bronze.version()
    if latest_version > merged_version:
        _merge(
            lake,
            lake.bronze.written_after(merged_version),
            f"{_PROGRESS_TAG}{latest_version}",
        )


def transform_statements(
    lake: Lake, write_mode: str = MERGE, bronze: DataFrame | None = None
) -> None:
    """Clean bronze data, write it to silver and update the ledger.

    `merge` inserts only new rows and preserves all statuses. `overwrite` rebuilds both tables,
    resetting every application to PENDING. Pass `bronze` to use data stored outside the lake.
    """
    if write_mode not in WRITE_MODES:
        raise ValueError(f"write_mode must be one of {WRITE_MODES}, not {write_mode!r}")
    if bronze is None and not lake.bronze.exists():
        raise InvalidInput(f"There is no bronze table in {lake.root}")

    if write_mode == OVERWRITE:
        silver = lake.silver.replace(
            _clean_bronze(lake.bronze.read() if bronze is None else bronze)
        )
        lake.ledger.replace(pending_applications(silver))
    elif bronze is None:
        _merge_new_bronze(lake)
    else:
        _merge(lake, bronze)


def merge_backlog(lake: Lake, loads: DataFrame, tag: str = "") -> None:
    """Merge several loads at once, equivalent to merging them sequentially in `batch_no` order."""
    loads = _clean_bronze(loads)
    # Every scan of a streaming micro-batch reads all columns, so compute its applications once.
    applications = with_known_size(applications_by_load(loads), "applications")
    merge_into_silver(lake, collapse_loads(loads, applications), tag, applications)
    merge_into_ledger(lake, applications, tag)


def upsert_corrections(lake: Lake, load: DataFrame) -> None:
    """Upsert corrections into silver, replacing the existing rows for each key in the load."""
    history = lake.silver.written_after(0) if lake.silver.exists() else None
    lake.silver.upsert(with_first_batch(_clean_bronze(load), history))
