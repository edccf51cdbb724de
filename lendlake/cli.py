"""Command-line interface. Run with `python -m lendlake <command>` or through `spark-submit`."""

import argparse
import importlib
import inspect
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake import queries
from lendlake.errors import InvalidInput
from lendlake.jobs import (
    ad_hoc,
    analysis,
    ingest,
    ledger,
    marts,
    refresh,
    service,
    transform,
    underwriting,
)
from lendlake.operators import reconcile
from lendlake.operators.series import Calendar
from lendlake.queries.inputs import Inputs
from lendlake.session import build_session
from lendlake.sources.decision_service import DecisionService
from lendlake.sources.lake import Lake
from lendlake.sources.results_csv import ResultsExport, export_results_csv
from lendlake.streaming import decisions, metrics, statements

API_KEY_VARIABLE = "LENDLAKE_DECISION_API_KEY"

# Command parameters map to CLI options. `lake`, `data` and `calendar` are built from option values.
_OPTIONS = {
    "lake": {"required": True, "help": "the lake's root folder"},
    "data": {"required": True, "help": "the folder of landed input tables"},
    "folder": {"required": True, "help": "a folder of statement CSV files"},
    "output": {"required": True, "help": "a folder to write, which must not exist yet"},
    "run_id": {
        "required": True,
        "help": "names this run, so that repeating it adds nothing",
    },
    "registry": {
        "help": "a JSON account registry, to use in place of the table bank_accounts"
    },
    "extra_columns": {
        "nargs": "*",
        "default": (),
        "help": "source columns to keep as columns; for files, '*' keeps all",
    },
    "line_order": {"choices": reconcile.LINE_ORDERS, "default": reconcile.OLDEST_FIRST},
    "silver": {
        "required": True,
        "help": "the path of a silver table that another tool wrote",
    },
    "file_format": {"default": "parquet", "help": "any format that Spark can read"},
    "export": {"required": True, "help": "a folder that an export command wrote"},
    "email": {"required": True, "help": "a customer's email, exactly as in the export"},
    "write_mode": {"choices": transform.WRITE_MODES, "default": transform.MERGE},
    "batch_no": {"required": True, "type": int, "help": "the bronze load to add"},
    "policy": {
        "default": underwriting.CURRENT_POLICY,
        "help": "a name in the policy tables",
    },
    "url": {
        "required": True,
        "help": f"the service's endpoint; its key is ${API_KEY_VARIABLE}",
    },
    "statement": {"required": True, "help": "a SELECT over the model tables"},
    "size": {"type": int, "default": 10, "help": "how many rows to show"},
    "table": {"required": True, "choices": marts.MARTS},
    "name": {
        "required": True,
        "help": "one of the names that the command `queries` lists",
    },
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "first_day": {"type": date.fromisoformat, "default": Calendar.first_day},
    "last_day": {"type": date.fromisoformat, "default": Calendar.last_day},
    "series_days": {"type": int, "default": Calendar.series_days},
}
_CALENDAR_OPTIONS = ["first_day", "last_day", "series_days"]

_COMMAND_REGISTRY: dict[str, Callable[..., None]] = {}


def _register_command(name: str) -> Callable:
    return lambda handler: _COMMAND_REGISTRY.setdefault(name, handler)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` functions in `lendlake.queries`, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(query_fn).parameters)[:2] == ["spark", "data_dir"]
    }


@_register_command("analyze-csv")
def _analyze_csv(
    lake: Lake,
    folder: str,
    calendar: Calendar,
    extra_columns: list[str],
    line_order: str,
) -> None:
    """Overwrite the lake from a folder of statement files and show the resulting metrics."""
    metrics_df = analysis.analyze_csv_folder(
        lake, folder, calendar, extra_columns, line_order
    )
    metrics_df.show(5, truncate=False, vertical=True)


@_register_command("analyze-feeds")
def _analyze_feeds(lake: Lake, data: Inputs, calendar: Calendar) -> None:
    """Overwrite the lake from each customer's latest feed and show the resulting metrics."""
    analysis.analyze_feeds(lake, data.feeds(), calendar).show(
        5, truncate=False, vertical=True
    )


def _load_accounts(lake: Lake, data: Inputs, registry: str | None) -> DataFrame:
    return ingest.load_registry(lake, registry) if registry else data.accounts()


@_register_command("scheduled-run")
def _scheduled_run(
    lake: Lake,
    data: Inputs,
    run_id: str,
    calendar: Calendar,
    registry: str | None,
    extra_columns: list[str],
) -> None:
    """Ingest landed responses, merge them and refresh the mart tables."""
    accounts = _load_accounts(lake, data, registry)
    analysis.scheduled_run(
        lake, accounts, data.responses(), run_id, calendar, extra_columns
    )


@_register_command("ingest")
def _ingest(
    lake: Lake,
    data: Inputs,
    run_id: str,
    registry: str | None,
    extra_columns: list[str],
) -> None:
    """Append landed statement responses to bronze."""
    accounts = _load_accounts(lake, data, registry)
    ingest.ingest_statements(lake, accounts, data.responses(), run_id, extra_columns)


@_register_command("verify-accounts")
def _verify_accounts(lake: Lake, data: Inputs, registry: str | None) -> None:
    """Report whether each account's ingested statements match its registered holder."""
    verdicts = ingest.verify_registered_accounts(
        lake, _load_accounts(lake, data, registry)
    )
    lake.report("account_holders").replace(verdicts).groupBy("verdict").count().show()


@_register_command("transform")
def _transform(lake: Lake, write_mode: str) -> None:
    """Clean bronze data and write it to silver and the ledger."""
    transform.transform_statements(lake, write_mode)


@_register_command("marts")
def _marts(lake: Lake, calendar: Calendar) -> None:
    """Refresh the five mart tables from silver."""
    marts.summarize_marts(marts.materialize_marts(lake, calendar=calendar)).show(
        truncate=False
    )


@_register_command("adopt-silver")
def _adopt_silver(
    lake: Lake, silver: str, file_format: str, calendar: Calendar
) -> None:
    """Refresh the five mart tables from a silver table written by another tool."""
    tables = marts.adopt_silver(lake, silver, file_format, calendar)
    marts.summarize_marts(tables).show(truncate=False)


@_register_command("refresh-metrics")
def _refresh_metrics(
    lake: Lake, data: Inputs, batch_no: int, calendar: Calendar
) -> None:
    """Incrementally refresh the metrics affected by one landed bronze batch."""
    batch = data.bronze().filter(f"batch_no = {batch_no:d}")
    refresh.refresh_metrics(lake, batch, batch_no, calendar).groupBy(
        "refresh_reason"
    ).count().show()


@_register_command("underwrite")
def _underwrite(lake: Lake, data: Inputs, policy: str, calendar: Calendar) -> None:
    """Underwrite every application in silver using the given policy."""
    data.policy(policy).require_rules()
    decisions_df = underwriting.underwrite_applications(
        lake, lake.silver.read(), data.bands(), data.tiers(), policy, calendar
    )
    lake.report("policy_ranges").read().show(truncate=False)
    decisions_df.groupBy("risk_tier").count().show(truncate=False)


@_register_command("decide-pending")
def _decide_pending(lake: Lake, data: Inputs, policy: str, calendar: Calendar) -> None:
    """Underwrite the ledger's PENDING applications and mark them SCORED."""
    rules = data.policy(policy)
    underwriting.decide_pending_applications(lake, lake.silver.read(), rules, calendar)


@_register_command("dispatch")
def _dispatch(lake: Lake, url: str) -> None:
    """Send applications awaiting dispatch to the decision service and store its responses."""
    if API_KEY_VARIABLE not in os.environ:
        raise InvalidInput(f"Put the service's API key in ${API_KEY_VARIABLE}")
    config = DecisionService(url, os.environ[API_KEY_VARIABLE])
    service.dispatch_requests(
        lake, marts.get_mart_table(lake, marts.METRICS).read(), config
    )


@_register_command("close-ledger")
def _close_ledger(lake: Lake) -> None:
    """Mark applications COMPLETED or FAILED based on the responses stored by `dispatch`."""
    ledger.close_ledger(lake, lake.table(service.RESPONSES_TABLE).read())


@_register_command("update-ledger")
def _update_ledger(lake: Lake, data: Inputs) -> None:
    """Apply landed status events to the ledger."""
    ledger.update_ledger_status(lake, data.events())


@_register_command("export")
def _export(lake: Lake, output: str) -> None:
    """Export the metrics with the service's decisions as CSV."""
    metrics_table = marts.get_mart_table(lake, marts.METRICS)
    responses_table = lake.table(service.RESPONSES_TABLE)
    service.export_decision_results(
        metrics_table.read(), responses_table.read(), output
    )


@_register_command("export-underwriting")
def _export_underwriting(lake: Lake, output: str) -> None:
    """Export the metrics and decisions from `underwrite` as CSV."""
    export_results_csv(
        lake.table(underwriting.UNDERWRITING).read().drop("bands"), output
    )


@_register_command("fetch")
def _fetch(export: str, email: str) -> None:
    """Show one customer's rows from an export."""
    spark = build_session()
    ResultsExport.open(spark, export).read(spark, email).show(
        truncate=False, vertical=True
    )


@_register_command("sql")
def _sql(lake: Lake, statement: str, size: int) -> None:
    """Run a SQL query against the mart tables and show the first rows."""
    preview = ad_hoc.query_marts(lake.spark, marts.read_marts(lake), statement, size)
    preview.rows_or_raise().show(size, truncate=False)
    print("Tables:", ", ".join(preview.tables))


@_register_command("profile")
def _profile(lake: Lake, table: str) -> None:
    """Show the data type and completeness of each column in a mart table."""
    df = marts.get_mart_table(lake, table).read()
    marts.profile_marts({table: df}).show(len(df.columns), truncate=False)


@_register_command("stream-ingest")
def _stream_ingest(lake: Lake, data: Inputs, every: str | None) -> None:
    """Append statement responses to bronze as they arrive."""
    responses = data.response_stream()
    statements.stream_ingest_statements(
        lake, responses, data.accounts(), every
    ).awaitTermination()


@_register_command("stream-transform")
def _stream_transform(lake: Lake, data: Inputs, every: str | None) -> None:
    """Merge bronze batches into silver and the ledger as they arrive."""
    bronze_stream = data.bronze_stream(whole_backlog=True)
    statements.incremental_transform(lake, bronze_stream, every).awaitTermination()


@_register_command("stream-metrics")
def _stream_metrics(
    lake: Lake, data: Inputs, every: str | None, calendar: Calendar
) -> None:
    """Update the credit metrics as bronze rows arrive."""
    metrics.stream_credit_metrics(
        lake, data.bronze_stream(), every, calendar
    ).awaitTermination()


@_register_command("stream-cash-flow")
def _stream_cash_flow(lake: Lake, data: Inputs, every: str | None) -> None:
    """Update daily cash flow as bronze rows arrive."""
    metrics.stream_daily_cash_flow(lake, data.bronze_stream(), every).awaitTermination()


@_register_command("stream-balances")
def _stream_balances(lake: Lake, data: Inputs, every: str | None) -> None:
    """Update account balances as bronze rows arrive."""
    metrics.stream_account_balances(
        lake, data.bronze_stream(), every
    ).awaitTermination()


@_register_command("stream-ledger")
def _stream_ledger(lake: Lake, data: Inputs, every: str | None) -> None:
    """Update the ledger as status events arrive."""
    decisions.stream_ledger_status(lake, data.event_stream(), every).awaitTermination()


@_register_command("stream-matching")
def _stream_matching(lake: Lake, data: Inputs, every: str | None) -> None:
    """Match sent applications to decision service responses as both arrive."""
    events = data.event_stream()
    responses = data.reply_stream()
    decisions.stream_decision_matching(
        lake, events, responses, every
    ).awaitTermination()


@_register_command("queries")
def _queries() -> None:
    """List the queries available for the landed tables."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name:32} {inspect.getdoc(query_fn).splitlines()[0]}")


@_register_command("query")
def _query(data: Inputs, name: str, output: str) -> None:
    """Run a query against the landed tables and write its result as Parquet."""
    query_fn = discover_queries().get(name)
    if query_fn is None:
        raise InvalidInput(f"There is no query {name!r}")
    query_fn(data.spark, data.data_dir).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendlake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in inspect.signature(handler).parameters:
            for option in _CALENDAR_OPTIONS if param == "calendar" else [param]:
                subparser.add_argument(
                    "--" + option.replace("_", "-"), **_OPTIONS[option]
                )
    return parser


def _resolve_argument(param: str, args: argparse.Namespace) -> object:
    match param:
        case "lake":
            return Lake(build_session(), args.lake)
        case "data":
            return Inputs(build_session(), args.data)
        case "calendar":
            return Calendar(args.first_day, args.last_day, args.series_days)
    return getattr(args, param)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    handler = _COMMAND_REGISTRY[args.command]
    try:
        handler(
            *(
                _resolve_argument(param, args)
                for param in inspect.signature(handler).parameters
            )
        )
    except InvalidInput as exc:
        print(f"lendlake: {exc}", file=sys.stderr)
        return 1
    return 0
