"""Parse landed bank API data: statement responses fetched by account, and feeds by email."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import json_text
from lendlake.functions.text import column_name, or_empty
from lendlake.plans.barriers import bind_once, with_computed_once
from lendlake.plans.ordering import top_n_per_group
from lendlake.schemas import HTTP_OK, STATEMENT_COLUMNS
from lendlake.sources.records import align_columns, build_column_layout, value_at

# Banks can add arbitrary keys, so a transaction is declared as a map rather than a struct.
TRANSACTION_SCHEMA = "map<string, string>"
FEED_BODY_SCHEMA = f"array<{TRANSACTION_SCHEMA}>"
RESPONSE_BODY_SCHEMA = f"Statements array<struct<Transactions array<{TRANSACTION_SCHEMA}>>>, _misfit string"


def _is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def classify_response_error() -> Column:
    """Classify a response as `failed` or `malformed`, or return null if it can be parsed."""
    is_malformed = ~json_text.is_json_object(F.col("body"))
    return F.when(~_is_http_ok(), "failed").when(is_malformed, "malformed")


def _parse_transaction_lists_leniently(body: Column) -> Column:
    """Parse a body one level at a time, so an invalid element doesn't discard valid siblings."""

    def parse_transactions(statement: Column) -> Column:
        elements = F.from_json(statement, "Transactions array<string>")["Transactions"]
        return F.transform(
            elements, lambda element: F.from_json(element, TRANSACTION_SCHEMA)
        )

    return F.transform(
        F.from_json(body, "Statements array<string>")["Statements"], parse_transactions
    )


def _parse_response_transactions(body: Column) -> Column:
    """Extract all objects in `Statements[].Transactions[]`, preserving order."""
    parsed = F.from_json(
        body, RESPONSE_BODY_SCHEMA, {"columnNameOfCorruptRecord": "_misfit"}
    )

    def get_transaction_lists(document: Column) -> Column:
        strict_lists = document["Statements"]["Transactions"]
        return F.when(document["_misfit"].isNull(), strict_lists).otherwise(
            _parse_transaction_lists_leniently(body)
        )

    return F.array_compact(
        F.flatten(F.array_compact(bind_once(parsed, get_transaction_lists)))
    )


def _parse_feed_transactions(body: Column) -> Column:
    """Parse a feed's transactions, or return null if the body isn't an array of objects."""
    parsed = F.from_json(body, FEED_BODY_SCHEMA)
    return bind_once(
        parsed, lambda objects: F.when(F.forall(objects, F.isnotnull), objects)
    )


def _explode_records(
    responses: DataFrame, objects: Column, columns: list[str]
) -> DataFrame:
    """Explode successful, well-formed responses into a record per object, with 1-based `position`."""

    def build_layout(keys: Column) -> Column:
        return build_column_layout(
            F.transform(F.transform(keys, json_text.as_written), column_name), columns
        )

    valid_objects = F.when(json_text.is_json("body"), objects)
    lines = (
        with_computed_once(responses.filter(_is_http_ok()), _objects=valid_objects)
        .withColumn("_keys", F.map_keys(F.get("_objects", 0)))
        .withColumn("_layout", build_layout(F.col("_keys")))
        .select("*", F.posexplode("_objects").alias("position", "_object"))
        .withColumn("position", F.col("position") + 1)
    )
    # Objects in a response nearly always have the same keys, so reuse the first object's layout.
    keys = F.map_keys("_object")
    record_layout = F.when(keys == F.col("_keys"), F.col("_layout")).otherwise(
        build_layout(keys)
    )
    records = with_computed_once(
        lines, layout=record_layout, values=F.map_values("_object")
    )
    return records.drop(
        "http_status", "body", "_objects", "_object", "_keys", "_layout"
    )


def flatten_statement_responses(responses: DataFrame) -> DataFrame:
    """Return one row per transaction, with the statement columns and source `amount` and `type`.

    The response's other columns are kept; its `account_number` is renamed to `requested_number`.
    """
    columns = ["amount", "type", *STATEMENT_COLUMNS]
    responses = responses.withColumnRenamed("account_number", "requested_number")
    records = _explode_records(
        responses, _parse_response_transactions(json_text.mark_numbers("body")), columns
    )
    amount = json_text.parse_marked_number(
        value_at(F.get("layout.places", columns.index("amount")))
    )
    return align_columns(
        records.withColumn("amount", amount), columns, json_text.as_written
    )


def parse_transaction_feed(feeds: DataFrame) -> DataFrame:
    """Return one row per feed transaction. The feed's `email` is renamed to `requested_email`."""
    feeds = feeds.withColumnRenamed("email", "requested_email")
    records = _explode_records(
        feeds,
        _parse_feed_transactions(json_text.mark_numbers("body")),
        STATEMENT_COLUMNS,
    )
    return align_columns(records, STATEMENT_COLUMNS, json_text.as_written)


def _with_outcome(responses: DataFrame, count_if_well_formed: Column) -> DataFrame:
    count = F.col("transaction_count")
    outcome = (
        F.when(~_is_http_ok(), "failed")
        .when(count.isNull(), "malformed")
        .when(count == 0, "empty")
        .otherwise("ok")
    )
    count_if_ok = F.when(_is_http_ok(), count_if_well_formed)
    return with_computed_once(responses, transaction_count=count_if_ok).withColumn(
        "outcome", outcome
    )


def with_response_outcomes(responses: DataFrame) -> DataFrame:
    """Add each response's `transaction_count` and `outcome`: failed, malformed, empty or ok."""
    body = F.col("body")
    count = F.coalesce(F.array_size(_parse_response_transactions(body)), F.lit(0))
    return _with_outcome(responses, F.when(json_text.is_json_object(body), count))


def with_feed_outcomes(feeds: DataFrame) -> DataFrame:
    """Add each feed's `transaction_count` and `outcome`: failed, malformed, empty or ok."""
    body = F.col("body")
    count = F.array_size(_parse_feed_transactions(body))
    return _with_outcome(feeds, F.when(json_text.is_json(body), count))


def get_latest_usable_feeds(outcomes: DataFrame) -> DataFrame:
    """Return the `feed_id` of each customer's latest feed that contains transactions."""
    usable_feeds = outcomes.filter("outcome = 'ok'").withColumn(
        "holder", F.lower(or_empty("email"))
    )
    latest_feeds = top_n_per_group(
        usable_feeds, ["holder"], [F.desc("fetched_at"), F.desc("feed_id")], 1, "rank"
    )
    return latest_feeds.select("feed_id")
