"""Row-by-row reference implementations of the readers, using stdlib `csv`, `json` and `base64`."""

import base64
import csv
import io
import json
import re
from collections.abc import Iterator
from decimal import Decimal

from lendlake.schemas import STATEMENT_COLUMNS


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def normalized(header: str) -> str:
    return re.sub("[ /]", "_", header).lower()


def parse_money(text: str | None) -> Decimal | None:
    digits = (text or "").replace(",", "")
    return (
        Decimal(digits)
        if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", digits)
        else None
    )


def csv_table(content: str | None) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a header and records padded or truncated to the header's width."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    header, *records = list(
        filter(None, csv.reader(io.StringIO(text, newline="")))
    ) or [[]]
    return header, [(record + [""] * len(header))[: len(header)] for record in records]


def format_csv(records: list[list[str]], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def parse_csv_lines(
    content: str | None, columns: list[str] = STATEMENT_COLUMNS
) -> Iterator[dict]:
    header, records = csv_table(content)
    for record_no, record in enumerate(records, 1):
        values = dict(zip(map(normalized, header), record))
        yield {"record_no": record_no} | {
            name: values.get(name) or None for name in columns
        }


def decode_base64(content_base64: str | None) -> str | None:
    try:
        return base64.b64decode(
            re.sub("[\r\n]", "", content_base64), validate=True
        ).decode()
    except (TypeError, ValueError):
        return None


def parse_json(body: str | None) -> object:
    """Parse a JSON body, or return None if invalid. `int` rejects the constants NaN and Infinity."""
    try:
        return json.loads(
            body, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None


def _parse_json_line(position: int, fields: dict, columns: list[str]) -> dict:
    values = {normalized(key): value for key, value in fields.items()}
    return {"position": position} | {name: values.get(name) for name in columns}


def _objects(parent: object, key: str) -> list[dict]:
    items = parent.get(key) if isinstance(parent, dict) else None
    return (
        [item for item in items if isinstance(item, dict)]
        if isinstance(items, list)
        else []
    )


def parse_response_lines(response: dict) -> Iterator[dict]:
    body = parse_json(response["body"]) if response["http_status"] == 200 else None
    transactions = [
        txn
        for statement in _objects(body, "Statements")
        for txn in _objects(statement, "Transactions")
    ]
    for position, fields in enumerate(transactions, 1):
        line = _parse_json_line(
            position, fields, [*STATEMENT_COLUMNS, "amount", "type"]
        )
        amount = (
            float(line["amount"]) if isinstance(line["amount"], RawJsonNumber) else None
        )
        yield line | {"amount": amount, "response_id": response["response_id"]}


def build_ingested_lines(accounts: list[dict], responses: list[dict]) -> list[dict]:
    return [
        line | {"entry_no": entry["entry_no"], "account_id": entry["account_id"]}
        for entry in accounts
        if entry["account_id"] and entry["account_number"]
        for response in responses
        if response["account_number"] == entry["account_number"]
        for line in parse_response_lines(response)
    ]


def parse_feed_lines(feed: dict, columns: list[str] = STATEMENT_COLUMNS) -> list[dict]:
    body = parse_json(feed["body"]) if feed["http_status"] == 200 else None
    if not isinstance(body, list) or not all(isinstance(item, dict) for item in body):
        return []
    source = {"feed_id": feed["feed_id"], "requested_email": feed["email"]}
    return [
        source | _parse_json_line(n, fields, columns)
        for n, fields in enumerate(body, 1)
    ]


def parse_bundle_lines(
    bundle: dict, columns: list[str] = STATEMENT_COLUMNS
) -> Iterator[dict]:
    for file_no, file in enumerate(bundle["statements"] or [], 1):
        for line in parse_csv_lines(
            file and decode_base64(file["content_base64"]), columns
        ):
            yield line | {
                "bundle_id": bundle["bundle_id"],
                "bundle_email": bundle["email"],
                "file_no": file_no,
                "file_name": file["file_name"],
            }
