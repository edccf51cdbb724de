import re
from datetime import date
from itertools import pairwise

import pytest

from lendlake.errors import InvalidInput
from lendlake.operators.reconcile import reconcile_statement_balances
from lendlake.queries import statements
from lendlake.schemas import MONEY_COLUMNS
from tests import plain
from tests.support import make_df, collect_sorted_values

NEWEST_FIRST_CSV = """Date,Debit,Credit,Balance
2024-01-16,,5,
2024-01-15,100.00,,4900.00
2024-01-15,,"1,000.00",5000.00
pending,1,,
2024-01-14,25,,
2024-01-13,,25,4026.00
"""


def test_newest_first_file_uses_first_balance_as_closing_balance(spark):
    files = make_df(
        "statement_files", zip("abc", [NEWEST_FIRST_CSV, "Date\n2024-01-01", "Date\nx"])
    )
    assert collect_sorted_values(reconcile_statement_balances(files), "*") == [
        (
            "a",
            5,
            "newest_first",
            date(2024, 1, 13),
            4001,
            date(2024, 1, 15),
            4900,
            900,
            -1,
            False,
        ),
        ("b", 1, "oldest_first", *[None] * 7),
    ]
    explicit_order_df = reconcile_statement_balances(files, "oldest_first")
    assert collect_sorted_values(explicit_order_df, "closing_balance") == [
        (None,),
        (5000,),
    ]
    with pytest.raises(InvalidInput):
        reconcile_statement_balances(files, "sideways")


def try_parse_date(line: dict) -> date | None:
    date_match = re.match(r"\d{4}-\d\d-\d\d([ T]|\Z)", line["date"] or "")
    if date_match and all(
        not line[n] or plain.parse_money(line[n]) is not None for n in MONEY_COLUMNS
    ):
        try:
            return date.fromisoformat(line["date"][:10])
        except ValueError:
            return None
    return None


def parse_signed_amount(header: list[str], record: list[str]):
    if "Amount" in header:
        return plain.parse_money(dict(zip(header, record))["Amount"]) or 0
    values = {name.strip().lower(): value for name, value in zip(header, record)}
    signs = {"deposits": 1, "credit": 1, "withdrawals": -1, "debit": -1}
    return next(
        (
            s * (plain.parse_money(values[n]) or 0)
            for n, s in signs.items()
            if values.get(n)
        ),
        0,
    )


def test_reconciliation_matches_python_reference(spark, landed):
    expected = []
    for file in landed.rows("statement_files"):
        header, records = plain.csv_table(file["content"])
        lines = [
            (
                day,
                parse_signed_amount(header, record),
                plain.parse_money(line["balance"]),
            )
            for record, line in zip(records, plain.parse_csv_lines(file["content"]))
            if (day := try_parse_date(line))
        ]
        is_newest_first = (
            sum((a[0] > b[0]) - (a[0] < b[0]) for a, b in pairwise(lines)) > 0
        )
        lines = sorted(
            lines[::-1] if is_newest_first else lines, key=lambda line: line[0]
        )
        balance_indices, summary = [
            n for n, line in enumerate(lines) if line[2] is not None
        ], [None] * 7
        if balance_indices:
            (opening_date, amount, balance), (closing_date, _, closing_balance) = (
                lines[balance_indices[0]],
                lines[balance_indices[-1]],
            )
            net_change = sum(
                line[1] for line in lines[balance_indices[0] : balance_indices[-1] + 1]
            )
            discrepancy = closing_balance - (balance - amount) - net_change
            opening_balance, *totals = map(
                float, (balance - amount, closing_balance, net_change, discrepancy)
            )
            summary = [
                opening_date,
                opening_balance,
                closing_date,
                *totals,
                discrepancy == 0,
            ]
        if lines:
            order = "newest_first" if is_newest_first else "oldest_first"
            expected.append((file["file_name"], len(lines), order, *summary))
    actual = statements.reconcile_statement_balances(spark, landed.path)
    assert collect_sorted_values(actual, "*") == sorted(expected)
