import csv
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.operators.amounts import standardize_transactions
from lendlake.operators.quality import validate_files
from lendlake.queries import quality, statements
from lendlake.sources import statement_csv
from tests import plain
from tests.support import assert_same_rows, make_df, collect_rows, collect_sorted_values

BOM = "\N{BYTE ORDER MARK}"

# Synthetic files covering CSV parsing edge cases.
EDGE_CASE_FILES = {
    "null": None,
    "empty": "",
    "only-bom": BOM,
    "blank-lines": "\n\r\n\n",
    "header-only": f"{BOM}Email,Request ID\r\n\r\n",
    "bom-then-blank": f'{BOM}\r\n"Date",Email\n2024-01-01,a',
    "bom-then-quote": f'{BOM}"Date,",Date\n1,2\n',
    "bom-further-in": f'Date,Tag\n{BOM}"\nd,"t"',
    "reordered": "Balance,DATE,Request Date/Time\n5.00,2024-01-02,noon\n",
    "twice-named": "Date,Tag,date\nfirst,t,last\nshort,t\n",
    "short-and-long": "Date,Description\nalone\nd,text,surplus,more\n",
    "quoting": 'Description,Tag\r\n"a,""b""\r\n\r\nc",""\r\n"\\",\\\r\n5" pipe, x""y \r\n',
    "lone-empty": 'Description\n""\n \n',
    "unlisted": "Cheque No/Ref,,Date\n17,blank,2024-01-03\n",
    "huge-field": 'Description\n"' + 'ab,""\n' * 20_000 + '"\n',
    "debit-credit": 'Date, Debit ,CREDIT\nd,"1,200.50",\nd,,3\nd,,\nd,N/A,\nd,-4,\n',
    "masked": "Deposits,Withdrawals,Balance\n0.00,9.99,\n",
    "own-amount": "Amount,Deposits\n-7.50,2\n,2\nabc,\n",
    "own-type": "Type,Withdrawals\nPOS,2\n,2\n",
}

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(params=["odd", "landed"])
def data(request, own_data, landed):
    if request.param == "landed":
        return landed
    own_data.land("statement_files", EDGE_CASE_FILES.items())
    own_data.land("bronze_transactions", [])
    return own_data


def get_file_contents(data):
    return [
        (file["file_name"], file["content"]) for file in data.rows("statement_files")
    ]


def test_parsed_records_match_csv_module(spark, data):
    expected = [
        {"file_name": name} | line
        for name, content in get_file_contents(data)
        for line in plain.parse_csv_lines(content)
    ]
    assert_same_rows(statements.read_statement_csvs(spark, data.path), expected)


def test_header_inventory(spark, data):
    files_by_header = defaultdict(set)
    for name, content in get_file_contents(data):
        for header in plain.csv_table(content)[0]:
            files_by_header[header].add(name)
    expected = [
        {
            "raw_name": header,
            "column_name": plain.normalized(header),
            "is_known": plain.normalized(header) in plain.STATEMENT_COLUMNS,
            "file_count": len(file_names),
            "first_file": min(file_names),
        }
        for header, file_names in files_by_header.items()
    ]
    assert_same_rows(statements.normalize_statement_headers(spark, data.path), expected)


def parse_money(text):
    digits = text.replace(",", "")
    return (
        float(digits) if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", digits) else None
    )


def standardize_record(header, record):
    raw_fields = dict(zip(header, record))
    normalized_fields = {
        name.strip().lower(): value for name, value in zip(header, record)
    }
    signs = {"deposits": 1, "credit": 1, "withdrawals": -1, "debit": -1}
    raw_amount, sign = next(
        (
            (normalized_fields[name], sign)
            for name, sign in signs.items()
            if normalized_fields.get(name)
        ),
        ("0", 1),
    )
    amount = parse_money(raw_amount) and parse_money(raw_amount) * sign
    transaction_type = None if amount is None else ["debit", "credit"][amount > 0]
    return {
        "date": raw_fields.get("Date", ""),
        "description": raw_fields.get("Description", ""),
        "amount": (
            parse_money(raw_fields["Amount"]) if "Amount" in raw_fields else amount
        ),
        "type": raw_fields.get("Type", transaction_type),
        "balance": raw_fields.get("Balance", "0"),
    }


def test_standardized_amounts(spark, data):
    expected = []
    for name, content in get_file_contents(data):
        header, records = plain.csv_table(content)
        expected += [
            {"file_name": name, "record_no": record_no}
            | standardize_record(header, record)
            for record_no, record in enumerate(records, 1)
        ]
    assert_same_rows(statements.standardize_transactions(spark, data.path), expected)


def build_expected_checks(source, file_name, columns, request_ids):
    violations = {
        "not_empty": not request_ids,
        "has_email": "email" not in columns,
        "has_request_id": "request_id" not in columns,
        "request_id_not_null": request_ids.count(None),
    }
    base_row = {"source": source, "file_name": file_name}
    return [
        base_row | {"check_name": check, "violations": int(count), "passed": not count}
        for check, count in violations.items()
    ]


def test_validation_report(spark, data):
    bronze_request_ids = [row["request_id"] for row in data.rows("bronze_transactions")]
    expected = build_expected_checks(
        "bronze", "", plain.STATEMENT_COLUMNS, bronze_request_ids
    )
    for name, content in get_file_contents(data):
        columns = list(map(plain.normalized, plain.csv_table(content)[0]))
        request_ids = [line["request_id"] for line in plain.parse_csv_lines(content)]
        expected += build_expected_checks("upload", name, columns, request_ids)
    assert_same_rows(quality.validate_statements(spark, data.path), expected)


def test_null_file_passes_only_row_level_check():
    report = validate_files(make_df("statement_files", [("f", None)]))
    assert collect_sorted_values(report.filter("passed"), "check_name") == [
        ("request_id_not_null",)
    ]


def test_preserves_extra_and_source_columns():
    files = make_df(
        "statement_files",
        [("f", "Cheque No/Ref,Debit,Email\n17,4.00,ada@shop.example")],
    )
    for read in (statement_csv.read_statement_csvs, standardize_transactions):
        (line,) = collect_rows(read(files))
        assert line["extras"] == {"cheque_no_ref": "17", "debit": "4.00"}
        assert line["email"] == "ada@shop.example"


def test_reading_csv_folder_aligns_columns_by_name(spark, tmp_path):
    (tmp_path / "a b+é.csv").write_bytes(
        f"{BOM}Date,Description\r\nd1,café\r\n".encode()
    )
    (tmp_path / "B.CSV").write_text("Description,Date\nrent,d2\n")
    (tmp_path / "notes.txt").write_text("Date\nignored\n")
    lines = statement_csv.read_statement_csvs(
        statement_csv.read_csv_folder(spark, tmp_path)
    )
    assert collect_sorted_values(lines, "file_name", "date", "description") == [
        ("B.CSV", "d2", "rent"),
        ("a b+é.csv", "d1", "café"),
    ]


VALUES = st.text(st.sampled_from(list('ab ,"\r\n\\\té🧾')), max_size=5)
TABLES = st.lists(st.lists(VALUES, min_size=1, max_size=4), min_size=2, max_size=5)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TABLES, QUOTING), min_size=20, max_size=30))
def test_normalized_csvs_match_csv_module(tables):
    texts = [plain.format_csv(table, quoting=quoting) for table, quoting in tables]
    files = make_df("statement_files", [(str(n), text) for n, text in enumerate(texts)])
    expected = [
        {
            "file_name": str(n),
            "content": plain.format_csv([header, *records]),
            "record_count": len(records),
        }
        for n, (header, records) in enumerate(map(plain.csv_table, texts))
    ]
    assert_same_rows(statement_csv.normalize_statement_csvs(files), expected)
