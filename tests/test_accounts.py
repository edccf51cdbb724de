import base64
import json

import pytest

from lendlake.operators.accounts import export_account_statements
from lendlake.operators.cleaning import DEDUP_KEY
from lendlake.queries import accounts, statements
from lendlake.sources import bundles, registry
from lendlake.sources.tables import read_table
from tests import plain
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    count_rows_per_partition,
    settings,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def entry(entry_no, account_id, account_number, email, statement_file):
    holder = None if email is None else {"name": None, "email": email}
    return (
        entry_no,
        account_id,
        account_number,
        f"type {entry_no}",
        None,
        holder,
        "",
        statement_file,
    )


EDGE_CASE_ENTRIES = [
    entry(-5, "", "N1", "no-id@shop.example", "one.csv"),
    entry(2, "A", "N1", "Éva@shop.example", "stale.csv"),
    entry(3, "B", None, "éva@shop.example", "two.csv"),
    entry(4, "A", "N2", "joint@shop.example", "one.csv"),
    entry(5, "A", "N2", "ÉVA@SHOP.EXAMPLE", None),
    entry(6, "C", "", "header@shop.example", "header.csv"),
    entry(7, "D", "N3", " padded@shop.example", "gone.csv"),
    entry(8, "E", "N4", None, "one.csv"),
    entry(2**40, None, "N5", "", "one.csv"),
]
EDGE_CASE_FILES = {
    "one.csv": "Date,Description,Deposits,Balance\nd1,rent,,1\nd1,rent,,2\nd2,,5,3\n",
    "two.csv": 'Deposits,Date\n5,d2\n"5,0",d2,surplus\n',
    "stale.csv": "Date\nnever read\n",
    "header.csv": "Date\n\n",
}
EDGE_CASE_KEYS = [
    None,
    "",
    "N1",
    "n1",
    "N2",
    "N4",
    "N5",
    "ÉVA@shop.example",
    "éva@shop.example",
] + [
    f"{name}@shop.example"
    for name in ("no-id", "joint", "header", "padded", " padded", "joint")
]


@pytest.fixture(params=["odd", "landed"])
def data(request, own_data, landed):
    if request.param == "landed":
        return landed
    lookups = [
        (kind, key)
        for kind in ("email", "account_number", "phone")
        for key in EDGE_CASE_KEYS
    ]
    own_data.land("lookup_requests", [(n, *lookup) for n, lookup in enumerate(lookups)])
    own_data.land("bank_accounts", EDGE_CASE_ENTRIES)
    own_data.land("statement_files", EDGE_CASE_FILES.items())
    return own_data


class ReferenceBank:
    """Reference implementation of registry and statement lookups, one request at a time."""

    def __init__(self, data):
        self.entries = sorted(
            data.rows("bank_accounts"), key=lambda entry: entry["entry_no"]
        )
        contents = {
            file["file_name"]: file["content"] for file in data.rows("statement_files")
        }
        self.content_of = {
            entry["account_id"]: contents.get(entry["statement_file"])
            for entry in self.entries
            if entry["account_id"] and entry["statement_file"] is not None
        }

    @staticmethod
    def holder(entry):
        return ((entry["holder"] or {}).get("email") or "").lower()

    def first(self, column, value):
        return next((entry for entry in self.entries if entry[column] == value), {})

    def lines_of(self, holder_email):
        first_line_by_key = {}
        for entry in self.entries:
            if self.holder(entry) == holder_email:
                source = {
                    "entry_no": entry["entry_no"],
                    "account_id": entry["account_id"],
                }
                for line in plain.parse_csv_lines(
                    self.content_of.get(entry["account_id"])
                ):
                    first_line_by_key.setdefault(
                        tuple(line[name] for name in DEDUP_KEY), source | line
                    )
        return list(first_line_by_key.values())

    def refusal(self, kind, key):
        if not key:
            return "key_missing"
        if kind == "account_number":
            return (
                None if self.first(kind, key).get("account_id") else "account_not_found"
            )
        if key.lower() not in map(self.holder, self.entries):
            return "email_not_found"
        return None if self.lines_of(key.lower()) else "no_transactions"


def test_combined_statements(spark, data):
    lookups = data.rows("lookup_requests")
    bank = ReferenceBank(data)
    holder_emails = {
        row["lookup_key"].lower()
        for row in lookups
        if row["kind"] == "email" and row["lookup_key"]
    }
    expected = [
        {"holder_email": holder_email, "position": position} | line
        for holder_email in holder_emails
        for position, line in enumerate(bank.lines_of(holder_email), 1)
    ]
    assert_same_rows(accounts.combined_statements_by_email(spark, data.path), expected)


def test_unresolved_requests(spark, data):
    bank = ReferenceBank(data)
    expected = [
        {name: row[name] for name in ("lookup_id", "kind", "lookup_key")}
        | {"reason": reason, "http_status": 400 if reason == "key_missing" else 404}
        for row in data.rows("lookup_requests")
        if row["kind"] in ("email", "account_number")
        and (reason := bank.refusal(row["kind"], row["lookup_key"]))
    ]
    assert_same_rows(accounts.unresolved_requests(spark, data.path), expected)


@pytest.mark.parametrize("data", ["odd"], indirect=True)
@pytest.mark.parametrize(
    "query", [accounts.accounts_by_email, accounts.account_by_number]
)
def test_edge_case_lookups_match_sql_definition(spark, data, query):
    assert_same_rows(query(spark, data.path), data.defined(query.__name__))


def test_exported_statements(spark, data):
    bank, expected = ReferenceBank(data), []
    for entry in bank.entries:
        header, records = plain.csv_table(bank.content_of.get(entry["account_id"]))
        first_entry = bank.first("account_id", entry["account_id"])
        if bank.holder(entry) and records:
            expected.append(
                {
                    "entry_no": entry["entry_no"],
                    "holder_email": bank.holder(entry),
                    "account_number": first_entry["account_number"],
                    "account_type": first_entry["account_type"],
                    "file_name": f"statement_{first_entry['account_number'] or ''}.csv",
                    "record_count": len(records),
                    "content_base64": encode_base64(
                        plain.format_csv([header, *records]).encode()
                    ),
                }
            )
    assert_same_rows(accounts.export_account_statements(spark, data.path), expected)


def encode_base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def test_one_bundle_per_holder_round_trips_in_registry_order(spark, tmp_path):
    emails = ["Ada@shop.example"] * 1200 + ['bo","Statements":[]}', "cy", "cy"]
    files = [
        (f"{n}.csv", f'Description\n"line, ""{n}""\r\né"\n') for n in range(len(emails))
    ]
    entries = [
        entry(-n, f"id{n}", str(n), email, f"{n}.csv") for n, email in enumerate(emails)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        exported_df = export_account_statements(
            make_df("bank_accounts", entries), make_df("statement_files", files)
        )
        bundles.write_bundles(exported_df, str(tmp_path / "out"))

    text = "".join(part.read_text() for part in sorted(tmp_path.glob("out/part-*")))
    written_bundles = []
    while text:
        bundle, end = json.JSONDecoder().raw_decode(text)
        assert list(bundle) == ["Email", "Statements"]
        written_bundles.append(
            (bundle["Email"], [int(f["AccountNumber"]) for f in bundle["Statements"]])
        )
        text = text[end:].lstrip()
    expected_prefix = [
        ("ada@shop.example", [*range(1199, -1, -1)]),
        (emails[1200].lower(), [1200]),
    ]
    assert written_bundles == [*expected_prefix, ("cy", [1202, 1201])]

    lines_df = bundles.decode_statement_bundles(
        bundles.read_bundles(spark, str(tmp_path / "out"))
    )
    assert collect_sorted_values(
        lines_df, "bundle_id", "file_no", "bundle_email", "file_name", "description"
    ) == [
        (bundle_id, file_no, email, f"statement_{n}.csv", f'line, "{n}"\r\né')
        for bundle_id, (email, account_numbers) in enumerate(written_bundles, 1)
        for file_no, n in enumerate(account_numbers, 1)
    ]


def test_export_avoids_partition_skew_when_entries_share_a_file(spark):
    entries = [
        entry(n, f"id{n}", str(n), f"{n}@shop.example", "one.csv") for n in range(3000)
    ]
    files_df = make_df("statement_files", [("one.csv", "Date\nd\n")])
    with settings(spark, LARGE_DATA_SETTINGS):
        partition_sizes = count_rows_per_partition(
            export_account_statements(make_df("bank_accounts", entries), files_df)
        )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 3000 / 4


def test_decoded_bundles_match_reference_parser(spark, landed):
    expected = [
        line
        for bundle in landed.rows("statement_bundles")
        for line in plain.parse_bundle_lines(bundle)
    ]
    assert_same_rows(statements.decode_statement_bundles(spark, landed.path), expected)


def test_reports_corrupt_files_and_decodes_rest_of_bundle():
    valid_base64 = encode_base64(b"Date\nd1\n")
    # Deliberately corrupted: missing padding, invalid character, invalid UTF-8, and null.
    contents = [
        valid_base64.rstrip("="),
        f"!{valid_base64[1:]}",
        encode_base64(b"Date\n\xff\n"),
        None,
        f"{valid_base64[:4]}\r\n{valid_base64[4:]}",
    ]
    files = [None] + [
        {"file_name": "f.csv", "content_base64": content} for content in contents
    ]
    bundles_df = make_df(
        "statement_bundles", [(1, "e", files), (2, "e", []), (3, "e", None)]
    )
    assert collect_sorted_values(
        bundles.decode_statement_bundles(bundles_df), "file_no", "date"
    ) == [(6, "d1")]
    assert collect_sorted_values(
        bundles.find_undecodable_files(bundles_df), "file_no"
    ) == [(n,) for n in range(1, 6)]


def test_registry_round_trips_through_json(spark, data, tmp_path):
    folder = str(tmp_path / "registry")
    entries = ReferenceBank(data).entries
    accounts_df = read_table(spark, data.path, "bank_accounts")
    registry.write_account_registry(
        accounts_df, folder, per_document=1 + len(entries) // 12
    )
    reloaded_df = registry.read_account_registry(
        registry.read_registry_documents(spark, [folder])
    )
    assert_same_rows(
        reloaded_df, [entry | {"entry_no": n} for n, entry in enumerate(entries, 1)]
    )


def test_missing_and_malformed_registry_documents_are_reported(spark, tmp_path):
    valid_json = json.dumps({"accounts": [{"Id": "first"}, {"Id": "second"}]}, indent=2)
    (tmp_path / "cut.json").write_text(valid_json[:-12])
    (tmp_path / "whole.json").write_text(valid_json)
    paths = [str(tmp_path / name) for name in ("cut.json", "gone.json", "whole.json")]
    documents = registry.read_registry_documents(spark, paths)

    errors = collect_sorted_values(
        registry.get_registry_errors(documents), "problem", "path"
    )
    assert [(error, path.rpartition("/")[2]) for error, path in errors] == [
        ("malformed", "cut.json"),
        ("missing", "gone.json"),
    ]
    entries_df = registry.read_account_registry(documents)
    assert collect_sorted_values(entries_df, "entry_no", "account_id") == [
        (1, "first"),
        (2, "second"),
    ]
    assert registry.read_account_registry(
        registry.read_registry_documents(spark, paths[1:2])
    ).isEmpty()
