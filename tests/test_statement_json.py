import json
from collections import Counter
from itertools import product

import pytest

from lendlake.functions.json_text import is_json
from lendlake.queries import loading, statements, streams
from lendlake.sources import statement_json
from tests import plain
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    collect_rows,
    collect_sorted_values,
)

# Synthetic JSON arrays of transactions, many of them deliberately malformed.
EDGE_CASE_LISTS = [
    '[{"Date": "2024-01-15", "Amount": -100.00, "Balance": 4900.00}]',
    '[{"Amount": 2E2, "Balance": -0}]',
    '[{"Amount": "12.5", "Balance": "1,000.10", "Tag": "", "Email": null}]',
    '[{"Description": "say \\"1\\": 2, \\\\"}]',
    '[{"Tag": "\\u00e9\\ud83e\\uddfe\\n[3]", "\\u0044ate": "d"}]',
    '[{"DATE": "first", "Date": "last", "Request Date\\/Time": "t", "Tag": "x", "TAG": null}]',
    '[ { "Balance" :\n 1.50 \r\n} , {} ]',
    '[{"Description": "'
    + 'x\\"9,' * 30_000
    + '", "Balance": 123456789012345678901234567890.10}]',
    '[{"Date": "before"}, 7, null, [], "text", {"Date": "after"}]',
    '[{"Date": "before"}, null]',
    "[]",
    "null",
    '{"Date": "an object"}',
    '[{"Date": "cut"}, {"Da',
    '[{"Date": "unclosed"}',
    '[{"Date": "trailing comma"},]',
    '[{"Date": "ok"}, {"Date": oops}]',
    "[{'Date': 'single quotes'}]",
    '[{"Amount": NaN}]',
    '[{"Amount": 01}]',
    '[{1: "number as key"}]',
    '[{"Date": "raw\nline break"}]',
]
EDGE_CASE_FEEDS = [
    *EDGE_CASE_LISTS,
    None,
    "",
    "<html>busy</html>",
    '[{"Date": "d"}] junk',
    '[{"Date": "d"}]]',
]
EDGE_CASE_RESPONSES = [
    *(
        f'{{"Statements": [{{"AccountId": "foreign", "Transactions": {text}}}]}}'
        for text in EDGE_CASE_LISTS
    ),
    '{"Statements": [{"Transactions": [{"Tag": 1}]}, {}, null, {"Transactions": [{"Tag": 2}]}]}',
    '{"Statements": [5, {"Transactions": [{"Balance": 1.10}]}]}',
    '{"Statements": [{"Transactions": [{"Tag": "junk follows"}]}]}}',
    '{"Statements": {"Transactions": [{"Tag": "no list"}]}}',
    '{"statements": [{"transactions": [{"Tag": "lower case"}]}]}',
    '[{"Statements": [{"Transactions": [{"Tag": "in a list"}]}]}]',
    '{"Statements": [{"Transactions": [{"Date": "d"}]}]}, "RequestId": "r"',
    " {} ",
    "",
    None,
]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(params=["odd", "landed"])
def data(request, own_data, landed):
    if request.param == "landed":
        return landed

    def make_response_rows(bodies):
        error_rows = [
            (-1, "0", NOON, 500, bodies[0]),
            (-2, "down", NOON, None, bodies[0]),
        ]
        return error_rows + [
            (n, str(n), NOON, 200, body) for n, body in enumerate(bodies)
        ]

    own_data.land("transaction_feeds", make_response_rows(EDGE_CASE_FEEDS))
    own_data.land("statement_responses", make_response_rows(EDGE_CASE_RESPONSES))
    edge_cases = [
        (-1, "joint", "0"),
        (-2, "", "0"),
        (-3, "id", None),
        (-4, "id", "down"),
        (-5, "id", "new"),
    ]
    own_data.land(
        "bank_accounts",
        edge_cases + [(n, f"id{n}", str(n)) for n in range(len(EDGE_CASE_RESPONSES))],
    )
    return own_data


def test_feed_parsing_matches_stdlib_json(spark, data):
    expected = [
        line
        for feed in data.rows("transaction_feeds")
        for line in plain.parse_feed_lines(feed)
    ]
    assert_same_rows(statements.parse_transaction_feed(spark, data.path), expected)


def test_response_parsing_matches_stdlib_json(spark, data):
    expected = [
        line | {"requested_number": response["account_number"]}
        for response in data.rows("statement_responses")
        for line in plain.parse_response_lines(response)
    ]
    assert_same_rows(statements.flatten_statement_responses(spark, data.path), expected)


def test_batch_and_streaming_ingest(spark, data):
    expected = plain.build_ingested_lines(
        data.rows("bank_accounts"), data.rows("statement_responses")
    )
    assert_same_rows(loading.ingest_statements(spark, data.path), expected)
    assert_same_rows(
        streams.stream_ingest_statements(spark, data.path).drop("fetched_at"), expected
    )


def compute_expected_outcome(account, responses):
    is_valid = account["account_id"] and account["account_number"]
    matched = [
        r
        for r in responses
        if is_valid and r["account_number"] == account["account_number"]
    ]
    successful = [
        r
        for r in matched
        if r["http_status"] == 200 and isinstance(plain.parse_json(r["body"]), dict)
    ]
    lines = plain.build_ingested_lines([account], matched)
    checks = {
        "skipped": is_valid,
        "not_fetched": matched,
        "failed": successful,
        "empty": lines,
    }
    return {
        name: account[name] for name in ("entry_no", "account_id", "account_number")
    } | {
        "outcome": next(
            (outcome for outcome, passed in checks.items() if not passed), "loaded"
        ),
        "response_count": len(matched),
        "failed_count": len(matched) - len(successful),
        "transaction_count": len(lines),
    }


def test_account_outcomes(spark, data):
    responses = data.rows("statement_responses")
    expected = [
        compute_expected_outcome(account, responses)
        for account in data.rows("bank_accounts")
    ]
    assert_same_rows(loading.ingest_account_outcomes(spark, data.path), expected)


def test_feed_parsing_matches_stdlib_json_for_single_edit_mutations(spark, own_data):
    valid_body = '[{"Date":"d\\"1","Balance":-1.50,"Tag":20},{"Tag":null}]'
    bodies = [
        valid_body[:offset] + inserted + valid_body[offset + num_deleted :]
        for offset in range(len(valid_body) + 1)
        for num_deleted in (0, 1, len(valid_body))
        for inserted in ["", *'"\\,:{}[] 0.e-']
    ]
    own_data.land(
        "transaction_feeds",
        [(n, "e", NOON, 200, body) for n, body in enumerate(bodies)],
    )
    expected = [
        line
        for feed in own_data.rows("transaction_feeds")
        for line in plain.parse_feed_lines(feed)
    ]
    assert_same_rows(statements.parse_transaction_feed(spark, own_data.path), expected)


def test_unknown_keys_keep_raw_values_in_extras():
    feeds_df = make_df(
        "transaction_feeds",
        [(1, "e", NOON, 200, '[{"Cheque No/Ref": 17.0, "Debit": null}]')],
    )
    (line,) = collect_rows(statement_json.parse_transaction_feed(feeds_df))
    assert line["extras"] == {"cheque_no_ref": "17.0", "debit": None}


def test_preserves_nested_values_and_unicode_noncharacters():
    nonchar = chr(0xFDD0)
    texts = [f"{nonchar}#1", f"a{nonchar}!b", "\\ufdd0", f'"{nonchar}#2"']
    fields = {f"k{nonchar}{n}": text for n, text in enumerate(texts)}
    fields["place"] = {"lat": 1.5, "tags": [-2, "3", *texts]}
    bodies = [json.dumps([fields], ensure_ascii=escaped) for escaped in (False, True)]
    feeds_df = make_df(
        "transaction_feeds", [(1, "e", NOON, 200, body) for body in bodies]
    )
    extras = [
        line["extras"]
        for line in collect_rows(statement_json.parse_transaction_feed(feeds_df))
    ]
    assert [parsed | {"place": json.loads(parsed["place"])} for parsed in extras] == [
        fields
    ] * 2


def test_is_json_matches_stdlib_json_for_bracket_sequences():
    tokens = ["{", "}", "[", "]", ",", '"k":', "1", "},{}]"]
    texts = [
        "".join(sequence)
        for count in range(6)
        for sequence in product(tokens, repeat=count)
    ]
    texts += [
        '{"data":{"credit_limit":5}},"metadata":{"decision_id":"1"}',
        '[{"Date":"d"}],"x":1',
    ]
    valid_df = make_df("text string", zip(texts)).filter(is_json("text"))
    expected = [(text,) for text in texts if plain.parse_json(text) is not None]
    assert collect_sorted_values(valid_df, "text") == sorted(expected)


def test_feed_outcomes():
    cases = [
        (503, "[{}]"),
        (None, None),
        (200, "[{"),
        (200, "{}"),
        (200, "[]"),
        (200, "[{}, {}]"),
    ]
    feeds_df = make_df(
        "transaction_feeds", [(n, "e", NOON, *case) for n, case in enumerate(cases)]
    )
    outcomes = collect_sorted_values(
        statement_json.with_feed_outcomes(feeds_df), "feed_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == 2 * ["failed"] + 2 * [
        "malformed"
    ] + ["empty", "ok"]


def test_union_preserves_lines_and_amounts_from_all_channels(spark, landed):
    columns = ["date", "amount", "type", "debit", "credit"]
    expected = Counter()

    def add_expected_line(channel, document, line):
        amount = (
            line["amount"]
            if channel == "response"
            else plain.parse_money(line["amount"])
        )
        line |= {"amount": None if amount is None else float(amount)}
        line_no = line.get("position") or line["record_no"]
        expected[channel, str(document), line_no, *map(line.get, columns)] += 1

    for file in landed.rows("statement_files"):
        for line in plain.parse_csv_lines(file["content"], columns):
            add_expected_line("file", file["file_name"], line)
    for response in landed.rows("statement_responses"):
        for line in plain.parse_response_lines(response):
            add_expected_line("response", response["response_id"], line)
    for feed in landed.rows("transaction_feeds"):
        for line in plain.parse_feed_lines(feed, columns):
            add_expected_line("feed", feed["feed_id"], line)
    for bundle in landed.rows("statement_bundles"):
        for line in plain.parse_bundle_lines(bundle, columns):
            add_expected_line(
                "bundle", f"{bundle['bundle_id']}/{line['file_no']}", line
            )
    union_df = statements.union_statements(spark, landed.path)
    assert (
        Counter(
            collect_sorted_values(union_df, "channel", "document", "line_no", *columns)
        )
        == expected
    )
