import pytest

from lendlake.cli import API_KEY_VARIABLE, discover_queries, main
from tests.support import bronze, collect_sorted_values


def test_csv_statements_are_scored_end_to_end(lake, landed, tmp_path, capsys):
    (tmp_path / "may.csv").write_text(
        "Email,Request ID,Date,Deposits,Balance\nada,R1,2030-05-01,900,900\n"
    )
    options = ["--lake", lake.root, "--last-day", "2030-12-31", "--series-days", "7"]
    assert main(["analyze-csv", "--folder", str(tmp_path), *options]) == 0
    assert main(["decide-pending", "--data", landed.path, *options]) == 0
    assert collect_sorted_values(lake.ledger.read(), "*") == [("ada", "R1", "SCORED")]

    statement = "SELECT count(*) * 111 FROM fct_daily_transactions_by_customer"
    assert main(["sql", "--lake", lake.root, "--statement", statement]) == 0
    assert "|777 " in capsys.readouterr().out


def test_decisions_are_exported_as_csv(spark, lake, landed, tmp_path, capsys):
    output = str(tmp_path / "export")
    lake.silver.replace(bronze({"deposits": "900"}))
    assert main(["underwrite", "--lake", lake.root, "--data", landed.path]) == 0
    assert main(["export-underwriting", "--lake", lake.root, "--output", output]) == 0
    exported_df = spark.read.csv(output, header=True)
    assert collect_sorted_values(exported_df, "policy", "revenue_total") == [
        ("current", "900.0")
    ]

    capsys.readouterr()
    assert main(["fetch", "--export", output, "--email", "ada@shop.example"]) == 0
    assert "| 900.0" in capsys.readouterr().out


def test_query_command_writes_result(spark, landed, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "--name",
                "pending_applications",
                "--data",
                landed.path,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == len(
        landed.defined("pending_applications")
    )


def test_unknown_policy_is_rejected(lake, landed, capsys):
    assert (
        main(
            [
                "underwrite",
                "--lake",
                lake.root,
                "--data",
                landed.path,
                "--policy",
                "curent",
            ]
        )
        == 1
    )
    assert "curent" in capsys.readouterr().err


def test_queries_command_lists_every_query(capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["transform"], "no bronze table"),
        (["sql", "--statement", "SELECT * FROM nowhere"], "nowhere"),
        (["dispatch", "--url", "https://decisions.invalid"], API_KEY_VARIABLE),
    ],
)
def test_invalid_input_exits_with_error_message(
    lake, capsys, monkeypatch, arguments, complaint
):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    assert main([*arguments, "--lake", lake.root]) == 1
    assert complaint in capsys.readouterr().err
