import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.sources import lake as lake_module
from lendlake.sources.lake import Lake
from lendlake.streaming.metrics import balances_table
from tests.support import make_df, collect_sorted_values


def make_key_value_df(*rows):
    return make_df("key string, value int", rows)


@pytest.fixture
def table(lake):
    return lake.table("things", ["key"])


def reopen_table(lake):
    return Lake(lake.spark, lake.root).table("things", ["key"])


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(InvalidInput):
        table.read()


def test_replace_can_change_schema_and_read_from_same_table(lake, table):
    original_df = table.replace(make_key_value_df(("a", 1)))
    table.replace(original_df.selectExpr("upper(key) AS name"))
    assert reopen_table(lake).read().columns == ["name"]
    assert collect_sorted_values(table.read(), "name") == [("A",)]
    assert collect_sorted_values(original_df, "key") == [("a",)]
    assert table.superseded_folders() == [f"{table.path}/000001-replace"]


def test_append_can_add_columns(lake, table):
    table.append(make_key_value_df(("a", 1)))
    table.append(make_key_value_df(("a", 1)).withColumn("note", F.lit("new")))
    for handle in (table, reopen_table(lake)):
        assert collect_sorted_values(handle.read(), "key", "note") == [
            ("a", None),
            ("a", "new"),
        ]
    assert collect_sorted_values(table.written_after(1), "note") == [("new",)]


def test_append_rejects_column_type_change(lake, table):
    table.append(make_key_value_df(("a", 1)))
    for handle in (table, reopen_table(lake)):
        with pytest.raises(InvalidInput, match="value is integer"):
            handle.append(make_df("key string, value string", [("b", "two")]))
    assert collect_sorted_values(table.read(), "value") == [(1,)]


def test_upsert_replaces_all_rows_for_a_key(lake, table):
    table.upsert(make_key_value_df(("a", 1), ("a", 2), ("b", 3)))
    table.upsert(make_key_value_df(("a", 4), ("a", 4), ("c", 5)))
    table.append(make_key_value_df(("d", 6)))
    table.append(make_key_value_df(("a", 9)))
    table.upsert(make_key_value_df(("c", 7), ("d", 8)))
    expected = [("a", 4), ("a", 4), ("a", 9), ("b", 3), ("c", 7), ("d", 8)]
    assert collect_sorted_values(reopen_table(lake).read(), "key", "value") == expected


def test_lake_resolves_keys_for_builtin_tables_only(lake, table):
    for balance in (1, 2):
        balances_table(lake).upsert(
            make_df("account_number string, balance int", [("100", balance)])
        )
        table.upsert(make_key_value_df(("a", balance)))
    open_table = Lake(lake.spark, lake.root).table
    assert collect_sorted_values(
        open_table("live/account_balances").read(), "balance"
    ) == [(2,)]
    with pytest.raises(ValueError, match="key"):
        open_table("things").read()


def test_upsert_compaction_preserves_idempotency_tags(table, monkeypatch):
    monkeypatch.setattr(lake_module, "MAX_PENDING_UPSERTS", 2)
    for value in (1, 2, 3, 2):
        table.upsert(make_key_value_df(("a", value)), tag=f"run-{value}")
    assert collect_sorted_values(table.read(), "value") == [(3,)]
    assert len(table.superseded_folders()) == 3


def test_small_appends_are_compacted_to_limit_folders_read(lake, table, monkeypatch):
    monkeypatch.setattr(lake_module, "_APPENDS_PER_FOLD", 3)
    reader = reopen_table(lake)
    for value in [*range(30), 0, 17]:
        table.append(make_key_value_df(("a", value)), tag=f"run-{value}")
        assert reader.version() - len(reader.superseded_folders()) <= 6
    for handle in (reader, reopen_table(lake)):
        assert collect_sorted_values(handle.read(), "value") == [
            (value,) for value in range(30)
        ]


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, lake, table, write):
    table.replace(make_key_value_df(("0", 1)))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('made-up outage'), 9) AS value"
    )
    with pytest.raises(PySparkException, match="made-up outage"):
        getattr(table, write)(failing_df)
    assert collect_sorted_values(reopen_table(lake).read(), "key", "value") == [
        ("0", 1)
    ]
    table.append(make_key_value_df(("1", 2)))
    assert collect_sorted_values(table.read(), "value") == [(1,), (2,)]


def test_append_if_any_skips_empty_input(table):
    table.append_if_any(make_key_value_df())
    assert not table.exists()


def test_tag_with_path_traversal_is_rejected(table):
    with pytest.raises(ValueError, match="tag"):
        table.append(make_key_value_df(), tag="../elsewhere")
