import random
import re
from collections import defaultdict
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lendlake.operators import enrich
from lendlake.plans import graph, joins, ordering, staging
from lendlake.plans.joins import lookup_join, prefilter_by_keys, salted_join
from lendlake.queries import models
from lendlake.queries.inputs import Inputs
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_final_plan,
    make_df,
    settings,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_lookup_join_splits_skewed_partitions(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id))"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_DATA_SETTINGS | skew_settings):
        assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, counts_df, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_balances_partitions_and_matches_regular_join(spark, how):
    fact_df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id % 3 < 2, id % 3, id) AS key"
    )
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = salted_join(fact_df, lookup_df, ["key"], how)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert collect_sorted_values(joined_df, "*") == collect_sorted_values(
        fact_df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_salted_join_replicates_lookup_rows_by_key_frequency(spark):
    fact_df = spark.range(30_000).selectExpr("id AS seq", "id % 100 AS key")
    join_patch = mock.patch.object(joins, "_join", wraps=joins._join)
    with settings(spark, LARGE_DATA_SETTINGS), join_patch as join_spy:
        assert (
            salted_join(fact_df, spark.range(100).toDF("key"), ["key"]).count()
            == 30_000
        )
    assert join_spy.call_args.args[1].count() < 30_000 / 50


def test_salted_join_avoids_shuffle_for_small_lookup(spark):
    joined_df = salted_join(
        spark.range(10**7).toDF("key"), spark.range(5).toDF("key"), ["key"]
    )
    assert "hashpartitioning" not in get_final_plan(joined_df)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    history_df = spark.range(200_000).toDF("key")
    batch_df = spark.range(0, 300_000, 100).toDF("key")
    with settings(spark, LARGE_DATA_SETTINGS):
        candidate_keys = {
            key for (key,) in prefilter_by_keys(history_df, batch_df, ["key"]).collect()
        }
    assert candidate_keys >= set(range(0, 200_000, 100))
    assert len(candidate_keys) < 2_050


@pytest.mark.parametrize("seq", ["seq", "last_seq"])
def test_statement_anchor_balances_partitions_for_skewed_login(spark, seq):
    typed_df = spark.range(600_000).selectExpr(
        f"id AS {seq}",
        "'one' AS login_id",
        "date_add(date '2024-01-01', int(id % 9)) AS date",
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        partition_stats = (
            enrich.statement_anchor(typed_df)
            .groupBy(F.spark_partition_id(), enrich.ANCHOR_DATE_COLUMN)
            .count()
            .collect()
        )
    assert {str(anchor) for _, anchor, _ in partition_stats} == {"2024-01-09"}
    assert max(count for _, _, count in partition_stats) < 600_000 / 4


def test_metrics_scan_bronze_once_and_aggregate_before_shuffle(spark, landed):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(Inputs(spark, landed.path).metrics())
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
    assert "partial_sum" in plan.partition("FileScan")[0].rpartition("Exchange")[2]


def test_query_marts_scans_bronze_once_and_aggregates_before_shuffle(spark, landed):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    metadata_settings = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(spark, LARGE_DATA_SETTINGS | metadata_settings):
        with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            models.query_marts(spark, landed.path)
    (plan,) = [plan for plan in plans if "bronze_transactions" in plan]
    assert plan.count("FileScan") == 1 and "description" not in plan
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_metrics_plan_avoids_python_udfs_and_prunes_columns(spark, landed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_final_plan(Inputs(spark, landed.path).metrics())
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)
    # Only the timeline's boundary markers add rows; the two `with_pruning_barrier` calls add none.
    # The daily series is never materialized.
    assert re.findall(r"Generate (explode\S+|inline)[,(]", plan) == [
        "explode([0,1,-1])",
        *["inline"] * 2,
    ]
    assert "description" not in plan
    shuffles = re.findall(
        r" Exchange hashpartitioning\(email#\d+, request_id#\d+, (\w+)", plan
    )
    assert shuffles == ["8", enrich.ANCHOR_DATE_COLUMN, "login_id", "login_id"]
    assert plan.count("ReusedExchange") == 1


def test_row_numbering_across_range_partitions(spark):
    rng = random.Random(3)
    rows = sorted(
        (rng.choice(["hot", "hot", "é", str(n)]), rng.getrandbits(60))
        for n in range(500)
    )
    values_by_group = defaultdict(list)
    for group, value in rows:
        values_by_group[group].append(value)
    df = make_df("name string, value bigint", rng.sample(rows, len(rows)))
    with settings(spark, LARGE_DATA_SETTINGS):
        numbered_globally = collect_sorted_values(
            ordering.number_rows(df, ["name", "value"], "n"), "*"
        )
        numbered_by_group = collect_sorted_values(
            ordering.number_rows_within_groups(df, ["name"], ["value"], "n"), "*"
        )
    assert numbered_globally == [(*row, n) for n, row in enumerate(rows, 1)]
    assert numbered_by_group == [
        (g, value, values_by_group[g].index(value) + 1, len(values_by_group[g]))
        for g, value in rows
    ]


def test_finds_previous_row_across_block_boundaries():
    rng = random.Random(4)
    rows = [
        (rng.choice("aab"), seq, rng.choice([1, 2, None]))
        for seq in rng.sample(range(-300, 300), 250)
    ]
    changes = ordering.compare_with_previous(
        make_df("name string, seq bigint, value int", rows),
        group=["name"],
        order="seq",
        carry=["value"],
        keep=F.expr("value != previous.value"),
        block_bits=(3, 6),
    )
    expected = [
        (seq, prev_seq)
        for (prev_name, prev_seq, prev_value), (name, seq, value) in pairwise(
            sorted(rows)
        )
        if name == prev_name and {prev_value, value} == {1, 2}
    ]
    assert collect_sorted_values(
        changes.selectExpr("seq", "previous.seq AS before"), "*"
    ) == sorted(expected)


def group_by_label(labels_df):
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_values(labels_df, "node", "component"):
        nodes_by_component[component].append(node)
    return sorted(nodes_by_component.values())


def find_strongly_connected_components(edges):
    reachable = defaultdict(set)
    for src, dst in edges:
        reachable[src].add(dst)
    for via in list(reachable):
        for targets in reachable.values():
            if via in targets:
                targets |= reachable[via]
    components = {
        frozenset(b for b in reachable[a] if a in reachable.get(b, ()))
        for a in reachable
    }
    return sorted(sorted(component) for component in components if len(component) > 1)


def test_connected_components_across_partitions(spark):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)]
    edges += [(f"spoke{n}", "hub") for n in range(100)]
    edges += [(f"a{rng.randrange(60)}", f"b{rng.randrange(60)}") for _ in range(50)]
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = group_by_label(
            graph.connected_components(make_df("src string, dst string", edges))
        )
    assert actual == find_strongly_connected_components(
        edges + [(b, a) for a, b in edges]
    )


def test_strong_components_in_random_disconnected_subgraphs():
    rng = random.Random(6)
    edges = [
        (f"{n % 9}:{rng.randrange(14)}", f"{n % 9}:{rng.randrange(14)}")
        for n in range(190)
    ]
    actual = group_by_label(
        graph.strong_components(make_df("src string, dst string", edges))
    )
    assert actual == find_strongly_connected_components(edges)


def test_strong_components_in_subgraph_exceeding_max_task_edges():
    cycle_edges = [(f"r{n}", f"r{(n + 1) % 12}") for n in range(12)]
    edges = [
        *cycle_edges,
        ("r0", "a"),
        ("a", "b"),
        ("b", "a"),
        ("b", "end"),
        ("start", "r3"),
        ("r4", "r4"),
    ]
    actual = group_by_label(
        graph.strong_components(
            make_df("src string, dst string", edges), max_task_edges=5
        )
    )
    assert actual == find_strongly_connected_components(edges)


def test_large_subgraph_of_small_cycles_splits_in_one_pass():
    cycle_edges = [
        edge for n in range(150) for edge in ((f"{n}a", f"{n}b"), (f"{n}b", f"{n}a"))
    ]
    bridge_edges = [
        (f"{n}a", f"{n + step}a") for n in range(1, 149, 2) for step in (-1, 1)
    ]
    edges_df = make_df("src string, dst string", cycle_edges + bridge_edges)
    with mock.patch.object(
        graph, "_split_at_pivots", wraps=graph._split_at_pivots
    ) as split_spy:
        actual = group_by_label(graph.strong_components(edges_df, max_task_edges=20))
    assert actual == find_strongly_connected_components(cycle_edges + bridge_edges)
    assert split_spy.call_count == 1


def test_staging_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert staging.new_staging_path(mock_spark, "days").startswith(
        "hdfs:///shared/lendlake/days-"
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.new_staging_path(mock_spark, "days")
