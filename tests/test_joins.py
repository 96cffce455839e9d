import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from featureworks.catalog import discover_jobs
from featureworks.operators.joins import (
    Lookup,
    join_edge_endpoints,
    enrich,
    semi_join,
    bloom_might_contain,
    union_splits,
)
from featureworks.parallel import parallel_map
from featureworks.plans import equivalent_sql
from tests.frames import collect_by_key, make_df, get_executed_plan, values
from tests.sql_check import assert_matches_sql


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a skewed join key: one third 1, one third null and one third unique values."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 12_000, numPartitions=16).withColumn("key", key)


def test_enrich_fills_defaults_and_suffixes_conflicting_columns():
    fact_df = make_df(
        "id int, `k.1` int, v string", [(1, 1, "own"), (2, 2, "own"), (3, None, "own")]
    )
    lookup_df = make_df("`k.1` int, v string", [(1, "one"), (None, "none")])
    assert collect_by_key(
        enrich(fact_df, Lookup(lookup_df, ["k.1"], {"v": "?"})), "id", "v_y"
    ) == {1: "one", 2: "?", 3: "?"}
    assert (
        collect_by_key(
            enrich(fact_df, Lookup(lookup_df, ["k.1"], null_safe=True)), "id", "v_y"
        )[3]
        == "none"
    )


def test_keyless_lookup_enriches_all_rows_without_join():
    result = enrich(make_df("id int", [1, 2]), Lookup(make_df("total int", [7]), []))
    assert collect_by_key(result, "id", "total") == {1: 7, 2: 7}
    assert "Join" not in get_executed_plan(result)


@pytest.mark.parametrize("null_safe", [False, True])
def test_salting_hot_keys_preserves_join_result(skewed, no_broadcasts, null_safe):
    lookup_df = make_df(
        "key int, v int", [(key, key) for key in range(0, 6000)] + [(None, -1)]
    )
    actual = collect_by_key(
        enrich(skewed, Lookup(lookup_df, ["key"], null_safe=null_safe)), "id", "v"
    )
    expected_by_key = {key: key for key in range(6000)} | (
        {None: -1} if null_safe else {}
    )
    assert actual == {row.id: expected_by_key.get(row.key) for row in skewed.collect()}


def test_enrich_distributes_hot_key_across_partitions(spark, skewed, no_broadcasts):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = enrich(
            skewed.drop("id"),
            Lookup(spark.range(6000).select(col("id").alias("key"), "id"), ["key"]),
        )
        partition_sizes = Counter(values(joined_df, spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 12_000 / 4


def test_lookups_with_same_join_keys_shuffle_fact_table_once(
    spark, skewed, no_broadcasts
):
    lookups = [
        Lookup(
            spark.range(99).select(col("id").alias("key"), col("id").alias(n)), ["key"]
        )
        for n in "ab"
    ]
    assert get_executed_plan(enrich(skewed, *lookups)).count(
        "Exchange hashpartitioning"
    ) == 1 + len(lookups)


def test_large_lookup_is_not_broadcast(spark):
    large_df = spark.range(10**9).select(col("id").alias("key"), "id")
    assert "Broadcast" not in get_executed_plan(
        enrich(make_df("key bigint", [1]), Lookup(large_df, ["key"]))
    )


def test_semi_join_does_not_duplicate_rows():
    matched_df = semi_join(
        make_df("k int", [1, 1, 2, None]), make_df("k int", [1, 1, 1, None]), ["k"]
    )
    assert values(matched_df, "k") == [1, 1]


def test_edges_with_unmatched_endpoint_are_dropped():
    edges_df = make_df("id int, a int, b int", [(1, 1, 2), (2, 2, 2), (3, 1, 9)])
    joined_df = join_edge_endpoints(
        edges_df,
        make_df("node int, x int", [(1, 10), (2, 20)]),
        "node",
        {"a": "_a", "b": "_b"},
    )
    assert collect_by_key(joined_df, "id", "x_a", "x_b") == {1: (10, 20), 2: (20, 20)}


@pytest.mark.parametrize(
    "ends", [{"key": "_a", "other": "_b"}, {"other": "_b", "key": "_a"}]
)
def test_node_shuffle_is_reused_when_either_endpoint_is_skewed(
    spark, skewed, no_broadcasts, ends
):
    nodes_df = spark.range(6000).select(col("id").alias("node"), col("id").alias("x"))
    edges_df = skewed.withColumn("other", col("id") % 5000)
    joined_df = join_edge_endpoints(edges_df, nodes_df, "node", ends).select(
        "id", "x_a", "x_b"
    )
    assert sorted(map(tuple, joined_df.collect())) == sorted(
        map(tuple, edges_df.where("key < 6000").collect())
    )
    plan = get_executed_plan(joined_df)
    assert "_salt" in plan and re.search(
        "ReusedExchange .*Exchange hashpartitioning", plan
    )


def test_lookup_reports_duplicate_keys():
    assert collect_by_key(
        Lookup(make_df("k int", [1, 2, 2]), ["k"]).repeated_keys(), "k", "count"
    ) == {2: 2}


def test_union_splits_fills_missing_columns_with_nulls():
    union_df = union_splits(
        {"train": make_df("x int, y int", [(1, 5)]), "test": make_df("x int", [2])}
    )
    assert collect_by_key(union_df, "split", "x", "y") == {
        "train": (1, 5),
        "test": (2, None),
    }


def test_jobs_match_equivalent_sql_with_broadcasts_disabled(
    spark, small_dir, no_broadcasts
):
    jobs = [job for job in discover_jobs().values() if equivalent_sql(job)]
    for job, result in zip(
        jobs, parallel_map(lambda job: job(spark, small_dir).toArrow(), jobs)
    ):
        assert_matches_sql(result, equivalent_sql(job), small_dir)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = values(
        spark.range(20_000).where(
            bloom_might_contain(spark.range(0, 20_000, 10), "id")
        ),
        "id",
    )
    assert set(range(0, 20_000, 10)) <= set(matched_ids) and len(matched_ids) < 2200
    assert spark.range(9).where(bloom_might_contain(spark.range(0), "id")).isEmpty()
