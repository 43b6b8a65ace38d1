"""Test that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql.functions import asc_nulls_last, count, spark_partition_id

from tests.brute_force import bfs_hop_counts
from tests.support import assert_same_rows, rows, run_sql, make_df
from waystation import read_feed
from waystation.graph.paths import shortest_hops_between
from waystation.operators.connections import add_transfer_candidates
from waystation.operators.route_pairs import route_interchange_counts
from waystation.operators.skew import (
    add_distributed_row_number,
    aggregate_for_skew_join,
    salted_join,
    explode_copies,
)
from waystation.plans import plain_sql


def create_session_with_conf(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", str(value))
    return session


@pytest.mark.parametrize("hub_routes", [0, 2])
def test_routes_sharing_multiple_hubs_are_counted_once(spark, odd_dir, hub_routes):
    result_df = route_interchange_counts(read_feed(spark, odd_dir), hub_routes)
    assert_same_rows(
        result_df, run_sql(odd_dir, plain_sql("route_interchange_counts"))[1]
    )


def test_explode_copies_distributes_rows_across_partitions(spark):
    single_row_df = create_session_with_conf(spark, shuffle_partitions=8).range(1)
    exploded_df = explode_copies(
        single_row_df.selectExpr("45000 AS n_copies", "45002 AS last_position")
    )
    results = rows(exploded_df.select("position", spark_partition_id()))
    assert sorted(position for position, _ in results) == list(range(3, 45_003))
    assert len({partition_id for _, partition_id in results}) > 2


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    duplicates_df = create_session_with_conf(spark, shuffle_partitions=8).range(45_000)
    duplicates_df = duplicates_df.selectExpr(
        "'hub' AS station", "IF(id < 5, 60, NULL) AS secs"
    )
    numbered_df = add_distributed_row_number(
        duplicates_df, ["station"], [asc_nulls_last("secs")]
    )
    results = rows(numbered_df.select("*", spark_partition_id()))
    assert sorted((row[2], row[1]) for row in results) == [
        (position, 60 if position <= 5 else None) for position in range(1, 45_001)
    ]
    assert len({row[3] for row in results}) > 2


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = create_session_with_conf(spark, shuffle_partitions=8)
    skewed_df = session.range(300).selectExpr("IF(id < 200, 0, id) AS k", "id")
    joined_df = salted_join(
        skewed_df, skewed_df.toDF("k", "other"), ["k"], rows_per_share=5
    )
    results = rows(joined_df.select("id", "other", spark_partition_id()))
    assert len(results) == len({row[:2] for row in results}) == 200 * 200 + 100
    assert max(Counter(row[2] for row in results).values()) < len(results) / 3


def test_aqe_splits_skewed_join_with_per_key_aggregate(spark):
    session = create_session_with_conf(
        spark,
        shuffle_partitions=32,
        autoBroadcastJoinThreshold=-1,
        adaptive_enabled=True,
        adaptive_advisoryPartitionSizeInBytes=2_000,
        adaptive_skewJoin_skewedPartitionThresholdInBytes=4_000,
    )
    skewed_df = session.range(0, 30_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, ["k"], count("*")), "k"
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_transfer_candidates_avoid_fan_out_at_hub(spark):
    outbound_df = spark.range(300).selectExpr(
        "'hub' AS from_station", "string(id) AS to_station"
    )
    spokes_df = outbound_df.union(outbound_df.select("to_station", "from_station"))
    assert (
        add_transfer_candidates(
            spokes_df.toDF("start_stop", "end_stop"), spokes_df
        ).count()
        == 600
    )


def test_shortest_hops_match_bfs_with_multiple_hubs(spark):
    ring = [(n, (n + 1) % 200) for n in range(200)]
    spokes = [
        arc
        for n in range(0, 200, 2)
        for arc in ((n, -1 - n // 100), (-1 - n // 100, n))
    ]
    arcs = ring + spokes + [(300, 301)]
    pairs = [(a, b) for a in (-1, 3, 98, 151, 300) for b in (-2, 1, 4, 101, 152, 301)]
    hops = {a: bfs_hop_counts(arcs, a) for a, _ in pairs}
    result_df = shortest_hops_between(
        *(make_df(spark, "a int, b int", data) for data in (pairs, arcs)), 10
    )
    assert_same_rows(result_df, [(a, b, hops[a][b]) for a, b in pairs if b in hops[a]])
