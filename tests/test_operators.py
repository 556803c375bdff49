from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from swipeworks.operators import graphs, ordered, ranking, skew
from tests.support import (
    make_frame,
    physical_plan,
    rows,
    settings,
    solve_page_rank,
    values,
)


@pytest.fixture(scope="module")
def records():
    """Skewed `(key, step, id)` rows: a third have key 'hot', and half of those tie on step."""
    rng = Random(0)
    keys = ["hot" if i % 3 == 0 else f"k{rng.randrange(400)}" for i in range(3_000)]
    return [(key, rng.choice([7, rng.randrange(50)]), i) for i, key in enumerate(keys)]


@pytest.fixture
def skewed(spark, records):
    return make_frame(spark, "key STRING, step INT, id INT", records)


def _group_records(records):
    groups = defaultdict(list)
    for record in sorted(records):
        groups[record[0]].append(record)
    return groups.values()


def test_hot_key_filter_matches_only_keys_above_threshold(skewed):
    assert skew.build_hot_key_filter(skewed, ["key"]) is None
    hot_df = skewed.filter(skew.build_hot_key_filter(skewed, ["key"], max_rows=100))
    assert rows(hot_df.groupBy("key").count()) == [("hot", 1_000)]


@pytest.mark.parametrize(("limit", "hot_rows"), [("10MB", 3_000), ("100b", 3_001)])
def test_hot_key_filter_broadcasts_many_keys_or_matches_all_rows(
    spark, limit, hot_rows
):
    pairs = spark.range(3_001).selectExpr("id DIV 2 AS key", "id")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        skew.MAX_GROUP_ROWS_SETTING: "2",
    }
    with settings(spark, conf):
        flagged_df = pairs.withColumn(
            "is_hot", skew.build_hot_key_filter(pairs, ["key"])
        )
        assert sum(values(flagged_df, "is_hot")) == hot_rows
        result = ordered.with_previous(pairs, ["key"], ["id"], ["id"])
        assert "NestedLoop" not in physical_plan(result)
        expected = [(n, n - 1 if n % 2 else None) for n in range(3_001)]
        assert rows(result, "id", "previous.id") == expected


def test_salted_join_spreads_every_hot_key_across_partitions(spark):
    fact_df = spark.range(12_000).selectExpr("id DIV 8 AS key", "id")
    lookup_df = (
        spark.range(1_501).selectExpr("id AS key", "string(id) AS name").hint("merge")
    )
    with settings(
        spark, {skew.MAX_GROUP_ROWS_SETTING: "8", "spark.sql.adaptive.enabled": "false"}
    ):
        joined = skew.salted_join(fact_df, lookup_df, ["key"], "inner", "id")
        actual = rows(joined, "key", "name", "spark_partition_id()")
    assert [row[:2] for row in actual] == [(n // 8, str(n // 8)) for n in range(12_000)]
    assert min(Counter(key for key, *_ in set(actual)).values()) > 1


def test_lookup_is_not_broadcast_if_small_only_when_compressed(spark):
    lookup = skew.Lookup(
        spark.range(2_000_000).selectExpr("id DIV 100 AS key"), ["key"]
    )
    assert lookup.size_in_bytes() < 2**20 and not lookup.is_small


@pytest.mark.parametrize(
    "shape", ["{}", "binary({})", "array(struct({}), NULL)", "map(1, {})"]
)
def test_lookup_size_estimate_accounts_for_value_length(spark, shape):
    def make_lookup(length):
        value_expr = shape.format(f"IF(id = 0, NULL, repeat('x', {length}))")
        return skew.Lookup(
            spark.range(1_000).selectExpr("id", f"{value_expr} AS `a.b`"), ["id"]
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        small_lookup = make_lookup(20)
        large_lookup = make_lookup(2_000)
        assert large_lookup.size_in_bytes() < 2**20
        assert small_lookup.is_small and not large_lookup.is_small


def test_with_previous_is_correct_across_slice_boundaries(
    skewed, records, either_route
):
    result = ordered.with_previous(skewed, ["key"], ["step", "id"], ["id"])
    expected = [
        (record[2], group[i - 1][2] if i else None)
        for group in _group_records(records)
        for i, record in enumerate(group)
    ]
    assert rows(result, "id", "previous.id") == sorted(expected)


def test_with_position_is_correct_across_slice_boundaries(skewed, records):
    result = ordered.with_position(skewed, ["key"], ["step", "id"])
    expected = [
        (r[2], i) for group in _group_records(records) for i, r in enumerate(group)
    ]
    assert rows(result, "id", "position") == sorted(expected)


@pytest.mark.parametrize("operation", ["window", "join"])
def test_hot_key_rows_are_spread_across_tasks(spark, skewed, cramped, operation):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        if operation == "window":
            result = ordered.with_previous(skewed, ["key"], ["step", "id"], ["id"])
        else:
            result = skew.Lookup(skewed.groupBy("key").count(), ["key"]).join(
                skewed, "inner", "id"
            )
        actual = rows(result.withColumn("task", spark_partition_id()))
    hot_rows_per_task = Counter(row[-1] for row in actual if row[0] == "hot")
    assert hot_rows_per_task.total() == 1_000
    assert max(hot_rows_per_task.values()) < 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, either_route, how):
    key_counts = skewed.groupBy("key").count().filter("count > 5")
    joined = skew.Lookup(key_counts, ["key"]).join(skewed, how, row_id="id")
    assert rows(joined) == rows(skewed.join(key_counts, "key", how))


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1MB", True), ("100b", False), ("-1", False)]
)
def test_lookup_respects_broadcast_threshold(spark, skewed, limit, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = skew.Lookup(skewed.groupBy("key").count(), ["key"]).join(
            skewed, "left", "id"
        )
        assert ("Broadcast" in physical_plan(joined)) == is_broadcast


@pytest.mark.parametrize("count", [1, 4, 50])
def test_top_n_per_group_is_exact(skewed, records, count):
    keys = ["hot", "absent", *(f"k{i}" for i in range(12))]
    groups = [
        sorted((r for r in records if r[0] == key), key=lambda r: r[2]) for key in keys
    ]
    expected = sorted(record for group in groups for record in group[:count])
    assert rows(ranking.top_n_per_group(skewed, "key", keys, "id", count)) == expected


def test_latest_by_key_partially_deduplicates_before_shuffle(skewed):
    latest = ranking.latest_by_key(skewed, ["key"], ["id"])
    assert "row_number(), 1, Partial" in physical_plan(latest)


def test_latest_by_key_preserves_entire_row_including_nulls(spark):
    versions = [("a", 1, "old"), ("A", 2, None), (None, 1, "x"), (None, 3, "y")]
    df = make_frame(spark, "k STRING, v INT, text STRING", versions)
    latest = ranking.latest_by_key(df, ["lower(k)"], ["v"])
    assert rows(latest) == [(None, 3, "y"), ("A", 2, None)]


def test_connected_components_of_long_chain_star_and_pair(spark, either_route):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1_500, n) for n in range(1_000, 1_100)]
    result = graphs.connected_components(
        make_frame(spark, "a INT, b INT", [*chain, *star, (-1, -2)])
    )
    expected = [(n, 0, 301) for n in range(301)] + [(-1, -2, 2), (-2, -2, 2)]
    expected += [(n, 1_000, 101) for n in [*range(1_000, 1_100), 1_500]]
    assert rows(result) == sorted(expected)


def test_label_components_cleans_up_intermediate_checkpoints(spark):
    def count_checkpoints():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows-*")))

    initial_count = count_checkpoints()
    chain = spark.range(20).selectExpr("id AS a", "IF(id = 0, 0, id + 1) AS b")
    assert values(graphs.label_components(chain), "component") == [0] + 20 * [1]
    assert count_checkpoints() - initial_count <= 2


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [("a", "b", 3), ("a", "", 1), ("b", "", 1), ("", "a", 1), ("", "dead end", 2)],
    ],
    ids=["no edges", "dead end and lone node"],
)
def test_page_rank_converges_to_fixed_point(spark, edges, either_route):
    nodes = ["", "a", "b", "dead end", "lone"]
    scores = graphs.page_rank(
        make_frame(spark, "node STRING", [(node,) for node in nodes]),
        make_frame(spark, "source STRING, target STRING, weight INT", edges),
    )
    assert dict(scores.collect()) == pytest.approx(
        solve_page_rank(nodes, edges), abs=1e-8
    )
