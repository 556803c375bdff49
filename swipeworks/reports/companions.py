"""Detect cards that travel together from co-occurrences: swipes seconds apart on the same reader.

At a low-traffic reader, a range window over the next few seconds finds the few co-occurring cards.
To detect skew, time is bucketed into slots sized to the tolerance. A card's swipes at one reader
in one slot form a *swipe interval*, and only intervals in the same or adjacent slots can co-occur.

Self-joining a *hot slot*, such as one at a reader with a stuck clock, would produce a quadratic
number of mostly unrelated pairs. Instead, hot slots are narrowed to cards that also share a second
and, if needed, a third hot slot, and co-occurrences in hot slots are counted only for candidate
pairs. A tour group, which remains a hot key however far it is narrowed, is paired once rather than
once per blocking key. The result is always exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_xor, col, expr, lit, xxhash64

from swipeworks.operators.graphs import connected_components
from swipeworks.operators.skew import (
    Lookup,
    get_fan_out,
    build_hot_key_filter,
    salted_join,
)
from swipeworks.reports.traffic import parse_swipe_times
from swipeworks.sources.scratch import materialize

_CELL = ["slot", "poi_name", "poi_device"]
_PAIR = ["card_a", "card_b"]
_SLOTS_PER_BLOCK = 256


def find_companion_pairs(
    swipes: DataFrame,
    within_seconds: int = 30,
    min_pois: int = 3,
    crowd_size: int = 128,
) -> DataFrame:
    """Find card pairs that co-occur at `min_pois` or more POIs, with their `poi_count`.

    `crowd_size` is the swipe count at which a slot is treated as hot. It affects only performance.
    """
    timed_swipes = parse_swipe_times(swipes).filter("poi_device IS NOT NULL")
    bucketed = timed_swipes.selectExpr(
        "*", f"floor(instant / {within_seconds + 1}) AS slot"
    )
    is_hot = build_hot_key_filter(bucketed, _CELL, crowd_size) if min_pois > 1 else None
    if is_hot is None:
        matches = _find_cooccurrences(timed_swipes, within_seconds)
    else:
        direct_intervals, hot_intervals = _split_by_hot_slots(
            bucketed, is_hot, crowd_size
        )
        direct_matches = materialize(
            _find_direct_cooccurrences(
                direct_intervals, hot_intervals, is_hot, within_seconds
            )
        )
        card_slots = _collect_hot_slots_per_card(hot_intervals)
        pools = _build_candidate_pools(
            _build_blocking_keys(card_slots.rows, min_pois, crowd_size)
        )
        candidates = direct_matches.select(*_PAIR).union(
            _pairs_within(pools, crowd_size)
        )
        matches = direct_matches.union(
            _find_hot_slot_cooccurrences(candidates, card_slots, within_seconds)
        )
    pair_counts = matches.groupBy(*_PAIR).agg(
        expr("int(count(DISTINCT poi_name)) AS poi_count")
    )
    return pair_counts.filter(col("poi_count") >= min_pois)


def find_travel_parties(pairs: DataFrame) -> DataFrame:
    """Group `find_companion_pairs` output into connected components, labeled by lowest card ID."""
    parties = connected_components(pairs.selectExpr("card_a AS a", "card_b AS b"))
    return parties.toDF("card_id", "party_id", "party_size")


def _find_cooccurrences(swipes: DataFrame, within_seconds: int) -> DataFrame:
    """Return `(card_a, card_b, poi_name)` for each swipe and each other card swiped soon after it.

    The window is partitioned by reader and short time block. Each block overlaps the start of the
    next so that pairs spanning a boundary are found.
    """
    block_seconds = _SLOTS_PER_BLOCK * (within_seconds + 1)
    primary_block = f"floor(instant / {block_seconds})"
    blocks = f"sequence(floor((instant - {within_seconds}) / {block_seconds}), {primary_block})"
    following_cards = f"""collect_set(card_id) OVER (PARTITION BY block, poi_name, poi_device
        ORDER BY instant RANGE BETWEEN CURRENT ROW AND {within_seconds} FOLLOWING)"""
    return _normalize_card_pairs(
        swipes.selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"{following_cards} AS followers")
        .filter(f"block = {primary_block}")
        .selectExpr("card_id", "poi_name", "explode(followers) AS other_card")
    )


def _normalize_card_pairs(matches: DataFrame) -> DataFrame:
    return matches.filter("card_id <> other_card").selectExpr(
        "least(card_id, other_card) AS card_a",
        "greatest(card_id, other_card) AS card_b",
        "poi_name",
    )


def _split_by_hot_slots(
    bucketed: DataFrame, is_hot: Column, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split swipe intervals into those to join directly and those in hot slots.

    The rare card that appears in many hot slots, such as a guide's, is also joined directly,
    because enumerating its slot combinations would cost more than joining it to those slots' cards.
    """
    cold_rows = bucketed.filter(~is_hot)
    cold_rows = cold_rows.selectExpr(
        *_CELL, "card_id", "instant AS first", "instant AS last"
    )
    hot_rows = materialize(
        bucketed.filter(is_hot)
        .groupBy(*_CELL, "card_id")
        .agg(expr("min(instant) AS first"), expr("max(instant) AS last"))
    )
    slot_counts = hot_rows.groupBy("card_id").count()
    frequent_cards = Lookup(
        slot_counts.filter(col("count") > crowd_size // 2), ["card_id"]
    )
    hot_intervals = frequent_cards.join(hot_rows, "left_anti", row_id="first")
    return (
        cold_rows.unionByName(
            frequent_cards.join(hot_rows, "left_semi", row_id="first")
        ),
        hot_intervals,
    )


def _find_direct_cooccurrences(
    direct_intervals: DataFrame,
    hot_intervals: DataFrame,
    is_hot: Column,
    within_seconds: int,
) -> DataFrame:
    """Find co-occurrences with at least one side in `direct_intervals`."""
    # An interval co-occurs with another if and only if its first or last swipe does.
    endpoints = direct_intervals.selectExpr(
        "*", "explode(array_distinct(array(first, last))) AS instant"
    )
    expanded = direct_intervals.selectExpr(
        "explode(sequence(slot - 1, slot + 1)) AS slot",
        "poi_name",
        "poi_device",
        "card_id AS other_card",
        "struct(first, last) AS other",
    )
    joined = salted_join(
        hot_intervals, expanded.filter(is_hot), _CELL, "inner", row_id="card_id"
    )
    matches = joined.filter(
        f"greatest(first - other.last, other.first - last) <= {within_seconds}"
    )
    return _find_cooccurrences(endpoints, within_seconds).union(
        _normalize_card_pairs(matches)
    )


def _collect_hot_slots_per_card(hot_intervals: DataFrame) -> Lookup:
    slots_agg = expr(
        "collect_list(struct(poi_name, poi_device, slot, first, last)) AS crowds"
    )
    return Lookup(hot_intervals.groupBy("card_id").agg(slots_agg), ["card_id"])


def _find_hot_slot_cooccurrences(
    candidates: DataFrame, card_slots: Lookup, within_seconds: int
) -> DataFrame:
    """Find each candidate pair's co-occurrences by comparing the two cards' hot slot lists."""
    candidates = materialize(candidates.distinct())
    for side, other_column in (("a", "card_b"), ("b", "card_a")):
        keyed = candidates.withColumn("card_id", col(f"card_{side}"))
        candidates = card_slots.join(
            keyed, "inner", row_id=other_column
        ).withColumnRenamed("crowds", side)
    matching_intervals = f"""filter(a, x -> exists(b, y ->
        greatest(x.first - y.last, y.first - x.last) <= {within_seconds}
        AND x.poi_name = y.poi_name AND x.poi_device = y.poi_device))"""
    return candidates.selectExpr(
        *_PAIR, f"explode({matching_intervals}.poi_name) AS poi_name"
    )


def _build_blocking_keys(
    card_slots: DataFrame, min_pois: int, crowd_size: int
) -> DataFrame:
    """Return `(first_mark, trail, card_id)` rows, where `trail` is a blocking key.

    Cards that co-occur in hot slots at `min_pois` POIs share at least one key. Each interval emits
    a hash (`mark`) for its slot and the next, so co-occurring intervals share a hash. A key
    combines a card's hashes in ascending POI name order. Keys that are still hot are extended by
    another POI, up to `min_pois`.
    """
    slot_hashes = """flatten(transform(crowds, crowd -> transform(array(0, 1), offset -> struct(
        crowd.poi_name, xxhash64(crowd.poi_name, crowd.poi_device, crowd.slot + offset) AS id))))"""
    keys = (
        card_slots.filter(f"size(array_distinct(crowds.poi_name)) >= {min_pois}")
        .selectExpr("card_id", f"{slot_hashes} AS marks")
        .selectExpr("*", "inline(marks) AS (last_poi, trail)")
        .selectExpr("*", "trail AS first_mark")
    )
    final_keys = []
    for key_length in range(2, min_pois + 1):
        keys = (
            keys.selectExpr("*", "inline(marks) AS (next_poi, mark)")
            .filter("next_poi > last_poi")
            .selectExpr(
                "card_id", "marks", "first_mark", "next_poi", "xxhash64(trail, mark)"
            )
            .toDF("card_id", "marks", "first_mark", "last_poi", "trail")
        )
        is_hot = (
            build_hot_key_filter(keys, ["trail"], crowd_size)
            if key_length < min_pois
            else None
        )
        if is_hot is None:
            final_keys.append(keys)
            break
        final_keys.append(keys.filter(~is_hot))
        keys = keys.filter(is_hot)
    return (
        reduce(DataFrame.union, final_keys)
        .select("first_mark", "trail", "card_id")
        .distinct()
    )


def _build_candidate_pools(blocking_keys: DataFrame) -> DataFrame:
    """Return `(pool, size, card_id)` rows such that cards sharing a blocking key share a pool.

    Keys with the same `first_mark` are merged into one pool when that produces fewer pairs, as it
    does for cards that stay together. Pools with identical members are deduplicated.
    """
    blocking_keys = materialize(blocking_keys)
    shared_keys = Lookup(
        blocking_keys.groupBy("trail").count().filter("count > 1"), ["trail"]
    )
    members = shared_keys.join(blocking_keys, "inner", row_id="card_id")
    should_merge = expr("pow(count(DISTINCT card_id), 2) <= sum(count) AS is_merged")
    merge_flags = Lookup(
        members.groupBy("first_mark").agg(should_merge), ["first_mark"]
    )
    pool_members = materialize(
        merge_flags.join(members, "inner", row_id="card_id")
        .selectExpr("IF(is_merged, first_mark, trail) AS pool", "card_id")
        .distinct()
    )
    checksums = [bit_xor(xxhash64(lit(seed), "card_id")) for seed in (1, 2)]
    pools = pool_members.groupBy("pool").agg(
        expr("count(*) AS size"), array(*checksums).alias("cards")
    )
    unique_pools = (
        pools.groupBy("size", "cards").agg(expr("min(pool) AS pool")).drop("cards")
    )
    return Lookup(unique_pools, ["pool"]).join(pool_members, "inner", row_id="card_id")


def _pairs_within(pools: DataFrame, tile_size: int) -> DataFrame:
    """Generate each pool's card pairs with a self-join, spreading square tiles over partitions."""
    num_tiles = f"ceil(size / {tile_size})"
    tile_id = f"pmod(xxhash64(card_id), {num_tiles})"
    all_tiles = f"explode(sequence(0L, {num_tiles} - 1))"
    join_keys = ["pool", "row", "column"]
    num_partitions = get_fan_out(pools.sparkSession)
    a = pools.selectExpr(
        "pool", "card_id AS card_a", f"{tile_id} AS row", f"{all_tiles} AS column"
    )
    b = pools.selectExpr(
        "pool", "card_id AS card_b", f"{all_tiles} AS row", f"{tile_id} AS column"
    )
    # Force a sort-merge join: the planner uses pre-explode sizes and might broadcast one side.
    pairs = a.repartition(num_partitions, *join_keys).join(b.hint("merge"), join_keys)
    return pairs.filter("card_a < card_b").select(*_PAIR)
