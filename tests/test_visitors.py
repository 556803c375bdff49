from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import pytest

from swipeworks.plans.common_sql import MOVES
from swipeworks.plans.visitors import poi_flow_rank
from swipeworks.reports import companions, journeys, usage
from tests.support import (
    format_time,
    rows,
    solve_page_rank,
    sql_rows,
    swipe,
    swipes_frame,
)


def _brute_force_companions(visits, min_pois):
    pois_by_pair = defaultdict(set)
    for (a, poi_a, time_a), (b, poi_b, time_b) in combinations(sorted(visits), 2):
        if a != b and poi_a == poi_b and abs(time_a - time_b) <= 30:
            pois_by_pair[a, b].add(poi_a)
    return sorted(
        (*pair, len(pois))
        for pair, pois in pois_by_pair.items()
        if len(pois) >= min_pois
    )


@pytest.mark.parametrize(
    ("crowd_size", "min_pois"), [(500, 3), (12, 3), (6, 2), (6, 4), (6, 1)]
)
def test_companion_pairs_match_brute_force_for_any_crowd_size(
    spark, crowd_size, min_pois
):
    rng = Random(crowd_size)
    cards = [f"c{i}" for i in range(50)] + 8 * ["guide", "courier"]
    visits = [
        (card, rng.choice("ABCDE"), rng.randrange(rng.choice([70, 70, 70, 600])))
        for card in cards
        for _ in range(rng.randint(3, 8))
    ]
    swipes = swipes_frame(
        spark, [swipe(c, poi, time=format_time(time)) for c, poi, time in visits]
    )
    pairs = companions.find_companion_pairs(
        swipes, min_pois=min_pois, crowd_size=crowd_size
    )
    assert rows(pairs) == _brute_force_companions(visits, min_pois)


def test_companion_pairs_exclude_large_crowds_sharing_only_two_pois(spark):
    def make_crowd_swipes(poi, day_offset):
        return spark.range(30_000).selectExpr(
            "string(id) AS card_id",
            f"'{poi}' AS poi_name",
            "'1' AS poi_device",
            f"DATE '1950-01-01' + int({day_offset}) AS swipe_date",
            "'10:00:00' AS swipe_time",
        )

    crowd_swipes = make_crowd_swipes("A", 0).union(make_crowd_swipes("B", 0))
    swipes = crowd_swipes.union(make_crowd_swipes("C", "greatest(id, 1)"))
    assert rows(companions.find_companion_pairs(swipes)) == [("0", "1", 3)]


@pytest.mark.parametrize("spread_seconds", [1, 30])
def test_candidate_pair_count_is_bounded_for_tour_group(
    spark, monkeypatch, spread_seconds
):
    rng = Random(0)
    candidates = []
    original_pairs_within = companions._pairs_within

    def pairs_within_spy(*args):
        candidates.append(original_pairs_within(*args))
        return candidates[-1]

    monkeypatch.setattr(companions, "_pairs_within", pairs_within_spy)
    records = [
        swipe(
            str(card),
            f"POI {stop}",
            time=format_time(3600 * stop + rng.randrange(spread_seconds)),
        )
        for card in range(300)
        for stop in range(10)
    ]
    pairs = companions.find_companion_pairs(swipes_frame(spark, records))
    assert rows(pairs.groupBy("poi_count").count()) == [(10, 44_850)]
    assert candidates[0].count() <= (1 if spread_seconds == 1 else 8) * 44_850


@pytest.mark.parametrize("size", [1, 2, 5])
def test_top_day_routes_ranks_oversized_routes_correctly(spark, cramped, size):
    poi_sequences = (
        3 * ["AB"] + 2 * [30 * "AB"] + [31 * "BA", "BC", 50 * "A" + 50 * "B", 60 * "C"]
    )
    records = [
        swipe(str(card), poi, time=format_time(step // 3))
        for card, pois in enumerate(poi_sequences)
        for step, poi in enumerate(pois)
    ]
    routes = [
        " > ".join(poi for poi, _ in groupby(pois))
        for pois in poi_sequences
        if len(set(pois)) > 1
    ]
    counts = Counter(routes)
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:size]
    expected = [(rank, *item) for rank, item in enumerate(ranked, start=1)]
    assert rows(journeys.top_day_routes(swipes_frame(spark, records), size)) == expected


def test_frequent_poi_sets_include_sets_at_min_support(spark):
    baskets = 7 * ["ABC"] + 6 * ["AD"] + 87 * ["E"]
    records = [
        swipe(str(card), poi) for card, pois in enumerate(baskets) for poi in pois
    ]
    swipes = swipes_frame(spark, records)
    frequent_sets = usage.find_frequent_poi_sets(swipes, min_cards=2, one_in=15)
    expected_sets = ["A | B", "A | B | C", "A | C", "B | C"]
    assert rows(frequent_sets, "pois", "card_count") == [
        (pois, 7) for pois in expected_sets
    ]


def test_flow_rank_matches_reference_page_rank(spark, odd_dir):
    poi_rows = sql_rows(odd_dir, f"WITH {MOVES} SELECT DISTINCT poi_name FROM timed")
    pois = [poi for (poi,) in poi_rows]
    edges = sql_rows(odd_dir, f"WITH {MOVES} SELECT from_poi, to_poi, 1 FROM moves")
    scores = dict(poi_flow_rank(spark, odd_dir).collect())
    assert scores == pytest.approx(solve_page_rank(pois, edges), abs=1e-9)


def test_flow_rank_is_empty_for_empty_input(spark, empty_dir):
    assert rows(poi_flow_rank(spark, empty_dir)) == []
