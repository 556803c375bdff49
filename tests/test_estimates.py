"""Test that each estimate is within its documented error bound of the exact value."""

from bisect import bisect_left, bisect_right

import pytest

from swipeworks.plans import estimates as plans
from swipeworks.plans.common_sql import MOVES
from swipeworks.reports import estimates
from tests.support import rows, sql_rows, values

VISITS_CTE = "visits AS (SELECT DISTINCT poi_name, card_id FROM swipes WHERE poi_name IS NOT NULL)"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_cards(spark, data_dir):
    query = """
        SELECT poi_name, period, count(*), count(DISTINCT card_id)
        FROM (SELECT *, unnest([year(swipe_date)::VARCHAR, 'all']) AS period FROM swipes)
        WHERE poi_name IS NOT NULL GROUP BY ALL"""
    actual = rows(plans.approx_distinct_cards(spark, data_dir))
    for estimate, exact in zip(actual, sql_rows(data_dir, query), strict=True):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_pair_overlaps(spark, data_dir):
    query = f"""
        WITH {VISITS_CTE}, sets AS (SELECT poi_name, list(card_id) AS cards FROM visits GROUP BY ALL)
        SELECT a.poi_name, b.poi_name, len(list_intersect(a.cards, b.cards)) AS shared,
               len(a.cards) + len(b.cards) - shared
        FROM sets a JOIN sets b ON a.poi_name < b.poi_name"""
    actual = rows(plans.approx_poi_pair_overlap(spark, data_dir))
    for estimate, (*pair, overlap, union_size) in zip(
        actual, sql_rows(data_dir, query), strict=True
    ):
        assert list(estimate[:2]) == pair
        assert abs(estimate[2] - overlap) <= max(2, 0.02 * union_size)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_size(spark):
    def make_swipes(poi, start, end):
        date_expr = "DATE '2016-01-01' AS swipe_date"
        ids = spark.range(start, end)
        return ids.selectExpr(
            "string(id) AS card_id", f"'{poi}' AS poi_name", date_expr
        )

    swipes = make_swipes("A", 0, 400_000).union(make_swipes("B", 100_000, 500_000))
    [(_, _, overlap)] = rows(estimates.estimate_pair_overlaps(swipes))
    assert abs(overlap - 300_000) <= 0.02 * 500_000
    distinct_counts = estimates.estimate_distinct_cards(estimates.card_sketches(swipes))
    assert values(distinct_counts, "card_estimate") == 4 * [
        pytest.approx(400_000, rel=0.05)
    ]


def test_transfer_quantiles(spark, data_dir):
    query = (
        f"WITH {MOVES} SELECT from_poi, list(gap ORDER BY gap) FROM moves GROUP BY ALL"
    )
    actual = rows(plans.approx_transfer_quantiles(spark, data_dir))
    exact = sql_rows(data_dir, query)
    for (poi, n, median, p90), (expected_poi, gaps) in zip(actual, exact, strict=True):
        assert (poi, n) == (expected_poi, len(gaps))
        assert median <= p90
        for quantile, gap in ((0.5, median), (0.9, p90)):
            ranks = range(bisect_left(gaps, gap) + 1, bisect_right(gaps, gap) + 1)
            assert any(abs(rank - quantile * n) <= n / 100 + 1 for rank in ranks)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_heavy_hitter_cards(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(
        sql_rows(data_dir, "SELECT card_id, count(*) FROM swipes GROUP BY ALL")
    )
    total = sum(exact.values())
    actual = rows(plans.approx_heavy_cards(spark, data_dir))
    assert len(dict(actual)) == len(actual)
    assert {card for card, count in exact.items() if count >= total / 1_000} <= dict(
        actual
    ).keys()
    for card, estimate in actual:
        assert exact[card] >= total / 2_000
        assert abs(estimate - exact[card]) <= total / 2_000
