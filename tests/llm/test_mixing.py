from collections import Counter, defaultdict
from itertools import cycle

import pytest

from swipeworks.llm import mixing, queries
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan

INPUT_SCHEMA = "doc_id long, text string, source string"


def weights_frame(spark, weights):
    return documents(spark, list(weights.items()), "source string, weight int")


def redistributed_targets(sizes, weights, budget):
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / (
            sum(weights.get(s, 0) for s in sizes.keys() - capped) or 1
        )
        targets = {
            s: 3 * sizes[s] if s in capped else budget_per_weight * weights.get(s, 0)
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def assert_meets_targets(rows, weights, budget):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in redistributed_targets(sizes, weights, budget).items():
        source_rows = rows_by_source[source]
        copy_counts = {row.copies for row in source_rows}
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(copy_counts) <= 3 and max(copy_counts) - min(copy_counts) <= 1


def test_targets_are_met_and_smaller_budgets_yield_subsets(spark):
    rows = [(1000 + n, "word " * (n % 9), "hot") for n in range(20_000)]
    rows += [
        (n, "few words " * n, [None, "small", "unlisted"][n % 3]) for n in range(90)
    ]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(5, "", "wordless")]
    weights = {"hot": 3, None: 1, "small": 9, "odd": 2, "wordless": 4, "absent": 7}
    df = documents(spark, rows, INPUT_SCHEMA)
    plan = mixing.plan_mix(df, weights_frame(spark, weights), budgets=[0.2, 1, 5])
    mixes = []
    for budget in plan.budgets:
        assigned = mixing.assign_copies(df, plan, budget).collect()
        assert len(assigned) == len(rows)
        assert_meets_targets(assigned, weights, budget)
        mixes.append(Counter(row[:3] for row in assigned for _ in range(row.copies)))
    assert mixes[0] < mixes[1] < mixes[2]
    assert row_multiset(mixing.mix_documents(df, plan)) == mixes[1]
    assert "Sort" not in physical_plan(mixing.mix_documents(df, plan))


def test_preserves_duplicate_rows_and_conflicting_columns(spark, either_route):
    rows = [(1, "a b", None)] * 60 + [(2, "c " * 120, "other")]
    df = with_conflicting_columns(
        documents(spark, rows, INPUT_SCHEMA), "size", "_origin", "_plan", "_salt"
    )
    mixed_df = mixing.mix_documents(
        df, mixing.plan_mix(df, weights_frame(spark, {None: 1}))
    )
    assert mixed_df.columns == df.columns
    assert row_multiset(mixed_df.select("doc_id", "size", "_salt")) == {
        (1, "clash", "clash"): 120
    }


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [], INPUT_SCHEMA)
    assert (
        mixing.assign_copies(
            empty_df, queries.build_default_mix_plan(empty_df)
        ).collect()
        == []
    )


def test_source_mix_query_assigns_weights_round_robin(spark, small_dir):
    input_rows = read_rows(small_dir, "documents", "doc_id", "text", "source")
    rows = queries.source_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text, _ in input_rows
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    sources = sorted({source for *_, source in input_rows})
    assert_meets_targets(rows, dict(zip(sources, cycle([5, 2, 1]))), budget=1)
