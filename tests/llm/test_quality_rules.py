import re
from collections import Counter

import numpy as np
import pytest

from swipeworks.llm import quality_rules, queries
from swipeworks.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    row_multiset,
    documents,
    junk,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan

INPUT_SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def counts(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force_on_edge_cases(spark):
    rows = edge_case_rows() + [
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "x\n \nx\n \nx\r\n<|>"),
        (4, junk(3)),
    ]
    rows += [(5, "1 2 3 4 5 6 7 8 9 x 2 3 4 5 6 7 8 9 y 1 2 3 4 5 6 7")]
    stats_df = compute_text_statistics(
        with_conflicting_columns(documents(spark, rows), "_words", "n_words")
    )
    assert row_multiset(stats_df.select(*COUNT_COLUMNS)) == Counter(
        counts(*row) for row in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow", physical_plan(stats_df).split("\n\n")[0]
    )


def test_robust_estimate_tolerates_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    true_factor = np.tril(rng.normal(0, 10, (5, 5))) + 30 * np.eye(5)
    points = [
        *(rng.normal(size=(2400, 5)) @ true_factor.T + 7),
        *rng.normal(400, 1, (600, 5)),
    ]
    df = documents(
        spark, [(1, p.tolist()) for p in points], "pool long, point array<double>"
    )
    [estimate] = quality_rules.robust_estimates(df, min_rows=50).rows.collect()
    estimated_factor = np.zeros((5, 5))
    estimated_factor[np.tril_indices(5)] = estimate.factor
    assert estimate.centre == pytest.approx([7] * 5, abs=4)
    singular_values = np.linalg.svd(
        np.linalg.solve(true_factor, estimated_factor), compute_uv=False
    )
    assert singular_values == pytest.approx([1.1] * 5, abs=0.15)


def test_detects_outliers_per_source(spark):
    clean_rows = [
        (n, prose(n, 25 + 7 * n), "en", "news" if n % 2 else None) for n in range(130)
    ]
    uppercase_rows = [
        (200 + n, prose(n, 90).upper(), "en", "telegrams") for n in range(50)
    ]
    blog_rows = [(300 + n, prose(-n, 80), "en", f"blog {n % 40}") for n in range(100)]
    junk_rows = [(400 + n, junk(n), "en", "news") for n in range(8)]
    junk_rows += [
        (3, uppercase_rows[0][1], "en", "news"),
        (None, junk(0), None, "unheard of"),
    ]
    edge_cases = [(*row, None, None) for row in edge_case_rows()]
    valid_edge_cases = [
        row for row in edge_cases if row[0] in (906, 909, None, -(2**40)) and row[1]
    ]

    rows = clean_rows + uppercase_rows + blog_rows + junk_rows + edge_cases
    df = with_conflicting_columns(
        documents(spark, rows, INPUT_SCHEMA), "kept", "pool", "point", "row"
    )
    filtered_df = quality_rules.drop_rejected(df)
    assert filtered_df.columns == df.columns and ") Exchange" not in physical_plan(
        filtered_df
    )
    expected = Counter(clean_rows + uppercase_rows + blog_rows + valid_edge_cases)
    assert (
        row_multiset(filtered_df.select("doc_id", "text", "lang", "source")) == expected
    )


@pytest.mark.parametrize("words", [[], [19, 20]])
def test_small_corpus_uses_only_fixed_thresholds(spark, words):
    df = documents(spark, [(n, prose(n, n), "en", "a") for n in words], INPUT_SCHEMA)
    evaluated_df = quality_rules.evaluate_quality(df).select(
        "n_words", "distance", "kept"
    )
    assert row_multiset(evaluated_df) == Counter((n, None, n >= 20) for n in words)


def test_quality_verdicts_query_matches_brute_force_and_labels(spark, medium_dir):
    result_rows = queries.quality_verdicts(spark, medium_dir).collect()
    input_rows = read_rows(medium_dir, "documents", "doc_id", "text")
    assert Counter(row[:6] for row in result_rows) == Counter(
        counts(*row) for row in input_rows
    )
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    for row in result_rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))
