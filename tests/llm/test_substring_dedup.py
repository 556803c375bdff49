import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipeworks.llm import bwt, queries
from swipeworks.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_id_by_substring.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded_rows:
        effective_id = float("inf") if doc_id is None else doc_id
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                min_id_by_substring.get(text[start : start + length], effective_id)
                < effective_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), spans, retained_bytes


def collect_dedup_results(df, length=50, **size_options):
    rows = remove_repeated_passages(df, length, **size_options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 30)
)
def test_prefix_lengths_match_direct_comparison(values, limit):
    symbols = np.array(values, np.uint8)
    suffix_array = bwt.suffix_array(symbols, limit)
    rotations = [
        (values * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert bwt.common_prefix_lengths(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_removes_only_passages_of_at_least_fifty_bytes(spark):
    passage = "".join(chr(ord("0") + n) for n in range(50))
    rows = [
        (1, passage),
        (2, f"({passage})"),
        (3, f"[{passage[:49]}]"),
        (0, passage[25:]),
    ]
    results_by_id = {
        doc_id: (spans, retained_bytes)
        for doc_id, _, spans, retained_bytes in collect_dedup_results(
            documents(spark, rows)
        )
    }
    assert results_by_id[2] == (((1, 51),), b"()")
    assert not (results_by_id[0][0] or results_by_id[1][0] or results_by_id[3][0])


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"block_bytes": 3000, "max_group_bytes": 1500},
        {"block_bytes": 8, "max_fan_out": 6},
    ],
)
def test_dedup_matches_brute_force_on_skew_duplicates_and_edge_cases(spark, sizes):
    passage = prose("passage", 60, "de")
    original = prose("original", 200)
    rows = [(n, f"{prose(n, 9)} {passage} {prose(-n, 9)}") for n in range(10, 300)]
    rows += [
        (n, original.replace(" ", "  ", n % 7)) for n in range(300, 340)
    ] + edge_case_rows()
    df = with_conflicting_columns(
        documents(spark, rows), "block", "group", "content", "kept"
    )
    assert collect_dedup_results(df, **sizes) == Counter(brute_force_dedup(rows, 50))


@pytest.mark.parametrize("length", [1, 11])
def test_dedup_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (n // 2, "".join(rng.choices("aé", k=rng.randint(0, 40)))) for n in range(120)
    ]
    actual = collect_dedup_results(documents(spark, rows), length, block_bytes=500)
    assert actual == Counter(brute_force_dedup(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, rows):
    assert collect_dedup_results(documents(spark, rows)) == Counter(
        brute_force_dedup(rows, 50)
    )


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        read_rows(small_dir, "documents", "doc_id", "text"), 50
    )
    assert row_multiset(queries.repeated_passages(spark, small_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in expected
    )
