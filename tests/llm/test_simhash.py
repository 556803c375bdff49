import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from swipeworks.llm import queries, simhash
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def pairs_within_hamming_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = partition(fingerprints, pairs_within_hamming_radius(fingerprints, 2))
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def near_duplicate_rows():
    original = prose("original", 700).split()
    return [
        (n, " ".join([*original[:n], "changed", *original[n + 3 :]]))
        for n in range(5, 400, 9)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.covering_masks(2**64 - 1, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for positions in combinations(range(64), radius):
        differing_bits = sum(1 << position for position in positions)
        assert any(differing_bits & mask == differing_bits for mask in masks)


@pytest.mark.parametrize("radius, max_bucket", [(2, 4096), (2, 20), (3, 4096)])
def test_sparse_edges_preserve_connected_components(spark, radius, max_bucket):
    rng = random.Random(radius)
    fingerprints = {-(2**62) + n for n in range(200)}
    for centre in (rng.getrandbits(63) for _ in range(4)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(24), 3))
            for _ in range(120)
        }
    df = documents(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = simhash.build_fingerprint_edges(df, radius, max_bucket).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, pairs_within_hamming_radius(fingerprints, radius)
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = near_duplicate_rows() + edge_case_rows() + [(None, prose("nameless", 30))]
    df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "identity", "component_id"
    )
    actual = simhash.near_duplicate_groups(df).collect()
    assert Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == Counter(brute_force_clusters(rows))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = near_duplicate_rows() + edge_case_rows()
    df = with_conflicting_columns(documents(spark, rows), "_identity", "leader")
    deduplicated_df = simhash.drop_near_duplicates(df)
    fingerprints = {fingerprint(text) for _, text in rows}
    components = partition(fingerprints, pairs_within_hamming_radius(fingerprints, 2))
    assert deduplicated_df.columns == df.columns
    actual = Counter(
        (row.doc_id, components[fingerprint(row.text)])
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        {
            (min_doc_id, components[fp])
            for _, fp, min_doc_id in brute_force_clusters(rows)
        }
    )


def test_dedup_shuffles_texts_once(spark, small_dir, cramped):
    deduplicated_df = simhash.drop_near_duplicates(
        queries.read_table(spark, small_dir, "documents")
    )
    assert physical_plan(deduplicated_df).count(") Exchange") == len(
        ["texts", "leaders"]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(read_rows(small_dir, "documents", "doc_id", "text"))
    assert row_multiset(queries.simhash_groups(spark, small_dir)) == Counter(
        (doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp, min_doc_id in expected
    )
