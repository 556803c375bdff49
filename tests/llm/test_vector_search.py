import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from swipeworks.llm import mtree, queries
from swipeworks.llm.vector_search import build_index, quantize, top_k
from tests.llm.corpora import (
    row_multiset,
    documents,
    read_rows,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "id long, vector array<long>"


def brute_force_top_k(rows, query_rows, k):
    def filter_valid(records):
        return [
            (vec_id, v)
            for vec_id, v in records
            if vec_id is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(query_rows):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in filter_valid(rows)
        ]
        top_matches = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        )


def test_mtree_search_is_exact_and_prunes_most_dot_products_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.choice(rng.normal(0, 1000, (40, 16)), 6000)
    vectors = rng.normal(centres, 30).astype(int)
    ids = np.arange(len(vectors))
    search = mtree.BestFirstSearch(
        mtree.build(ids, vectors, 32), ids[::50], vectors[::50], 10
    )
    scores = vectors[::50] @ vectors.T
    scores[np.arange(len(scores)), ids[::50]] = -(2**62)
    assert (search.ids == np.argsort(-scores, kind="stable")[:, :10]).all()
    assert search.computed < 0.25 * scores.size


@pytest.mark.parametrize("k", [4, 500])
def test_top_k_matches_brute_force_on_ties_duplicates_and_edge_cases(spark, k):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 3)).tolist()))
    rows += [(200 + n, [3, 3, 3]) for n in range(100)] + [(7, [9, 0, 0])] * 3
    rows += [
        (400, [0, 0, 0]),
        (401, []),
        (402, [5]),
        (403, [1, 1, 1, 9]),
        (-5, [10**8, 1, 0]),
    ]
    rows += [(404, None), (405, [1, None, 2]), (None, [50, 50, 50])]
    query_rows = rows[:300:20] + rows[300:]
    df = with_conflicting_columns(
        documents(spark, rows, VECTOR_SCHEMA), "shard", "row", "score"
    )
    index = build_index(df, shard_rows=120, page_size=4)
    result_df = top_k(
        index, documents(spark, query_rows, VECTOR_SCHEMA), k, block_rows=10
    )
    assert row_multiset(result_df) == Counter(brute_force_top_k(rows, query_rows, k))


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    vectors_df = documents(spark, [(1, [1]), (2, [2])], VECTOR_SCHEMA)
    assert top_k(build_index(empty_df), vectors_df).collect() == []
    assert top_k(build_index(vectors_df), empty_df).collect() == []


def test_rejects_dot_products_that_overflow_int64():
    vectors = np.array([[2**40], [2**41]])
    ids = np.arange(2)
    with pytest.raises(OverflowError):
        mtree.BestFirstSearch(mtree.build(ids, vectors, 4), ids, vectors, 1)


def test_only_finite_embeddings_are_quantized(spark):
    embeddings = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None]
    df = documents(spark, [(e,) for e in embeddings], "embedding array<float>")
    vectors = [vector for (vector,) in df.select(quantize(col("embedding"))).collect()]
    assert vectors == [[512, -1], None, None, None, None]


def test_nearest_vectors_query_matches_brute_force(spark, small_dir):
    embedding_rows = read_rows(small_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embedding_rows
    ]
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert row_multiset(queries.nearest_vectors(spark, small_dir)) == Counter(expected)
