"""Exact top-k inner product search over a sharded M-tree index.

Vectors are distributed evenly across shards, and each shard is one tree, stored as a table of
pages. Queries are split into blocks. Each (shard, block) pair is searched in a task of bounded
size, and Spark merges the partial top-k results. Pruning depends on how clustered the vectors are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from swipeworks.llm.arrays import concat_ranges
from swipeworks.llm.mtree import NO_SCORE, Page, BestFirstSearch, Tree, build
from swipeworks.sources.scratch import materialize

_PAGE_FIELDS = """shard long, page long, length double, is_leaf boolean, target array<long>,
    vector array<long>, radius array<double>, parent_distance array<double>"""


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Multiply each component by `scale` and floor it. Return null if any is null, inf or NaN."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, page_size: int = 64
) -> DataFrame:
    """Index integer `(id, vector)` rows and return the index pages, which can be stored as is.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Shorter
    vectors are zero-padded.
    """
    if page_size < 2:
        raise ValueError("a page needs room for two entries")

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = build(shard["id"].to_numpy(), _to_matrix(shard["vector"]), page_size)
        tree_metadata = {"shard": shard["shard"][0].as_py(), "length": tree.length}
        return pa.Table.from_pylist(
            [
                tree_metadata
                | page._asdict()
                | {"page": page_id, "vector": page.vector.ravel()}
                for page_id, page in enumerate(tree.pages)
            ]
        )

    shards, _ = _partition_round_robin(vectors, "shard", shard_rows)
    return materialize(shards.groupBy("shard").applyInArrow(build_tree, _PAGE_FIELDS))


def top_k(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 2048
) -> DataFrame:
    """Return the `k` highest inner products per query as `(query_id, rank, id, score)`.

    Ties are broken by the lower id, and a query never matches its own id. If there are fewer than
    `k` candidates, all are returned. Neither index rows nor queries are deduplicated.
    Queries are `(id, vector)` rows, preprocessed as in `build_index`. Scores that could overflow
    64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(pages) or not len(query_block):
            return pa.table(
                dict.fromkeys(["row", "query_id", "id", "score"], np.empty(0, int))
            )
        tree = _read_tree(pages)
        query_ids = query_block["id"].to_numpy()
        vectors = _to_matrix(query_block["vector"], tree.pages[0].vector.shape[1])
        search = BestFirstSearch(tree, query_ids, vectors, k)
        match_indices = np.nonzero(search.scores != NO_SCORE)
        return pa.table(
            {
                "row": query_block["row"].take(match_indices[0]),
                "query_id": query_ids[match_indices[0]],
                "id": search.ids[match_indices],
                "score": search.scores[match_indices],
            }
        )

    blocks, block_count = _partition_round_robin(queries, "block", block_rows)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    pages = index.withColumn(
        "block", expr(f"explode(sequence(0L, {block_count - 1}L))")
    )
    blocks = blocks.withColumn("shard", expr(f"explode(sequence(0L, {last_shard}L))"))
    cogrouped = _group_by_shard_and_block(pages).cogroup(
        _group_by_shard_and_block(blocks)
    )
    matches = cogrouped.applyInArrow(
        search_tree, "row long, query_id long, id long, score long"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "id"))
    ranked = matches.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _partition_round_robin(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Assign valid rows to partitions by row id hash, so duplicates are also spread evenly."""
    valid = vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed = valid.selectExpr(
        "CAST(id AS long) AS id", "CAST(vector AS array<long>) AS vector"
    )
    numbered = materialize(typed.withColumn("row", monotonically_increasing_id()))
    num_partitions = numbered.count() // partition_rows + 1
    return (
        numbered.withColumn(partition_col, pmod(xxhash64("row"), lit(num_partitions))),
        num_partitions,
    )


def _group_by_shard_and_block(df: DataFrame):
    # Fix the partition count: a search costs far more than its input size suggests.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix.flat[concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)] = (
        vectors.flatten()
    )
    return matrix[:, :width]


def _read_tree(page_table: pa.Table) -> Tree:
    page_table = page_table.sort_by("page")
    pages = []
    for is_leaf, *list_fields in zip(
        *(page_table[name] for name in Page._fields), strict=True
    ):
        target, vector, *distances = (
            entries.values.to_numpy() for entries in list_fields
        )
        pages.append(
            Page(is_leaf.as_py(), target, vector.reshape(len(target), -1), *distances)
        )
    return Tree(pages, page_table["length"][0].as_py())
