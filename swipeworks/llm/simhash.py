"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

For a Hamming radius r, there are 2^(r + 1) - 1 bit masks such that any r bits are covered by one
mask (Pagh, "Locality-sensitive hashing without false negatives", 2016). Fingerprints within the
radius therefore share a bucket under at least one mask, so there are no false negatives.

Identical fingerprints are deduplicated first. Oversized buckets are then split recursively on the
bits in which their members can differ. This preserves every pair and stops once few bits remain.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from swipeworks.llm.arrays import concat_ranges
from swipeworks.llm.columns import text_or_empty, with_computed_columns
from swipeworks.operators.graphs import label_components
from swipeworks.operators.skew import Lookup, unique_column_name
from swipeworks.sources.scratch import MaterializedFrame, materialize

_BITS = 64
_SEED = 42
_MAX_RADIUS = 5
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` (a signed long) and `component_id` (the
    lowest id in the group). A fingerprint is the bitwise majority of the XXH64 hashes of the text's
    shingles after ASCII lowercasing, with ties set to zero. Text with fewer than `shingle_words`
    words forms a single shingle.

    Texts that are null or have no words get fingerprint zero and are linked as usual. A row with a
    null id is grouped but cannot supply the `component_id`. Rows with duplicate ids are grouped
    independently by their text. Other columns are ignored. `max_bucket_size` limits the number of
    fingerprints compared pairwise in one bucket and does not affect the result.
    """
    fingerprints_df, representatives = _find_representatives(
        documents, shingle_words, max_distance, max_bucket_size
    )
    grouped_df = representatives.join(fingerprints_df, "inner")
    return grouped_df.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the lowest id is kept (nulls last). Ties are broken by a hash of the text.
    """
    join_key = unique_column_name("identity", documents)
    _, representatives = _find_representatives(
        documents, shingle_words, max_distance, max_bucket_size
    )
    representative_keys_df = representatives.rows.select(
        col("leader").alias(join_key)
    ).distinct()
    distinct_df = documents.withColumn(join_key, _identity()).dropDuplicates([join_key])
    return distinct_df.join(representative_keys_df, join_key, "left_semi").drop(
        join_key
    )


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Return masks of about half of `free_bits` each, such that any `radius` bits lie within one.

    Bits are labelled round-robin with the non-zero binary vectors of dimension `radius` + 1. Each
    vector defines a mask of the bits whose labels are orthogonal to it, and any `radius` labels are
    orthogonal to at least one vector.
    """
    vectors = range(1, 2 ** (radius + 1))
    bits = [1 << position for position in range(_BITS) if free_bits >> position & 1]
    labelled_bits = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(bits)
    ]
    masks = {
        sum(
            bit for bit, label in labelled_bits if (label & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    }
    return sorted(masks)


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all distinct pairs within `radius`."""
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the distance must be from 0 to {_MAX_RADIUS} bits")
    pending_df = fingerprints.select(
        "fingerprint", _to_signed_long(2**_BITS - 1).alias("free")
    )
    masks, finalized_dfs = {2**_BITS - 1}, []
    while True:
        submasks_by_mask = {mask: covering_masks(mask, radius) for mask in masks}
        bucketed_df = _assign_buckets(pending_df, submasks_by_mask)
        prev_max_free_bits = max(mask.bit_count() for mask in masks)
        masks = {mask for submasks in submasks_by_mask.values() for mask in submasks}
        max_free_bits = max(mask.bit_count() for mask in masks)
        if 2**max_free_bits <= max_bucket_size or max_free_bits == prev_max_free_bits:
            break
        bucket_sizes_df = bucketed_df.groupBy("free", "bucket").count()
        oversized = Lookup(
            bucket_sizes_df.filter(col("count") > max_bucket_size).drop("count"),
            ["free", "bucket"],
        )
        if oversized.rows.isEmpty():
            break
        finalized_dfs.append(
            oversized.join(bucketed_df, "left_anti", row_id="fingerprint")
        )
        pending_df = oversized.join(bucketed_df, "left_semi", row_id="fingerprint")

    buckets = reduce(DataFrame.unionByName, finalized_dfs, bucketed_df).groupBy(
        "free", "bucket"
    )
    members_df = buckets.agg(collect_set("fingerprint").alias("members")).select(
        "members"
    )
    return members_df.filter("size(members) > 1").mapInArrow(
        partial(_build_spanning_forest, radius), "a long, b long"
    )


def _identity() -> Column:
    """Build a document join key that handles null and duplicate ids.

    Its type must exactly match the stored type, or the join would shuffle the texts again.
    """
    join_key = struct("doc_id", xxhash64("text", isnull("text")))
    return join_key.cast("struct<doc_id: long, content: long>")


def _find_representatives(
    documents: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> tuple[DataFrame, Lookup]:
    """Return `(identity, fingerprint)` rows and a fingerprint-to-representative (`leader`) lookup."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    df = documents.select(_identity().alias("identity"), "text")
    compute_fingerprints = partial(_compute_fingerprints, shingle_words)
    df = with_computed_columns(
        df, text_or_empty(), "fingerprint long", compute_fingerprints
    )
    df = materialize(df.drop("text"))
    sort_key = struct(isnull("identity.doc_id"), "identity")
    deduplicated = MaterializedFrame(
        df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components_df = label_components(
        build_fingerprint_edges(deduplicated.rows, radius, max_bucket_size)
    )
    labelled = deduplicated.rows.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = MaterializedFrame(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    by_component = labelled.rows.groupBy("component")
    component_stats_df = by_component.agg(
        F.min("first").alias("best"), count("*").alias("size")
    )
    component_lookup = Lookup(component_stats_df.filter("size > 1"), ["component"])
    joined_df = component_lookup.join(labelled.rows, "left", row_id="fingerprint")
    representatives = Lookup(
        joined_df.selectExpr("fingerprint", "coalesce(best, first).identity AS leader"),
        ["fingerprint"],
    )
    for table in (deduplicated, labelled, component_lookup):
        table.free()
    return df, representatives


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_counts = np.zeros(_BITS, np.int64)
        while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            hash_bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
                -1, _BITS
            )
            bit_counts += hash_bits.sum(axis=0, dtype=np.uint16)
        bits[row] = 2 * bit_counts > len(words) - width + 1
    return [np.packbits(bits).view(">i8").astype(np.int64)]


def _to_signed_long(mask: int) -> Column:
    return lit(mask - (mask >> (_BITS - 1) << _BITS)).cast("long")


def _assign_buckets(df: DataFrame, submasks_by_mask: dict[int, list[int]]) -> DataFrame:
    submask_arrays = [
        array(*map(_to_signed_long, submasks)) for submasks in submasks_by_mask.values()
    ]
    submask_map = map_from_arrays(
        array(*map(_to_signed_long, submasks_by_mask)), array(*submask_arrays)
    )
    exploded_df = df.select(
        "fingerprint", explode(submask_map[col("free")]).alias("free")
    )
    return exploded_df.withColumn("bucket", expr("fingerprint & ~free"))


def _build_spanning_forest(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per bucket, so each bucket emits fewer edges than it has members."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        remaining_in_bucket = np.repeat(sizes - 1, sizes) - concat_ranges(
            np.zeros_like(sizes), sizes
        )
        parent = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[remaining_in_bucket[left] >= offset]
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= radius]
            _union_sets(parent, matches, matches + offset)
        non_roots = np.flatnonzero(parent != np.arange(len(members)))
        yield pa.record_batch(
            {"a": members[non_roots], "b": members[_find_roots(parent, non_roots)]}
        )


def _union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parent, a)
        b = _find_roots(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        parent[a] = b


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = grandparents
    return grandparents
