"""Exact substring deduplication: use suffix arrays to remove passages seen in earlier documents.

The corpus is too large to index on one machine, so the text is first partitioned into *groups* such
that all occurrences of any window of `min_length` bytes fall in the same group:

1. A window's *anchor* (minimizer) is its half-length substring with the lowest hash. Identical
   windows have identical anchors, so text whose anchors occur in only one document is skipped.
2. Each anchor is grouped by the first page of text it occurs on, which routes a copied passage
   intact to the same group as its original. Each frequent anchor gets its own group.
3. Identical passages are deduplicated. Groups that are still too large are split into windows.

Each task then computes the Burrows-Wheeler transform of a few groups at a time and finds suffixes
with a common prefix of `min_length` bytes. Anchor hashes are only used for partitioning, so
collisions add work but do not affect the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, unhex, xxhash64

from swipeworks.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    rolling_hash,
    run_starts,
    text_bytes,
)
from swipeworks.llm.blocks import (
    MAX_FAN_OUT,
    TextBlocks,
    KeyGroups,
    ordered_responses,
    build_response,
)
from swipeworks.llm.bwt import common_prefix_lengths, suffix_array
from swipeworks.llm.columns import text_or_empty
from swipeworks.operators.skew import Lookup
from swipeworks.sources.scratch import MaterializedFrame, materialize

_MAX_ID = 2**63 - 1
_PAGE_BYTES = 4096
_PAGE_BITS = 10
_FREQUENCY_THRESHOLD = 128
_NO_GROUP = -1
_POSITION_BITS = 16
_INDEX_BATCH_BYTES = 2**17
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2**22,
    max_group_bytes: int = 2**21,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur under a lower `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal byte ranges with `start`
    and exclusive `stop`) and `kept`. `kept` is binary because a range may end mid-character.
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and null ids sort last. Repeats within a text or between rows
    with the same id do not count as duplicates. Other columns are ignored. `block_bytes`,
    `max_group_bytes` and `max_fan_out` bound a task's memory, beyond what its longest text needs,
    and do not affect the result.
    """
    if not 1 <= min_length < 2 ** (_POSITION_BITS - 1):
        raise ValueError(
            f"min_length must be from 1 to {2 ** (_POSITION_BITS - 1) - 1}"
        )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    blocks = TextBlocks(texts, block_bytes, max_fan_out)
    anchor_exchange = blocks.ask(
        partial(_list_anchors, min_length, blocks.shard_count),
        "anchor array<int>, page array<int>, uses array<short>, shared array<boolean>",
        _merge_anchors,
        "anchor array<int>, page array<long>, uses array<long>, shared array<boolean>",
    )
    groups_df = anchor_exchange.questions.groupBy("shard").applyInArrow(
        _assign_groups, "block long, shard long, group array<long>"
    )
    passages = MaterializedFrame(
        blocks.combine(
            anchor_exchange.deliver(groups_df),
            partial(_extract_passages, min_length),
            "block long, start long, doc_id long, group long, content binary",
        )
    )
    repeats = _find_repeats(
        _split_oversized_groups(passages.rows, min_length, max_group_bytes), min_length
    )
    passages.free()
    return blocks.combine(
        repeats,
        _remove_ranges,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one row that share an anchor, as ranges of start offsets."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    anchor: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _AnchorRuns:
    chunk_size = 2 ** (_POSITION_BITS - 1)
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for base in range(0, len(data) - length + 1, chunk_size):
        chunk_changes, anchor = _find_anchor_changes(
            data[base : base + chunk_size + length - 1], length
        )
        changes.append(chunk_changes + base)
        anchors.append(anchor)
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)

    start = np.sort(np.concatenate([changes, offsets]), kind="stable")
    start = start[run_starts(start)]
    row = np.searchsorted(offsets, start[:-1], side="right") - 1
    start, stop = start[:-1], np.minimum(start[1:], offsets[row + 1] - length + 1)
    is_nonempty = start < stop
    anchor = anchors[np.searchsorted(changes, start[is_nonempty], side="right") - 1]
    return _AnchorRuns(start[is_nonempty], stop[is_nonempty], row[is_nonempty], anchor)


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    anchor_length = (length + 1) // 2
    hashes = rolling_hash(data, anchor_length)
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_candidates = length - anchor_length + 1
    while covered < num_candidates:
        shift = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    changes = run_starts(minima)
    # Minimum hashes have few high bits set, so byte-swap them to avoid skew across shards.
    return changes, hashes[minima[changes] & position_mask].byteswap()


def _list_anchors(length: int, shard_count: int, rows: pa.RecordBatch) -> dict:
    runs = _find_anchor_runs(*text_bytes(rows["text"]), length)
    order = np.argsort(runs.anchor)
    key_starts = run_starts(runs.anchor[order])
    first_runs = np.minimum.reduceat(order, key_starts)
    last_runs = np.maximum.reduceat(order, key_starts)
    anchor = runs.anchor[first_runs]
    return {
        "shard": (anchor >> 32) * shard_count >> 32,
        "anchor": (anchor >> 8).astype(np.int32),
        "page": (runs.start[first_runs] // _PAGE_BYTES).astype(np.int32),
        "uses": np.minimum(
            np.diff(key_starts, append=len(order)), _FREQUENCY_THRESHOLD
        ).astype(np.int16),
        "shared": runs.row[first_runs] != runs.row[last_runs],
    }


def _to_corpus_pages(asked: pa.Table) -> np.ndarray:
    """Convert each anchor's `page`, relative to its source block, to a corpus-wide page number."""
    block = np.repeat(
        asked["block"].to_numpy(), asked["page"].combine_chunks().value_lengths()
    )
    return (block << _PAGE_BITS) + flatten_lists(asked["page"]).to_numpy()


def _merge_anchors(equal: KeyGroups) -> dict:
    relay_id = equal.asked["shard"][0].as_py()
    return {
        "page": equal.reduce(np.minimum, _to_corpus_pages(equal.asked))
        - (relay_id << _PAGE_BITS),
        "uses": equal.reduce(np.add, equal.column("uses")),
        "shared": equal.reduce(np.add, 1 + equal.column("shared")) > 1,
    }


def _assign_groups(asked: pa.Table) -> pa.Table:
    anchor, counts, is_shared = (
        flatten_lists(asked[name]).to_numpy(zero_copy_only=False)
        for name in ("anchor", "uses", "shared")
    )
    order = np.argsort(anchor)
    key_starts = run_starts(anchor[order])
    request_counts = np.diff(key_starts, append=len(order))

    # Page groups have non-negative ids; frequent-anchor groups have ids below _NO_GROUP.
    first_page = (
        np.minimum.reduceat(_to_corpus_pages(asked)[order], key_starts) & _MAX_ID
    )
    anchor_id = np.int64(asked["shard"][0].as_py() << 32) + anchor[
        order[key_starts]
    ].view("u4")
    is_frequent = (
        np.add.reduceat(counts[order], key_starts, dtype=int) >= _FREQUENCY_THRESHOLD
    )
    group = np.where(is_frequent, _NO_GROUP - 1 - anchor_id, first_page)
    group[(request_counts == 1) & ~is_shared[order[key_starts]]] = _NO_GROUP
    responses = np.empty(len(order), np.int64)
    responses[order] = np.repeat(group, request_counts)
    return build_response(asked, "anchor", group=responses)


def _extract_passages(
    length: int, block: int, rows: pa.RecordBatch, replies: pa.Table
) -> dict:
    data, offsets = text_bytes(rows["text"])
    runs = _find_anchor_runs(data, offsets, length)
    group = ordered_responses(replies, "group")[
        np.unique(runs.anchor, return_inverse=True)[1]
    ]
    first_runs = run_starts(runs.row, group)
    last_runs = np.append(first_runs, len(group))[1:] - 1
    is_shared = group[first_runs] != _NO_GROUP
    first_runs = first_runs[is_shared]
    last_runs = last_runs[is_shared]
    start = runs.start[first_runs]
    stop = runs.stop[last_runs] + length - 1
    text = data.tobytes()
    contents = [text[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
    return {
        "block": np.full(len(start), block),
        "start": start,
        "doc_id": rows["doc_id"].fill_null(_MAX_ID).to_numpy()[runs.row[first_runs]],
        "group": group[first_runs],
        "content": pa.array(contents, pa.binary()),
    }


def _split_oversized_groups(
    passages: DataFrame, length: int, max_group_bytes: int
) -> DataFrame:
    """Regroup by individual window where a group's distinct content exceeds `max_group_bytes`."""
    sizes_df = passages.select(
        "group", xxhash64("content"), F.length("content").alias("size")
    )
    group_sizes_df = (
        sizes_df.distinct().groupBy("group").agg(F.sum("size").alias("group_bytes"))
    )
    oversized = Lookup(
        group_sizes_df.filter(col("group_bytes") > max_group_bytes), ["group"]
    )
    shifts_expr = (
        f"explode(sequence(0, IF(group_bytes IS NULL, 0, length(content) - {length})))"
    )
    exploded_df = oversized.join(passages, "left", row_id="start").withColumn(
        "shift", expr(shifts_expr)
    )
    window_expr = f"substring(content, shift + 1, {length})"
    return exploded_df.selectExpr(
        "block",
        "start + shift AS start",
        "doc_id",
        f"IF(group_bytes IS NULL, group, xxhash64({window_expr})) AS group",
        f"IF(group_bytes IS NULL, content, {window_expr}) AS content",
    )


def _find_repeats(passages: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges `(block, start, stop)` to remove. Ranges may overlap."""
    digest = unhex(sha2("content", 256)).substr(1, 16).alias("digest")
    distinct_df = passages.groupBy("group", "content").agg(
        F.min("doc_id").alias("first_id")
    )
    sorted_df = (
        distinct_df.repartition("group")
        .sortWithinPartitions("group")
        .select("*", digest)
    )
    matched_df = sorted_df.mapInArrow(
        partial(_match_groups, length),
        f"digest binary, first_id long, repeats {_SPANS_TYPE}",
    )
    occurrences_df = passages.select(
        "block", "start", "doc_id", F.length("content").alias("size"), digest
    )
    match_lookup = Lookup(matched_df, ["digest"])
    full_span_expr = "array(named_struct('start', 0L, 'stop', CAST(size AS long)))"
    spans_df = match_lookup.join(occurrences_df, "inner", row_id="start").selectExpr(
        "block",
        "start",
        f"explode(IF(doc_id > first_id, {full_span_expr}, repeats)) AS span",
    )
    repeats = materialize(
        spans_df.selectExpr(
            "block", "start + span.start AS start", "start + span.stop AS stop"
        )
    )
    match_lookup.free()
    return repeats


def _match_groups(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate ranges, indexing whole groups in batches sized to fill the CPU cache."""
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffer_bytes = [], 0
    for _, group in groupby(rows, itemgetter("group")):
        for passage in group:
            buffer.append(passage)
            buffer_bytes += len(passage["content"])
        if buffer_bytes >= _INDEX_BATCH_BYTES:
            yield _find_duplicate_ranges(buffer, length)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _find_duplicate_ranges(buffer, length)


def _find_duplicate_ranges(passages: list[dict], length: int) -> pa.RecordBatch:
    """Return each passage's ranges covered by windows that also occur in a lower-id passage."""
    symbols = np.frombuffer(
        b"".join(passage["content"] for passage in passages), np.uint8
    )
    sizes = np.array([len(passage["content"]) for passage in passages])
    first_ids = np.array([passage["first_id"] for passage in passages], np.int64)
    offsets = lengths_to_offsets(sizes)
    # Exclude windows that cross a passage boundary from both sides of a match.
    partial_windows = concat_ranges(
        offsets[1:] - length + 1, np.full(len(sizes), length - 1)
    )
    doc_ids = np.repeat(first_ids, sizes)
    doc_ids[partial_windows] = _MAX_ID

    suffixes = suffix_array(symbols, length)
    interval_starts = np.flatnonzero(
        common_prefix_lengths(symbols[suffixes - 1], length) < length
    )
    doc_ids = doc_ids[suffixes]
    min_doc_ids = np.minimum.reduceat(doc_ids, interval_starts)
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffixes] = doc_ids > np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(symbols))
    )
    is_repeat[partial_windows] = False

    boundaries = np.union1d(run_starts(is_repeat), offsets)
    is_repeat_run = is_repeat[boundaries[:-1]]
    ranges = _merge_ranges(
        boundaries[:-1][is_repeat_run],
        boundaries[1:][is_repeat_run] + length - 1,
        offsets,
    )
    digests = [passage["digest"] for passage in passages]
    return pa.record_batch(
        {
            "digest": digests,
            "first_id": first_ids,
            "repeats": _build_span_lists(*ranges, offsets),
        }
    )


def _merge_ranges(start: np.ndarray, stop: np.ndarray, offsets: np.ndarray) -> tuple:
    """Merge overlapping or adjacent `(start, stop)` ranges within each text delimited by `offsets`."""
    order = np.argsort(start)
    start = start[order]
    max_stop = np.maximum.accumulate(stop[order])
    is_range_start = np.isin(start, offsets)
    is_range_start[:1] = True
    is_range_start[1:] |= start[1:] > max_stop[:-1]
    return start[is_range_start], max_stop[np.roll(is_range_start, -1)]


def _build_span_lists(
    start: np.ndarray, stop: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted ranges into one list per text, with offsets relative to that text."""
    base = offsets[np.searchsorted(offsets, start, side="right") - 1]
    spans = pa.StructArray.from_arrays([start - base, stop - base], ["start", "stop"])
    return to_list_array(np.searchsorted(start, offsets), spans)


def _remove_ranges(_block: int, rows: pa.RecordBatch, repeats: pa.Table) -> dict:
    data, offsets = text_bytes(rows["text"])
    start, stop = _merge_ranges(
        repeats["start"].to_numpy(), repeats["stop"].to_numpy(), offsets
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(start, stop - start)] = False
    output_offsets = (
        offsets - lengths_to_offsets(stop - start)[np.searchsorted(start, offsets)]
    )
    buffers = [
        None,
        pa.py_buffer(output_offsets.astype(np.int32)),
        pa.py_buffer(data[keep_mask]),
    ]
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": _build_span_lists(start, stop, offsets),
        "kept": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
    }
