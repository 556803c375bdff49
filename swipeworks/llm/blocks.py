"""Corpus-wide lookups for workloads with about one key per word or byte of text.

Shuffling one row per key would cost many times the size of the text. Instead, documents are stored
in compressed *blocks* of a few megabytes, and each block sends its distinct keys to the *shards*
that own them, as one row of arrays per shard. A shard responds with arrays in the same order, so
the keys are never shuffled back.

The exchange is a tree with bounded fan-out. When a block cannot address all shards directly, it
sends to one *relay* per shard range, which deduplicates the keys and forwards them as a block
would. This keeps rows densely packed at any corpus size, and no task receives a hot key from every
block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from swipeworks.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_lists,
    batch_slices,
    run_starts,
)
from swipeworks.llm.columns import limit_arrow_batch_size
from swipeworks.sources.scratch import MaterializedFrame, materialize

MAX_FAN_OUT = 2**13

_BLOCKS_PER_SHARD = 3


class KeyGroups:
    """The distinct keys received by a relay, grouped by owning shard in deterministic order."""

    def __init__(self, requests: pa.Table):
        self.asked = requests.sort_by("block")
        self.name = requests.column_names[2]
        keys = flatten_lists(self.asked[self.name])
        owner = self.column("owner")
        group_ids = owner << 32 | keys.dictionary_encode().indices.to_numpy()
        _, self._firsts, self._key_at = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        self.keys, self.owners = keys.take(self._firsts), owner[self._firsts]

    def column(self, name: str) -> np.ndarray:
        """Flatten a list column of `asked` into one value per key occurrence."""
        return (
            flatten_lists(self.asked[name])
            .to_numpy(zero_copy_only=False)
            .astype(np.int64)
        )

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-occurrence values into one value per distinct key."""
        order = np.argsort(self._key_at)
        return operation.reduceat(values[order], run_starts(self._key_at[order]))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key into one value per key occurrence."""
        return values[self._key_at]


@dataclass(frozen=True)
class ShardExchange:
    """The request rows `(block, shard, *fields)` sent to the shards and to each relay hop."""

    questions: DataFrame
    relayed: list[MaterializedFrame]

    def deliver(self, responses: DataFrame) -> DataFrame:
        """Route shard responses `(block, shard, values)` back to the blocks. Call only once."""
        name = responses.columns[2]

        def route_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            groups = KeyGroups(relay_requests)
            values = groups.spread(ordered_responses(relay_responses, name))
            return build_response(groups.asked, groups.name, **{name: values})

        for requests in reversed(self.relayed):
            cogrouped = requests.rows.groupBy("shard").cogroup(
                responses.groupBy("block")
            )
            responses = materialize(
                cogrouped.applyInArrow(route_responses, responses.schema)
            )
            requests.free()
        return responses


class TextBlocks:
    """Rows with a non-null `text`, materialized so that every pass sees the same blocks."""

    def __init__(self, df: DataFrame, block_bytes: int, max_fan_out: int):
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for batch in batches:
                for row_slice in batch_slices(batch["text"], block_bytes // 8):
                    buffer.append(batch[row_slice])
                    buffered_bytes += buffer[-1].nbytes
                    if buffered_bytes >= block_bytes:
                        yield _compress(buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield _compress(buffer)

        limit_arrow_batch_size(df.sparkSession)
        packed = df.mapInArrow(pack_blocks, "payload binary")
        self._stored = materialize(
            packed.withColumn("block", monotonically_increasing_id())
        )
        self.shard_count = self._stored.count() // _BLOCKS_PER_SHARD + 1
        self._widths = _range_widths(self.shard_count, max_fan_out)

    def ask(
        self,
        build_request: Callable[[pa.RecordBatch], dict],
        fields: str,
        merge: Callable[[KeyGroups], dict],
        merged_fields: str,
    ) -> ShardExchange:
        """Call `build_request` on each block's rows and send the result to the shards.

        `build_request` returns a dict of equal-length arrays: `shard`, sorted ascending, and one
        for each of the `fields`, the first of which is the key. A relay forwards `merged_fields`:
        the key, and the other fields as aggregated by `merge`.
        """
        first_width, *relay_widths = self._widths

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(
                    batch["block"], batch["payload"], strict=True
                ):
                    yield _partition_by_range(
                        block.as_py(),
                        first_width,
                        **build_request(_decompress(payload)),
                    )

        requests = self._stored.mapInArrow(
            emit_requests, _exchange_schema(fields, first_width)
        )
        relayed = []
        for width in relay_widths:
            relayed.append(MaterializedFrame(requests))
            by_relay = relayed[-1].rows.groupBy("shard")
            requests = by_relay.applyInArrow(
                _make_relay(merge, width), _exchange_schema(merged_fields, width)
            )
        return ShardExchange(requests, relayed)

    def combine(
        self,
        other: DataFrame,
        compute: Callable[[int, pa.RecordBatch, pa.Table], dict],
        fields: str,
    ) -> DataFrame:
        """Cogroup with `other` by block and apply `compute(block_id, rows, matching_rows)`."""

        def process_block(stored: pa.Table, matching_rows: pa.Table) -> pa.Table:
            rows = _decompress(stored["payload"][0])
            return pa.table(compute(stored["block"][0].as_py(), rows, matching_rows))

        cogrouped = self._stored.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(process_block, fields)


def build_response(
    questions: pa.Table, key_column: str, **results: np.ndarray
) -> pa.Table:
    """Build response rows `(block, shard, *results)`, one result per element of `key_column`."""
    offsets = questions[key_column].combine_chunks().offsets.to_numpy()
    lists = {
        name: to_list_array(offsets - offsets[0], values)
        for name, values in results.items()
    }
    return pa.table({"block": questions["block"], "shard": questions["shard"], **lists})


def ordered_responses(responses: pa.Table, name: str) -> np.ndarray:
    """Return one block's response values in request order."""
    return flatten_lists(responses.sort_by("shard")[name]).to_numpy()


def _range_widths(shard_count: int, max_fan_out: int) -> list[int]:
    """Return the number of shards that one row targets at each hop, using a uniform fan-out."""
    hops = 1
    while max_fan_out**hops < shard_count:
        hops += 1
    fan_out = min(math.ceil(shard_count ** (1 / hops)), max_fan_out)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(hops))]


def _exchange_schema(fields: str, width: int) -> str:
    return f"block long, shard long, {fields}" + ", owner array<long>" * (width > 1)


def _make_relay(
    merge: Callable[[KeyGroups], dict], width: int
) -> Callable[[pa.Table], pa.Table]:
    def forward_requests(requests: pa.Table) -> pa.Table:
        groups = KeyGroups(requests)
        columns = {groups.name: groups.keys} | merge(groups)
        return pa.table(
            _partition_by_range(
                requests["shard"][0].as_py(), width, groups.owners, **columns
            )
        )

    return forward_requests


def _partition_by_range(
    sender: int, width: int, shard: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build one row per `width`-shard range, routed by sender hash to one of `width` relays."""
    shard = shard.astype(np.int64)
    starts = run_starts(shard // width)
    offsets = np.append(starts, len(shard))
    if width > 1:
        columns["owner"] = shard
    lists = {name: to_list_array(offsets, values) for name, values in columns.items()}
    receiver = shard[starts] // width * width + (
        sender * GOLDEN_RATIO_64 % 2**64 * width >> 64
    )
    return pa.record_batch(
        {"block": np.full(len(starts), sender), "shard": receiver} | lists
    )


def _compress(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})


def _decompress(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
