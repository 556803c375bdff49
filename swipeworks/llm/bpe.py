"""BPE encoding and decoding. Text that is duplicated across documents is encoded only once.

Content-defined chunking with a rolling hash splits each text into *chunks*, so a passage gets the
same boundaries wherever it occurs. Each duplicate chunk is encoded by one task and its token ids
are joined back to every document that contains it. A boundary may fall inside a word, so the text
around it is re-encoded over an expanding window until it matches the ids on both sides.

A Bloom filter of the duplicate chunks lets documents without any be encoded map-side, with no
shuffle. The filter only affects routing; a false positive is still encoded correctly.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from swipeworks.llm.arrays import (
    to_list_array,
    batch_slices,
    rolling_hash,
    run_starts,
    text_bytes,
)
from swipeworks.llm.bloom import BloomFilter, build_filter
from swipeworks.llm.codec import ID_BYTES, Codec
from swipeworks.llm.columns import text_or_empty, limit_arrow_batch_size
from swipeworks.operators.skew import salted_join
from swipeworks.sources.scratch import materialize

_HASHED_BYTES = 8
_PORTION_BYTES = 2**18
_FIRST_REACH = 8
# Matches a space that is guaranteed to follow a word. No token spans the position before it.
_WORD_END = re.compile(rb" (?<=[!-~] )")
_LAST_WORD_END = re.compile(rb".*[!-~](?= )", re.DOTALL)


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    chunk_bytes: int = 1024,
    max_filter_bytes: int = 2**25,
) -> DataFrame:
    """Encode every text as the `tokenizers` library does, without adding special tokens.

    Returns one row per input row: `doc_id`, `n_tokens` and `token_ids`, packed as little-endian
    unsigned 32-bit integers. `with_decoded` adds `decoded`, as `decode` would in a second pass.

    Null text is treated as empty and has no tokens. `doc_id` is passed through, so it may be null
    or duplicated, and other columns are ignored. Neither the average chunk size (`chunk_bytes`) nor
    the size limit of the broadcast Bloom filter (`max_filter_bytes`) affects the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    definition = _broadcast_tokenizer(documents, tokenizer_path)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    hashes = texts.select("text").mapInArrow(
        partial(_hash_chunks, chunk_bytes), "hash long"
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1").select("hash")
    shared = build_filter(duplicate_hashes, max_filter_bytes)

    candidates = texts.mapInArrow(
        partial(_filter_rows_with_shared_chunks, chunk_bytes, shared),
        "doc_id long, text binary, chunks array<struct<start: long, stop: long, digest: binary>>",
    )
    candidates = materialize(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    joined = candidates.drop("chunks").join(
        _encode_shared_chunks(candidates, definition), "row"
    )

    schema = (
        "doc_id long, n_tokens long, token_ids binary"
        + ", decoded string" * with_decoded
    )
    assembled = joined.mapInArrow(
        partial(_assemble_batches, definition, with_decoded), schema
    )
    encode_unshared = partial(
        _encode_unshared, chunk_bytes, shared, definition, with_decoded
    )
    return texts.mapInArrow(encode_unshared, schema).unionByName(assembled)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace `decoded` with the text of `token_ids`, including special tokens.

    Null `token_ids` decode to an empty string.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    definition = _broadcast_tokenizer(encoded, tokenizer_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_cached_codec(definition)
        for packed_ids in batches:
            for row_slice in batch_slices(packed_ids, _PORTION_BYTES):
                yield codec.decode(packed_ids[row_slice])

    return encoded.withColumn(
        "decoded", decode_batches(coalesce("token_ids", lit(b"")))
    )


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    definition = {"json": Path(path).read_text(encoding="utf-8")}
    return df.sparkSession.sparkContext.broadcast(definition)


def _get_cached_codec(definition: Broadcast) -> Codec:
    """Return the worker's codec, stored on the broadcast so its word cache outlives the task."""
    if "codec" not in definition.value:
        # Spark allocates one core per task, so disable the tokenizer's multithreading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition.value["codec"] = Codec(definition.value["json"])
    return definition.value["codec"]


class _Chunks(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    digest: pa.Array
    hash: np.ndarray


def _split_into_chunks(texts: pa.Array, chunk_bytes: int) -> _Chunks:
    data, offsets = text_bytes(texts)
    bounds = np.flatnonzero(
        rolling_hash(data, _HASHED_BYTES) <= (2**64 - 1) // chunk_bytes
    )
    is_char_start = data[bounds] & 0xC0 != 0x80
    within_text = (
        bounds + _HASHED_BYTES
        <= offsets[np.searchsorted(offsets, bounds, side="right")]
    )
    bounds = np.union1d(bounds[is_char_start & within_text], offsets)
    # Drop closely spaced boundaries, which would split repetitive text into many tiny chunks.
    bounds = np.union1d(bounds[1:][np.diff(bounds) > chunk_bytes // 8], offsets)
    start, stop = bounds[:-1], bounds[1:]
    row = np.searchsorted(offsets, start, side="right") - 1
    digests = [
        sha256(data[a:b]).digest()[:16] for a, b in zip(start, stop, strict=True)
    ]
    hashes = np.frombuffer(b"".join(digests), np.int64)[::2]
    base = offsets[row]
    return _Chunks(
        row, start - base, stop - base, pa.array(digests, pa.binary()), hashes
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(batch["text"], _PORTION_BYTES):
            yield batch[row_slice]


def _hash_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        yield pa.record_batch(
            {"hash": _split_into_chunks(batch["text"], chunk_bytes).hash}
        )


def _filter_rows_with_shared_chunks(
    chunk_bytes: int, shared: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        chunks = _split_into_chunks(batch["text"], chunk_bytes)
        matches = np.flatnonzero(shared.may_hold(chunks.hash))
        row_starts = run_starts(chunks.row[matches])
        structs = pa.StructArray.from_arrays(
            [chunks.start, chunks.stop, chunks.digest], ["start", "stop", "digest"]
        )
        chunk_lists = to_list_array(
            np.append(row_starts, len(matches)), structs.take(matches)
        )
        yield batch.take(chunks.row[matches[row_starts]]).append_column(
            "chunks", chunk_lists
        )


def _encode_shared_chunks(candidates: DataFrame, definition: Broadcast) -> DataFrame:
    """Encode each distinct shared chunk once and group the results into `pieces` per `row`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(definition)
        for batch in _split_batches(batches):
            ids = [_encode(codec, text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"digest": batch["digest"], "ids": ids})

    chunk_expr = (
        "struct(c.digest, substring(text, c.start + 1, c.stop - c.start) AS text)"
    )
    chunks = candidates.selectExpr(
        f"inline(transform(chunks, c -> {chunk_expr}))"
    ).distinct()
    encoded = chunks.mapInArrow(encode_batches, "digest binary, ids binary")
    occurrences = candidates.selectExpr("row", "inline(chunks)")
    occurrences = salted_join(
        occurrences, encoded.hint("merge"), ["digest"], "inner", row_id="row"
    )
    sorted_chunks = sort_array(collect_list(struct("start", "stop", "ids")))
    return occurrences.groupBy("row").agg(sorted_chunks.alias("pieces")).hint("merge")


def _encode_unshared(
    chunk_bytes: int,
    shared: BloomFilter,
    definition: Broadcast,
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = _get_cached_codec(definition)
    for batch in _split_batches(batches):
        chunks = _split_into_chunks(batch["text"], chunk_bytes)
        candidate_rows = chunks.row[shared.may_hold(chunks.hash)]
        unshared_batch = batch.take(np.setdiff1d(np.arange(len(batch)), candidate_rows))
        ids = [_encode(codec, text) for text in unshared_batch["text"].to_pylist()]
        yield _build_result_batch(codec, unshared_batch["doc_id"], ids, with_decoded)


def _assemble_batches(
    definition: Broadcast, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _get_cached_codec(definition)
    for batch in _split_batches(batches):
        ids = [
            _assemble_token_ids(codec, row["text"], row["pieces"])
            for row in batch.to_pylist()
        ]
        yield _build_result_batch(codec, batch["doc_id"], ids, with_decoded)


def _build_result_batch(
    codec: Codec, doc_ids: pa.Array, ids: list[bytes], with_decoded: bool
) -> pa.RecordBatch:
    counts = pa.array([len(packed_ids) // ID_BYTES for packed_ids in ids], pa.int64())
    columns = {
        "doc_id": doc_ids,
        "n_tokens": counts,
        "token_ids": pa.array(ids, pa.binary()),
    }
    if with_decoded:
        columns["decoded"] = codec.decode(columns["token_ids"])
    return pa.record_batch(columns)


def _assemble_token_ids(codec: Codec, text: bytes, encoded_chunks: list[dict]) -> bytes:
    """Build a text's token ids from its pre-encoded chunks, encoding any gaps between them."""
    ids, offset = bytearray(), 0
    for chunk in encoded_chunks:
        start, stop = chunk["start"], chunk["stop"]
        # Skip chunks inside one long word: re-encoding the boundaries would replace every token.
        if _WORD_END.search(text, start, stop) or stop - start == len(text):
            _merge_at_boundary(
                codec, text, ids, offset, start, _encode(codec, text[offset:start])
            )
            _merge_at_boundary(codec, text, ids, start, stop, chunk["ids"])
            offset = stop
    _merge_at_boundary(
        codec, text, ids, offset, len(text), _encode(codec, text[offset:])
    )
    return bytes(ids)


def _merge_at_boundary(
    codec: Codec, text: bytes, ids: bytearray, boundary: int, stop: int, next_ids: bytes
) -> None:
    """Extend `ids` in place from `text[:boundary]` to `text[:stop]`, given `next_ids` for the rest.

    A window of whole words around the boundary is encoded both as a whole and as two halves. The
    window grows until the halves match the existing ids and the whole starts and ends with the same
    tokens as the halves. The whole window's ids then replace those of the halves.
    """
    if boundary in (0, stop):
        ids += next_ids
        return
    radius = _FIRST_REACH
    while True:
        before = _LAST_WORD_END.match(text, 0, max(boundary - radius, 0))
        after = _WORD_END.search(text, boundary + radius, stop)
        low = before.end() if before else 0
        high = after.start() if after else stop
        left = _encode(codec, text[low:boundary])
        right = _encode(codec, text[boundary:high])
        window_ids = _encode(codec, text[low:high])
        left_matches = ids.endswith(left) and window_ids.startswith(left[:ID_BYTES])
        right_matches = next_ids.startswith(right) and window_ids.endswith(
            right[-ID_BYTES:]
        )
        if (left_matches or low == 0) and (right_matches or high == stop):
            ids[len(ids) - len(left) :] = window_ids + next_ids[len(right) :]
            return
        radius *= 2


def _encode(codec: Codec, text: bytes) -> bytes:
    return codec.encode(text.decode(errors="replace")) if text else b""
