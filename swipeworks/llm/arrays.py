"""Small helpers for the NumPy and Arrow work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: the usual odd multiplier for scrambling bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts end to end, and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**16
) -> Iterator[slice]:
    """Consecutive slices within both limits. A text beyond `max_bytes` is a slice of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        stop = int(np.clip(stop, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The n + 1 offsets of pieces with the given lengths, laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every window of `width` bytes. The high bits mix best.

    Hashes of short windows are combined into those of longer ones, so it takes about log2(width)
    passes over the data.
    """
    if len(data) < width:
        return np.empty(0, np.uint64)
    single = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(GOLDEN_RATIO_64)
    hashes, covered = single, 1
    for bit in bin(width)[3:]:
        longer = hashes[:-covered] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
        longer += hashes[covered:]
        hashes, covered = longer, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64)
            hashes += single[covered:]
            covered += 1
    return hashes


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The `values` cut into lists at the `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    """The elements of a list column, end to end."""
    return lists.combine_chunks().flatten()
