"""A Bloom filter of bounded size over a column of 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from swipeworks.llm.arrays import GOLDEN_RATIO_64
from swipeworks.sources.scratch import MaterializedFrame

_KEYS_PER_WORD = 2
_BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives. False positives increase as it saturates."""

    words: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        indices, masks = _word_indices_and_masks(hashes, len(self.words.value))
        return self.words.value[indices] & masks == masks


def build_filter(hashes: DataFrame, max_bytes: int) -> BloomFilter:
    """Build a filter from a single-column DataFrame of hashes, broadcasting at most `max_bytes`."""
    materialized = MaterializedFrame(hashes)
    word_count = max(
        min(materialized.rows.count() // _KEYS_PER_WORD, max_bytes // 8), 1
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_word_indices_and_masks(batch[0].to_numpy(), word_count)),
                ["word", "bits"],
            )

    masks = materialized.rows.mapInArrow(compute_masks, "word long, bits long")
    merged = masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    materialized.free()
    words = np.zeros(word_count, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(words))


def _word_indices_and_masks(
    hashes: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed_hashes = hashes.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    masks = np.zeros(len(hashes), np.uint64)
    for probe in range(1, _BITS_PER_KEY + 1):
        masks |= np.uint64(1) << (mixed_hashes >> (64 - 6 * probe) & 63)
    return hashes % word_count, masks.view(np.int64)
