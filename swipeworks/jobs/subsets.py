"""Copies of the swipes for reading a subset efficiently: a single year or a sample of cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from swipeworks.sources.warehouse import Warehouse

_HASH_BUCKETS = 1_000_000


def write_partitioned_by_year(swipes: DataFrame, warehouse: Warehouse) -> None:
    """Write swipes partitioned by source file year, then by swipe year."""
    with_year = swipes.withColumn("year", F.year("swipe_date"))
    # Shuffle only the few swipes with mismatched years, so tasks don't each write them a tiny file.
    mismatched = with_year.filter("year <> source_year").hint(
        "rebalance", "source_year", "year"
    )
    warehouse.swipes_by_year.replace(
        with_year.filter("year = source_year").union(mismatched)
    )


def read_swipes_for_year(warehouse: Warehouse, year: int) -> DataFrame:
    """Read the swipes made in `year`, regardless of source file. Other partitions are pruned."""
    return warehouse.swipes_by_year.read().filter(col("year") == year)


def sample_cards(swipes: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all swipes for approximately `fraction` of the cards.

    Sampling depends only on the seeded hash of the card ID, so it is deterministic across runs and
    tables, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    bucket = pmod(xxhash64(lit(seed), "card_id"), lit(_HASH_BUCKETS))
    return swipes.filter(bucket < round(fraction * _HASH_BUCKETS))
