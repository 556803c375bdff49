"""Plans that replay an extract through a streaming job and return the resulting table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipeworks import schemas
from swipeworks.jobs.loading import read_loaded_swipes
from swipeworks.plans.defaults import BASILICA, RIVER_TOUR
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.warehouse import Warehouse
from swipeworks.streaming import cards, counts, loading, outings
from swipeworks.streaming.replay import replay


def stream_load_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load streamed export lines into the cleaned swipes table."""
    warehouse = Warehouse.temporary(spark)
    replay(
        spark, data_dir, "swipe_lines", partial(loading.load_lines, warehouse=warehouse)
    )
    warehouse.swipes.compact()
    return read_loaded_swipes(warehouse)


def stream_upsert_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and corrected swipes, keeping the latest version of each."""
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        data_dir,
        "swipe_updates",
        partial(loading.apply_updates, warehouse=warehouse),
    )
    warehouse.swipes.compact()
    return warehouse.swipes.read().select(
        *schemas.SWIPE_RECORD.names, "batch_no", "update_id"
    )


def stream_daily_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count accesses per POI and day from the swipe stream."""
    warehouse = Warehouse.temporary(spark)
    job = partial(counts.count_days, warehouse=warehouse)
    replay(spark, data_dir, "swipes", job, ["poi_name", "swipe_date"])
    return warehouse.live_day_counts.read().select(
        "poi_name", "swipe_date", "access_count"
    )


def stream_hourly_accesses_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count accesses per POI and clock hour, deduplicating resent swipes."""
    warehouse = Warehouse.temporary(spark)
    job = partial(counts.count_hours_once, warehouse=warehouse)
    replay(spark, data_dir, "swipes", job, ["card_id", *schemas.CARD_ENTRY.names])
    hourly_counts = warehouse.live_hour_counts.read()
    return hourly_counts.select("poi_name", "swipe_date", "hour", "access_count")


def stream_least_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's least visited POIs, retracting results invalidated by late swipes."""
    warehouse = Warehouse.temporary(spark)
    job = partial(counts.count_days, warehouse=warehouse, with_least_visited=True)
    replay(spark, data_dir, "swipes", job, ["poi_name", "swipe_date"])
    return warehouse.live_least_visited.read().select(*schemas.DAY_COUNTS.names)


def stream_cards_visiting_both(
    spark: SparkSession, data_dir: str, poi_a: str = RIVER_TOUR, poi_b: str = BASILICA
) -> DataFrame:
    """Emit each card once, as soon as the stream shows it has visited both POIs."""
    warehouse = Warehouse.temporary(spark)
    job = partial(
        cards.announce_cards_visiting_both,
        warehouse=warehouse,
        poi_a=poi_a,
        poi_b=poi_b,
    )
    replay(spark, data_dir, "swipes", job, ["card_id", *schemas.CARD_ENTRY.names])
    return warehouse.announced_cards.read()


def stream_card_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's streamed swipes using a three-hour inactivity gap."""
    warehouse = Warehouse.temporary(spark)
    job = partial(outings.track_outings, warehouse=warehouse)
    replay(spark, data_dir, "swipes", job, ["card_id", "swipe_date", "swipe_time"])
    return warehouse.outings.read().select(*schemas.CARD_SESSIONS.names)


def stream_card_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed updates against card documents, flagging unknown and conflicting cards."""
    warehouse = Warehouse.temporary(spark)
    card_docs = read_extract(spark, data_dir, "card_docs")
    job = partial(cards.check_cards, card_docs=card_docs, warehouse=warehouse)
    replay(spark, data_dir, "swipe_updates", job)
    return warehouse.card_verdicts.read()
