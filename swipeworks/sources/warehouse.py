"""Paths, schemas and storage layouts of the warehouse tables."""

from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from swipeworks import schemas
from swipeworks.functions.keys import SWIPE_DEDUP_KEYS, SWIPE_TEXT_DEDUP_KEYS
from swipeworks.sources.scratch import new_scratch_path
from swipeworks.sources.tables import DocumentTable, KeyedTable, Table


class Warehouse:
    """The tables of one dataset, such as `full` or `mini`, stored in its own folder under `root`.

    With `by_text_key`, swipes are deduplicated on `swipe_key`, so readers can rely on it being
    unique. Otherwise they are deduplicated on the composite key of card, date and time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str = "full",
        by_text_key: bool = True,
    ):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{dataset}"

        # Updates take precedence over rows loaded from files, whose null `batch_no` sorts first.
        self.swipes = self._keyed(
            "swipes",
            schemas.STORED_SWIPES,
            partition_by=["source_year"],
            sort_by=["swipe_date"],
            key=SWIPE_TEXT_DEDUP_KEYS if by_text_key else SWIPE_DEDUP_KEYS,
            version=["batch_no", "update_id", "seq"],
        )
        self.swipes_by_year = self._plain(
            "swipes_by_year",
            schemas.SWIPES_BY_YEAR,
            partition_by=["source_year", "year"],
        )
        self.rejected_lines = self._plain(
            "rejected_lines", schemas.REJECTED_LINES, partition_by=["source_year"]
        )
        self.calendar = self._plain("calendar", schemas.CALENDAR)

        self.cards = self._by_card(
            "cards", schemas.CARD_CHUNKS, required="entry_count", sort_by=["card_id"]
        )
        self.pois = self._plain(
            "pois",
            schemas.POI_CHUNKS,
            partition_by=["source_year"],
            sort_by=["poi_name"],
        )
        self.poi_years = self._plain(
            "poi_years",
            schemas.POI_YEAR_CHUNKS,
            partition_by=["year"],
            sort_by=["poi_name"],
        )

        self.poi_days = self._plain(
            "poi_days",
            schemas.YEARLY_DAY_COUNTS,
            partition_by=["year"],
            sort_by=["swipe_date", "poi_name"],
        )
        self.poi_cards = self._by_card(
            "poi_cards", schemas.POI_CARDS, required="poi_name", sort_by=["poi_name"]
        )
        self.card_sketches = self._plain("card_sketches", schemas.CARD_SKETCHES)

        self.restatements = self._plain("logs/restatements", schemas.RESTATEMENTS)
        self.erased_counts = self._plain("logs/erased_counts", schemas.ERASED_COUNTS)
        self.request_log = self._plain("logs/requests", schemas.REQUEST_LOG)

        self.requested_answers = {
            report: self._plain(
                f"answers/requested/{report}", schema, file_format="json"
            )
            for report, schema in schemas.REQUEST_RESULT_SCHEMAS.items()
        }
        self.answers = {
            report: self._plain(f"answers/{report}", schema, file_format="json")
            for report, schema in {
                "daily": schemas.DAILY_ACCESS_RESULT,
                "daily_calendar": schemas.DAILY_ACCESS_RESULT,
                "least": schemas.LEAST_VISITED_RESULT,
                "least_with_zeros": schemas.LEAST_VISITED_RESULT,
                "both": schemas.BOTH_POIS_RESULT,
            }.items()
        }

        # Running counts increase monotonically, so the count serves as the version column.
        self.live_day_counts = self._keyed(
            "live/day_counts",
            schemas.YEARLY_DAY_COUNTS,
            partition_by=["year"],
            key=["swipe_date", "poi_name", "year"],
            version=["access_count"],
        )
        self.live_hour_counts = self._keyed(
            "live/hour_counts",
            schemas.LIVE_HOUR_COUNTS,
            partition_by=["year"],
            key=["swipe_date", "hour", "poi_name", "year"],
            version=["access_count"],
        )
        self.live_least_visited = self._plain(
            "live/least_visited", schemas.YEARLY_DAY_COUNTS, partition_by=["year"]
        )
        self.announced_cards = self._plain(
            "live/announced_cards", schemas.ANNOUNCED_CARDS
        )
        self.card_verdicts = self._plain(
            "live/card_verdicts", schemas.CARD_UPDATE_STATUSES
        )
        self.outings = self._keyed(
            "live/outings",
            schemas.CARD_SESSION_VERSIONS,
            partition_by=["period"],
            key=["card_id", "started_at", "period"],
            version=["batch_id", "swipe_count"],
            live_when="swipe_count > 0",
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, dataset: str = "full", by_text_key: bool = True
    ) -> Self:
        """Create an empty warehouse in scratch storage that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"), dataset, by_text_key)

    def tables(self) -> list[Table]:
        """List every table in the dataset, including those not yet written."""
        named_tables = [
            value for value in vars(self).values() if isinstance(value, Table)
        ]
        return [*named_tables, *self.answers.values(), *self.requested_answers.values()]

    def _plain(self, name: str, schema: StructType, **options) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, **options)

    def _keyed(self, name: str, schema: StructType, **options) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, **options)

    def _by_card(self, name: str, schema: StructType, **options) -> DocumentTable:
        return DocumentTable(
            self.spark, f"{self.path}/{name}", schema, key="card_id", **options
        )
