"""Explicit schemas for all inputs and stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()


def _build_schema(*bases: StructType, **fields: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


SWIPE_RECORD = _build_schema(
    source_year=_INT,
    card_id=_TEXT,
    card_type=_TEXT,
    card_activation=_DATE,
    poi_name=_TEXT,
    poi_device=_TEXT,
    swipe_date=_DATE,
    swipe_time=_TEXT,
)
CARD_ENTRY = _build_schema(swipe_date=_DATE, swipe_time=_TEXT, poi_name=_TEXT)
POI_ENTRY = _build_schema(
    swipe_date=_DATE, swipe_time=_TEXT, card_id=_TEXT, poi_device=_TEXT
)

# Inputs.
CSV_FIELDS = _build_schema(
    swipe_date=_TEXT,
    swipe_time=_TEXT,
    poi_name=_TEXT,
    poi_device=_TEXT,
    card_id=_TEXT,
    card_activation=_TEXT,
    unused_6=_TEXT,
    unused_7=_TEXT,
    card_profile=_TEXT,
)
SWIPE_LINES = _build_schema(line_id=_LONG, source_year=_INT, raw_line=_TEXT)
SWIPES = _build_schema(_build_schema(seq=_LONG), SWIPE_RECORD)
SWIPE_UPDATES = _build_schema(
    _build_schema(update_id=_LONG, batch_no=_INT), SWIPE_RECORD
)
CARD_DOCS = _build_schema(
    card_id=_TEXT, card_type=_TEXT, card_activation=_DATE, swipes=ArrayType(CARD_ENTRY)
)
POI_DOCS = _build_schema(
    doc_id=_LONG, source_year=_INT, poi_name=_TEXT, swipes=ArrayType(POI_ENTRY)
)
REPORT_REQUESTS = _build_schema(
    request_id=_LONG,
    question=_TEXT,
    poi_name=_TEXT,
    other_poi_name=_TEXT,
    ask_year=_INT,
    ask_month=_INT,
    ask_date=_DATE,
    with_zeros=BooleanType(),
)

# Stored tables. Swipes loaded from a file have a `seq`; swipes from an update have a
# `batch_no` and an `update_id`.
STORED_SWIPES = _build_schema(SWIPES, batch_no=_INT, update_id=_LONG)
SWIPES_BY_YEAR = _build_schema(SWIPES, year=_INT)
REJECTED_LINES = _build_schema(
    line_id=_LONG, source_year=_INT, reason=_TEXT, raw_line=_TEXT
)
CALENDAR = _build_schema(date=_DATE, date_key=_TEXT)
DAY_COUNTS = _build_schema(swipe_date=_DATE, poi_name=_TEXT, access_count=_LONG)
YEARLY_DAY_COUNTS = _build_schema(DAY_COUNTS, year=_INT)
RESTATEMENTS = _build_schema(
    batch_no=_INT,
    swipe_date=_DATE,
    poi_name=_TEXT,
    count_before=_LONG,
    count_after=_LONG,
)
ERASED_COUNTS = _build_schema(
    stored_table=_TEXT, swipe_date=_DATE, poi_name=_TEXT, erased_count=_LONG
)
REQUEST_LOG = _build_schema(
    request_id=_LONG, served_from=_TEXT, row_count=_LONG, swipe_count=_LONG
)
POI_CARDS = _build_schema(poi_name=_TEXT, card_id=_TEXT)
CARD_SKETCHES = _build_schema(
    poi_name=_TEXT, year=_INT, access_count=_LONG, cards=BinaryType()
)

# Stored documents. Large documents are split into chunks, one per row. `entry_count` is the length
# of the whole document, and `first_position` is the position of a chunk's first entry within it.
CARD_CHUNKS = _build_schema(CARD_DOCS, first_position=_LONG, entry_count=_LONG)
_POI_CHUNK = _build_schema(
    poi_name=_TEXT, entry_count=_LONG, swipes=ArrayType(POI_ENTRY)
)
POI_CHUNKS = _build_schema(_build_schema(source_year=_INT), _POI_CHUNK)
POI_YEAR_CHUNKS = _build_schema(_build_schema(year=_INT), _POI_CHUNK)

# Tables maintained by the streaming jobs.
LIVE_HOUR_COUNTS = _build_schema(YEARLY_DAY_COUNTS, hour=_INT)
ANNOUNCED_CARDS = _build_schema(card_id=_TEXT)
CARD_UPDATE_STATUSES = _build_schema(update_id=_LONG, card_id=_TEXT, status=_TEXT)
CARD_SESSIONS = _build_schema(
    card_id=_TEXT,
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    swipe_count=_LONG,
)
CARD_SESSION_VERSIONS = _build_schema(CARD_SESSIONS, batch_id=_LONG, period=_INT)

# JSON outputs.
CARD_JSON = _build_schema(
    id=_TEXT, type=_TEXT, activation=_DATE, swipes=ArrayType(CARD_ENTRY)
)
DAILY_ACCESS_RESULT = _build_schema(date=_DATE, access_count=_LONG)
LEAST_VISITED_RESULT = _build_schema(poi_name=_TEXT, access_count=_LONG)
BOTH_POIS_RESULT = _build_schema(
    card_id=_TEXT, first_position=_LONG, entry_count=_LONG, swipes=ArrayType(CARD_ENTRY)
)
REQUEST_RESULT_SCHEMAS = {
    "daily": _build_schema(_build_schema(request_id=_LONG), DAILY_ACCESS_RESULT),
    "least": _build_schema(_build_schema(request_id=_LONG), LEAST_VISITED_RESULT),
    "both": _build_schema(_build_schema(request_id=_LONG), BOTH_POIS_RESULT),
}
