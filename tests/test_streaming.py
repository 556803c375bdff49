"""Tests for streaming jobs: micro-batch results and recovery from a crash before checkpointing."""

import os
from datetime import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from swipeworks import schemas
from swipeworks.sources import files
from swipeworks.streaming import cards, counts, loading, outings
from swipeworks.streaming.replay import replay
from swipeworks.streaming.runner import ROCKSDB_STATE_SETTINGS, read_parquet_stream
from tests.sample_exports import VALID_EXPORTS, MALFORMED_EXPORTS
from tests.support import make_frame, corrupt_files, rows, swipe, values, write_parquet


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job on a new batch of rows.

    With `crash`, the job fails after writing the rows but before checkpointing, then restarts.
    """
    file_ids = count()
    original_create_text = files.create_text

    def publish_then_crash(*args):
        original_create_text(*args)
        raise InterruptedError

    def run_batch(job, schema, records, crash=False):
        write_parquet(tmp_path / "inbox" / f"{next(file_ids)}.parquet", schema, records)
        stream = read_parquet_stream(spark, str(tmp_path / "inbox"), schema)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(files, "create_text", publish_then_crash)
                job(stream).awaitTermination()
        job(stream).awaitTermination()

    return run_batch


def test_out_of_order_line_does_not_overwrite_newer_row(deliver, warehouse):
    send_lines = partial(
        deliver, partial(loading.load_lines, warehouse=warehouse), schemas.SWIPE_LINES
    )
    send_lines([(5, 2015, VALID_EXPORTS[2015][4])])
    send_lines(
        [(4, 2015, VALID_EXPORTS[2015][3]), (9, 2017, MALFORMED_EXPORTS[2017][0])],
        crash=True,
    )
    assert rows(warehouse.swipes.read(), "seq", "poi_name") == [(5, "Arena")]
    assert rows(warehouse.rejected_lines.read(), "line_id", "reason") == [
        (9, "unknown_card_type")
    ]


def test_latest_update_is_retained_after_each_batch(deliver, warehouse):
    job = partial(loading.apply_updates, warehouse=warehouse)
    for batch_no, latest_batch_no in [(2, 2), (1, 2), (3, 3)]:
        update = swipe("A", f"POI {batch_no}", batch_no=batch_no, update_id=-batch_no)
        deliver(job, schemas.SWIPE_UPDATES, [update], crash=batch_no == 3)
        assert values(warehouse.swipes.read(), "poi_name") == [f"POI {latest_batch_no}"]


def test_late_swipes_update_least_visited_result(deliver, warehouse):
    job = partial(counts.count_days, warehouse=warehouse, with_least_visited=True)
    first_batch = [
        swipe("1", "A"),
        swipe("2", "B"),
        swipe("3", "B"),
        swipe("4", "C", "2020-01-01"),
    ]
    deliver(job, schemas.SWIPES, first_batch)
    assert values(warehouse.live_least_visited.read(), "poi_name") == ["A", "C"]
    deliver(job, schemas.SWIPES, 2 * [swipe("1", "A")], crash=True)
    assert values(warehouse.live_least_visited.read(), "poi_name") == ["B", "C"]
    totals = rows(warehouse.live_day_counts.read(), "poi_name", "access_count")
    assert totals == [("A", 3), ("B", 2), ("C", 1)]


def test_swipe_redelivered_years_later_is_deduplicated(spark, deliver, warehouse):
    job = partial(counts.count_hours_once, warehouse=warehouse)
    deliver(job, schemas.SWIPES, [swipe("1", "A"), swipe("1", "B", "2020-01-01")])
    deliver(
        job,
        schemas.SWIPES,
        [swipe("1", "A", source_year=2021), swipe("2", "A")],
        crash=True,
    )
    totals = rows(warehouse.live_hour_counts.read(), "poi_name", "hour", "access_count")
    assert totals == [("A", 10, 2), ("B", 10, 1)]
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_SETTINGS)


def test_card_is_emitted_once_in_first_qualifying_batch(deliver, warehouse):
    job = partial(
        cards.announce_cards_visiting_both, warehouse=warehouse, poi_a="A", poi_b="B"
    )
    deliver(job, schemas.SWIPES, [swipe("1", "A"), swipe("1", "B")])
    assert rows(warehouse.announced_cards.read()) == []
    deliver(job, schemas.SWIPES, [swipe("1", "B", "2014-01-01")], crash=True)
    assert rows(warehouse.announced_cards.read()) == [("1",)]
    deliver(job, schemas.SWIPES, [swipe("1", "A", "2020-01-01")])
    assert rows(warehouse.announced_cards.read()) == [("1",)]


def test_card_validation_is_idempotent_for_redelivered_updates(
    spark, deliver, warehouse
):
    card_docs = make_frame(spark, schemas.CARD_DOCS, [swipe("known", None)])
    job = partial(cards.check_cards, card_docs=card_docs, warehouse=warehouse)
    first_batch = [swipe("known", "A", update_id=1), swipe("new", "A", update_id=2)]
    deliver(job, schemas.SWIPE_UPDATES, first_batch, crash=True)
    deliver(
        job,
        schemas.SWIPE_UPDATES,
        [*first_batch, swipe("known", "A", "2017-01-01", update_id=3)],
    )
    statuses = rows(warehouse.card_verdicts.read(), "update_id", "status")
    assert statuses == [(1, "ok"), (2, "unknown_card"), (3, "activation_differs")]


def test_late_swipe_merges_two_outings_across_year_boundary(deliver, warehouse):
    def read_outings():
        return rows(warehouse.outings.read(), "started_at", "ended_at", "swipe_count")

    job = partial(outings.track_outings, warehouse=warehouse)
    evening = datetime(2015, 12, 31, 20)
    night = datetime(2016, 1, 1, 2)
    first_batch = [
        swipe("1", "A", "2015-12-31", "20:00:00"),
        swipe("1", None, "2016-01-01", "02:00:00"),
    ]
    deliver(job, schemas.SWIPES, first_batch)
    assert read_outings() == [(evening, evening, 1), (night, night, 1)]
    deliver(
        job, schemas.SWIPES, [swipe("1", "B", "2015-12-31", "23:00:00")], crash=True
    )
    assert read_outings() == [(evening, night, 3)]

    later_batch = [
        swipe("1", "B", "2016-01-01", time) for time in ("05:00:00", "08:00:01")
    ]
    deliver(job, schemas.SWIPES, later_batch)
    morning = datetime(2016, 1, 1, 8, 0, 1)
    expected = [(evening, datetime(2016, 1, 1, 5), 4), (morning, morning, 1)]
    assert read_outings() == expected
    warehouse.outings.compact()
    assert read_outings() == expected


def test_changing_poi_pair_raises_until_table_is_dropped(deliver, warehouse):
    def make_job(poi_a, poi_b):
        job = cards.announce_cards_visiting_both
        return partial(job, warehouse=warehouse, poi_a=poi_a, poi_b=poi_b)

    deliver(make_job("A", "B"), schemas.SWIPES, [swipe("1", "A"), swipe("2", "C")])
    later_batch = [swipe(card, "D", time="11:00:00") for card in ("1", "2")]
    with pytest.raises(ValueError, match="was started with"):
        deliver(make_job("C", "D"), schemas.SWIPES, later_batch)
    warehouse.announced_cards.drop()
    deliver(make_job("C", "D"), schemas.SWIPES, [])
    assert rows(warehouse.announced_cards.read()) == [("2",)]


def test_enabling_least_visited_backfills_from_existing_counts(deliver, warehouse):
    job = partial(counts.count_days, warehouse=warehouse)
    deliver(job, schemas.SWIPES, [swipe("1", "A"), swipe("2", "B"), swipe("3", "B")])
    deliver(partial(job, with_least_visited=True), schemas.SWIPES, [])
    assert values(warehouse.live_least_visited.read(), "poi_name") == ["A"]


@pytest.mark.parametrize(
    ("job", "table", "later_day"),
    [
        (counts.count_hours_once, "live_hour_counts", "2017-08-09"),
        (outings.track_outings, "outings", "2016-10-09"),
        (
            partial(cards.announce_cards_visiting_both, poi_a="A", poi_b="A"),
            "announced_cards",
            "2016-08-09",
        ),
    ],
)
def test_batch_does_not_read_unaffected_files(
    deliver, warehouse, job, table, later_day
):
    def make_swipes(card, day):
        return [swipe(card, "A", day, time) for time in ("10:00:00", "10:30:00")]

    job = partial(job, warehouse=warehouse)
    table = getattr(warehouse, table)
    deliver(job, schemas.SWIPES, make_swipes("1", "2016-08-09"))
    previous_version = table.stamp()
    corrupt_files(table.folders())
    deliver(job, schemas.SWIPES, make_swipes("2", later_day))
    assert table.rows_changed_since(previous_version).count() == 1


def test_new_file_with_old_mtime_is_processed(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    for file_id, mtime in enumerate([datetime(2024, 1, 1), datetime(2016, 1, 1)]):
        write_parquet(
            input_dir / f"{file_id}.parquet", schemas.SWIPES, [swipe("1", "A")]
        )
        os.utime(input_dir / f"{file_id}.parquet", 2 * (mtime.timestamp(),))
        stream = read_parquet_stream(spark, str(input_dir), schemas.SWIPES)
        counts.count_days(stream, warehouse).awaitTermination()
    assert values(warehouse.live_day_counts.read(), "access_count") == [2]


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_delivers_rows_exactly_once_across_restarts(
    spark, tmp_path, warehouse, file_count
):
    for part in range(file_count):
        records = [swipe("1", "A", seq=seq) for seq in range(part, 60, file_count)]
        write_parquet(
            tmp_path / "swipes.parquet" / f"{part}.parquet", schemas.SWIPES, records
        )
    queries = []

    def start_query(stream):
        queries.append(counts.count_days(stream, warehouse))
        return queries[-1]

    replay(spark, str(tmp_path), "swipes", start_query, ["poi_name", "swipe_date"])
    assert [len(query.recentProgress) for query in queries] == [1, 1, 1]
    assert values(warehouse.live_day_counts.read(), "access_count") == [60]
