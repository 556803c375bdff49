"""End-to-end tests from CSV exports to query results, checked against hand-computed values."""

import json
from datetime import date
from pathlib import Path

import pytest

from swipeworks import schemas
from swipeworks.cli import main
from swipeworks.jobs import workflow
from swipeworks.jobs.calendar import calendar_days
from swipeworks.reports import accesses, two_pois
from swipeworks.sources.warehouse import Warehouse
from tests import sample_exports
from tests.support import make_frame, rows, swipe, swipes_frame, values, write_parquet

QUERY_ARGS = ["--poi", "Arena", "--month", "2015-07", "--day", "2016-08-09"]
QUERY_ARGS += ["--poi-pair", "Basilica", "Old Tower"]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    return sample_exports.write(
        exports_dir, sample_exports.VALID_EXPORTS | sample_exports.MALFORMED_EXPORTS
    )


@pytest.fixture(scope="module")
def root(spark, exports, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    cli_args = [
        "--warehouse",
        warehouse_dir,
        "--exports",
        exports,
        "--years",
        "2015",
        "2016",
    ]
    requests = [{"request_id": 1, "question": "least", "ask_date": date(2016, 8, 9)}]
    write_parquet(
        f"{warehouse_dir}/requests.parquet", schemas.REPORT_REQUESTS, requests
    )
    cli_args += ["--requests", f"{warehouse_dir}/requests.parquet"]
    assert main(["run", *reversed(workflow.STEPS), *cli_args, *QUERY_ARGS], spark) == 0
    return warehouse_dir


@pytest.fixture
def built(spark, root):
    return Warehouse(spark, root)


@pytest.fixture
def counts(built):
    return accesses.day_counts(built.swipes.read())


def test_every_step_stores_its_output(built):
    assert rows(workflow.summarize_steps(built)) == [
        ("both", 2, 5),
        ("calendar", 2557, 14),
        ("card_lookup", 13, 0),
        ("cards", 8, 14),
        ("daily", 31, 4),
        ("daily_calendar", 2557, 4),
        ("day_lookup", 11, 14),
        ("least", 2, 2),
        ("least_with_zeros", 1, 0),
        ("load", 14, 14),
        ("poi_years", 7, 14),
        ("pois", 7, 14),
    ]
    assert rows(built.request_log.read()) == [(1, "lookup", 2, 2)]


def test_card_document_spans_years_and_uses_latest_card_type(built):
    cards = built.cards.read().selectExpr(
        "concat_ws(':', card_id, card_type, entry_count) AS card"
    )
    expected = "A:48:3 B:24:1 C:72:2 D:48:2 E:24:2 F:48:2 G:24:1 H:24:1"
    assert values(cards, "card") == expected.split()


def test_answers_are_written_as_json_lines(built):
    [output_dir] = built.answers["least_with_zeros"].folders()
    lines = [
        line
        for file in Path(output_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"poi_name": "Duke's Hall, Room 7", "access_count": 0}
    ]


def test_rerunning_steps_is_idempotent(spark, root, built):
    before = rows(built.cards.read()), rows(built.pois.read())
    workflow.run_steps(spark, root, ["pois", "cards"], years=[2016])
    assert (rows(built.cards.read()), rows(built.pois.read())) == before


def test_mini_dataset_is_isolated_from_full_dataset(spark, root, exports, built):
    cli_args = ["--warehouse", root, "--exports", exports]
    assert main(["run", "load", "--mini", *cli_args, "--years", "2017"], spark) == 0
    assert values(Warehouse(spark, root, "mini").swipes.read(), "card_id") == [
        "007",
        "N",
    ]
    assert built.swipes.read().count() == 14


def test_daily_accesses_are_zero_filled_for_any_month_and_poi(spark, counts):
    leap_month = accesses.daily_accesses(counts, "Arena", 2016, 2)
    assert [count for _, count in rows(leap_month)] == 28 * [0] + [1]
    assert values(
        accesses.daily_accesses(counts, "O'Nowhere", 2027, 3), "access_count"
    ) == 31 * [0]
    full_calendar = accesses.daily_accesses(
        counts, "Arena", 2015, 7, calendar_days(spark)
    )
    daily_counts = values(full_calendar, "access_count")
    assert (len(daily_counts), sum(daily_counts)) == (2557, 4)


def test_least_visited_on_day_without_swipes_is_empty_unless_zero_filled(built, counts):
    day = date(2016, 3, 1)
    assert rows(accesses.least_visited(counts, day)) == []
    assert values(
        accesses.least_visited(counts, day, built.pois.read()), "access_count"
    ) == 4 * [0]


def test_querying_same_poi_twice_finds_repeat_visitors(built):
    repeat_visitors = two_pois.chunks_visiting_both(
        built.cards.read(), "Arena", "Arena"
    )
    assert rows(repeat_visitors, "card_id", "entry_count") == [("C", 2)]


def test_visiting_both_pois_requires_distinct_timestamps(spark):
    simultaneous_swipes = [
        swipe(card, poi) for card in ("once", "again") for poi in ("A", "B")
    ]
    swipes = swipes_frame(
        spark, [*simultaneous_swipes, swipe("again", "B", time="11:00:00")]
    )
    assert values(two_pois.card_ids_visiting_both(swipes, "A", "B"), "card_id") == [
        "again"
    ]


def test_null_date_or_time_does_not_count_as_distinct(spark):
    day = date(2016, 1, 1)
    entries_by_card = {
        "null date, other time": [(None, "9", "A"), (day, "10", "B")],
        "null date, same time": [(None, "9", "A"), (day, "9", "B")],
        "nulls crosswise": [(None, "9", "A"), (day, None, "B"), None],
        "empty": [],
        "missing": None,
    }
    cards = make_frame(
        spark,
        schemas.CARD_DOCS,
        [(c, "24", day, e) for c, e in entries_by_card.items()],
    )
    matching_cards = two_pois.documents_visiting_both(cards, "A", "B")
    assert values(matching_cards, "card_id") == ["null date, other time"]


def test_cli_creates_and_drops_lookup_tables(spark, root, built, capsys):
    for lookup in ("days", "cards"):
        assert main(["lookup", "create", lookup, "--warehouse", root], spark) == 0
    assert sum(values(built.poi_days.read(), "access_count")) == 14
    assert built.poi_cards.read().count() == 13
    lookup_dirs = built.poi_days.folders() + built.poi_cards.folders()
    for lookup in ("days", "cards"):
        assert main(["lookup", "drop", lookup, "--warehouse", root], spark) == 0
    assert main(["unused", "--warehouse", root], spark) == 0
    assert set(lookup_dirs) <= set(capsys.readouterr().out.splitlines())


def test_cli_runs_predefined_query_by_name(spark, odd_dir, tmp_path):
    cli_args = ["--data", odd_dir, "--output", str(tmp_path / "result")]
    assert main(["query", "questions.no_such_query", *cli_args], spark) == 2
    assert main(["query", "questions.daily_accesses", *cli_args], spark) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 31


@pytest.mark.parametrize(
    ("command", "status", "message"),
    [
        ("load-strictly --years 2016 2017", 1, "refused the file of 2017"),
        ("run load --years 2016 2019", 2, "no file for [2019]"),
        ("run cards", 2, "no table has been written"),
        ("run daily --poi Arena", 2, "step daily needs month"),
    ],
)
def test_failures_are_reported(
    spark, exports, tmp_path, caplog, command, status, message
):
    cli_args = ["--warehouse", str(tmp_path), "--exports", exports]
    assert main([*command.split(), *cli_args], spark) == status
    assert message in caplog.text
