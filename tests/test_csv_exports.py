import csv
import gzip
import io
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from swipeworks import schemas
from swipeworks.functions.dates import parse_export_date
from swipeworks.sources import csv_exports
from tests import sample_exports, support
from tests.support import make_frame, lines_frame, rows

FIELD_STRATEGY = st.text(alphabet='a0 ,"\\#\t\0é🎠', max_size=5)
QUOTING_STRATEGY = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
RECORD_STRATEGY = st.tuples(st.lists(FIELD_STRATEGY, max_size=11), QUOTING_STRATEGY)


def _to_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(RECORD_STRATEGY, min_size=30, max_size=40))
def test_csv_round_trip_preserves_fields(spark, records):
    parsed = csv_exports.parse_csv_fields(
        lines_frame(spark, {2016: [_to_csv_line(*r) for r in records]})
    )
    for row, (fields, _) in zip(
        parsed.orderBy("line_id").collect(), records, strict=True
    ):
        expected = dict(zip(schemas.CSV_FIELDS.names, fields + 9 * [""], strict=False))
        for name in csv_exports.USED_FIELDS:
            assert row[name] == expected[name]
        assert row.is_short == (len(fields) < 9)


def test_parses_long_fields_and_wide_rows_without_truncation(spark):
    long_name = 'x"y,' * 50_000
    lines = [
        _to_csv_line(["d", "t", long_name, *"345678"], csv.QUOTE_MINIMAL),
        _to_csv_line(["d", "t", "a,b", *"345678", *30_000 * ["z"]], csv.QUOTE_MINIMAL),
    ]
    parsed = csv_exports.parse_csv_fields(lines_frame(spark, {2016: lines}))
    assert rows(parsed, "poi_name", "card_profile") == [("a,b", "8"), (long_name, "8")]


def test_dates_are_parsed_by_position(spark):
    expected = {
        "29-02-16": date(2016, 2, 29),
        "01/07/1999": date(1999, 7, 1),
        "01🎠07x99": date(2099, 7, 1),
        "01007015": date(2015, 7, 1),
        "05-10-1582": date(1582, 10, 5),
    }
    invalid_dates = [
        "29-02-15",
        "00-01-16",
        "01-13-16",
        "1-1-16",
        "2016-08-09",
        "01-01-016",
        "01-01-0000",
    ]
    expected |= dict.fromkeys(
        [*invalid_dates, "", " 01-01-16", "01-01-16 ", "01-01-16\n", "０1-01-16"]
    )
    df = make_frame(spark, "text STRING", [(text,) for text in expected])
    assert dict(df.select("text", parse_export_date("text")).collect()) == expected


def test_lines_are_numbered_in_file_order_across_input_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 50 else "" for number in range(1, 3_001)]
    folder = sample_exports.write(
        tmp_path, {2015: lines, 2016: lines[:700], 2017: ["not asked"]}
    )
    parts_dir = tmp_path / "2018"
    parts_dir.mkdir()
    (parts_dir / "b.csv").write_text("third\r\nfourth")
    (parts_dir / "a.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))

    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with support.settings(spark, small_split_settings):
        df = csv_exports.read_export_lines(spark, folder, [2014, 2015, 2016, 2018])
        actual = rows(
            df.filter("source_year > 2000"), "source_year", "line_id", "raw_line"
        )
    lines_by_year = {
        2015: lines,
        2016: lines[:700],
        2018: ["first", "second", "third", "fourth"],
    }
    assert actual == [
        (y, n, line)
        for y, year_lines in lines_by_year.items()
        for n, line in enumerate(year_lines, 1)
    ]


def test_scan_reads_only_files_for_requested_years(spark, tmp_path):
    folder = sample_exports.write(tmp_path, sample_exports.VALID_EXPORTS)
    for filename in ("notes_2016.txt", ".swipes_2016.csv", "_2016", "swipes_12016.csv"):
        (tmp_path / filename).write_text("no export")
    scan = csv_exports.scan_exports(spark, folder, [2016, 2019])
    assert [path.rpartition("/")[2] for path in scan.inputFiles()] == [
        "swipes_2016.csv"
    ]
    assert csv_exports.scan_exports(spark, folder, [2019]).isEmpty()


def test_scan_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_exports.scan_exports(spark, str(tmp_path / "missing"), [2016])
