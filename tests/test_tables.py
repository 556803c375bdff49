from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from swipeworks.sources import scratch
from swipeworks.sources.tables import KeyedTable, Table
from tests.support import get_file_mtimes, make_frame, physical_plan, rows

TABLE_SCHEMA = "year INT, name STRING, version INT"


@pytest.fixture
def make(spark):
    return lambda *records: make_frame(spark, TABLE_SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, make):
    return Table(spark, str(tmp_path / "plain"), make().schema, partition_by=["year"])


@pytest.fixture
def keyed(spark, tmp_path, make):
    options = {
        "partition_by": ["year"],
        "key": ["name", "year"],
        "version": ["abs(version)"],
    }
    options["live_when"] = "version > 0"
    return KeyedTable(spark, str(tmp_path / "keyed"), make().schema, **options)


def test_replace_overwrites_only_selected_partitions(table, make):
    table.replace(make((1, "a", 1), (2, "b", 1), (3, "c", 1)))
    mtimes_before = get_file_mtimes(table.folders([1]))
    table.replace(make((2, "new", 2)), [2, 3])
    assert rows(table.read()) == [(1, "a", 1), (2, "new", 2)]
    assert table.partitions() == [1, 2, 3]
    assert get_file_mtimes(table.folders([1])) == mtimes_before


def test_failed_write_leaves_rows_and_metadata_unchanged(table, make):
    table.replace(make((1, "a", 1)), notes={"step": 1})
    failing_df = make((1, "b", 1), (1, "c", 2)).selectExpr(
        "year", "IF(version = 2, raise_error('disk full'), name) AS name", "version"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, notes={"step": 2})
    assert rows(table.read()) == [(1, "a", 1)]
    assert table.notes() == {"step": 1}


def test_replace_rejects_rows_outside_selected_partitions(table, make):
    with pytest.raises(ValueError, match=r"\[2\]"):
        table.replace(make((1, "a", 1), (2, "b", 1)), [1])
    assert not table.exists() and table.unused_folders() == []


def test_partial_output_of_killed_job_is_reported_as_unused(table):
    with pytest.raises(SystemExit), table.draft() as staged_write:
        Path(staged_write.path, "_temporary").mkdir()
        raise SystemExit
    assert table.unused_folders() == [f"{staged_write.path}/_temporary"]
    assert table.unfinished_folders() == [staged_write.path]


def test_replace_rejects_missing_column(table, make):
    with pytest.raises(Exception, match="version"):
        table.replace(make((1, "a", 1)).drop("version"))


def test_self_overwrite_preserves_existing_reader_snapshot(table, make):
    table.replace(make((1, "a", 1)))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(snapshot_df.selectExpr("year", "name", "version + 1 AS version"))
    assert rows(table.read()) == [(1, "a", 2)]
    assert rows(snapshot_df) == [(1, "a", 1)]
    assert table.unused_folders() == old_folders


def test_commits_are_visible_to_other_table_instances(spark, table, make):
    reader = Table(spark, table.path, table.schema, partition_by=["year"])
    for count in range(1, 12):
        table.append(make((count % 2, "a", count)), {"count": count})
        assert reader.notes() == {"count": count}
    assert (
        Table(spark, table.path, table.schema, partition_by=["year"]).read().count()
        == 11
    )


def test_appends_are_compacted_without_rewriting_compacted_files(table, make):
    table.compact_after = 2
    for count in range(1, 6):
        table.append(make((1, "copy", 1)), {"count": count})
        if count == 2:
            [compacted_folder] = table.folders()
    assert len(table.folders()) == 3 and compacted_folder in table.folders()
    assert rows(table.read()) == 5 * [(1, "copy", 1)]
    assert table.notes() == {"count": 5}


def test_drop_is_idempotent(table, make):
    table.drop()
    table.replace(make((1, "a", 1)))
    table.drop()
    table.drop()
    assert rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.require()


def test_empty_write_creates_table(table, make):
    table.replace(make())
    assert rows(table.require().read()) == []


def test_upsert_handles_out_of_order_versions_and_tombstones(keyed, make):
    keyed.upsert(make((1, "a", 2), (1, "b", 1), (2, "a", 1)))
    assert keyed.upsert(make((1, "a", 1), (1, "b", -2), (1, "c", 1), (1, "c", 1))) == [
        1
    ]
    expected = [(1, "a", 2), (1, "c", 1), (2, "a", 1)]
    assert rows(keyed.read()) == expected
    keyed.compact()
    assert rows(keyed.read_versions()) == expected
    assert "Exchange" not in physical_plan(keyed.read())


def test_only_partitions_reaching_upsert_threshold_are_compacted(keyed, make):
    keyed.compact_after = 3
    keyed.upsert(make((1, "a", 1), (2, "a", 1)))
    folders_before = keyed.folders([2])
    keyed.upsert(make((1, "a", 2)))
    keyed.upsert(make((1, "a", 3)))
    assert rows(keyed.read_versions([1])) == [(1, "a", 3)]
    assert keyed.folders([2]) == folders_before


def test_small_upserts_do_not_rewrite_large_partition(spark, keyed, make):
    keyed.compact_after = 2
    keyed.replace(
        spark.range(20_000).selectExpr(
            "1 AS year", "string(id) AS name", "1 AS version"
        )
    )
    [base_folder] = keyed.folders()
    for version in (2, 3):
        keyed.upsert(make((1, "0", version)))
    assert base_folder in keyed.folders()
    assert rows(keyed.read().filter("name = '0'")) == [(1, "0", 3)]


def test_scratch_block_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_block(spark):
        inner_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(checkpoint_dir.as_uri())


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
