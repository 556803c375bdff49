"""Test data builders and result comparison helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipeworks import schemas
from swipeworks.operators.skew import MAX_GROUP_ROWS_SETTING
from swipeworks.sources.extracts import EXTRACT_SCHEMAS

# Exercise the large-data code paths on small inputs: low hot-key threshold, no auto-broadcast.
STRESS_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Maps DuckDB type names to their Spark equivalents where they differ.
_SPARK_TYPES = {
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_frame(spark, schema, records):
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def swipe(card, poi, day="2016-08-09", time="10:00:00", **overrides):
    day = date.fromisoformat(day)
    defaults = {
        "source_year": day.year,
        "card_type": "24",
        "card_activation": day,
        "poi_device": "1",
    }
    fields = {"card_id": card, "poi_name": poi, "swipe_date": day, "swipe_time": time}
    return defaults | fields | overrides


def format_time(seconds):
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def swipes_frame(spark, records):
    return make_frame(
        spark, schemas.SWIPES, [{"seq": i} | record for i, record in enumerate(records)]
    )


def lines_frame(spark, lines_by_year):
    records = [
        (line_id, year, line)
        for year, lines in lines_by_year.items()
        for line_id, line in enumerate(lines, start=1)
    ]
    return make_frame(spark, schemas.SWIPE_LINES, records)


def write_parquet(path, schema, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)


def write_extracts(folder, **records_by_table):
    for name, schema in EXTRACT_SCHEMAS.items():
        write_parquet(
            f"{folder}/{name}.parquet", schema, records_by_table.get(name, [])
        )
    return str(folder)


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected = df.selectExpr(*columns) if columns else df
    return _sort_nulls_first(tuple(row) for row in selected.collect())


def values(df, column):
    return [value for (value,) in rows(df, column)]


def run_sql(data_dir, query):
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(query)
    types = [_SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    return list(zip(result.columns, types, strict=True)), result.fetchall()


def sql_rows(data_dir, query):
    return _sort_nulls_first(run_sql(data_dir, query)[1])


def assert_matches_sql(df, data_dir, query):
    expected_dtypes, expected = run_sql(data_dir, query)
    assert df.dtypes == expected_dtypes
    actual = rows(df)
    if "double" not in dict(df.dtypes).values():
        assert (
            Counter(actual) - Counter(expected)
            == Counter(expected) - Counter(actual)
            == {}
        )
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        actual, _sort_nulls_first(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )


def solve_page_rank(nodes, edges, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def physical_plan(df):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator incremented each time a row is computed."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def corrupt_files(folders):
    """Corrupt the Parquet files in the folders so tests can verify that a job never reads them."""
    for file in (file for folder in folders for file in Path(folder).glob("*.parquet")):
        file.write_bytes(b"unreadable")


def get_file_mtimes(folders):
    """Return the modification time of every path under the folders, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
    }


def _to_arrow_table(schema, records):
    dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def _sort_nulls_first(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
