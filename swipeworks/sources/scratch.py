"""Scratch storage for intermediate results, in a shared directory that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swipeworks.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_session_folder = lru_cache(maxsize=16)(files.make_session_folder)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is required except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the application or `scratch_block` ends."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs don't leak storage."""
    with files.temporary_folder(spark, _get_scratch_dir(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


class MaterializedFrame:
    """A DataFrame written to scratch storage and read back to truncate its lineage."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._folder = files.ManagedFolder(spark, _get_scratch_dir(spark), "rows")
        df.write.parquet(self._folder.path, mode="append", compression="zstd")
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    def size_in_bytes(self) -> int:
        """Return the size of the data on disk."""
        return files.size_in_bytes(self.rows.sparkSession, self._folder.path)

    def free(self) -> None:
        """Delete the files. Any DataFrame derived from `rows` must already have been written."""
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` until the application or the enclosing `scratch_block` ends."""
    return MaterializedFrame(df).rows


def materialize_in_buckets(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `materialize`, but bucketed and sorted so that a join on `key` doesn't shuffle it."""
    spark = df.sparkSession
    table_name = f"swipeworks_{uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    # Bucketing metadata needs a catalog entry, but only until the table is resolved.
    # Dropping the external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _get_scratch_dir(spark: SparkSession) -> str:
    return _block_folder.get() or _session_folder(spark, get_checkpoint_dir(spark))
