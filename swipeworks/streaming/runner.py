"""Shared streaming utilities: the file source, checkpointing and idempotent batch writes.

No job sets a watermark, because swipes can arrive months late and must not be dropped.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swipeworks.sources import files
from swipeworks.sources.scratch import scratch_block
from swipeworks.sources.tables import Table

Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, int], object]

# Process all available data, then stop. `{"processingTime": "1 minute"}` keeps a job running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# For state that grows with swipe volume and would not fit in executor heap memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition's state store would otherwise preallocate tens of megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under `folder` and its subfolders as a stream."""
    # By default, Spark ignores a new file modified more than a week before the latest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would shuffle every duplicate to one task, whereas partial aggregation combines
    them first. A row is new if all its occurrences so far have the current batch's timestamp.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    is_new = expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def start_job(
    name: str,
    stream_df: DataFrame,
    table: Table,
    handler: BatchHandler,
    trigger: Trigger,
    settings: Mapping[str, str] | None = None,
    arguments: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch to `handler`, which must be idempotent.

    The checkpoint is stored under `table`, so a restarted job resumes unless the table was dropped.
    Its state is only valid for the original `arguments`, so different ones are rejected.
    `settings` apply only to this job and never override values already set on the session.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_block(table.spark):
            handler(batch, batch_id)

    checkpoint_dir = f"{table.checkpoint_folder()}/{name}"
    if arguments:
        _save_or_validate_arguments(
            table.spark, f"{checkpoint_dir}.arguments.json", dict(arguments)
        )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    with _use_default_settings(stream_df.sparkSession, settings or {}):
        return writer.start(checkpointLocation=checkpoint_dir)


def make_idempotent(
    table: Table, write_batch: Callable[[DataFrame, dict], object]
) -> BatchHandler:
    """Make `write_batch` idempotent. It must commit the given metadata together with its rows.

    On restart, Spark replays the last batch if its commit was not recorded in the checkpoint.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id != table.notes().get("batch_id"):
            write_batch(batch, {"batch_id": batch_id})
        else:
            # Spark commits a batch's state only when its rows are consumed.
            batch.write.format("noop").mode("append").save()

    return process_batch


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the block, so that its state is updated only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _save_or_validate_arguments(
    spark: SparkSession, path: str, arguments: dict
) -> None:
    if not files.exists(spark, path):
        files.create_text(spark, path, json.dumps(arguments))
    elif (saved_arguments := json.loads(files.read_text(spark, path))) != arguments:
        raise ValueError(
            f"the job was started with {saved_arguments}, not {arguments}; "
            "drop its table or use another dataset"
        )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    # A streaming query copies the session's configuration when it starts.
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
