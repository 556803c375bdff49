"""Replay a stored extract through a streaming job to backfill its tables and state."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipeworks.sources import files
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.scratch import new_scratch_path
from swipeworks.streaming.runner import read_parquet_stream

_MAX_FILES_PER_BATCH = 5_000


def replay(
    spark: SparkSession,
    data_dir: str,
    extract_name: str,
    job: Callable[[DataFrame], StreamingQuery],
    columns: Sequence[str] = ("*",),
    num_chunks: int = 3,
) -> None:
    """Run `job` over the `columns` of every row of an extract, in several batches.

    The rows are first hash-partitioned, unchanged, into `num_chunks` chunks; no job depends on row
    order. As in scheduled runs, the job stops after each chunk and resumes from its checkpoint.
    """
    df = read_extract(spark, data_dir, extract_name)
    schema = df.selectExpr(*columns).schema
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    chunk_expr = f"pmod(xxhash64({df.columns[0]}), {num_chunks}) AS delivery"
    df.selectExpr(*columns, chunk_expr).write.partitionBy("delivery").parquet(
        staging_dir
    )
    for index, entry in enumerate(files.list_dir(spark, staging_dir)):
        if entry.startswith("delivery="):
            files.move(spark, f"{staging_dir}/{entry}", f"{input_dir}/{index}")
            job(
                read_parquet_stream(spark, input_dir, schema, _MAX_FILES_PER_BATCH)
            ).awaitTermination()
