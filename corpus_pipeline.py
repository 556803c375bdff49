"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)`, processes the previous stage's full output, and fits any
models it needs on that input. All but the last preserve the input columns, including extra ones.
Texts are never truncated, and every stage returns an empty result for empty input.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from swipeworks.llm import mixing, quality_rules, queries, secret_scan, simhash
from swipeworks.session import build_session
from swipeworks.sources.scratch import scratch_block, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    A null language or source is treated as a distinct value. Duplicate rows are either all kept or
    all dropped.
    """
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last).

    Null texts and texts with no words form one group. Ties on id are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`, preserving rows and nulls."""
    redacted = secret_scan.redact_secrets(docs, queries.secret_model_for(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source matches its target weight.

    A null source counts as its own source and a null text has zero words. Duplicate rows are
    sampled the same number of times.
    """
    return mixing.mix_documents(docs, queries.build_default_mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, plus digests of the ids and of the decoded text.

    Duplicates are kept, and null and empty texts have no tokens. `doc_id` is the only input column
    passed through.
    """
    return queries.token_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result.

    Each stage's output is materialized as Parquet in the shared folder, and the stage's scratch
    space is then released.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_block(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into the token ids of a mix."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
