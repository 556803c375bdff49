"""Queries that run each operator with production settings on the full tables in a data directory.

Large outputs are reduced to counts and digests so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from swipeworks.llm import (
    bpe,
    language_id,
    mixing,
    ppm,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    vector_search,
)
from swipeworks.llm.learning import collect_sample
from swipeworks.llm.secret_examples import bootstrap_findings
from swipeworks.llm.secret_model import SecretModel, train_secret_model
from swipeworks.operators.ordered import with_position

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = [5, 2, 1]
MAX_TRUSTED_ROWS = 20_000
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode with the production tokenizer, loaded from `$TOKENIZER_DIR` by default."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode(documents, path, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def secret_model_for(documents: DataFrame) -> SecretModel:
    """Train a secret detection model on findings bootstrapped from these documents."""
    return train_secret_model(bootstrap_findings(documents))


def build_default_mix_plan(documents: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, cycling weights 5, 2, 1 over sources sorted by name, nulls last."""
    sources = documents.select(
        isnull("source").alias("is_unnamed"), "source"
    ).distinct()
    ranked_sources = with_position(sources, [], ["is_unnamed", "source"])
    weight = lit(SOURCE_WEIGHTS)[(col("position") % len(SOURCE_WEIGHTS)).cast("int")]
    return mixing.plan_mix(
        documents, ranked_sources.select("source", weight.alias("weight"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents")).drop("token_ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest ID among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based findings, and all spans as a string.

    A span covers the full match, so for an assignment it runs from the name through the value.
    """
    documents = read_table(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(documents, secret_model_for(documents))

    def to_sortable_struct(span: Column) -> Column:
        return struct(
            span["match_start"].alias("start"),
            array_position(lit(secret_scan.RULE_KINDS), span["kind"]).alias("rule"),
            concat_ws(":", span["kind"], span["match_start"], span["stop"]).alias(
                "spelled"
            ),
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["spelled"], ","
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    rule_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.MODEL_KIND
    )
    return scanned.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in secret_scan.RULE_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes within its language and source."""
    return quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language and whether it is rejected as too dissimilar.

    One of four folds is held out from training.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.train_language_model(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("similarity").alias("score"),
        (col("language") == language_id.UNDETERMINED).alias("rejected"),
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the PPM and unigram models.

    One of seven folds is held out from training.
    """
    documents = read_table(spark, data_dir, "documents")
    return ppm.score_documents(documents, ~_in_fold(2, of=7)).select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to the documents labelled as high quality.

    One of five folds of the labels is held out from training.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    positive_labels = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    sampled_ids = spark.createDataFrame(
        collect_sample(positive_labels.select("doc_id"), MAX_TRUSTED_ROWS)
    )
    trusted = documents.join(broadcast(sampled_ids), "doc_id", "left_semi")
    model = quality_classifier.train_quality_model(trusted, documents, MAX_TRUSTED_ROWS)
    return quality_classifier.score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        vector_search.quantize(col("embedding")).alias("vector"),
    )
    index = vector_search.build_index(vectors)
    neighbours = vector_search.top_k(index, vectors.filter("id % 100 = 0"), k=10)
    return neighbours.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per document: its size, source total and target, and mix contribution."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.assign_copies(
        documents, build_default_mix_plan(documents)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
