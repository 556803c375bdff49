"""Tests for training the secret detection model. All credentials are fake."""

import numpy as np

from swipeworks.llm.secret_examples import bootstrap_findings
from swipeworks.llm.secret_model import Finding, train_secret_model
from swipeworks.sources.scratch import materialize
from tests.llm.corpora import documents


def test_every_corpus_finding_becomes_a_training_example(spark):
    keys = [f"{n:032x}" for n in range(3500)] + ["0a" * 500]
    corpus_df = documents(spark, [(n, f"see {key} here") for n, key in enumerate(keys)])
    examples = bootstrap_findings(corpus_df, made_up=10).collect()
    assert {row.candidate for row in examples if row.is_secret} >= set(keys)
    assert len(examples) == 2 * len(keys) + 10


def test_sharded_training_is_sensitive_to_single_example_and_generalizes(spark):
    examples_df = materialize(bootstrap_findings(documents(spark, []), made_up=30_000))
    is_training = "pmod(hash(candidate), 10) > 0"
    train_df = examples_df.filter(is_training).selectExpr(
        "*", "shiftrightunsigned(xxhash64(*), 1) AS place"
    )
    max_hash = train_df.selectExpr("max(place)").first()[0]
    model = train_secret_model(train_df)
    leave_one_out_model = train_secret_model(train_df.filter(f"place < {max_hash}"))
    assert (model.slope, model.intercept) != (
        leave_one_out_model.slope,
        leave_one_out_model.intercept,
    )

    held_out_rows = examples_df.filter(f"NOT {is_training}").collect()
    predictions = (
        model.probabilities([Finding(*row[:3]) for row in held_out_rows])
        >= model.threshold
    )
    labels = np.array([row.is_secret for row in held_out_rows])
    assert predictions[labels].mean() >= 0.96 and predictions[~labels].mean() <= 0.01
