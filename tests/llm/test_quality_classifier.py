import zlib

import pytest

from swipeworks.llm import queries
from swipeworks.llm.quality_classifier import score_quality, train_quality_model
from tests.llm.corpora import (
    documents,
    junk,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)


def make_web_rows(start_id, n_rows, good_percent):
    doc_ids = range(start_id, start_id + n_rows)
    return [
        (n, (prose if n % 100 < good_percent else junk)(n, 40 + n % 83))
        for n in doc_ids
    ]


def train(spark, good_percent):
    trusted_rows = make_web_rows(5000, 500, 100)
    web_rows = make_web_rows(0, 1000, good_percent)
    return train_quality_model(
        documents(spark, trusted_rows), documents(spark, web_rows + edge_case_rows())
    )


@pytest.mark.parametrize("good_percent", [30, 85])
def test_learns_prior_and_decision_boundary_without_negative_labels(
    spark, good_percent
):
    model = train(spark, good_percent)
    assert model.prior == pytest.approx(good_percent / 100, abs=0.05)
    scored_rows = score_quality(
        documents(spark, make_web_rows(9000, 200, 50)), model
    ).collect()
    assert (
        sum(
            (row.quality_score >= 0.5) == (row.doc_id % 100 < 50) for row in scored_rows
        )
        >= 196
    )


def test_scores_all_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, edge_case_rows()), "quality_score")
    scored_df = score_quality(df, train(spark, 85))
    rows = scored_df.collect()
    scores_by_text = {row.text: row.quality_score for row in rows}
    assert scored_df.columns == df.columns and len(rows) == len(edge_case_rows())
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert scores_by_text[None] == pytest.approx(scores_by_text[""])


def test_scores_default_to_half_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    web_df = documents(spark, edge_case_rows())
    model = train_quality_model(empty_df, web_df)
    assert {row.quality_score for row in score_quality(web_df, model).collect()} == {
        0.5
    }
    assert score_quality(empty_df, model).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
