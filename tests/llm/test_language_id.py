import zlib

import pytest

from swipeworks.llm import queries
from swipeworks.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)

INPUT_SCHEMA = "doc_id long, text string, lang string"
LATIN_TO_CYRILLIC = {ord("a") + n: ord("а") + n for n in range(26)}
LATIN_TO_GREEK = {ord("a") + n: ord("α") + n for n in range(26)}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 60, language), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    rows += [
        (n, prose(n, 60).lower().translate(LATIN_TO_CYRILLIC), "es")
        for n in range(100, 110)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + [
        (1, None, "xx"),
        (2, "123", "xx"),
    ]
    return train_language_model(
        documents(spark, rows, INPUT_SCHEMA), max_rows_per_language=45
    )


def collect_predictions(spark, model, texts):
    df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "language", "similarity"
    )
    predictions_df = identify_languages(df, model)
    assert predictions_df.columns == [*df.columns, "nearest_language"]
    return sorted(predictions_df.collect())


def test_identifies_language_of_unseen_text_across_scripts(spark, model):
    texts = [prose("new", 30, language) for language in SYLLABLES]
    predictions = collect_predictions(
        spark, model, [*texts, texts[0].lower().translate(LATIN_TO_CYRILLIC)]
    )
    assert [row.language for row in predictions] == [*SYLLABLES, "es"]
    assert min(row.similarity for row in predictions) > 0.6


def test_unknown_language_is_labeled_undetermined(spark, model):
    [row] = collect_predictions(
        spark, model, [prose("new", 60).lower().translate(LATIN_TO_GREEK)]
    )
    assert row.language == "und" and row.nearest_language in SYLLABLES


def test_edge_case_predictions_are_independent_of_row_order(spark, model):
    texts = [text for _, text in edge_case_rows()] + ["12 + 3 = 15 🙂"]
    predictions = collect_predictions(spark, model, texts)
    reversed_predictions = collect_predictions(spark, model, texts[::-1])
    for row, matching_row in zip(predictions, reversed_predictions[::-1], strict=True):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.nearest_language in SYLLABLES) == has_letter
        assert 0 <= row.similarity <= has_letter
        assert row.similarity == pytest.approx(matching_row.similarity, abs=1e-5)


def test_tolerates_invalid_utf8(spark, model):
    # Deliberately append invalid UTF-8 bytes.
    corrupted_df = documents(
        spark, [(prose("new", 30, "de").encode() + b"\xff\xc3",)], "text binary"
    )
    [row] = identify_languages(
        corrupted_df.selectExpr("string(text) AS text"), model
    ).collect()
    assert row.language == "de"


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], INPUT_SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert (
        collect_predictions(spark, empty_model, ["words"])[0].nearest_language == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            documents(spark, [(1, "a", "a"), (2, "b", "b")], INPUT_SCHEMA), 1, 10, 1
        )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, medium_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(held_out.items() & labels.items()) >= 0.98 * len(held_out)
