import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from swipeworks.operators.skew import MAX_GROUP_ROWS_SETTING
from swipeworks.sources.scratch import materialize
from tests.llm.corpora import (
    row_multiset,
    documents,
    junk,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import tokenizer_path
from tests.support import STRESS_SETTINGS, settings

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential for testing.
CREDENTIAL = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def make_corpus(spark, rows):
    sources = ["books", "news", None]
    corpus_rows = [
        (n, text, "en", sources[(n or 0) % 3], text and len(text) or None)
        for n, text in rows
    ]
    return documents(spark, corpus_rows, INPUT_SCHEMA)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(n, prose(n, 100)) for n in range(90)]
    secret_row = (90, f'{prose(90, 100)} token = "{CREDENTIAL}"')
    duplicate_rows = [(100 + n, clean_rows[n][1].replace(" ", "  ")) for n in range(10)]
    junk_rows = [(200 + n, junk(n)) for n in range(8)]
    docs_df = with_conflicting_columns(
        make_corpus(
            spark,
            [*clean_rows, secret_row, *duplicate_rows, *junk_rows, *edge_case_rows()],
        ),
        "kept",
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    filtered, deduplicated, redacted, mixed = (
        row_multiset(df.select("doc_id", "text")) for df in results[1:-1]
    )

    valid_edge_cases = [
        row
        for row in edge_case_rows()
        if row[0] in (906, 909, None, -(2**40)) and row[1]
    ]
    assert filtered == Counter(
        [*clean_rows, secret_row, *duplicate_rows, *valid_edge_cases]
    )
    assert deduplicated == Counter(
        {
            *clean_rows,
            secret_row,
            *(row for row in valid_edge_cases if row[0] is not None),
        }
    )
    assert redacted - deduplicated == {
        (90, secret_row[1].replace(CREDENTIAL, "[SECRET]")): 1
    }
    assert redacted.total() == deduplicated.total()
    assert results[3].filter("n_chars <> length(text)").isEmpty()
    assert mixed.keys() < redacted.keys() and 1 < max(mixed.values()) <= 3

    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = (
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in mixed.elements()
    )
    expected = Counter(
        (doc_id, struct.pack(f"<{len(ids)}I", *ids)) for doc_id, ids in encoded
    )
    assert row_multiset(results[-1].select("doc_id", "token_ids")) == expected


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_rules", 6),
        ("simhash_near_dedup", 10),
        ("secret_scans", 15),
        ("source_mixing", 15),
        ("bpe_encoding", 15),
    ],
)
def test_each_stage_handles_edge_cases_without_broadcast(spark, name, rows_out):
    docs_df = documents(
        spark, [(*row, None, None, None) for row in edge_case_rows()], INPUT_SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "_identity", "_salt", "pool", "secrets", "size", "row", "n_tokens"
    )
    with settings(spark, STRESS_SETTINGS | {MAX_GROUP_ROWS_SETTING: "2"}):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
        assert len(result_df.collect()) == rows_out
    assert (result_df.dtypes == docs_df.dtypes) == (name != "bpe_encoding")


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.collect() == []
