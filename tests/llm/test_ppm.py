import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from swipeworks.llm import ppm, queries
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\xff"]


def steps(text, order):
    data = b"\xff" * order + b" ".join(tokens(text))
    return ((data[i - order : i], data[i]) for i in range(order, len(data)))


def reference_ppm_model(training_texts, order):
    """Return a textbook PPM scorer that escapes to shorter contexts with symbol exclusion."""
    trie = defaultdict(Counter)
    for text in training_texts:
        for context, byte in steps(text, order):
            for offset in range(order + 1):
                trie[context[offset:]][byte] += 1

    def compute_probability(context, byte):
        escape_probability, excluded = 1.0, set()
        for byte_counts in filter(
            None, (trie.get(context[offset:]) for offset in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_probability * byte_counts[byte] / total
            escape_probability *= len(byte_counts) / total
            excluded |= byte_counts.keys()
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*step)) for step in steps(text, order)
    )


@pytest.mark.parametrize("order", [0, 4])
def test_scores_match_reference_model_on_edge_cases(spark, order):
    rows = [
        (n, prose(n, 40, "en" if n % 3 else "es")) for n in range(30)
    ] + edge_case_rows(3000)
    df = with_conflicting_columns(
        documents(spark, rows), "trained_on", "gram", "count", "block"
    )
    scored_df = ppm.score_documents(df, col("doc_id") % 3 != 0, order, block_bytes=2000)
    reference_scorer = reference_ppm_model(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    actual = sorted(
        (str(row.doc_id), row.log10_probability) for row in scored_df.collect()
    )
    expected = sorted((str(doc_id), reference_scorer(text)) for doc_id, text in rows)
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-9)) for doc_id, score in expected
    ]


def test_relay_stages_do_not_change_scores(spark):
    df = documents(
        spark, [(n, prose(n, 40)) for n in range(40)] + [(40, None), (41, "")]
    )
    is_training = col("doc_id") % 3 != 0
    direct_df = ppm.score_documents(df, is_training, 1)
    relayed_df = ppm.score_documents(df, is_training, 1, block_bytes=100, max_fan_out=3)
    expected = [
        pytest.approx(row.asDict(), rel=1e-9) for row in sorted(direct_df.collect())
    ]
    assert [row.asDict() for row in sorted(relayed_df.collect())] == expected


def test_byte_distribution_is_uniform_without_training_rows(spark):
    [row] = ppm.score_documents(
        documents(spark, [(1, "Ab  c")]), lit(None), 1
    ).collect()
    assert row.bits_per_byte == pytest.approx(8)
    assert (row.trained_on, row.n_tokens, row.n_known, row.train_tokens) == (
        False,
        3,
        0,
        0,
    )


def test_empty_input_returns_no_scores(spark):
    assert ppm.score_documents(documents(spark, []), lit(True)).collect() == []


def test_ppm_scores_query_returns_exact_word_statistics(spark, small_dir):
    texts = dict(read_rows(small_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    train_total = train_counts.total()
    rows = queries.ppm_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_frequencies = [train_counts[token] for token in tokens(texts[row.doc_id])]
        assert row.held_out == (row.doc_id in held_out_ids)
        assert (row.n_tokens, row.n_known) == (
            len(token_frequencies),
            sum(map(bool, token_frequencies)),
        )
        assert row.train_tokens == train_total
        unigram_score = sum(
            math.log10((count + 1) / (train_total + len(train_counts) + 1))
            for count in token_frequencies
        )
        assert row.base_score == pytest.approx(unigram_score)
    assert (
        sum(row.bits_per_byte for row in rows if row.held_out) / len(held_out_ids) < 3
    )
