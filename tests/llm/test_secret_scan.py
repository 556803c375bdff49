"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from swipeworks.llm import queries, secret_model
from swipeworks.llm.secret_examples import bootstrap_findings
from swipeworks.llm.secret_model import Finding, train_secret_model
from swipeworks.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = """password PassWD ſecret token toKen apikey api_key = : " ' AKIA ABCDEFGH12345678
    abcdefabcdef 0123456789ab x é 🙂""".split() + [
    " ",
    "\n",
]


def find_rule_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus = [(n, prose(n, 60)) for n in range(50)] + edge_case_rows()
    return queries.secret_model_for(documents(spark, corpus))


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 60))) for n in range(600)
    ] + edge_case_rows()
    rows += [(1, f"{prose(1, 20_000)} {'0a' * 50_000}")]
    df = with_conflicting_columns(documents(spark, rows), "secrets")
    scanned_df = find_secrets(df, model)
    scanned_rows = scanned_df.collect()
    assert scanned_df.columns == df.columns and len(scanned_rows) == len(rows)
    assert {span.kind for row in scanned_rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in scanned_rows:
        assert [
            span[:3] for span in row.secrets if span.kind != "model"
        ] == find_rule_spans(row.text)


def test_model_detects_secrets_missed_by_rules_without_false_positives(spark, model):
    expected_redactions = {
        "use ghp_Zq8Lw2Xv7Tn4Rb6Yc1Md9Kf3Hj5Ps0Ga2Ue7 here": "use [SECRET] here",
        "login with pwd=Gh7kPq2mZx91 today": "login with pwd=[SECRET] today",
        'token = "0123456789abcdef0123456789abcdef" 🙂': 'token = "[SECRET]" 🙂',
    }
    benign_texts = [
        "see report_final_2021.pdf or call 0049301234567 now",
        "order 550e8400-e29b-41d4-a716-446655440000 from 192.168.10.254 came",
        "write to anna.34@mail7.example.com about getUserAccount please",
        None,
        "",
    ]
    df = with_conflicting_columns(
        documents(spark, list(enumerate([*expected_redactions, *benign_texts]))),
        "_redacted",
    )
    redacted_df = redact_secrets(df, model)
    assert redacted_df.columns == df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected_redactions.values(),
        *benign_texts,
    ]


def test_recall_and_calibration_generalize_to_other_findings(spark, model):
    corpus_df = documents(spark, [(n, prose(n, 60, "de")) for n in range(70)])
    rows = bootstrap_findings(corpus_df, made_up=3000).collect()
    probabilities = model.probabilities([Finding(*row[:3]) for row in rows])
    labels = np.array([row.is_secret for row in rows])
    predictions = probabilities >= model.threshold
    assert predictions[labels].mean() >= 0.96 and predictions[~labels].mean() <= 0.01
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in secret_model._init_weights(rng).items()
    }
    symbols = rng.integers(129, size=(4, 76))
    labels = np.array([0, 1, 1, 0])

    def compute_loss(weight_overrides):
        logits = secret_model._forward(weights | weight_overrides, symbols)[-1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in secret_model._gradient(weights, symbols, labels).items():
        step = 1e-8 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-15
        )


def test_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df, model).collect() == []
    with pytest.raises(ValueError, match="at least four secrets"):
        train_secret_model(bootstrap_findings(empty_df, made_up=5))


def test_secret_spans_query_matches_rules_with_few_extra_detections(spark, medium_dir):
    texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    rows = queries.secret_spans(spark, medium_dir).collect()
    n_docs_with_extra_spans = 0
    for row in rows:
        spans = find_rule_spans(texts[row.doc_id], whole=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{stop}" for kind, start, stop in spans
        )
        assert row[1:4] == tuple(
            serialized_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        n_docs_with_extra_spans += row.spans != serialized_spans
    assert len(rows) == len(texts) and n_docs_with_extra_spans <= 1


def test_secret_spans_query_includes_key_name_in_assignment_span(
    spark, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "secret_model_for", lambda _: model)
    expected = {
        f"🙂 Token = '{'0a' * 12}'": "assign:2:35,hex:11:35",
        f"{'0' * 23}api_key:AKIA{'X' * 16}": "hex:0:24,assign:23:51,access:31:51",
        "secret=short": "",
    }
    documents(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
