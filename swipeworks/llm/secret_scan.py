"""Finding and redacting credentials: fixed rules, and a network for what they do not name."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from swipeworks.llm.columns import text_or_empty, with_computed_columns
from swipeworks.llm.secret_model import AFTER, BEFORE, Finding, SecretModel
from swipeworks.operators.skew import unique_column_name

MODEL_KIND = "model"

# The fixed rules in their order: kind, pattern whose last group is the secret, and least length.
_RULES = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24),
]
RULE_KINDS = [kind for kind, *_ in _RULES]
# Further candidates: long tokens and assigned values, if they do not read like plain words.
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_-]={0,2}")
_ASSIGNMENT_PATTERN = re.compile(r"""[:=] ?["']?([A-Za-z0-9+_.!#$%&*?^~-]{6,})""")
_DIGIT_OR_MIXED_CASE_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")
# Every rule and every candidate needs one of these, so other texts are passed over at once.
_PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}"


class _Span(NamedTuple):
    kind: str
    start: int
    stop: int
    probability: float | None
    match_start: int


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace `secrets`: structs `(kind, start, stop, probability, match_start)`.

    They are ordered by start, then kind. Offsets count code points, and `stop` is exclusive. The
    kinds are `assign` (the value given to a password, secret, token or API key), `access` (a cloud
    access key id), `hex` (24 or more hex digits) and `model`. The first three are always reported
    and may overlap each other. The last is any candidate outside them whose probability reaches the
    model's threshold. `start` is where the secret itself begins and `match_start` where the whole
    match does, which for `assign` includes the name before the value.

    A null or empty text has no secrets. Only `text` is read, and all rows and columns stay.
    """
    span = (
        "kind: string, start: long, stop: long, probability: double, match_start: long"
    )
    field = f"secrets array<struct<{span}>>"
    return with_computed_columns(
        documents, text_or_empty(), field, lambda texts: [_scan(model, texts)]
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace in `text` what `find_secrets` reports, with one `placeholder` for spans that overlap.

    A null text stays null. All rows and other columns stay as they are.
    """
    changed = unique_column_name("redacted", documents)
    redact = partial(_redact, model, placeholder)
    rows = with_computed_columns(
        documents, text_or_empty(), f"{changed} string", redact
    )
    return rows.withColumn("text", coalesce(changed, "text")).drop(changed)


def rule_labelled_findings(documents: DataFrame) -> DataFrame:
    """Every candidate `(before, candidate, after, is_secret)`, labelled by the fixed rules."""

    def label(texts: pa.Array) -> list[list]:
        findings = [[] for _ in range(len(texts))]
        for row, text in _prefilter_texts(texts):
            spans = _find_candidates(text)
            findings[row] = [
                (*_span_to_finding(text, span), span.kind != MODEL_KIND)
                for span in spans
            ]
        return [findings]

    fields = "before: string, candidate: string, after: string, is_secret: boolean"
    texts = documents.select("text")
    labelled = with_computed_columns(
        texts, text_or_empty(), f"findings array<struct<{fields}>>", label
    )
    return labelled.selectExpr("inline(findings)")


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        yield row, str(texts[row].as_buffer(), "utf-8", "replace")


def _find_candidates(text: str) -> list[_Span]:
    """The matches of the rules and the other candidates, none of which overlaps another span."""
    spans = [
        _Span(kind, *match.span(pattern.groups), None, match.start())
        for kind, pattern, least in _RULES
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= least
    ]
    taken = bytearray(len(text))
    for span in spans:
        taken[span.start : span.stop] = b"\1" * (span.stop - span.start)
    others = [
        match.span(p.groups)
        for p in (_TOKEN_PATTERN, _ASSIGNMENT_PATTERN)
        for match in p.finditer(text)
    ]
    for start, stop in sorted(others, key=lambda span: span[0] - span[1]):
        if (
            _DIGIT_OR_MIXED_CASE_PATTERN.search(text, start, stop)
            and taken.find(1, start, stop) < 0
        ):
            taken[start:stop] = b"\1" * (stop - start)
            spans.append(_Span(MODEL_KIND, start, stop, None, start))
    return sorted(spans, key=lambda span: span.start)


def _span_to_finding(text: str, span: _Span) -> Finding:
    before = text[max(span.start - BEFORE, 0) : span.start]
    return Finding(
        before, text[span.start : span.stop], text[span.stop : span.stop + AFTER]
    )


def _scan(model: SecretModel, texts: pa.Array) -> list[list[_Span]]:
    candidates = [
        (row, span, _span_to_finding(text, span))
        for row, text in _prefilter_texts(texts)
        for span in _find_candidates(text)
    ]
    probabilities = model.probabilities([finding for *_, finding in candidates])
    secrets = [[] for _ in range(len(texts))]
    for (row, span, _), probability in zip(
        candidates, probabilities.tolist(), strict=True
    ):
        if span.kind != MODEL_KIND or probability >= model.threshold:
            secrets[row].append(span._replace(probability=probability))
    return secrets


def _redact(
    model: SecretModel, placeholder: str, texts: pa.Array
) -> list[list[str | None]]:
    """Only texts that change are sent back."""
    redacted = [None] * len(texts)
    for row, spans in enumerate(_scan(model, texts)):
        if spans:
            text = str(texts[row].as_buffer(), "utf-8", "replace")
            parts = []
            done = 0
            for span in spans:
                if span.start >= done:
                    parts += [text[done : span.start], placeholder]
                done = max(done, span.stop)
            redacted[row] = "".join(parts) + text[done:]
    return [redacted]
