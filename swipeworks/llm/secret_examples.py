"""Labelled training findings for a corpus that has not been manually reviewed.

The fixed rules label the candidates found in the corpus. A model trained only on those would just
reproduce the rules, so synthetic credentials and hard negatives are also inserted into corpus
snippets. Reviewed findings, if available, can supplement or replace the result.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, xxhash64

from swipeworks.llm.secret_model import AFTER, BEFORE
from swipeworks.llm.secret_scan import rule_labelled_findings
from swipeworks.sources.scratch import materialize

# In a template, {x12} expands to 12 characters from alphabet x, {x8-12} to between 8 and 12, {w} to
# a word and {W} to a capitalized word.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase + string.digits,
    "p": "!#$%&*?",
    "u": string.ascii_uppercase + string.digits,
    "v": string.ascii_letters + string.digits + "-_",
}
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-zA-Z])(\d*)-?(\d*)\}")

# Key and token formats, which are secrets in any context.
_KEY_TEMPLATES = [
    "{a20-48}",
    "{b40}",
    "{b42-86}==",
    "{l28-40}",
    "{H32-40}",
    "ASIA{u16}",
    "AIza{v35}",
    "ghp_{a36}",
    "glpat-{v20}",
    "sk-{a32-48}",
    "sk_live_{a24}",
    "xoxb-{d11}-{d12}-{a24}",
    "eyJ{v17-33}.eyJ{v30-60}.{v43}",
]
# Password formats, which are secrets only when the context indicates a credential.
_PASSWORD_TEMPLATES = [
    "{a8-16}",
    "{W}{d2-4}{p1}",
    "{w}{d1-2}{W}{p1}{d1}",
    "{W}{W}{d2-4}",
    "{w}{w}{d1-4}",
]
# Formats of identifiers, numbers, names and addresses.
_NON_SECRET_TEMPLATES = [
    "{h8}-{h4}-4{h3}-{h4}-{h12}",
    "{d12-19}",
    "{d4}-{d4}-{d4}-{d4}",
    "+{d1-2}-{d3}-{d3}-{d4}",
    "{d2-3}.{d2-3}.{d2-3}.{d1-3}",
    "20{d2}-0{d1}-1{d1}T1{d1}",
    "{w}-{d1-2}.{d1-2}.{d1-2}-rc{d1}",
    "{w}_{w}_20{d2}.pdf",
    "/{w}/{w}{d1}/{w}.{w}",
    "//www.{w}.org/{w}/{d3-6}",
    "{w}{d1-2}.{w}.com",
    "{w}{w}.{d1-4}",
    "{w}{W}{W}",
    "{W}{W}{W}",
    "INV-20{d2}-{d5}",
]
# (prefix, suffix) pairs that can surround a value.
_PLAIN_CONTEXTS = [
    (" ", " "),
    (" ", " "),
    (" ", ". "),
    ("\n", "\n"),
    (" (", ") "),
    (' "', '" '),
]
_NEUTRAL_CONTEXTS = [
    (' id = "', '" '),
    (" version: ", "\n"),
    (" {w}=", " "),
    (' "{w}": "', '", '),
]
_SECRET_CONTEXTS = [
    (" pwd=", " "),
    (" pass: ", "\n"),
    (' passphrase = "', '" '),
    (" DB_PASS=", "\n"),
    (' "credentials": "', '", '),
    (" private_key: ", "\n"),
    (" auth=", " "),
    (" Authorization: Bearer ", "\n"),
    (" mysql://{w}:", "@{w}"),
]
_WORDS = "account buffer client data event file green house index light order report user".split()


def bootstrap_findings(documents: DataFrame, made_up: int = 10_000) -> DataFrame:
    """Return deterministic `(before, candidate, after, is_secret)` rows for `train_secret_model`.

    The result contains every distinct finding in the corpus, one synthetic example in the context
    of each, and `made_up` additional examples in synthetic text. Rule-labelled rows therefore never
    outnumber synthetic ones, at any corpus size. An empty corpus yields only the `made_up` rows.
    """
    corpus_findings = materialize(rule_labelled_findings(documents).distinct())
    corpus_seeds = corpus_findings.select(
        xxhash64(*corpus_findings.columns).alias("seed"),
        concat("before", "after").alias("snippet"),
    )
    extra_seeds = documents.sparkSession.range(made_up).selectExpr(
        "id AS seed", "'' AS snippet"
    )
    return corpus_findings.unionByName(
        corpus_seeds.unionByName(extra_seeds).mapInArrow(
            _generate_example_batches, corpus_findings.schema
        )
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            rng = random.Random(row["seed"])
            examples.append(
                _generate_example(rng, row["snippet"] or _generate_filler_text(rng))
            )
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _generate_filler_text(rng: random.Random) -> str:
    words = [
        *rng.choices(_WORDS, k=4),
        *(_generate_foreign_word(rng) for _ in range(4)),
    ]
    rng.shuffle(words)
    return " ".join(word[: rng.randint(2, 9)] for word in words)


def _generate_foreign_word(rng: random.Random) -> str:
    """Generate a pseudoword from random syllables.

    These keep the model from mistaking letters that are rare in one language for randomness.
    """
    syllables = (
        rng.choices(string.ascii_lowercase, k=rng.randint(1, 2)) + [rng.choice("aeiou")]
        for _ in range(rng.randint(2, 3))
    )
    return "".join(map("".join, syllables))


def _generate_example(rng: random.Random, snippet: str) -> dict:
    words = _WORDS + re.findall("[a-z]{3,}", snippet)

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name in "wW":
            word = (
                rng.choice(words) if rng.random() < 0.6 else _generate_foreign_word(rng)
            )
            return word if name == "w" else word.capitalize()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[name], k=length))

    is_secret, value_templates, contexts = rng.choice(
        [
            (True, _KEY_TEMPLATES, _PLAIN_CONTEXTS + _NEUTRAL_CONTEXTS),
            (True, _KEY_TEMPLATES + 4 * _PASSWORD_TEMPLATES, _SECRET_CONTEXTS),
            (False, _NON_SECRET_TEMPLATES, _PLAIN_CONTEXTS),
            (False, _NON_SECRET_TEMPLATES, _NEUTRAL_CONTEXTS),
        ]
    )
    templates = [*rng.choice(contexts), rng.choice(value_templates)]
    prefix, suffix, value = (
        _PLACEHOLDER_PATTERN.sub(expand_placeholder, template) for template in templates
    )
    # Place some candidates at the very start or end of the text.
    before = snippet + prefix if rng.random() < 0.9 else prefix.lstrip()
    after = suffix + snippet if rng.random() < 0.9 else suffix.rstrip()
    return {
        "before": before[-BEFORE:],
        "candidate": value,
        "after": after[:AFTER],
        "is_secret": is_secret,
    }
