"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of ing tion ly wh sh".split(),
    "de": "ung keit sch ein ach lich ver be ge tz pf ü ö ä ß heit ie zu".split(),
    "es": "ción ado que os as ez rr ll ñ ue ja ga ta do co mente í ó".split(),
}


def prose(seed, words, language="en"):
    """Generate deterministic text of about `words` synthetic words, split into sentences and lines."""
    rng = random.Random(f"{seed}-{language}")
    parts = []
    while words > 0:
        length = min(rng.randint(4, 16), words)
        sentence = [
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(length)
        ]
        parts.append(" ".join(sentence).capitalize() + "." + rng.choice("   \n"))
        words -= length
    return "".join(parts).strip()


def edge_case_rows(long_text_words=20_000):
    """Return `(doc_id, text)` rows with nulls, empty and very long texts, and duplicate IDs and rows."""
    duplicate_text = prose("repeated", 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "Two words"),
        (905, "ÀÉÎ İstanbul ΟΔΟΣ é 漢字かな 🙂 no break \x00 nul \x1c \x85 end"),
        (906, prose("long", long_text_words)),
        (907, "x" * long_text_words),
        (908, "again " * 400),
        (909, duplicate_text),
        (909, duplicate_text),
        (909, prose("same id", 60)),
        (None, duplicate_text),
        (None, None),
        (-(2**40), prose("negative", 40)),
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from `rows` with at most three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns({name: lit("clash") for name in (*names, "_result", "a.b c")})


def row_multiset(df):
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(tuple(row) for row in df.collect())


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def junk(seed, words=120):
    """Generate low-quality text using one of four corruption patterns, selected by `seed`."""
    clean_words = prose(seed, words).split()
    corrupted_variants = [
        [word + "###" for word in clean_words],
        [word.upper() + "!!" for word in clean_words],
        [word + " |" for word in clean_words],
        [word for word in clean_words[: words // 7] for _ in range(7)],
    ]
    return " ".join(corrupted_variants[seed % len(corrupted_variants)])
