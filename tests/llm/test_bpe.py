import hashlib
import os
import random
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer, models

from swipeworks.llm import bpe, queries
from swipeworks.llm.codec import Codec
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"a b Z 7 42 's 't ' ! ~ ... é é ́ Σ İ ß 漢 🙂 <|endoftext|> <|startoftext|> <|".split(),
    *[" ", " ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "\x00"],
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encodings(rows, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
            ids, False
        )


def tokenizer_edge_case_rows():
    rng = random.Random(1)
    passages = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=80)) for _ in range(12)] + [
        prose(0, 80)
    ]
    mixed_rows = [(n, "".join(rng.sample(passages, 3))[n % 9 :]) for n in range(60)]
    return mixed_rows + edge_case_rows()


@pytest.mark.parametrize(
    "name, sizes",
    [
        ("word_bpe_49k.json", {"chunk_bytes": 24}),
        ("word_bpe_49k.json", {"chunk_bytes": 200, "max_filter_bytes": 8}),
        ("byte_bpe_50k.json", {"chunk_bytes": 24}),
    ],
)
def test_chunked_encoding_matches_whole_text_encoding(spark, name, sizes):
    rows = tokenizer_edge_case_rows()
    path = tokenizer_path(name)
    df = with_conflicting_columns(documents(spark, rows), "row", "chunks", "token_ids")
    assert row_multiset(bpe.encode(df, path, with_decoded=True, **sizes)) == Counter(
        reference_encodings(rows, path)
    )


def test_shared_passage_is_not_reencoded_per_document(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)
    original_encode = bpe._encode

    def encode_and_count_bytes(codec, text):
        encoded_bytes.add(len(text))
        return original_encode(codec, text)

    monkeypatch.setattr(bpe, "_encode", encode_and_count_bytes)
    rows = [(n, f"{prose(n, 5)} {prose('shared', 6000)}") for n in range(40)]
    bpe.encode(documents(spark, rows), tokenizer_path()).collect()
    assert 0 < encoded_bytes.value < 0.3 * sum(len(text) for _, text in rows)


def test_decode_handles_null_and_unknown_token_ids(spark):
    rows = [(1, None), (2, struct.pack("<3I", 320, 2**31, 49407)), (3, b"")]
    df = with_conflicting_columns(
        documents(spark, rows, "doc_id long, token_ids binary"), "decoded"
    )
    decoded_df = bpe.decode(df, tokenizer_path()).select("doc_id", "decoded")
    assert dict(decoded_df.collect()) == {1: "", 2: "a</w> <|endoftext|>", 3: ""}


def test_empty_input_returns_no_tokens(spark):
    assert bpe.encode(documents(spark, []), tokenizer_path()).collect() == []


def test_rejects_tokenizer_that_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    with pytest.raises(ValueError, match="split its input at spaces"):
        Codec(tokenizer.to_str())


def test_round_trip_query_digests_match_reference_tokenizer(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert row_multiset(queries.bpe_round_trip(spark, small_dir)) == Counter(
        (
            doc_id,
            n_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, n_tokens, ids, text in reference_encodings(rows, tokenizer_path())
    )
