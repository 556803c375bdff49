"""Executor-side wrapper for a `tokenizers` BPE tokenizer. Ids are packed little-endian uint32."""

import re
from array import array
from bisect import bisect_left
from functools import cached_property
from itertools import accumulate, islice, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swipeworks.llm.arrays import to_list_array, text_bytes

ID_BYTES = 4

_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_MAX_CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 100
_PROBE_TEXT = "It's  one of the \n 12 tests, isn't it ?\tYes. "


class Codec:
    """Encodes and decodes exactly as the tokenizer does, caching the token ids of each word.

    Caching requires a tokenizer that starts a new token at the first space after a word, as
    word-level and byte-level BPE do. Truncation and padding are disabled, and no special tokens
    are added.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._known: dict[str, bytes] = {}
        self._remembered_bytes = 0
        if self.encode(_PROBE_TEXT) != self._encode_afresh(_PROBE_TEXT):
            raise ValueError(
                "the tokenizer must split its input at spaces and use no dropout"
            )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        first_word, *words = _SPACE_AFTER_WORD.split(text)
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._remembered_bytes = _estimate_cache_bytes(self._known)
        ids = list(map(self._known.get, words))
        if None in ids:
            cache_misses = [i for i, cached in enumerate(ids) if cached is None]
            self._learn(list({words[i] for i in cache_misses}))
            for i in cache_misses:
                ids[i] = self._known[words[i]]
        return self._encode_afresh(first_word) + b"".join(ids)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text, including special tokens. Unknown ids are skipped."""
        data, offsets = text_bytes(packed_ids)
        ids = data.view("<u4")
        offsets = offsets // ID_BYTES
        if self._tokens is not None and ids.max(initial=0) < len(self._tokens):
            return pc.binary_join(to_list_array(offsets, self._tokens.take(ids)), " ")
        id_lists = to_list_array(offsets, ids).to_pylist()
        return pa.array(
            [self._tokenizer.decode(row, False) for row in id_lists], pa.string()
        )

    @cached_property
    def _tokens(self) -> pa.Array | None:
        """The vocabulary indexed by id if decoding just joins tokens with spaces, else None."""
        tokens = list(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        return None if self._tokenizer.decoder or None in tokens else pa.array(tokens)

    def _learn(self, words: list[str]) -> None:
        new_entries = dict(zip(words, self._encode_spaced(words), strict=True))
        self._known |= new_entries
        self._remembered_bytes += _estimate_cache_bytes(new_entries)

    def _encode_spaced(self, words: list[str]) -> list[bytes]:
        """Encode each word with a leading space, using a single tokenizer call for speed."""
        encoding = self._tokenizer.encode(
            " " + " ".join(words), add_special_tokens=False
        )
        packed_ids = array("I", encoding.ids).tobytes()
        spans = encoding.offsets
        starts = accumulate([len(word) + 1 for word in words], initial=0)
        byte_offsets = [ID_BYTES * bisect_left(spans, (start,)) for start in starts]
        return [packed_ids[a:b] for a, b in pairwise(byte_offsets)]

    def _encode_afresh(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()


def _estimate_cache_bytes(entries: dict[str, bytes]) -> int:
    return sum(map(len, [*entries, *entries.values()])) + _BYTES_PER_ENTRY * len(
        entries
    )
