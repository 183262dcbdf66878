"""Token ids of whole texts, with a public tokenizer read from its file."""

from __future__ import annotations

import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

END_OF_TEXT = 2
CACHED_WORDS = 200_000
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = dict.fromkeys(map(ord, string.ascii_lowercase + ACCENTED))


class WordIds(dict):
    """Ids of one white-space-separated word as little-endian unsigned 32-bit integers, computed on first use.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in order.  A run of letters and the punctuation
    after it are separate pieces as well, so words that differ in their final
    comma share one entry; not so where the letter leaves a combining mark in
    lower case, which the tokenizer joins with what follows.  A full cache is set
    aside, and words met again return from it, so frequent ones are never lost.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.earlier: dict[bytes, bytes] = {}
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spelled(c)[0][0] for c in ACCENTED}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encoded(word)
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encoded(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(".,;:!?")
        if stem and len(stem) < len(text) and stem[-1].lower()[-1].isalpha():
            return self[stem.encode()] + self[text[len(stem):].encode()]
        lowered = text.lower()
        if lowered.isalpha() and (text.isascii() or not lowered.translate(PLAIN)):
            # letters alone are one piece, which goes to the model as it is spelled in bytes
            if lowered != text:
                return self[lowered.encode()]
            return array("I", [t.id for t in self.model.tokenize(text.translate(self.spelling))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_ids(text: Column, tokenizer: str, end: int = END_OF_TEXT) -> Column:
    """All ids of a text and the end id, four bytes each (little-endian); NULL is an empty text.

    `tokenizer` is the path of a tokenizer file that every executor can open.
    """
    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids, last = word_ids(tokenizer), np.array([end], "<u4").tobytes()
        raw = texts.fill_null("").cast(pa.binary())
        return pa.array([b"".join(map(ids.__getitem__, t.as_py().split())) + last for t in raw], pa.binary())

    return encode(text)
