"""Spelling variants: words one edit away from a much more frequent word.

Letters are reduced to a few symbols.  Words one edit apart are then at most
one edit apart in reduced form too, so a word's reduced neighbourhood, joined
to the reduced vocabulary, reaches every near word; the original strings decide.
An insertion into one word is a deletion from the other, and a replacement by a
lower symbol one by a higher symbol seen from the other side.  Half of each
neighbourhood therefore reaches every pair, and reaches it once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.corpus import stored

LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
COUNTED_TOGETHER = 200_000
SYMBOL_BASE = 0x9E3779B97F4A7C15
WORDS_PER_FORM = 8


def word_counts(docs: DataFrame) -> DataFrame:
    """Each word of the texts in `text` (runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased) and how often it occurs.

    Whole texts count, repeated rows each time; NULL and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                if text.is_valid:
                    found.update(LETTERS.findall(text.as_py().lower()))
                if len(found) > COUNTED_TOGETHER:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced_forms(word: Column, symbols: int) -> Column:
    """`own`, the code of a word's reduced form, and `near`: own and the codes of half its one-edit neighbourhood."""
    base = np.uint64(SYMBOL_BASE)
    inverse = np.uint64(pow(SYMBOL_BASE, -1, 1 << 64))

    @F.arrow_udf("struct<own:bigint,near:array<bigint>>")
    def run(words: pa.Array) -> pa.Array:
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        length = pc.utf8_length(words).to_numpy().astype(np.int64)
        first = np.cumsum(length) - length
        row = np.repeat(np.arange(len(words)), length)
        place = np.arange(len(letters)) - first[row]
        power = np.cumprod(np.r_[np.uint64(1), np.full(max(length.max(initial=0), 1), base)], dtype=np.uint64)[place]
        digit = (letters % symbols).astype(np.uint64) + np.uint64(1)
        sums = np.r_[np.uint64(0), np.cumsum(digit * power, dtype=np.uint64)]
        own = sums[first + length] - sums[first]

        last = place == length[row] - 1
        cut = np.flatnonzero(last | (digit != np.r_[digit[1:], np.uint64(0)]))
        before, after = sums[cut] - sums[first[row[cut]]], sums[(first + length)[row[cut]]] - sums[cut + 1]
        rows, codes = [np.arange(len(words)), row[cut]], [own, before + after * inverse]
        for more in range(1, symbols):
            at = np.flatnonzero(digit + np.uint64(more) <= symbols)
            rows.append(row[at])
            codes.append(own[row[at]] + np.uint64(more) * power[at])
        rows, codes = np.concatenate(rows), np.concatenate(codes)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(len(words) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(own.view(np.int64)), pa.ListArray.from_arrays(cuts, codes[order].view(np.int64))], ["own", "near"])

    return run(word)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words (word, n) exactly one inserted, deleted or replaced code point apart, once: a, n_a, b, n_b.

    The number of symbols follows the size of the vocabulary, so that a reduced
    form of the shortest words stands for a few words at any size.
    """
    symbols = max(4, math.ceil((words.count() / WORDS_PER_FORM) ** (1 / 6)))
    coded = words.select("word", "n", reduced_forms(F.col("word"), symbols).alias("reduced"))
    left = coded.select(F.col("word").alias("a"), F.col("n").alias("n_a"), "reduced.own", F.explode("reduced.near").alias("code"))
    right = coded.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("reduced.own").alias("code"))
    once = (F.col("own") != F.col("code")) | (F.col("a") < F.col("b"))
    return left.join(right, "code").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def last_forms(links: DataFrame) -> DataFrame:
    """Follow `form` from each word to the last: word, root.  Each turn doubles the steps taken; counts grow along a chain, so it ends."""
    roots = stored(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return roots.select("word", "root")


def group_spellings(counts: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Give each word (word, n: one row a word) the spelling it is a variant of.

    Words of at least `min_chars` code points and `min_count` occurrences take
    part.  A word's `form` is its near word with the largest count (ties: the
    first in code-point order) if that occurs at least `ratio` times as often,
    else NULL; `form_n` is its count.  `root` is the last form of the chain, the
    word itself if it has none.  `n_near` counts all near words.
    """
    words = stored(counts.where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)).select("word", "n"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    best = (near_words(words).select(ends.alias("pair")).groupBy(F.col("pair.word").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("pair.near_n")).alias("rank"), F.col("pair.near").alias("form"))).alias("best")))
    follows = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
