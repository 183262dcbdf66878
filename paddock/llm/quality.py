"""Quality rules that clean a document line by line before they judge it."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import documents
from paddock.llm.words import BYTE_BASE, IS_SPACE, Texts, Words, covered, mix, slices, stretch_hashes, stretches, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
SEPARATORS = np.zeros(256, bool)
SEPARATORS[list(b"|>/")] = True
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[list(b".!?:;\"')]")] = True

# Phrases of page furniture, in lower case.
BOILERPLATE = (b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy",
               b"uses cookies", b"enable javascript", b"lorem ipsum", b"click here", b"subscribe to our newsletter",
               b"log in", b"sign up", b"back to top", b"share this")
FURNITURE = re.compile(b"|".join(map(re.escape, BOILERPLATE)))

REPEATED_WINDOW = 5
FRAGMENT_WORDS = 4
SYMBOLS_PER_WORD = 0.5
SEPARATORS_PER_WORD = 0.25
MIN_KEPT_SHARE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "removed_chars")


def repeats(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of texts: is it equal to another of its text, and to an earlier one?"""
    key = mix(hashes + mix(row.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = np.r_[False, key[order][1:] == key[order][:-1]]
    again, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order] = same
    again[order] = same | np.r_[same[1:], False]
    return again, earlier


def failing_lines(texts: Texts, found: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Lines that are page furniture, navigation, symbols, or fragments without the end of a sentence."""
    first, last = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
    n = last - first

    def per_line(flags: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return sums[end] - sums[start]

    ends = np.zeros(len(start), bool)
    some = n > 0
    final = texts.data[found.end[last[some] - 1] - 1]
    ends[some] = SENTENCE_ENDS[final] | (final >= 0x80)
    furniture = np.zeros(len(start), bool)
    breaks = texts.offsets[1:-1]  # a line break between texts keeps phrases from running on into the next
    at = np.array([m.start() for m in FURNITURE.finditer(np.insert(texts.lowered().data, breaks, 0x0A).tobytes())], int)
    at -= np.searchsorted(breaks + np.arange(len(breaks)), at)
    furniture[np.searchsorted(start, at, "right") - 1] = True
    return some & (furniture | (per_line(SYMBOLS[texts.data]) > SYMBOLS_PER_WORD * n)
                   | (per_line(SEPARATORS[texts.data]) > SEPARATORS_PER_WORD * n) | ((n <= FRAGMENT_WORDS) & ~ends))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The MEASURES of each text of a slice."""
    found = words(texts)
    n = np.diff(found.first)
    visible = ((texts.data & 0xC0) != 0x80) & ~IS_SPACE[texts.data]

    row, start, end = stretches(texts, np.flatnonzero(texts.data == 0x0A))
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    _, earlier = repeats(row[filled], stretch_hashes(texts.data, start[filled], end[filled], BYTE_BASE))

    at, window = found.windows(REPEATED_WINDOW)
    again, _ = repeats(found.row[at], window)
    repeated = covered(len(found.row), at[again], REPEATED_WINDOW)

    sums = np.r_[0, np.cumsum(visible)]
    chars = sums[end] - sums[start]
    failed = failing_lines(texts, found, start, end)
    total = lambda rows, weights=None: np.bincount(rows, weights, minlength=len(texts)).astype(np.int64)
    return dict(zip(MEASURES, (n, texts.count(visible), texts.count(SYMBOLS[texts.data]), total(row[filled][earlier]),
                               total(found.row[repeated]), total(row, chars), total(row[failed], chars[failed]))))


def line_measures(text: Column) -> Column:
    """A struct of MEASURES for each text; NULL has no words and no lines with any."""
    @F.arrow_udf("struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    def run(texts: pa.Array) -> pa.Array:
        parts = [measure(part) for part in slices(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[m] for p in parts]) if parts else np.zeros(0, np.int64), pa.int64()) for m in MEASURES],
            list(MEASURES))

    return run(text)


def passing_lines(text: Column) -> Column:
    """Each text without its failing lines; the others stay as they are, joined by newlines."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            row, start, end = stretches(part, np.flatnonzero(part.data == 0x0A))
            stay = np.flatnonzero(~failing_lines(part, words(part), start, end))
            follows = np.r_[row[stay][1:] == row[stay][:-1], False][:len(stay)]
            kept = covered(len(part.data), start[stay], end[stay] - start[stay] + follows)
            offsets = np.r_[0, np.cumsum(kept)][part.offsets].astype(np.int32)
            out.append(pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(part.data[kept])))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return run(text)


def judge_documents(docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20,
                    min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Measure each document and decide whether it stays.

    Its lines are judged first: page furniture, navigation bars, lines full of
    symbols and short fragments without the end of a sentence are removed.  The
    document fails if less than `min_kept_share` of its characters are left, if
    it has fewer than `min_words` words, or if more than
    `max_repeated_percent` of its words lie in repeated five-word windows.
    Empty and NULL texts fail.  Returns `document` (the whole input row),
    the MEASURES, `base_failed`, `kept` and `kept_text`, the lines that are left.
    """
    measured = docs.select(F.struct("*").alias("document"), line_measures(F.col("text")).alias("m"))
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > max_repeated_percent * F.col("m.n_words"))
    left = F.col("m.line_chars") - F.col("m.removed_chars") >= min_kept_share * F.col("m.line_chars")
    return measured.select("document", "m.*", failed.alias("base_failed"), (~failed & left).alias("kept"),
                           passing_lines(F.col("document.text")).alias("kept_text"))


def quality_report(spark: SparkSession, store: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the line-first rules keep it."""
    return judge_documents(documents(spark, store).select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
