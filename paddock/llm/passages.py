"""Removal of passages that an earlier document has as well, word for word.

Every window of 50 words has a Rabin-Karp hash, and a window goes if a document
with a smaller id has it too.  Neighbouring windows are counted together: each
window is represented by the smallest hash among its eight-word grams, and
neighbours with the same one form a run.  Equal windows have equal
representatives, so a window can only recur in runs with its representative,
and equal runs are settled at once.  Only where different runs share a
representative, at the edges of repeated passages, are single windows counted.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import documents, salted_join, stored, text_key
from paddock.llm.words import WORD_BASE, Texts, covered, slices, stretch_hashes, words

WINDOW = 50
GRAM = 8


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def find_runs(texts: Texts, width: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, representative and content hash of every run."""
    found = words(texts)
    n = len(found.row) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    gram = min(GRAM, width)
    at = np.flatnonzero(found.row[:n] == found.row[width - 1:])
    start = np.arange(len(found.row) - gram + 1)
    least = sliding_minimum(stretch_hashes(found.hash, start, start + gram, WORD_BASE), width - gram + 1)[at]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1])][:len(at)])
    count = np.diff(np.r_[first, len(at)])
    begin = at[first]
    content = stretch_hashes(found.hash, begin, begin + count + width - 1, WORD_BASE)
    row = found.row[begin]
    return row, begin - found.first[row], count, least[first].view(np.int64), content.view(np.int64)


def per_text(size: int, row: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """A list of structs for each text of a slice; row ascends."""
    cuts = pa.array(np.searchsorted(row, np.arange(size + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields)))


def window_runs(text: Column, width: int) -> Column:
    kind = "array<struct<start:bigint,windows:bigint,anchor:bigint,content:bigint>>"

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            row, *rest = find_runs(part, width)
            out.append(per_text(len(part), row, **dict(zip(("start", "windows", "anchor", "content"), rest))))
        return pa.concat_arrays(out)

    return run(text)


def window_hashes(text: Column, runs: Column, width: int) -> Column:
    """First word and hash of every window in the given runs of a text."""
    @F.arrow_udf("array<struct<start:bigint,window:bigint>>")
    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out, done = [], 0
        for part in slices(texts):
            found, own = words(part), runs.slice(done, len(part))
            done += len(part)
            flat = own.flatten()
            row = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
            begin, count = flat.field("start").to_numpy() + found.first[row], flat.field("windows").to_numpy()
            at = np.flatnonzero(covered(len(found.row), begin, count))
            row = found.row[at]
            out.append(per_text(len(part), row, start=at - found.first[row],
                                window=stretch_hashes(found.hash, at, at + width, WORD_BASE).view(np.int64)))
        return pa.concat_arrays(out)

    return run(text, runs)


def without_windows(text: Column, runs: Column, width: int) -> Column:
    """Words left when every word of the given runs of windows is gone, and the removed stretches."""
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,removed:array<struct<start:bigint,length:bigint>>,kept_text:string>")
    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        total, gone, stretches, kept = [], [], [], []
        for text, own in zip(texts.fill_null("").cast(pa.binary()), runs):
            found = text.as_py().split()
            cuts = []
            if own.is_valid and len(own.values):
                start, count = (own.values.field(f).to_numpy() for f in ("start", "windows"))
                flags = covered(len(found), start, count + width - 1)
                edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
                cuts = [{"start": a, "length": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
                kept.append(b" ".join(compress(found, (~flags).tolist())))
            else:
                kept.append(b" ".join(found))
            total.append(len(found))
            gone.append(sum(c["length"] for c in cuts))
            stretches.append(cuts)
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(stretches, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
             pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "removed", "kept_text"])

    return run(text, runs)


def drop_repeated_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Remove every word in a window of `width` words that also starts in a document with a smaller doc_id.

    Windows are judged on the texts as given, and overlapping ones merge into
    maximal stretches.  Returns `document` (the whole input row), `n_words`,
    `n_removed`, `removed` (start and length of each stretch, in words) and
    `kept_text` (the other words, joined by one space).  A NULL text has no
    words; rows that share a doc_id, or have none, never remove from each other.
    """
    runs = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(window_runs(F.col("text"), width)).alias("run"))
                  .select("doc_id", "text_key", "run.*"))
    # Most runs are alone with their representative: one count by that leaves few to look at again.
    anchors = (runs.groupBy("anchor").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("varied"))
               .where("n > 1").drop("n"))
    recurring = stored(salted_join(runs, anchors, ["anchor"], F.xxhash64("doc_id", "start")).where("first_doc < doc_id or varied"))
    contents = recurring.where("varied").groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc"))
    varied = salted_join(recurring.where("varied").drop("first_doc"), contents, ["anchor", "content"], F.xxhash64("doc_id", "start"))
    settled = stored(recurring.where("not varied").unionByName(varied).select(
        "doc_id", "text_key", "start", "windows", (F.col("first_doc") < F.col("doc_id")).alias("gone")))

    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    unsure = settled.where("not coalesce(gone, false)").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    single = (rows.join(unsure, ["doc_id", "text_key"]).select("doc_id", "text_key", F.explode(window_hashes(F.col("text"), F.col("runs"), width)).alias("w"))
              .select("doc_id", "text_key", "w.*"))
    repeated = single.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc").drop("last_doc")
    more = (salted_join(single, repeated, ["window"], F.xxhash64("doc_id", "start")).where("first_doc < doc_id")
            .select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("windows")))

    gone = (settled.where("gone").select("doc_id", "text_key", "start", "windows").union(more)
            .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).agg(F.collect_list(F.struct("start", "windows")).alias("gone")))
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), text_key(F.col("text")).alias("row_key"))
    joined = whole.join(gone, (F.col("row_id") == F.col("gone_id")) & (F.col("row_key") == F.col("gone_key")), "left")
    return joined.select("document", without_windows(F.col("document.text"), F.col("gone"), width).alias("left")).select("document", "left.*")


def passage_report(spark: SparkSession, store: str) -> DataFrame:
    """Per document: words, words removed as passages of earlier documents, and a digest of the rest."""
    return drop_repeated_passages(documents(spark, store).select("doc_id", "text")).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
