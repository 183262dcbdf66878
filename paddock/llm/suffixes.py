"""Removal of byte strings that occur earlier in the corpus, by sorting suffixes.

A string of 100 bytes that recurs has the same smallest gram wherever it occurs.
Neighbouring strings whose smallest gram is at the same place form a stretch,
and stretches come together by that gram.  A stretch equal to an earlier one goes at once.
The suffixes of different stretches are sorted: prefix hashes and a binary
search find how far two suffixes agree, so a comparison in the merge sort takes
logarithmic time, and strings found equal are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.corpus import documents, stored
from paddock.llm.words import BYTE_BASE, Texts, covered, mix, powers, slices, stretch_hashes

WIDTH = 100
GRAM = 24
BLOCK = 512
SORTED_BYTES = 4 << 20

STRETCH = "anchor long, content long, doc_id long, text_key long, start int, windows int, later array<struct<doc_id:bigint,text_key:bigint,start:int>>"
FOUND = "anchor long, string long, gone boolean, doc_id long, text_key long, start int, windows int"


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest of each `width` neighbouring values is."""
    places, size = np.arange(len(values)), 1
    pick = lambda a, b: np.where(values[b] < values[a], b, a)
    while 2 * size <= width:
        places = pick(places[:-size], places[size:])
        size *= 2
    return pick(places[:len(places) - (width - size)], places[width - size:])


def find_stretches(texts: Texts, width: int) -> tuple[np.ndarray, ...]:
    """Text, first string, number of strings, smallest gram and content hash of every stretch."""
    size = len(texts.data)
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    at = np.flatnonzero(row[:max(size - width + 1, 0)] == row[width - 1:])
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    gram = min(GRAM, width)
    start = np.arange(size - gram + 1)
    grams = stretch_hashes(texts.data, start, start + gram, BYTE_BASE)
    least = least_places(grams, width - gram + 1)[at]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1])])
    count = np.diff(np.r_[first, len(at)])
    begin = at[first]
    content = stretch_hashes(texts.data, begin, begin + count + width - 1, BYTE_BASE)
    row = row[begin]
    return row, begin - texts.offsets[row], count, grams[least[first]].view(np.int64), content.view(np.int64)


def text_stretches(width: int):
    """For each batch of documents its different stretches at their first place, with the later places of equal ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, parts = 0, []
            for texts in slices(batch.column("text")):
                row, *rest = find_stretches(texts, width)
                parts.append((row + done, *rest))
                done += len(texts)
            if not parts:
                continue
            row, start, count, anchor, content = map(np.concatenate, zip(*parts))
            doc, key = (batch.column(c).to_numpy()[row] for c in ("doc_id", "text_key"))
            order = np.lexsort((start, doc, content, anchor))
            row, start, count, anchor, content, doc, key = (v[order] for v in (row, start, count, anchor, content, doc, key))
            new = np.r_[True, (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])][:len(row)]
            head = np.flatnonzero(new)[np.cumsum(new) - 1]
            first = (doc == doc[head]) & (start == start[head])
            heads = np.flatnonzero(first)
            later = np.searchsorted(np.flatnonzero(~first), np.r_[heads, len(row)])
            places = pa.StructArray.from_arrays([pa.array(doc[~first]), pa.array(key[~first]), pa.array(start[~first], pa.int32())], ["doc_id", "text_key", "start"])
            none = np.diff(later) == 0
            lists = pa.ListArray.from_arrays(pa.array(later, pa.int32(), mask=np.r_[none, False]), places)
            columns = [pa.array(v[heads]) for v in (anchor, content, doc, key)] + [pa.array(v[heads], pa.int32()) for v in (start, count)]
            yield pa.record_batch([*columns, lists], ["anchor", "content", "doc_id", "text_key", "start", "windows", "later"])

    return run


class Suffixes:
    """The suffixes of some stretches that are at least `width` bytes long, compared by their first `width` bytes."""

    def __init__(self, data: np.ndarray, at: np.ndarray, width: int):
        self.data, self.at, self.width = data, at, width
        power, self.inverse = powers(BYTE_BASE, len(data) + 1)
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], dtype=np.uint64)]

    def hashes(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.inverse[at]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at a and b have in common, up to `width`."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.width)
        for _ in range(self.width.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def order(self, group: np.ndarray) -> np.ndarray:
        """Sort by group and suffix.  Suffixes are dealt by their first eight bytes; those that tie are merge-sorted side by side."""
        ahead = np.zeros(len(self.at), np.uint64)
        for k in range(min(8, self.width)):
            ahead = ahead << np.uint64(8) | self.data[self.at + k]
        order = np.lexsort((ahead, group))
        new = np.r_[True, (np.diff(group[order]) != 0) | (ahead[order][1:] != ahead[order][:-1])][:len(order)]
        begin = np.flatnonzero(new)[np.cumsum(new) - 1]
        end = np.r_[np.flatnonzero(new)[1:], len(order)][np.cumsum(new) - 1]
        run = 1
        while len(slot := np.flatnonzero(end - begin > run)):
            first, last = begin[slot], end[slot]
            pair = first + (slot - first) // (2 * run) * (2 * run)
            in_left = slot < pair + run
            other = np.where(in_left, np.minimum(pair + run, last), pair)
            low, high = other.copy(), np.where(in_left, np.minimum(pair + 2 * run, last), pair + run)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                a, b = self.at[order[middle]], self.at[order[slot[open_]]]
                same = self.common(a, b)
                differ = same < self.width
                a, b = (self.data[v + np.minimum(same, self.width - 1)] for v in (a, b))
                before = np.where(differ, a < b, ~in_left[open_])
                low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
            own = np.where(in_left, pair, pair + run)
            merged = order.copy()
            merged[pair + (slot - own) + (low - other)] = order[slot]
            order, run = merged, 2 * run
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare bytes, not hashes."""
        out = np.ones(len(a), bool)
        for k in range(self.width):
            out &= self.data[a + k] == self.data[b + k]
        return out


def repeated_strings(rows: pa.Table, width: int) -> pa.RecordBatch:
    """Strings of these stretches that an earlier one of their group has too, and the others of groups dealt to several tasks."""
    raw = rows.column("stretch").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    anchor, block, doc, key, start = (rows.column(c).to_numpy() for c in ("anchor", "block", "doc_id", "text_key", "start"))
    row = np.repeat(np.arange(len(raw)), np.diff(offsets) - width + 1)
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(raw)))[row]
    at = offsets[row] + place
    group = np.cumsum(np.r_[False, (np.diff(anchor) != 0) | (np.diff(block) != 0)])[row]

    found = Suffixes(data, at, width)
    order = found.order(group)
    a, b = at[order[:-1]], at[order[1:]]
    alike = (found.hashes(a, width) == found.hashes(b, width)) & (group[order[:-1]] == group[order[1:]])
    pairs = np.flatnonzero(alike)
    if not found.equal(a[pairs], b[pairs]).all():
        strings = [data[p:p + width].tobytes() for p in at]
        order = np.array(sorted(range(len(at)), key=lambda k: (group[k], strings[k])))
        alike = np.array([group[x] == group[y] and strings[x] == strings[y] for x, y in zip(order[:-1], order[1:])], bool)

    by_place = np.lexsort((start[row] + place, doc[row]))
    moved = np.r_[False, (np.diff(doc[row][by_place]) != 0) | (np.diff((start[row] + place)[by_place]) != 0)]
    rank = np.empty(len(row), np.int64)
    rank[by_place] = np.cumsum(moved)
    heads = np.flatnonzero(np.r_[True, ~alike])
    least = np.repeat(np.minimum.reduceat(rank[order], heads), np.diff(np.r_[heads, len(order)]))
    gone = np.empty(len(row), bool)
    gone[order] = rank[order] > least

    single = ~gone & rows.column("dealt").to_numpy()[row]
    first = gone & ~np.r_[False, gone[:-1] & (row[1:] == row[:-1])]
    length = np.diff(np.r_[np.flatnonzero(first), len(row)]) if first.any() else np.zeros(0, np.int64)
    runs = np.add.reduceat(gone, np.flatnonzero(first)) if first.any() else length
    pick = np.r_[np.flatnonzero(first), np.flatnonzero(single)]
    string = mix(found.hashes(at[pick], width)).view(np.int64)
    return pa.record_batch([
        pa.array(anchor[row[pick]]), pa.array(string), pa.array(gone[pick]), pa.array(doc[row[pick]]), pa.array(key[row[pick]]),
        pa.array((start[row] + place)[pick], pa.int32()), pa.array(np.r_[runs, np.ones(single.sum(), np.int64)], pa.int32())],
        ["anchor", "string", "gone", "doc_id", "text_key", "start", "windows"])


def sort_stretches(width: int):
    """Sort the suffixes of each group (anchor, block) of a partition ordered by group; a few whole groups at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.column("stretch").nbytes
            if size < SORTED_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            anchor, block = rows.column("anchor").to_numpy(), rows.column("block").to_numpy()
            cut = int(np.flatnonzero((anchor != anchor[-1]) | (block != block[-1])).max(initial=-1)) + 1
            if cut:
                yield repeated_strings(rows.slice(0, cut), width)
            waiting = rows.slice(cut).to_batches()
            size = sum(b.column("stretch").nbytes for b in waiting)
        if waiting:
            yield repeated_strings(pa.Table.from_batches(waiting), width)

    return run


def cut_out(document: Column, wanted: Column, width: int) -> Column:
    """The bytes of the wanted stretches of a document's text, in their order."""
    @F.arrow_udf("array<binary>")
    def run(documents: pa.Array, wanted: pa.Array) -> pa.Array:
        texts = documents.field("text").cast(pa.binary()).to_pylist()
        return pa.array([[text[w["start"]:w["start"] + w["windows"] + width - 1] for w in own] for text, own in zip(texts, wanted.to_pylist())], pa.list_(pa.binary()))

    return run(document, wanted)


def without_strings(document: Column, gone: Column, width: int) -> Column:
    """What is left of a document's text without the strings that start in the given runs, and the removed spans."""
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,removed:array<struct<start:bigint,length:bigint>>,kept:binary>")
    def run(documents: pa.Array, gone: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for text, own in zip(documents.field("text").fill_null("").cast(pa.binary()).to_pylist(), gone):
            sizes.append(len(text))
            spans = []
            if own.is_valid:
                flags = covered(len(text), own.values.field("start").to_numpy(), own.values.field("windows").to_numpy() + width - 1)
                edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
                spans = [{"start": a, "length": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
                text = np.frombuffer(text, np.uint8)[~flags].tobytes()
            removed.append(spans)
            kept.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array([sum(s["length"] for s in own) for own in removed], pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())],
            ["n_bytes", "n_removed", "removed", "kept"])

    return run(document, gone)


def drop_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Remove every byte covered by a string of `width` bytes that also starts earlier: in a smaller doc_id, or further ahead in the same one.

    Strings are judged on the texts as given, as UTF-8, and never cross
    documents.  Returns `document` (the whole input row), `n_bytes`, `n_removed`,
    `removed` (start and length of each maximal span, in bytes) and `kept` (the
    other bytes, which need not be valid UTF-8).  A NULL text is empty.  Rows
    that share a doc_id count as one document laid over itself: equal starts
    never remove each other.  Rows without a doc_id stay whole and remove nothing.
    """
    row_id = F.coalesce("doc_id", F.lit(0)).cast("long").alias("row_id")
    row_key = F.xxhash64(F.coalesce("text", F.lit("")), F.col("doc_id").isNull()).alias("row_key")
    texts = docs.select(F.struct("*").alias("document"), row_id, row_key)

    stretches = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), row_key.alias("text_key"), "text").mapInArrow(text_stretches(width), STRETCH)
    group = Window.partitionBy("anchor")
    settled = stored(stretches
                     .withColumn("number", F.dense_rank().over(group.orderBy("content"))).withColumn("contents", F.max("number").over(group))
                     .withColumn("first", F.rank().over(Window.partitionBy("anchor", "content").orderBy("doc_id", "start")) == 1)
                     .where("contents > 1 or later is not null or not first").drop("content"))

    unsure = (settled.where("first and contents > 1")
              .select("doc_id", "text_key", F.struct("start", "windows", "anchor", F.floor((F.col("number") - 1) / BLOCK).cast("int").alias("block"), (F.col("contents") > BLOCK).alias("dealt")).alias("one"))
              .groupBy(F.col("doc_id").alias("row_id"), F.col("text_key").alias("row_key")).agg(F.collect_list("one").alias("wanted")))
    pieces = texts.join(unsure, ["row_id", "row_key"]).select("row_id", "row_key", F.explode(F.arrays_zip("wanted", cut_out(F.col("document"), F.col("wanted"), width).alias("stretch"))).alias("one"))
    grouped = (pieces.select("one.wanted.*", F.col("row_id").alias("doc_id"), F.col("row_key").alias("text_key"), "one.stretch")
               .repartition("anchor", "block").sortWithinPartitions("anchor", "block"))
    strings = grouped.mapInArrow(sort_stretches(width), FOUND)
    later = F.rank().over(Window.partitionBy("anchor", "string", "gone").orderBy("doc_id", "start")) > 1
    sorted_out = strings.withColumn("later", later).where("gone or later").select("doc_id", "text_key", "start", "windows")

    copies = settled.where("later is not null").select(F.explode("later").alias("one"), "windows").select("one.*", "windows")
    gone = (settled.where("not first").select("doc_id", "text_key", "start", "windows").unionByName(copies).unionByName(sorted_out)
            .groupBy(F.col("doc_id").alias("row_id"), F.col("text_key").alias("row_key")).agg(F.collect_list(F.struct("start", "windows")).alias("gone")))
    return texts.join(gone, ["row_id", "row_key"], "left").select("document", without_strings(F.col("document"), F.col("gone"), width).alias("left")).select("document", "left.*")


def repeated_string_report(spark: SparkSession, store: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeats of earlier text, and a digest of the rest."""
    return drop_repeated_strings(documents(spark, store).select("doc_id", "text")).select(
        "document.doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
