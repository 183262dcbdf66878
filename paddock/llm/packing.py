"""Packing of documents into training sequences of a fixed length, as a cutting-stock problem.

Documents longer than a sequence are cut into full pieces and a rest.  Piece
lengths are counted in classes of `step` tokens, so the problem that the
driver solves has at most capacity / step rows however many documents there
are.  Column generation (Gilmore and Gomory, 1961) finds the fractional
optimum: a linear program over patterns of lengths that fill a sequence, where
a knapsack prices the next pattern.  The whole part of each pattern's count is
used as it is; the few pieces left are placed first-fit decreasing.  Ranked
pieces of each class then take the slots of the patterns, in Spark.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.corpus import cut_lineage, documents, stored
from paddock.llm.tokens import token_ids

CAPACITY = 4096
STEP = 16
RANKED_TOGETHER = 100_000
TOKENIZER_FILE = "word_bpe_49k.json"


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into room: an unbounded knapsack, by dynamic programming."""
    best, pick = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), "right")
    for u in range(1, room + 1):
        best[u] = best[u - 1]
        if fits[u]:
            worth = values[:fits[u]] + best[u - sizes[:fits[u]]]
            i = int(worth.argmax())
            if worth[i] > best[u] + 1e-12:
                best[u], pick[u] = worth[i], i
    pattern, u = np.zeros(len(sizes)), room
    while u > 0:
        if pick[u] < 0:
            u -= 1
        else:
            pattern[pick[u]] += 1
            u -= sizes[pick[u]]
    return best[room], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, rounds: int = 4000) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces per size) and how often to use each, together covering the demand exactly.

    sizes ascend.  Stopping after `rounds` columns leaves a packing that is
    still complete, only less tight.
    """
    each = room // sizes
    columns = np.diag(each).astype(float)
    inverse, use = np.diag(1.0 / each), demand / each
    for _ in range(rounds):
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), room)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        take = ratios[out]
        use = np.maximum(use - take * change, 0)
        use[out] = take
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        columns[:, out] = pattern
    whole = np.floor(use + 1e-6).astype(np.int64)
    rest = demand - (columns @ whole).astype(np.int64)
    while (rest < 0).any():  # rounding noise in a count: use that pattern once less
        whole[np.flatnonzero((columns[int(rest.argmin())] > 0) & (whole > 0))[0]] -= 1
        rest = demand - (columns @ whole).astype(np.int64)
    patterns = [(columns[:, j].astype(np.int64), int(whole[j])) for j in np.flatnonzero(whole)]
    free: list[int] = []
    bins: list[np.ndarray] = []
    for i in range(len(sizes))[::-1]:
        for _ in range(rest[i]):
            k = next((k for k, f in enumerate(free) if f >= sizes[i]), len(free))
            if k == len(free):
                free.append(room)
                bins.append(np.zeros(len(sizes), np.int64))
            free[k] -= sizes[i]
            bins[k][i] += 1
    return patterns + [(b, 1) for b in bins]


def pack(pieces: DataFrame, capacity: int = CAPACITY, step: int = STEP) -> DataFrame:
    """Give every piece a place: adds `sequence_id` and `offset` to a table with doc_id, start and length.

    length lies between 1 and capacity.  Pieces of a sequence follow each other
    without gaps from offset 0.  Ties are ranked by doc_id and start; rows equal
    in both may swap places.  An empty table stays empty.
    """
    pieces = cut_lineage(pieces.withColumn("size_class", F.ceil(F.col("length") / step).cast("int")))
    counts = sorted((r["size_class"], r["count"]) for r in pieces.groupBy("size_class").count().collect())
    parts = 1 + sum(n for _, n in counts) // RANKED_TOGETHER
    slots, sequence, taken = [], 0, dict.fromkeys((c for c, _ in counts), 0)
    if counts:
        sizes, demand = (np.array(x, np.int64) for x in zip(*counts))
        for pattern, times in cutting_patterns(sizes, demand, capacity // step):
            for i in np.flatnonzero(pattern):
                size, each = int(sizes[i]), int(pattern[i])
                slots.append((size, taken[size], taken[size] + each * times, each, sequence))
                taken[size] += each * times
            sequence += times
    slots = pieces.sparkSession.createDataFrame(slots, "size_class int, rank_from long, rank_to long, per_sequence long, first_sequence long")

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    before = (dealt.groupBy("size_class", "part").count().select("size_class", "part", (F.sum("count").over(
        Window.partitionBy("size_class").orderBy("part")) - F.col("count")).alias("before")))
    order = Window.partitionBy("size_class", "part").orderBy("doc_id", "start", "length")
    ranked = (dealt.withColumn("rank", F.row_number().over(order) - 1).join(before, ["size_class", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    placed = ranked.join(F.broadcast(slots), "size_class").where("rank >= rank_from and rank < rank_to").withColumn(
        "sequence_id", F.expr("first_sequence + (rank - rank_from) div per_sequence"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long")).drop(
        "size_class", "part", "rank", "before", "rank_from", "rank_to", "per_sequence", "first_sequence")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut the token ids of each document (with its end id) into pieces of at most `capacity` tokens.

    Returns doc_id, start, length, ids (four bytes each, little-endian) and
    doc_tokens.  Every row is a document of its own; a NULL or empty text has
    its end id alone.
    """
    tokens = docs.select("doc_id", token_ids(F.col("text"), tokenizer).alias("ids"))
    tokens = tokens.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity).cast("long")))
    cut = tokens.select("doc_id", start.alias("start"), "ids", "doc_tokens")
    return cut.select("doc_id", "start", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).cast("long").alias("length"),
                      F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * capacity)).alias("ids"), "doc_tokens")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its `ids` (as in token_pieces) and its place: `sequence_id` and `offset`.

    Places are found without the ids, which join them at the end.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity).withColumn("piece", F.monotonically_increasing_id()))
    places = pack(pieces.drop("ids"), capacity)
    return pieces.select("piece", "ids").join(places, "piece").select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, store: str) -> DataFrame:
    """Places and checksums of all documents in sequences of 4096 tokens, with the tokenizer file in the folder TOKENIZER_DIR."""
    packed = packed_documents(documents(spark, store), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
