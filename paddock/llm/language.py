"""Log-probabilities of texts under a hierarchical Pitman-Yor language model.

Every word is the context of what follows it: a restaurant of its own, whose
customers are the tokens after it.  New tables send a customer to the parent
restaurant that all contexts share, whose own parent is uniform over the
vocabulary.  As each text begins and ends with the same token, a word is a
context as often as it occurs.

Seating is sampled in sweeps: the tables of every pair of words are drawn given
the totals of its two words, then the totals are added up again.  A pair seen
once always has one table, so sweeps read the repeated pairs alone.  Counts,
tables and totals are Spark tables; three sums a sweep reach the driver.

The probability of a text is a product of one factor per word (back-off of the
word as context, times its chance in the shared restaurant) and one per pair
(what the pair adds to that).  Both are looked up by key: the most frequent in
a table each task holds, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import broadcast_if_small, documents, stored, text_key
from paddock.llm.words import Texts, slices, words

FREQUENT = 1 << 18
DISCOUNT = 0.65
STRENGTH = 10.0
SAMPLES = 4
END = np.uint64(0x656E64)
COUNTED_BYTES = 8 << 20
PAIR_KEY = "word ^ (shiftleft(context, 1) | shiftrightunsigned(context, 63))"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and context of every token: the words in lower case, then one end; the context is the token before."""
    found = words(texts.lowered())
    at = np.arange(len(found.row)) + found.row
    size = len(found.row) + len(texts)
    token, row = np.full(size, END, np.uint64), np.zeros(size, np.int64)
    token[at] = found.hash
    row[at] = found.row
    ends = found.first[1:] + np.arange(len(texts))
    row[ends] = np.arange(len(texts))
    return row, token.view(np.int64), np.r_[END, token[:-1]].view(np.int64)


def pair_keys(token: np.ndarray, context: np.ndarray) -> np.ndarray:
    """PAIR_KEY of each token and its context."""
    before = context.view(np.uint64)
    return token ^ ((before << np.uint64(1)) | (before >> np.uint64(63))).view(np.int64)


def count_pairs(docs: DataFrame) -> DataFrame:
    """How often each token follows each other one: word, context, n; added up in every task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), COUNTED_BYTES):
                _, token, context = tokens(part)
                order = np.lexsort((context, token))
                token, context = token[order], context[order]
                first = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (context[1:] != context[:-1])])
                yield pa.RecordBatch.from_arrays([pa.array(token[first]), pa.array(context[first]), pa.array(np.diff(np.r_[first, len(token)]))], ["word", "context", "n"])

    return docs.select("text").mapInArrow(run, "word long, context long, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))


def draw_tables(n: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that n customers of one dish take, when a new table attracts each with weight `pull`.

    Customers sit down one by one; late ones in groups that are small beside
    those seated, within which the chance of a new table hardly moves.
    """
    tables = np.minimum(n, 1).astype(float)
    seated = tables.copy()
    active = np.flatnonzero(n > 1)
    while len(active):
        old = seated[active] - DISCOUNT * tables[active]
        group = np.minimum(n[active] - seated[active], np.maximum(1, np.floor(0.02 * (old + pull[active]))))
        tables[active] += rng.binomial(group.astype(np.int64), pull[active] / (pull[active] + old))
        seated[active] += group
        active = active[seated[active] < n[active]]
    return tables


def mean_tables(word: Column, n: Column, rooms: Column, parents: Column, sweep: int) -> Column:
    """Tables of n customers, on average over one draw for each pair of a room and a parent chance."""
    @F.arrow_udf("double")
    def run(word: pa.Array, n: pa.Array, rooms: pa.Array, parents: pa.Array) -> pa.Array:
        if not len(n):
            return pa.array([], pa.float64())
        rng = np.random.default_rng([abs(word[0].as_py()), sweep])
        pulls = (rooms.flatten().to_numpy() * parents.flatten().to_numpy()).reshape(len(n), -1).T
        customers = n.to_numpy()
        return pa.array(np.mean([draw_tables(customers, pull, rng) for pull in pulls], axis=0))

    return run(word, n, rooms, parents)


def per_word(pairs: DataFrame, **sums: tuple[Column, Column]) -> DataFrame:
    """Sums for each word: of the first column over pairs where it follows, of the second over those where it is the context."""
    side = lambda word, k: F.struct(F.col(word).alias("word"), *(columns[k].alias(name) for name, columns in sums.items()))
    sides = pairs.select(F.explode(F.array(side("word", 0), side("context", 1))).alias("s")).select("s.*")
    return sides.groupBy("word").agg(*(F.sum(name).alias(name) for name in sums))


def beside_words(pairs: DataFrame, vocabulary: DataFrame, room: Column, parent: Column) -> DataFrame:
    """pairs with `room` of the context and `parent` of the word; both are NULL for words that occur once."""
    known = vocabulary.where("n > 1").select("word", room.alias("room"), parent.alias("parent"))
    known = broadcast_if_small(known, 16, 32 << 20)
    return (pairs.join(known.select(F.col("word").alias("context"), "room"), "context", "left")
            .join(known.select("word", "parent"), "word", "left"))


def restaurant_totals(vocabulary: DataFrame) -> dict:
    """Tokens, words, tables of all contexts and of the shared restaurant, and what follows from them for all words."""
    size, tokens, tables, shared = vocabulary.agg(F.count("*"), F.sum("n"), F.sum("served"), F.sum("shared")).first()
    uniform = (STRENGTH + DISCOUNT * (shared or 0.0)) / (size + 1)
    return {"words": size, "tokens": tokens or 0, "uniform": uniform, "below": STRENGTH + (tables or 0.0), "unknown": uniform / (STRENGTH + (tables or 0.0))}


def train(docs: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """The model of a corpus: its vocabulary, its pairs and the totals.

    The vocabulary has word, n, `room` (what draws customers of this context to
    a new table) and `parent` (the word's chance in the shared restaurant); a
    context backs off with probability room / (STRENGTH + n).  Pairs have word,
    context, n and `tables`, averaged over the samples.
    """
    room = STRENGTH + DISCOUNT * F.col("tables")
    parent = lambda totals: (F.col("served") - DISCOUNT * F.col("shared") + totals["uniform"]) / totals["below"]
    none, one, once = F.lit(0.0), F.lit(1.0), (F.col("n") == 1).cast("double")
    pairs = stored(count_pairs(docs))
    repeated = pairs.where("n > 1")
    fixed = stored(per_word(pairs, n=(F.col("n"), F.lit(0).cast("long")), served_once=(once, none), tables_once=(none, once), served=(one, none), tables=(none, one)))

    def add_up(seated: DataFrame, before: DataFrame) -> DataFrame:
        new = per_word(seated, served=(F.col("drawn"), none), tables=(none, F.col("drawn")))
        return before.drop("served", "tables").join(new, "word", "left").withColumns(
            {c: F.col(f"{c}_once") + F.coalesce(c, none) for c in ("served", "tables")})

    state = fixed.withColumns({"shared": one, "all_shared": none, "rooms": F.array().cast("array<double>"), "parents": F.array().cast("array<double>")})
    totals = restaurant_totals(state)
    for sweep in range(SAMPLES):
        beside = beside_words(repeated, state, room, parent(totals))
        seated = beside.withColumn("drawn", mean_tables(F.col("word"), F.col("n"), F.array("room"), F.array("parent"), sweep))
        shared = mean_tables(F.col("word"), F.col("served"), F.array(F.lit(totals["uniform"])), F.array(one), sweep)
        state = stored(add_up(seated, state).withColumn("shared", shared))
        totals = restaurant_totals(state)
        state = state.withColumns({"all_shared": F.col("all_shared") + F.col("shared"), "rooms": F.array_append("rooms", room), "parents": F.array_append("parents", parent(totals))})

    beside = beside_words(repeated, state, F.col("rooms"), F.col("parents"))
    seated = stored(beside.select("word", "context", "n", mean_tables(F.col("word"), F.col("n"), F.col("room"), F.col("parent"), SAMPLES).alias("drawn")))
    state = stored(add_up(seated, state).select("word", "n", "served", "tables", F.least(F.col("all_shared") / SAMPLES, "served").alias("shared")))
    totals = restaurant_totals(state)
    pairs = seated.withColumnRenamed("drawn", "tables").unionByName(pairs.where("n = 1").withColumn("tables", one))
    return state.select("word", "n", room.alias("room"), parent(totals).alias("parent")), pairs, totals


def factors(vocabulary: DataFrame, pairs: DataFrame, totals: dict) -> DataFrame:
    """What each known word and pair adds to the logarithms of a text of unknown words: key, n, known, base, score."""
    alone = vocabulary.select(F.col("word").alias("key"), "n", F.lit(1).alias("known"), F.log10(2 * F.col("n") + 1).alias("base"),
                              F.log10(F.col("room") / (STRENGTH + F.col("n")) * F.col("parent") / totals["unknown"]).alias("score"))
    rare = STRENGTH + DISCOUNT, (1 - DISCOUNT + totals["uniform"]) / totals["below"]
    usual = F.coalesce("room", F.lit(rare[0])) * F.coalesce("parent", F.lit(rare[1]))
    together = beside_words(pairs, vocabulary, F.col("room"), F.col("parent")).select(
        F.expr(PAIR_KEY).alias("key"), "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.log10(1 + (F.col("n") - DISCOUNT * F.col("tables")) / usual).alias("score"))
    return alone.unionByName(together)


def frequent_from(vocabulary: DataFrame, pairs: DataFrame) -> int:
    """The least count that at most FREQUENT words and pairs reach, in steps of a sixteenth of a doubling."""
    step = F.floor(16 * F.log2("n")).alias("step")
    counts = vocabulary.select(step).unionByName(pairs.select(step)).groupBy("step").count().orderBy(F.desc("step")).collect()
    total, least = 0, 1 + max((r["step"] for r in counts), default=0)
    for r in counts:
        total += r["count"]
        if total > FREQUENT:
            break
        least = r["step"]
    return int(np.ceil(2 ** (least / 16)))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text under a model of the training documents.

    Returns `document` (the whole input row), `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, `base_score` (add-half unigram model) and
    `score` (this model), both as log10 of the text's probability.  Perplexity is
    10 ** (-score / n_tokens).  A NULL or empty text is one end token.
    """
    spark = docs.sparkSession
    vocabulary, pairs, totals = train(training)
    found, least = factors(vocabulary, pairs, totals), frequent_from(vocabulary, pairs)
    top = found.where(F.col("n") >= least).toArrow().sort_by("key")
    table = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("key", "known", "base", "score")))

    def look_up(part: Texts):
        known = table.value[0]
        row, token, context = tokens(part)
        key = np.r_[token, pair_keys(token, context)]
        place = np.minimum(np.searchsorted(known, key), max(0, len(known) - 1))
        return row, key, place, known[place] == key if len(known) else np.zeros(len(key), bool)

    @F.arrow_udf("struct<n_tokens:bigint,known:double,base:double,score:double>")
    def common(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            row, _, place, hit = look_up(part)
            rows = np.r_[row, row][hit]
            out.append((np.bincount(row, minlength=len(part)), *(np.bincount(rows, v[place[hit]], minlength=len(part)).astype(float) for v in table.value[1:])))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["n_tokens", "known", "base", "score"])

    @F.arrow_udf("array<bigint>")
    def others(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            row, key, _, hit = look_up(part)
            rows, keys = np.r_[row, row][~hit], key[~hit]
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(len(part) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys[order])))
        return pa.concat_arrays(out)

    key = text_key(F.col("text"))
    rare = docs.select("doc_id", key.alias("text_key"), F.explode(others(F.col("text"))).alias("key"))
    added = rare.join(found.where(F.col("n") < least), "key").groupBy(F.col("doc_id").alias("rare_id"), F.col("text_key").alias("rare_key")).agg(
        *(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    copies = docs.select(F.col("doc_id").alias("rare_id"), key.alias("rare_key")).groupBy("rare_id", "rare_key").agg(F.count("*").alias("copies"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    added = added.join(copies.toDF("copy_id", "copy_key", "copies"), same("rare_id", "copy_id") & (F.col("rare_key") == F.col("copy_key")))

    scored = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), key.alias("row_key"), common(F.col("text")).alias("s"))
    joined = scored.join(added, same("row_id", "rare_id") & (F.col("row_key") == F.col("rare_key")), "left")
    plus = lambda c, unknown: F.col(f"s.{c}") + F.coalesce(F.col(f"rare_{c}") / F.col("copies"), F.lit(0.0)) + F.col("s.n_tokens") * float(unknown)
    return joined.select("document", "s.n_tokens", F.round(plus("known", 0)).cast("long").alias("n_known"), F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
                         plus("base", np.log10(0.5 / (totals["tokens"] + 0.5 * (totals["words"] + 1)))).alias("base_score"), plus("score", np.log10(totals["unknown"])).alias("score"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of doc_id; a NULL id counts as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(True))


def language_report(spark: SparkSession, store: str) -> DataFrame:
    """Log-probability of every document under a model of the four fifths that are not held out."""
    docs = documents(spark, store).select("doc_id", "text")
    return score_texts(docs, docs.where(~held_out())).select("document.*", "n_tokens", "n_known", "train_tokens", "base_score", "score").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
