"""Benchmark items that leaked into documents.

A benchmark item of n words is compared with windows of n words, by a 64-bit
SimHash of their five-word shingles.  Fingerprints are cut into blocks, one
more than the bits that may differ, so two fingerprints within that radius
agree on at least one block: an equi-join on blocks finds all of them.  Pairs
within the radius are confirmed by the weighted similarity of their shingles.

Windows are laid only where a document shares a shingle with an item.  A window
similar enough to an item shares a long enough run of shingles with it that
every `stride`-th shingle of the document suffices to meet the run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import bound, cut_lineage, documents, text_key

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 20
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
LANES = 0x0001000100010001


def word_list(text: Column) -> Column:
    """Words in lower case, without ASCII punctuation."""
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def shingles(words: Column, stride: int = 1) -> Column:
    """Hashes of every stride-th shingle of an array of words."""
    return bound(words, lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS, F.lit(stride)),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))))


def safe_stride(fewest: int) -> int:
    """Length of the run of shared shingles in any pair at the least similarity, for items of `fewest` shingles or more.

    At 0.8 at most a ninth of an item's shingles are missing, and each changed
    word inside it costs four or more.
    """
    return max(1, fewest if fewest < 9 else 32 * fewest // (fewest + 36))


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds `fingerprint` to a table with `grams`: each bit is the majority among the shingles' hashes.

    Sixteen sums count the 64 bits, four to a sum.
    """
    sums = windows.select(*keys, F.explode("grams").alias("gram")).groupBy(*keys).agg(F.count("*").alias("n"), *(
        F.sum(F.shiftrightunsigned("gram", k).bitwiseAND(F.lit(LANES))).alias(f"s{k}") for k in range(16)))
    bits = [F.when(2 * F.shiftrightunsigned(f"s{k}", 16 * lane).bitwiseAND(F.lit(0xFFFF)) > F.col("n"), F.shiftleft(F.lit(1).cast("long"), 16 * lane + k))
            .otherwise(F.lit(0).cast("long")) for k in range(16) for lane in range(4)]
    merged = bits[0]
    for b in bits[1:]:
        merged = merged.bitwiseOR(b)
    return windows.join(sums.select(*keys, merged.alias("fingerprint")), keys)


def blocks(fingerprint: Column) -> Column:
    """RADIUS + 1 disjoint blocks that cover the 64 bits, each with its number."""
    cuts = [round(64 * k / (RADIUS + 1)) for k in range(RADIUS + 2)]
    return F.array(*(F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * 64 + k
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def counted(grams: Column) -> Column:
    """Distinct values for repeated shingles, so that set operations compare multisets."""
    return bound(F.sort_array(grams), lambda ordered: F.transform(ordered, lambda g, i: F.xxhash64(g, i - F.array_position(ordered, g))))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, word for word or nearly.

    docs has doc_id and text, items has item_id and text.  Returns doc_id,
    text_key, item_id, `similarity` (of the best window; shingles weigh by how
    often they occur) and `start` (its first word).  Items with fewer than five
    words and NULL texts match nothing; repeated rows count once.
    """
    listed = items.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS).distinct()
    listed = cut_lineage(listed.select("item_id", F.size("words").alias("n_words"), F.xxhash64("words").alias("item_key"), shingles(F.col("words")).alias("grams")))
    fewest = listed.agg(F.min(F.size("grams"))).first()[0] or 1
    anchors = listed.select("n_words", F.posexplode("grams").alias("place", "gram")).distinct()

    stride = safe_stride(fewest)
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), word_list(F.col("text")).alias("words"))
    sampled = keyed.select("doc_id", "text_key", F.size("words").alias("size"), F.posexplode(shingles(F.col("words"), stride)).alias("at", "gram"))
    start = F.greatest(F.lit(0), F.least(F.col("at") * stride - F.col("place"), F.col("size") - F.col("n_words")))
    places = sampled.join(anchors, "gram").groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.collect_set(F.struct(start.alias("start"), "n_words")).alias("places"))

    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    texts = rows.join(places, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))).select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "doc_id", "text_key", shingles(word_list(F.col("text"))).alias("all"), "places")
    windows = texts.dropDuplicates(["id", "text_key"]).select("id", "doc_id", "text_key", "all", F.explode("places").alias("place")).select(
        "id", "doc_id", "text_key", "place.*", F.slice("all", F.col("place.start") + 1, F.col("place.n_words") - SHINGLE_WORDS + 1).alias("grams"))
    windows = fingerprints(cut_lineage(windows), ["id", "text_key", "start", "n_words"])
    known = fingerprints(listed, ["item_id", "item_key"]).select("item_id", "n_words", F.col("grams").alias("item_grams"), F.col("fingerprint").alias("item_fingerprint"))

    near = (windows.withColumn("block", F.explode(blocks(F.col("fingerprint"))))
            .join(known.withColumn("block", F.explode(blocks(F.col("item_fingerprint")))), ["n_words", "block"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS))
    common = F.size(F.array_intersect(counted(F.col("grams")), counted(F.col("item_grams"))))
    similarity = common / (F.size("grams") + F.size("item_grams") - common)
    return (near.withColumn("similarity", similarity).where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("id", "text_key", "item_id").agg(F.first("doc_id").alias("doc_id"), F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start"))).alias("best"))
            .select("doc_id", "text_key", "item_id", "best.*"))


def benchmark_items(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "benchmark.parquet"))


def leak_report(spark: SparkSession, store: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, the similarity and the place."""
    return find_leaks(documents(spark, store).select("doc_id", "text"), benchmark_items(spark, store)).drop("text_key")
