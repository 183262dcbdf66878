"""Groups of near-identical documents: MinHash bands for candidates, odd sketches to screen them, full sets to confirm.

A document is its set of two-word shingles.  200 MinHash samples form 40 bands
of five; two sets of similarity 0.8 agree on some band except once in ten
million.  The same samples are folded into an odd sketch (Mitzenmacher, Pagh
and Pham, 2014): each flips one of 512 bits, so the bits that differ between
two sketches count the samples that differ, which tells high similarities
apart.  Pairs that pass are confirmed on the whole sets.

Equal sets form one class first, and only its representative is compared.  In
a bucket, members are compared with its first one, then with members picked at
random from other groups; only those that this leaves outside are compared with
all the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import broadcast_if_small, cut_lineage, documents, salted_join, stored, text_key
from paddock.llm.words import Texts, mix, slices, words

SHINGLE_WORDS = 2
MIN_PERCENT = 80
BANDS, ROWS = 40, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
RANDOM_ROUNDS = 2
# Steps of contraction before more pairs are sought; pairs whose link they do not show yet are compared needlessly, no more.
KNOWN_STEPS = 2
# Classes whose texts are compared together, and the shingles of a text from which on a block holds fewer.
BLOCK_CLASSES, BLOCK_SHINGLES = 256, 4096
# Bits that may differ: those of a pair at the least similarity whose differing samples exceed the mean by five deviations.
DIFFERING = 2 * (SAMPLES * 0.2 + 5 * math.sqrt(SAMPLES * 0.2 * 0.8))
SKETCH_RADIUS = math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * DIFFERING / SKETCH_BITS)) + 12)
FACTORS = np.random.default_rng(41).integers(1, 1 << 63, (2, SAMPLES), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts of a slice, sorted in each text, and where each text begins (one more than texts)."""
    found = words(texts.lowered())
    at, hashes = found.windows(width)
    n = np.diff(found.first)
    short = np.flatnonzero((n > 0) & (n < width))
    whole = np.array([np.bitwise_xor.reduce(mix(found.hash[found.first[i]:found.first[i + 1]] + np.arange(n[i], dtype=np.uint64))) for i in short], np.uint64)
    row, hashes = np.r_[found.row[at], short], np.r_[hashes, whole]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][:len(row)]
    return hashes[fresh], np.searchsorted(row[fresh], np.arange(len(texts) + 1))


def sketches(texts: Texts, width: int) -> dict[str, np.ndarray]:
    """Size, a 128-bit digest, band hashes and odd sketch of each text's shingle set."""
    hashes, first = shingle_sets(texts, width)
    size = np.diff(first)
    some = np.flatnonzero(size)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    odd = np.zeros((len(texts), SKETCH_BITS), bool)
    digest = np.zeros((2, len(texts)), np.uint64)
    if len(some):
        digest[0, some] = np.add.reduceat(mix(hashes), first[some])
        digest[1, some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), first[some])
        for k in range(SAMPLES):
            least = mix(np.minimum.reduceat(hashes * FACTORS[0, k] + FACTORS[1, k], first[some]) + np.uint64(k))
            bands[some, k // ROWS] = mix(bands[some, k // ROWS] + least)
            odd[some, (least % np.uint64(SKETCH_BITS)).astype(np.int64)] ^= True
    return {"n_shingles": size, "digest_a": digest[0].view(np.int64), "digest_b": digest[1].view(np.int64), "bands": bands.view(np.int64),
            "odd": np.packbits(odd, axis=1).view(np.int64)}


def sketch(text: Column, width: int) -> Column:
    @F.arrow_udf("struct<n_shingles:bigint,digest_a:bigint,digest_b:bigint,bands:array<bigint>,odd:array<bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        parts = [sketches(part, width) for part in slices(texts)]
        columns = []
        for name in parts[0]:
            values = np.concatenate([p[name] for p in parts])
            columns.append(pa.array(values) if values.ndim == 1 else pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel())))
        return pa.StructArray.from_arrays(columns, list(parts[0]))

    return run(text)


def similar_in_blocks(rows: pa.Table, width: int, min_percent: int) -> pa.RecordBatch:
    """The pairs (node, one of its others) of whole blocks whose full shingle sets are similar enough."""
    hashes, sizes = [], []
    for part in slices(rows["text"]):
        found, first = shingle_sets(part, width)
        hashes.append(found)
        sizes.append(np.diff(first))
    hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
    first = np.r_[0, np.cumsum(sizes)]
    block, node = rows["block"].to_numpy(), rows["node"].to_numpy()
    others = rows["others"].combine_chunks()
    cuts, other = np.r_[0, np.cumsum(others.value_lengths().to_numpy())], others.flatten().to_numpy()
    ids, rank = np.unique(node, return_inverse=True)
    start = np.cumsum(np.r_[0, block[1:] != block[:-1]]) * len(ids)
    place = np.searchsorted(start + rank, np.repeat(start, np.diff(cuts)) + np.searchsorted(ids, other))

    u, v = [], []
    for i in np.flatnonzero(np.diff(cuts)):
        own, met = hashes[first[i]:first[i + 1]], place[cuts[i]:cuts[i + 1]]
        met = met[100 * np.minimum(sizes[met], len(own)) >= min_percent * np.maximum(sizes[met], len(own))]
        if len(met):
            theirs = np.concatenate([hashes[first[j]:first[j + 1]] for j in met])
            shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(shared, np.r_[0, np.cumsum(sizes[met])[:-1]], dtype=np.int64)
            met = met[100 * common >= min_percent * (len(own) + sizes[met] - common)]
            u.append(np.repeat(node[i], len(met)))
            v.append(node[met])
    none = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u or none)), pa.array(np.concatenate(v or none))], ["u", "v"])


def sketches_near(a: str, b: str) -> Column:
    """The odd sketches leave the least similarity possible."""
    bits = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64))
    return bits <= SKETCH_RADIUS


def contract(links: DataFrame, steps: int | None = None) -> DataFrame:
    """Links u, v from each linked node to smaller nodes of its group; without `steps`, to the smallest alone.

    Alternates large-star and small-star steps (Kiveris et al., 2014), each a
    minimum per node and a join.  They keep every group connected, so after a few
    `steps` the links still tell which nodes surely belong together, and more
    links may be added before contracting again.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            both = edges.union(edges.select("v", "u"))
        else:
            both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = salted_join(both, least, ["u"], F.xxhash64("v"))
        if large:
            return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()

    edges, before, done = links.toDF("u", "v"), None, 0
    while True:
        edges = stored(star(star(edges, True), False))
        done += 1
        if done == steps:
            return edges
        if steps is None:
            now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
            if now == before or not now[0]:
                return edges
            before = now


def smallest(links: DataFrame) -> DataFrame:
    """The smallest node that each node of contracted links points to: columns node and component."""
    return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def comparison_blocks(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """A block for each class (class_id, block): classes of one block are often compared with the same others.

    The largest bucket of a class is its home.  A home is cut into blocks of
    about BLOCK_CLASSES classes, fewer where texts are long.
    """
    homes = placed.groupBy("class_id").agg(F.max(F.struct("n", "bucket")).alias("home")).join(sets.select("class_id", "n_shingles"), "class_id")
    parts = F.ceil(F.log2(F.col("home.n") * F.greatest(F.lit(1.0), F.col("n_shingles") / BLOCK_SHINGLES) / BLOCK_CLASSES))
    parts = F.greatest(F.lit(0), parts).cast("int")
    return homes.select("class_id", F.xxhash64("home.bucket", parts, F.pmod(F.xxhash64("class_id"), F.pow(F.lit(2), parts).cast("long"))).alias("block"))


def screened(pairs: DataFrame, odd: DataFrame) -> DataFrame:
    """The pairs (u, v) whose odd sketches are near."""
    return pairs.join(odd.toDF("u", "odd_u"), "u").join(odd.toDF("v", "odd_v"), "v").where(sketches_near("odd_u", "odd_v")).select("u", "v")


def confirmed(pairs: DataFrame, blocks: DataFrame, sets: DataFrame, docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """The pairs (u, v) of representatives whose full sets are similar enough.

    Pairs of the same two blocks are compared together, so a text travels once
    for each block it meets, not once for each pair.
    """
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch]).combine_chunks()
            last = int(np.searchsorted(rows["block"].to_numpy(), rows["block"][-1].as_py())) if len(rows) else 0
            if last:
                yield similar_in_blocks(rows.slice(0, last), width, min_percent)
            rest = rows.slice(last).to_batches()
        if rest:
            yield similar_in_blocks(pa.Table.from_batches(rest).combine_chunks(), width, min_percent)

    met = pairs.join(blocks.toDF("u", "block_u"), "u").join(blocks.toDF("v", "block_v"), "v").select(F.xxhash64("block_u", "block_v").alias("block"), "u", "v")
    listed = cut_lineage(met.select("block", F.col("u").alias("node"), "v").union(met.select("block", "v", F.lit(None).cast("long")))
                         .groupBy("block", "node").agg(F.collect_list("v").alias("others")))
    needed = cut_lineage(listed.select(F.col("node").alias("class_id")).distinct().join(sets.select("class_id", "text_key"), "class_id"))
    texts = (docs.select(F.col("doc_id").alias("class_id"), text_key(F.col("text")).alias("text_key"), "text")
             .join(broadcast_if_small(needed, 16), ["class_id", "text_key"]).dropDuplicates(["class_id"]).select(F.col("class_id").alias("node"), "text"))
    rows = listed.join(texts, "node").select("block", "node", "others", "text").repartition("block").sortWithinPartitions("block", "node")
    return cut_lineage(rows.mapInArrow(similar, "u long, v long"))


def near_copy_groups(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Columns doc_id, text_key, n_shingles and component_id for each row of docs; documents are linked as in `group_near_copies`."""
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), sketch(F.col("text"), width).alias("s"))
    sketched = cut_lineage(keyed.select("doc_id", "text_key", "s.*"))
    set_key = ["n_shingles", "digest_a", "digest_b"]
    sets = cut_lineage(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*set_key).agg(
        F.min("doc_id").alias("class_id"), F.min_by(F.struct("text_key", "bands", "odd"), F.struct("doc_id", "text_key")).alias("s")).select(*set_key, "class_id", "s.*"))

    members = sets.select("class_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("class_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    placed = cut_lineage(salted_join(members, buckets, ["bucket"], F.xxhash64("class_id")))
    odd = sets.select("class_id", "odd")
    small_odd = broadcast_if_small(odd, SKETCH_BITS // 8 + 8)
    blocks = broadcast_if_small(cut_lineage(comparison_blocks(placed, sets)), 16)

    def similar(pairs: DataFrame) -> DataFrame:
        return confirmed(pairs, blocks, sets, docs, width, min_percent)

    led = placed.where("class_id != leader").select(F.col("class_id").alias("u"), F.col("leader").alias("v")).distinct()
    links = contract(similar(screened(led, small_odd)), KNOWN_STEPS)

    def by_group() -> DataFrame:
        groups = smallest(links)
        own = placed.where("n > 2").join(groups.toDF("class_id", "own"), "class_id", "left")
        return own.join(groups.toDF("leader", "first"), "leader", "left").select(
            "bucket", "class_id", "leader", F.coalesce("own", "class_id").alias("own"), F.coalesce("first", "leader").alias("first"))

    # Each bucket picks a member at random for the members of other groups to meet: about a dozen for each, over all buckets.
    for seed in range(RANDOM_ROUNDS):
        grouped = by_group()
        picks = grouped.groupBy("bucket").agg(F.max_by(F.struct(F.col("class_id").alias("v"), F.col("own").alias("own_v")), F.xxhash64("class_id", "bucket", F.lit(seed))).alias("pick"))
        met = salted_join(grouped, picks, ["bucket"], F.xxhash64("class_id")).where("own != pick.own_v").select(F.col("class_id").alias("u"), "pick.v").distinct()
        more = similar(screened(met, small_odd))
        if more.isEmpty():
            break
        links = contract(links.union(more), KNOWN_STEPS)

    # Members still outside their leader's group may link with any other of the bucket.
    grouped = by_group()
    outside = grouped.where("own != first").join(odd, "class_id").select("bucket", F.col("class_id").alias("u"), F.col("own").alias("own_u"), F.col("odd").alias("odd_u"))
    others = grouped.where("class_id != leader").join(outside.select("bucket").distinct(), "bucket").join(odd, "class_id").select(
        "bucket", F.col("class_id").alias("v"), F.col("own").alias("own_v"), F.col("odd").alias("odd_v"))
    rest = outside.join(others, "bucket").where((F.col("own_u") != F.col("own_v")) & sketches_near("odd_u", "odd_v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    groups = smallest(contract(links.union(similar(rest))))

    ids = sets.select(*set_key, "class_id").join(groups.toDF("class_id", "component"), "class_id", "left").select(
        *set_key, F.coalesce("component", "class_id").alias("component"))
    return salted_join(sketched, ids, set_key, F.xxhash64("doc_id", "text_key"), "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def group_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Link documents whose shingle sets overlap by at least `min_percent` of their union, and name each group by its smallest doc_id.

    `min_percent` is 80 or more.  Returns `document` (the whole input row),
    `n_shingles` and `component_id`.  A text of fewer than `width` words is one
    shingle; a NULL or empty text links with nothing, nor does a row without doc_id
    (component_id NULL).  Rows that share a doc_id share its group.
    """
    found = near_copy_groups(docs, width, min_percent).groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.min("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), text_key(F.col("text")).alias("row_key"))
    return rows.join(found, F.col("row_id").eqNullSafe(F.col("found_id")) & (F.col("row_key") == F.col("found_key")), "left").select(
        "document", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of docs without near copies: of each group of `group_near_copies`, the document with the smallest doc_id stays.

    Rows without a word or without doc_id all stay.  Of rows that repeat both id
    and text one stays; other texts under the id of a kept document stay too.
    Whole documents are shuffled once: groups are settled on ids alone.
    """
    comparable = F.col("doc_id").isNotNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    first = near_copy_groups(docs, width, min_percent).where("n_shingles > 0 and doc_id = component_id").select(
        F.col("doc_id").alias("row_id"), "text_key").distinct()
    rows = docs.where(comparable).select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), text_key(F.col("text")).alias("text_key"))
    kept = rows.dropDuplicates(["row_id", "text_key"]).join(first, ["row_id", "text_key"], "left_semi")
    return kept.select("document.*").unionByName(docs.where(~comparable))


def near_copy_report(spark: SparkSession, store: str) -> DataFrame:
    """Per document: shingles, its group, and whether it is the one that stays."""
    return near_copy_groups(documents(spark, store).select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
