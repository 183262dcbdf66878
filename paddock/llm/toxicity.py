"""Toxicity scores from averaged subword vectors and a softmax.

A text is the average of vectors of its words' character n-grams, each word
taken with a space before and after it; a linear layer and a softmax turn the
average into a probability.  Vectors and layer are trained together in numpy.
A misspelt word shares most n-grams with words seen in training, so it lands
near them.  Texts are scored where they lie, from one number per n-gram bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import documents
from paddock.llm.words import IS_SPACE, Texts, mix, slices

NGRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
TRAINING_ROWS = 4_000
EPOCHS = 10
LEAST_DOCUMENTS = 3
DAMPING = 1e-3
TOXIC_SCORE = 0.7


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram inside a word or touching one space at its ends."""
    size = len(texts.data) + 2 * len(texts)
    data = np.full(size, 0x20, np.uint64)
    row_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    lowered = texts.lowered().data
    data[np.arange(len(lowered)) + 2 * row_of + 1] = np.where(IS_SPACE[lowered], 0x20, lowered)
    row_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets) + 2)
    spaces = np.r_[0, np.cumsum(data == 0x20)]
    rows, buckets = [], []
    gram = data.copy()
    for n in range(2, max(NGRAMS) + 1):
        gram = gram[:size - n + 1] | (data[n - 1:] << np.uint64(8 * (n - 1))) if size >= n else gram[:0]
        if n in NGRAMS and size >= n:
            at = np.flatnonzero(spaces[n - 1:size] == spaces[1:size - n + 2])
            rows.append(row_of[at])
            buckets.append((mix(gram[at] * np.uint64(8) + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int64))
    return np.concatenate(rows) if rows else np.zeros(0, int), np.concatenate(buckets) if buckets else np.zeros(0, int)


def bags(text: Column) -> Column:
    """Distinct buckets of each text and how often each occurs: what training needs of a text."""
    @F.arrow_udf("struct<buckets:array<int>,counts:array<int>>")
    def run(texts: pa.Array) -> pa.Array:
        found, counts = [], []
        for part in slices(texts, 1 << 18):
            row, bucket = subwords(part)
            key, count = np.unique(row * BUCKETS + bucket, return_counts=True)
            first = np.searchsorted(key, np.arange(len(part) + 1) * BUCKETS)
            for a, b in zip(first[:-1], first[1:]):
                found.append((key[a:b] % BUCKETS).astype(np.int32))
                counts.append(count[a:b].astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["buckets", "counts"])

    return run(text)


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 30.0,
          batch: int = 32, seed: int = 7) -> tuple[np.ndarray, float]:
    """Log-odds of label 1 per bucket, and their constant, after joint training of vectors and softmax layer.

    A sample is its buckets and their counts.  Buckets found in fewer than
    LEAST_DOCUMENTS samples are left out; the others weigh by the logarithm of
    their rarity.  Adagrad scales the steps of each vector.  Vectors start at
    zero, and DAMPING keeps the steps of rarely seen ones short, so rare insults
    count without single documents being learnt by heart.
    """
    rng = np.random.default_rng(seed)
    spread = sum((np.bincount(b, minlength=BUCKETS) for b, _ in samples), np.zeros(BUCKETS, np.int64))
    rarity = np.where(spread >= LEAST_DOCUMENTS, np.log((1 + len(samples)) / (1 + spread)), 0).astype(np.float32)
    samples = [(b[rarity[b] > 0], (rarity[b] * (n / max(1, n.sum())))[rarity[b] > 0].astype(np.float32)) for b, n in samples]
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    seen = np.full(BUCKETS, DAMPING, np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    layer[:] = rng.uniform(-1, 1, layer.shape)
    layer_seen = np.full(layer.shape, 1e-2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(samples))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            bucket = np.concatenate([samples[i][0] for i in rows])
            share = np.concatenate([samples[i][1] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(samples[i][0]) for i in rows])
            means = np.stack([np.bincount(row, vectors[bucket, d] * share, minlength=len(rows)) for d in range(DIMENSIONS)], 1)
            logits = means @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            back = (error @ layer.T).astype(np.float32)
            own, place = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(place, back[row, d] * share, minlength=len(own)) for d in range(DIMENSIONS)], 1)
            seen[own] += (slope ** 2).mean(1)
            vectors[own] -= (step * slope / np.sqrt(seen[own])[:, None]).astype(np.float32) * 0.1
            slope = means.T @ error / len(rows)
            layer_seen += slope ** 2
            layer -= (step * slope / np.sqrt(layer_seen)).astype(np.float32) * 0.1
            bias -= (0.1 * step * error.mean(0)).astype(np.float32)
    return (rarity * (vectors @ (layer[:, 1] - layer[:, 0]))).astype(np.float32), float(bias[1] - bias[0])


def training_rows(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, float]:
    """Ids and labels of at most `rows` labelled documents, and by how much their log-odds of label 1 exceed those of all.

    Each label gets half of the rows, or what the other one leaves; within a
    label a hash of doc_id decides.
    """
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = docs.select("doc_id").join(marks, "doc_id")
    there = {int(r["toxic"]): r["count"] for r in marked.groupBy("toxic").count().collect()}
    clean, toxic = there.get(0, 0), there.get(1, 0)
    most = min(toxic, max(rows // 2, rows - clean)), min(clean, max(rows - rows // 2, rows - toxic))
    first = lambda label, n: marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    excess = float(np.log(most[0] / most[1]) - np.log(toxic / clean)) if clean and toxic else 0.0
    return first(1, most[0]).unionByName(first(0, most[1])), excess


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most `rows` labelled documents, up to half of them toxic; ids without a label are left out.

    One task trains on the sample, in the order of doc_id, so that a repeated
    task gives the same model; only the model reaches the driver.  The bound keeps
    the sample the same at every size of the corpus; the constant makes up for the
    share of toxic rows in it.  Without any usable row every text scores 0.5.
    """
    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, marks = [], []
        for batch in batches:
            parts = [np.split(x.flatten().to_numpy(), np.cumsum(x.value_lengths().to_numpy())[:-1]) for x in (batch["buckets"], batch["counts"])]
            samples += zip(*parts)
            marks.append(batch["toxic"].to_numpy())
        if samples:
            weights, constant = train(samples, np.concatenate(marks).astype(int))
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([constant])], ["weights", "constant"])

    chosen, excess = training_rows(docs, labels, rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", bags(F.col("text")).alias("bag"))
    found = (sample.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "bag.*").repartition(1).sortWithinPartitions("doc_id", F.xxhash64("buckets", "counts"))
             .select("toxic", "buckets", "counts").mapInArrow(model, "weights binary, constant double").first())
    if found is None:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(found["weights"], np.float32), found["constant"] - excess


def toxicity(text: Column, weights: np.ndarray, constant: float, spark: SparkSession) -> Column:
    """Probability that a text is toxic; the empty text (and NULL) scores by the constant alone."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            row, bucket = subwords(part)
            sums = np.bincount(row, shared.value[bucket], minlength=len(part))
            out.append(1 / (1 + np.exp(-constant - sums / np.maximum(1, np.bincount(row, minlength=len(part))))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return run(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """`document` (the whole input row) and `score`, from labelled rows of docs where `learn_from` holds."""
    weights, constant = fit(docs if learn_from is None else docs.where(learn_from), labels)
    return docs.select(F.struct("*").alias("document"), toxicity(F.col("text"), weights, constant, docs.sparkSession).alias("score"))


def held_out() -> Column:
    """A third of the documents, by a checksum of doc_id; a NULL id counts as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def read_labels(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "labels.parquet"))


def toxicity_report(spark: SparkSession, store: str) -> DataFrame:
    """Toxicity of every document, learnt from the two thirds that are not held out."""
    docs = documents(spark, store).select("doc_id", "text")
    scored = score_toxicity(docs, read_labels(spark, store), ~held_out())
    return scored.select("document.*", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
