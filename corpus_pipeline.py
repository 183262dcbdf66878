"""Preparation of a text corpus for training: filter, de-duplicate, decontaminate, pack.

STAGES are applied in order to the table `documents` of a store.  Each takes
(spark, docs, store) and returns a DataFrame; all but the last keep the columns
of documents.  Between stages the documents are written as Parquet, so a lost
executor never costs more than its stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.benchmarks import benchmark_items, find_leaks
from paddock.llm.corpus import documents, text_key
from paddock.llm.lines import drop_shared_lines
from paddock.llm.near_copies import without_near_copies
from paddock.llm.packing import TOKENIZER_FILE, packed_documents
from paddock.llm.toxicity import TOXIC_SCORE, read_labels, score_toxicity
from paddock.session import fresh_dir

NEAR_COPY_WORDS = 5


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of docs, taken from `document`, with another text; n_chars follows it."""
    new = {"text": F.when(F.col("document.text").isNotNull(), text), "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "int"))}
    return [new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that score below TOXIC_SCORE, by a classifier trained on the labelled ones."""
    return score_toxicity(docs, read_labels(spark, store)).where(F.col("score") < TOXIC_SCORE).select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return drop_shared_lines(docs).select(*with_text(docs, F.col("kept_text")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent; empty ones and those without an id stay."""
    return without_near_copies(docs, NEAR_COPY_WORDS)


def drop_leaked(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark_items(spark, store)).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), text_key(F.col("text")).alias("row_key"))
    return rows.join(leaks, F.col("row_id").eqNullSafe(F.col("leak_id")) & (F.col("row_key") == F.col("leak_key")), "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in training sequences of 4096 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line de-duplication", drop_common_lines),
    ("near-copy de-duplication", keep_one_copy),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """Apply STAGES to the documents of a store; each result is stored in the shared folder and read again."""
    docs = documents(spark, store)
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, "corpus", str(number))
        stage(spark, docs, store).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
