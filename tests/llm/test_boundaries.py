"""Made-up texts on which one text, id or count could be taken for another."""

import os

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import benchmarks, packing, quality, tokens, toxicity


def test_phrases_do_not_run_on_into_the_next_text(table):
    rows = [(1, "He kept his notes of the whole long journey in a ship's log"), (2, " in which nobody else had ever been allowed to read.")]
    together = {r.doc_id: r.kept_text for r in quality.judge_documents(table(rows).coalesce(1)).select("document.doc_id", "kept_text").collect()}
    assert together == dict(rows)


def test_capitals_with_combining_marks_before_punctuation(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    texts = ["Z!İ,", "İ.", "Iİ; TARİHİ, ẞ!", "é, É."]
    got = [bytes(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(tokens.token_ids(F.col("t"), path)).collect()]
    assert got == [np.array(plain.encode(t, add_special_tokens=False).ids + [tokens.END_OF_TEXT], "<u4").tobytes() for t in texts]


def test_accented_words_and_a_full_cache_keep_their_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 16)
    ids = tokens.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    # made-up words, and a frequent one between them
    words = [w for k, c in enumerate("ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿÀÉÞŸẞªµ÷") for w in ("the", f"x{c}y{'abcdefg'[k % 7]}", f"{c}", f"{c}ON,")]
    encoded, encode = [], ids.encoded
    monkeypatch.setattr(ids, "encoded", lambda word: encoded.append(word) or encode(word))
    for word in words:
        assert ids[word.encode()] == np.array(ids.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word
    assert encoded.count(b"the") == 1


def test_a_missing_id_is_no_other_id(spark, table):
    item = " ".join(f"word{k}" for k in range(30))
    found = benchmarks.find_leaks(table([(None, item), (-1, item), (0, item)]), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert sorted((r.doc_id for r in found.collect()), key=str) == [-1, 0, None]


def test_frequent_subwords_keep_their_counts(spark):
    row = spark.createDataFrame([("ab " * 40000,)], "t string").select(toxicity.bags(F.col("t")).alias("c")).first().c
    assert max(row.counts) >= 40000
