"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import bound, cut_lineage, documents, lower_ascii, salted_join, text_key

LINE_SPACE = " \t\n\x0b\x0c\r"


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose normalised form occurs in at least `min_documents` documents.

    A line's form is the line without white space at its ends, A-Z in lower
    case; forms shorter than `min_chars` code points never count.  Only hashes
    of lines are exploded and shuffled, once per document; the lines of a
    common form are found again by position, and each text is put together
    from the positions that stay.

    Every row is one document, so repeated rows count separately.  A NULL or
    empty text is one empty line.  Returns `document` (the whole input row,
    whatever its other columns are called), `kept_text`, `n_lines` (before
    dropping) and `n_dropped`.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    form = lambda line: lower_ascii(F.btrim(line, F.lit(LINE_SPACE)))
    hashes = F.transform(F.split(text, "\n", -1), lambda line: F.when(
        F.char_length(F.btrim(line, F.lit(LINE_SPACE))) >= min_chars, F.xxhash64(form(line))))
    hashed = cut_lineage(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), hashes.alias("hashes")))

    shared = (hashed.select(F.explode(F.array_distinct("hashes")).alias("line")).where("line is not null")
              .groupBy("line").count().where(F.col("count") >= min_documents).select("line"))
    occurrences = hashed.select("doc_id", "text_key", F.posexplode("hashes").alias("at", "line")).where("line is not null")
    drops = (salted_join(occurrences, shared, ["line"], F.xxhash64("doc_id", "text_key", "at"))
             .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("drops"))
             .select(F.col("doc_id").alias("drop_id"), F.col("text_key").alias("drop_key"), "drops"))

    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), text_key(F.col("text")).alias("row_key"))
    joined = rows.join(drops, F.col("row_id").eqNullSafe(F.col("drop_id")) & (F.col("row_key") == F.col("drop_key")), "left")
    text = F.coalesce(F.col("document.text"), F.lit(""))
    stay = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops"))
    kept = bound(F.split(text, "\n", -1), lambda lines: F.array_join(F.transform(stay(lines), lambda i: F.get(lines, i)), "\n"))
    return joined.select(
        "document", F.when(F.col("drops").isNull(), text).otherwise(kept).alias("kept_text"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"))


def shared_line_report(spark: SparkSession, store: str) -> DataFrame:
    """Per document: lines, lines dropped as shared by ten documents or more, and a digest of what stays."""
    docs = documents(spark, store).select("doc_id", "text")
    return drop_shared_lines(docs).select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM rows),
keyed AS (SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT row_id) >= 10)
SELECT any_value(doc_id) AS doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared ON keyed.key = shared.key GROUP BY row_id
"""
