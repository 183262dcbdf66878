"""Secrets in texts, found with a trigram index over the documents.

Each rule is a regular expression.  The trigrams that any of its matches must
contain make a Boolean query: an OR of sets that must be present together.
The index has a posting for each document and needed trigram; postings are
intersected per document, and only documents that satisfy a rule's query are
searched with its expression.  Rules without such trigrams search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.corpus import cut_lineage, documents, text_key


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `min_chars` code points."""
    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh(?:p|o|u|s|r)_[A-Za-z0-9]{36}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains whole; empty if a match may have none."""
    def flushed(ways):
        return [(grams | {tail[i:i + 3] for i in range(len(tail) - 2)}, "") for grams, tail in ways]

    def extend(ways, items):
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                ways = [(grams, tail + chr(value).lower()) for grams, tail in ways]
            elif name == "SUBPATTERN":
                ways = extend(ways, value[3])
            elif name == "BRANCH":
                ways = [way for branch in value[1] for way in extend(ways, branch)]
            elif name == "MAX_REPEAT" and value[1] == 1:
                ways = extend(ways, value[2]) + ([] if value[0] else ways)
            elif name == "MAX_REPEAT" and value[0]:
                ways = flushed(extend(ways, value[2]))
            else:
                ways = flushed(ways)
        return ways

    sets = {frozenset(grams) for grams, _ in flushed(extend([(frozenset(), "")], _parser.parse(pattern)))}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: doc_id, text_key and trigram, for each of the given (lower-case) trigrams that a text contains."""
    lowered = F.lower("text")
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(F.array_compact(F.array(
        *(F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in trigrams)))).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """doc_id, text_key and the numbers of the rules whose trigram query the document's postings satisfy."""
    found = postings.groupBy("doc_id", "text_key").agg(F.collect_set("trigram").alias("found"))
    holds = lambda query: F.exists(F.array(*(F.array(*map(F.lit, sorted(s))) for s in query)),
                                   lambda need: F.size(F.array_except(need, F.col("found"))) == 0)
    rules = F.array_compact(F.array(*(F.when(holds(q), F.lit(k)) for k, q in queries.items())))
    return found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), rules.alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets: doc_id, text_key, rule (its number), kind, start and end (code points, end exclusive).

    Matches of a rule are leftmost and do not overlap; those of different rules
    may.  NULL and empty texts have none.  Repeated rows count once.
    """
    queries = {k: trigram_query(r.pattern) for k, r in enumerate(rules)}
    narrow = {k: q for k, q in queries.items() if q}
    wide = [k for k in queries if k not in narrow]
    postings = trigram_postings(docs, sorted({t for q in narrow.values() for s in q for t in s}))
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    joined = keyed.join(candidates(postings, narrow), F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    scanned = F.array_compact(F.array(*(F.when(F.col("text").rlike(rules[k].pattern), F.lit(k)) for k in wide))) if wide else F.array().cast("array<int>")
    chosen = (joined.withColumn("rules", F.concat(F.coalesce("rules", F.array().cast("array<int>")), scanned))
              .where(F.size("rules") > 0).select("doc_id", "text_key", "text", "rules").dropDuplicates(["doc_id", "text_key"]))

    searched = chosen.select("doc_id", "text_key", "text", F.explode("rules").alias("rule"))

    def per_rule(make) -> Column:
        out = F.when(F.col("rule") == 0, make(rules[0]))
        for k, r in enumerate(rules[1:], 1):
            out = out.when(F.col("rule") == k, make(r))
        return out

    # A text is the gaps between matches and the matches in turn, so their lengths give every position.
    pieces = searched.select("doc_id", "text_key", "rule", F.posexplode(F.arrays_zip(
        per_rule(lambda r: F.transform(F.split("text", r.pattern, -1), F.char_length)).alias("gap"),
        per_rule(lambda r: F.transform(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)), F.char_length)).alias("match"),
        per_rule(lambda r: F.transform(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)), F.char_length)).alias("part"))
    ).alias("at", "piece")).select("doc_id", "text_key", "rule", "at", "piece.*").where("match is not null")
    upto = Window.partitionBy("doc_id", "text_key", "rule").orderBy("at")
    end = F.sum(F.col("gap") + F.col("match")).over(upto)
    least = F.element_at(F.array(*(F.lit(r.min_chars) for r in rules)), F.col("rule") + 1)
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), F.col("rule") + 1)
    return pieces.withColumn("end", end).where(F.col("part") >= least).select(
        "doc_id", "text_key", "rule", kind.alias("kind"), (F.col("end") - F.col("match")).alias("start"), "end")


def secret_report(spark: SparkSession, store: str) -> DataFrame:
    """Per document: assigned passwords and keys, cloud access keys, hexadecimal keys, and the spans of all secrets."""
    docs = documents(spark, store).select("doc_id", "text")
    spans = cut_lineage(find_secrets(docs))
    base = [r.kind for r in RULES[:3]]
    listed = lambda rows: F.array_join(F.transform(F.array_sort(rows), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    row = F.struct("start", "rule", "kind", "end")
    per_document = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in base),
        listed(F.collect_list(F.when(F.col("rule") < len(base), row))).alias("base"), listed(F.collect_list(row)).alias("spans"))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    joined = rows.join(per_document, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    return joined.select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in base),
                         F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
