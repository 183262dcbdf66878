"""Documents that are, or carry, a known licence text, found by canonical digests."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.corpus import documents
from paddock.llm.words import WORD_BASE, Texts, Words, covered, slices, stretch_hashes, stretches, words

# Whole texts of longer licences, without title and copyright lines: files named by licence identifier and form.
TEXTS_FOLDER = Path(__file__).parent / "license_texts"

# Licence identifiers and their whole texts: notices that stand alone, and short licences.
LICENSE_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
)

# Spellings that count as equal: each word on the left is read as the one on the right.
EQUAL_SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("organisation", "organization"),
                   ("favour", "favor"), ("acknowledgement", "acknowledgment"), ("merchantibility", "merchantability"))

# Lines around a licence that are no terms: holders, titles, versions, addresses.
FURNITURE = re.compile(rb"""(?mx)^[^a-z0-9\n]*(?:
    (?:copyright|\(c\)|\xc2\xa9|all\ rights\ reserved)[^\n]*
    |(?:the\ )?(?:(?:new|modified|simplified)\ )?(?:[23]-clause\ )?(?:mit|isc|bsd|expat|apache|artistic|mozilla\ public|gnu\ free\ documentation|gnu\ (?:lesser\ |library\ )?general\ public)
        (?:\ [23]-clause)?(?:\ software)?\ licen[cs]e(?:[ ,]*\(\w+\))?(?:[ ,]*version\ [0-9.]+)?
    |version\ [0-9.]+,\ [^\n]{1,20}
    |https?://\S+
    |[0-9]+\ \w+\ (?:street|place|ave)\b[^\n]*
    |everyone\ is\ permitted\ to\ copy\ and\ distribute\ verbatim\ copies
    |of\ this\ licen[cs]e\ document,\ but\ changing\ it\ is\ not\ allowed
    )[^a-z0-9\n]*$""")

LETTERS = np.zeros(256, bool)
LETTERS[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
LETTERS[0x80:] = True


def word_flags(data: np.ndarray) -> np.ndarray:
    """Bytes of letters and digits; typographic quotes, dashes and signs (U+0080-U+00BF, U+2000-U+203F) are none."""
    flags = LETTERS[data]
    signs = np.flatnonzero((data == 0xC2) | ((data == 0xE2) & (np.r_[data[1:], 0] == 0x80)))
    for k in range(3):
        flags[signs[(data[signs] == 0xE2) | (k < 2)] + k] = False
    return flags


def canonical_words(texts: Texts) -> Words:
    """Words of lowered texts without punctuation, each hashed in one spelling."""
    found = words(texts, word_flags(texts.data))
    spelt = words_of([a for a, _ in EQUAL_SPELLINGS]), words_of([b for _, b in EQUAL_SPELLINGS])
    order = np.argsort(spelt[0])
    place = np.minimum(np.searchsorted(spelt[0][order], found.hash), len(order) - 1)
    found.hash = np.where(spelt[0][order][place] == found.hash, spelt[1][order][place], found.hash)
    return found


def words_of(spellings: list[str]) -> np.ndarray:
    return np.concatenate([words(part).hash for part in slices(pa.array(spellings))])


def furniture(texts: Texts) -> np.ndarray:
    """Byte ranges of FURNITURE in lowered texts; a text's first line is a line too, whatever the text before it ends with."""
    breaks = texts.offsets[1:-1]
    lines = np.insert(texts.data, breaks, 0x0A).tobytes()
    found = np.array([m.span() for m in FURNITURE.finditer(lines)], int).reshape(-1, 2)
    return found - np.searchsorted(breaks + np.arange(len(breaks)), found[:, :1])


def license_stretches(texts: Texts, opening: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of whole lines that begin with a known opening word (ascending) and have as many words as its licence.

    Returns the text number, the digest of the words, and whether nothing but
    furniture stands around them.  How lines are broken makes no difference.
    """
    texts = texts.lowered()
    found = canonical_words(texts)
    _, start, end = stretches(texts, np.flatnonzero(texts.data == 0x0A))
    first, last = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
    filled = last > first
    first, ends = first[filled], np.zeros(len(found.row) + 1, bool)
    ends[last[filled]] = True

    low, high = (np.searchsorted(opening, found.hash[first], side) for side in ("left", "right"))
    times = high - low
    known = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    first = np.repeat(first, times)
    last = first + length[known]
    fits = last <= len(found.row)
    first, last = first[fits], last[fits]
    fits = ends[last] & (found.row[first] == found.row[last - 1])
    first, last = first[fits], last[fits]

    around = furniture(texts)
    terms = np.r_[0, np.cumsum(~covered(len(texts.data), around[:, 0], around[:, 1] - around[:, 0])[found.start])]
    row = found.row[first]
    whole = terms[last] - terms[first] == terms[found.first[row + 1]] - terms[found.first[row]]
    return row, stretch_hashes(found.hash, first, last, WORD_BASE).view(np.int64), whole


def license_texts() -> list[tuple[str, str]]:
    """Identifier and text of every known licence and notice."""
    files = sorted(TEXTS_FOLDER.glob("*.txt"))
    names = [re.match(r"[^.]+(?:\.[0-9]+)?", f.name)[0] for f in files]
    return [*LICENSE_TEXTS, *zip(names, (f.read_text("utf-8") for f in files))]


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """license_id, first word, number of words and digest of each text; as many rows as texts."""
    rows = set()
    for name, text in license_texts() if texts is None else texts:
        for part in slices(pa.array([text])):
            found = canonical_words(part.lowered()).hash
            if len(found):
                digest = stretch_hashes(found, np.array([0]), np.array([len(found)]), WORD_BASE)
                rows.add((name, int(found[:1].view(np.int64)[0]), len(found), int(digest.view(np.int64)[0])))
    return spark.createDataFrame(sorted(rows), "license_id string, opening long, n_words long, digest long")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences whose whole text is a document, or stands in it on lines of its own.

    Texts are compared in a canonical form: words in lower case, without
    punctuation, each in one spelling.  `known` comes from known_licenses; its
    opening words and lengths go to every task, digests are joined.  A notice
    inside a sentence is no match.  Returns a row per document and licence:
    doc_id, license_id and `whole` (the document is the licence, but for titles
    and copyright lines).  NULL and empty texts match nothing.  Repeated rows are counted together.
    """
    shapes = known.select("opening", "n_words").distinct().toPandas()
    opening, length = shapes.opening.to_numpy(np.int64).view(np.uint64), shapes.n_words.to_numpy(np.int64)
    order = np.argsort(opening)
    opening, length = opening[order], length[order]

    @F.arrow_udf("array<struct<digest:bigint,whole:boolean>>")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            row, digest, whole = license_stretches(part, opening, length)
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(len(part) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([pa.array(digest[order]), pa.array(whole[order])], ["digest", "whole"])))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct([("digest", pa.int64()), ("whole", pa.bool_())])))

    runs = docs.select("doc_id", F.explode(run(F.col("text"))).alias("run")).select("doc_id", "run.*")
    return runs.join(F.broadcast(known), "digest").groupBy("doc_id", "license_id").agg(F.bool_or("whole").alias("whole"))


def license_report(spark: SparkSession, store: str) -> DataFrame:
    """Every document that carries a known licence text, with the licence."""
    return find_licenses(documents(spark, store).select("doc_id", "text"), known_licenses(spark))
