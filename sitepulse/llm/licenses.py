"""Licence scan: look up canonical digests of whole texts and of their lines.

Texts are brought to a canonical form (case, punctuation, white space, titles,
copyright lines and equivalent spellings don't matter) and their digests joined
with those of known licences. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.license_texts import FULL_TEXTS, NAMES, STATEMENTS, complete_texts
from sitepulse.llm.tables import read_table

# Spellings that mean the same in a licence, as whole words of a canonical text.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "licencing": "licensing",
    "sublicence": "sublicense", "authorised": "authorized", "organisation": "organization",
    "organisations": "organizations", "recognised": "recognized", "modelled": "modeled",
    "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor", "fulfil": "fulfill",
    "wilful": "willful", "programme": "program", "http": "https", "ver": "version", "v": "version",
}


# Marks around words, also those that leave a copyright sign to be read.
_MARKS = r"[^\p{L}\p{N}\n]*+"
_MARKS_BEFORE_SIGN = r"[^\p{L}\p{N}\n(©]*+"
# Anywhere in a text, a copyright line has a sign or a year, as terms also have lines that start with the word.
_YEAR = r"[ \t\[<{(]*+(?:\d{4}|yyyy|year)"
_COPYRIGHT = rf"(?:portions )?(?:copyright[ \t:]*+(?:\(c\)|©|{_YEAR})|©|\(c\)(?:[ \t]*+copyright|{_YEAR}))"
# Lines above the terms: any copyright line, what follows it, and titles, which consist of these words alone.
_TITLE_WORDS = (
    r"the|mit|x11|expat|isc|\d?bsd|new|modified|revised|simplified|original|freebsd|zero|two|three|clause|zlib|libpng|apache"
    r"|mozilla|gnu|lesser|affero|general|public|creative|commons|legal|code|cc0|universal|software|licen[cs]e|version"
    r"|january|june|november|v?\d++(?:\.\d++)*+|https?://\S++")
_HEAD_LINE = (
    rf"(?:{_MARKS_BEFORE_SIGN}(?:portions )?(?:copyright(?![\p{{L}}\p{{N}}])|\(c\)|©)[^\n]*+"
    rf"|{_MARKS}(?:all rights reserved{_MARKS}|(?:(?:{_TITLE_WORDS})(?![\p{{L}}\p{{N}}]){_MARKS})++)?)\n")


def _trimmed(text: Column) -> Column:
    """The text without white space around it, so that its last line is never taken for one above the terms."""
    return F.btrim(text, F.lit(" \t\r\n"))


def canonical_digest(text: Column) -> Column:
    """Digest of a text's lower-case words without titles and copyright lines, spellings made equal; null without words."""
    plain = F.regexp_replace(F.lower(text), rf"(?m)^{_MARKS_BEFORE_SIGN}{_COPYRIGHT}[^\n]*+", "")
    plain = F.regexp_replace(_trimmed(plain), rf"\A(?:{_HEAD_LINE})++", "")
    words = F.split(F.btrim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), " ")
    same = F.create_map(*(F.lit(word) for pair in SPELLINGS.items() for word in pair))
    text = F.array_join(F.transform(words, lambda word: F.coalesce(F.element_at(same, word), word)), " ")
    return F.when(text != "", F.sha2(text, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(digest, license_id) of every licence text and one-line statement known to the scan."""
    texts = [*FULL_TEXTS.items(), *complete_texts(), *(
        (license_id, statement.format(name)) for license_id, names in NAMES.items() for name in names
        for statement in STATEMENTS)]
    known = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(license_id).alias("license_id"), F.lit(text).alias("text")) for license_id, text in texts))))
    return known.select(canonical_digest(F.col("text")).alias("digest"), "license_id").dropDuplicates(["digest"])


def _openings() -> str:
    """Pattern for the first words of all known texts below their titles, in any spelling."""
    head = rf"\A(?:{_HEAD_LINE})*+".replace(r"\p{L}\p{N}", r"\w")
    terms = [re.sub(head, "", text.strip().lower()) for _, text in complete_texts()]
    first = {re.search(r"\w+", text)[0].lower() for text in [*FULL_TEXTS.values(), *STATEMENTS, *terms]}
    return "|".join(sorted(first | {old for old, new in SPELLINGS.items() if new in first}))


def scan_licenses(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Known licences that a text consists of or states on a line of its own.

    Returns (id_column, text_license, line_licenses), one row for each row of
    ``docs``: the licence whose text the whole document is, or null, and the
    sorted licences that single lines state. Null and empty texts have none.
    Rows that repeat an id share their findings. Other columns are not read.

    The known texts' first words rule out nearly every text and line before
    any of it is brought to its canonical form.
    """
    known = known_licenses(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    opening = rf"{_MARKS}(?:{_openings()})\b"
    whole = texts.where(_trimmed(F.col("text")).rlike(rf"(?iu)\A(?:{opening}|(?:{_HEAD_LINE})++{opening})"))
    lines = texts.select("id", F.explode(F.split("text", "\n")).alias("text")).where(
        F.col("text").rlike(rf"(?iu)\A{opening}"))
    units = whole.withColumn("whole", F.lit(True)).unionAll(lines.withColumn("whole", F.lit(False)))
    found = units.select("id", "whole", canonical_digest(F.col("text")).alias("digest")).join(known, "digest")
    found = found.groupBy("id").agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("line_licenses"))
    return texts.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_column), "text_license",
        F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses"))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The known licences in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
