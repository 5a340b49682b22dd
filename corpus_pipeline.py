"""From raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, tables_root) and works on everything that the
stage before kept. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.bpe import VOCABULARY_FILE, decode_ids, encode_documents, load_vocabulary
from sitepulse.llm.decontaminate import find_contamination
from sitepulse.llm.line_dedup import remove_boilerplate
from sitepulse.llm.ngram_join import near_duplicates
from sitepulse.llm.quality import THRESHOLD, fit_quality, quality_score
from sitepulse.llm.tables import read_table, written

# A document with more than this share of its words in benchmark passages goes as a whole.
MAX_CONTAMINATED_SHARE = 0.5


def _with_text(row: str, text: str, columns: list[str]) -> Column:
    """The row's columns with a new text and its length."""
    new = F.col(row).withField("text", F.col(text))
    return new.withField("n_chars", F.length(text).cast("long")) if "n_chars" in columns else new


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality_score(F.col("text"), weights) >= THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop each source's boilerplate lines; every document stays."""
    found = remove_boilerplate(docs)
    return found.select(_with_text("page", "text", docs.columns).alias("page")).select("page.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near duplicates only the document with the smallest id stays. Rows without an id all stay.

    Rows that repeat an id with other texts are documents of their own; rows equal in id and text count as one.
    """
    keyed = docs.where("doc_id IS NOT NULL").select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    groups = near_duplicates(keyed.select("key", "doc.text"), id_column="key").select(
        "key", "component_id").distinct()
    kept = groups.join(keyed.select("key", "doc.doc_id"), "key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    kept = keyed.join(written(kept, "kept_documents"), "key", "left_semi")
    # Only rows that repeat a key are dealt out with their texts.
    repeated = written(keyed.groupBy("key").count().where("count > 1").select("key"), "repeated_documents")
    single = kept.join(repeated, "key", "left_anti")
    return single.unionAll(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select(
        "doc.*").unionAll(docs.where("doc_id IS NULL"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of texts, and drop documents that mostly consist of them."""
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    found = found.where(F.col("found.n_hit") <= MAX_CONTAMINATED_SHARE * F.col("found.n_words"))
    return found.select("doc", F.coalesce("found.clean_text", "doc.text").alias("text")).select(
        _with_text("doc", "text", docs.columns).alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it: doc_id, lang, source, ids, n_tokens, exact."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = encode_documents(docs, vocabulary)
    return encoded.select("doc.doc_id", "doc.lang", "doc.source", "ids", F.size("ids").alias("n_tokens"),
                          (decode_ids(F.col("ids"), vocabulary) == F.coalesce("doc.text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
