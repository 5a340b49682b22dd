"""Remove boilerplate lines: those on an unusual share of one site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.ngram_join import near_duplicates
from sitepulse.llm.tables import read_table, written

MAX_RATIO = 0.01
CONFIDENCE = 1.96  # standard errors; a share counts as its 95% interval's lower end


def _certain_share(part: Column, total: Column) -> Column:
    """Lower end of the Wilson interval of ``part`` in ``total``: few pages alone don't show a high share."""
    share, z2 = part / total, CONFIDENCE ** 2
    spread = CONFIDENCE * F.sqrt(share * (1 - share) / total + z2 / (4 * total * total))
    return (share + z2 / (2 * total) - spread) / (1 + z2 / total)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def _line_keys(text: Column) -> Column:
    """Sorted distinct hashes of a text's lines that are not blank."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.when(F.btrim(line) != "", _line_key(line)))
    return F.array_sort(F.array_compact(F.array_distinct(lines)))


def _without(text: Column, lines: Column) -> Column:
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(lines, _line_key(line))), "\n")


def boilerplate_lines(docs: DataFrame, *, site_column: str = "source", text_column: str = "text",
                      max_ratio: float = MAX_RATIO) -> DataFrame:
    """Each site's boilerplate: (site, lines), with an array of line hashes.

    A line is boilerplate on a site if certainly more than ``max_ratio`` of the
    site's pages hold it, and more than one page does. So a quotation on two of 60
    pages stays, while a footer on all of four pages goes. Pages with equal lines count
    once, and so do near copies among the pages that hold a line, so that a page
    served under many addresses doesn't make its own lines look like a template.
    Near copies are told from short pages under a long template by their other
    lines, which have at least 80% of their words in common only in copies. A site has at most (lines per page) /
    ``max_ratio`` such lines, whatever its size. Blank lines and pages without a
    site or a text don't count.
    """
    texts = docs.where(F.col(site_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(site_column).alias("site"), F.col(text_column).alias("text"), _line_keys(F.col(text_column)).alias("keys"))
    texts = texts.withColumn("page", F.xxhash64("site", "keys"))
    pages = written(texts.select("site", "page", "keys").dropDuplicates(["site", "page"]), "page_lines")
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))

    def frequent(lines: DataFrame) -> DataFrame:
        counts = lines.groupBy("site", "line").agg(F.count("*").alias("pages")).where("pages > 1")
        return counts.join(totals, "site").where(_certain_share(F.col("pages"), F.col("total")) > max_ratio).groupBy("site").agg(
            F.collect_list("line").alias("lines"))

    repeated = written(frequent(pages.select("site", F.explode("keys").alias("line"))), "repeated_lines")
    others = written(texts.join(repeated, "site").where(F.arrays_overlap("keys", "lines")).select(
        "page", _without(F.col("text"), F.col("lines")).alias("text")).dropDuplicates(["page"]), "other_lines")
    copies = near_duplicates(others, id_column="page", words=1).select(
        "page", F.col("component_id").alias("original")).distinct()
    held = pages.join(repeated, "site").select("site", "page", F.explode(F.array_intersect("keys", "lines")).alias("line"))
    return frequent(held.join(copies, "page").select("site", "line", "original").distinct())


def remove_boilerplate(docs: DataFrame, *, site_column: str = "source", text_column: str = "text",
                       max_ratio: float = MAX_RATIO) -> DataFrame:
    """Drop boilerplate lines from every page.

    Returns (page, text, n_lines, n_dropped): the whole input row as a struct,
    the text that stays, and the lines before and dropped. A page that has
    nothing but boilerplate gets an empty text. A null text stays null with no
    lines; a page without a site keeps all lines. Every input row gives one row.
    """
    marked = written(boilerplate_lines(
        docs, site_column=site_column, text_column=text_column, max_ratio=max_ratio), "boilerplate_lines")
    pages = docs.select(F.struct("*").alias("page"), F.col(site_column).alias("site"), F.col(text_column).alias("before"))
    cleaned = pages.join(marked, "site", "left").select(
        "page", "before", F.when(F.col("lines").isNull(), F.col("before")).otherwise(
            _without(F.col("before"), F.col("lines"))).alias("text"))
    lines = lambda text: F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return cleaned.select("page", "text", lines(F.col("before")).alias("n_lines"),
                          F.when(F.col("text") == F.col("before"), 0).otherwise(
                              lines(F.col("before")) - F.when(F.col("text") == "", 0).otherwise(
                                  lines(F.col("text")))).alias("n_dropped"))


def site_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its source's boilerplate lines: doc_id, text, n_lines, n_dropped."""
    found = remove_boilerplate(read_table(spark, root, "documents"))
    return found.select("page.doc_id", "text", "n_lines", "n_dropped")
