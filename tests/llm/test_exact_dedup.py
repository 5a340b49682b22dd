"""Exact duplicates: a stream of files against a plain grouping in Python."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from sitepulse.llm.exact_dedup import exact_duplicates_job, name_copies, sha256, start_deduplication, text_groups

# Made-up texts: copies, copies up to white space, null and empty texts, repeated rows and ids.
EARLY = [(5, "a b"), (3, "ab"), (9, "a  b"), (7, "a  b"), (1, None), (2, " \n\t"), (4, "x"), (4, "x"), (None, "y")]
LATE = [(10, "a   b "), (11, "new"), (12, ""), (13, " "), (14, "A b"), (15, "y"), (16, "lang" * 9000)]


def expected(rows):
    groups = defaultdict(list)
    for id_, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), id_ is None, id_ or 0))
    out = []
    for id_, text in rows:
        members = groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")]
        best = min(members)
        out.append((id_, None if best[1] else best[2], len(members)))
    return sorted(out, key=str), len(groups)


def write(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"digest": F.lit(1), "place": F.lit("x")}).write.mode("append").parquet(folder)


def run(spark, scratch, digest=sha256):
    folder, groups, checkpoint = (f"{scratch}/{name}" for name in ("docs", "groups", "checkpoint"))
    write(spark, EARLY, folder)
    schema = spark.read.parquet(folder).schema
    for rows in ([], LATE):  # the second start goes on from the state of the first one
        if rows:
            write(spark, rows, folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        start_deduplication(stream, groups, checkpoint, digest=digest).awaitTermination()
    return name_copies(spark.read.parquet(folder), text_groups(spark, groups), digest=digest).collect()


def check(rows):
    want, groups = expected(EARLY + LATE)
    assert sorted(((r.id, r.keep_id, r.group_size) for r in rows), key=str) == want
    assert sum(r.kept for r in rows) == groups
    assert all(r.id == r.keep_id for r in rows if r.kept)


def test_copies_across_runs(spark, scratch):
    check(run(spark, scratch))


def test_equal_digests_of_other_texts(spark, scratch):
    check(run(spark, scratch, digest=lambda text: F.length(text).cast("string")))


def test_empty_table(spark, scratch):
    write(spark, [], f"{scratch}/documents.parquet")
    assert exact_duplicates_job(spark, scratch).collect() == []


def test_documents_table(spark, data_dir):
    rows = exact_duplicates_job(spark, f"{data_dir}/odd").collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()]
    want, groups = expected(docs)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=str) == want
    assert sum(r.kept for r in rows) == groups
