"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.tables import remove_written, written
from sitepulse.session import new_work_dir

EDGES_PER_FILE = 500_000


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among it and its neighbours.

    ``edges`` are (a, b) with a > b. With ``only_larger`` each node's larger
    neighbours are linked anew, otherwise the node itself and its smaller ones.
    """
    if only_larger:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        near = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        linked = near.join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        )).alias("e")).select("e.*")
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) to the smallest node it is connected with.

    Returns (node, component), one row for each node that has an edge to
    another one. Each round replaces edges by edges to smaller nodes until only
    stars around the smallest nodes remain, which takes about log(longest path)
    rounds. Null ends and loops are ignored. No node's neighbours are ever
    gathered in one place.
    """
    spark = edges.sparkSession
    path = new_work_dir(spark, "edges")
    edges = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges", path,
    )
    measure = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*measure).first()
    while before[0]:
        last, path = path, new_work_dir(spark, "edges")
        # Few edges are left after the first rounds: a file for each shuffle partition would cost more than the round.
        files = max(spark.sparkContext.defaultParallelism, before[0] // EDGES_PER_FILE)
        edges = written(_to_smallest(_to_smallest(edges, True), False).coalesce(files), "edges", path)
        remove_written(spark, last)
        after = edges.agg(*measure).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
