"""Whitening of embeddings: project them on their main directions and give each one unit variance.

The centred rows are reduced block by block with QR factorisations to one small
triangular matrix that has the same singular values and directions. No task
holds more than a block, and only matrices of the vectors' own length leave the
executors. :mod:`sitepulse.llm.bidiagonal` then decomposes that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.bidiagonal import largest_singular
from sitepulse.llm.tables import read_table, written

BLOCK_ROWS = 4096
# A direction with a smaller share of the largest standard deviation holds rounding errors only.
LEAST_DEVIATION = 1e-10
UNITS, OFFSET = 64, 1_000_000


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def in_units(vector: Column) -> Column:
    """Entries as whole numbers, floor(64 * entry) + 1000000; null for a null, empty or not fully finite vector."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * UNITS) + OFFSET))


def _column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of the most common length, of two lengths the larger."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                rows = _matrix(batch.column(0).filter(pa.array(lengths == size)))
                sums[size] = sums.get(size, 0) + np.append(rows.sum(0), len(rows))
        for size, totals in sums.items():
            yield pa.RecordBatch.from_pydict({
                "size": np.full(size + 1, size), "place": np.arange(size + 1), "total": totals})

    found = vectors.mapInArrow(add, "size long, place long, total long").groupBy("size", "place").agg(F.sum("total"))
    totals = {(size, place): total for size, place, total in found.collect()}
    if not totals:
        return 0, np.zeros(0, np.int64)
    n, size = max((total, size) for (size, place), total in totals.items() if place == size)
    return n, np.array([totals[size, place] for place in range(size)], np.int64)


def _triangle(rows: DataFrame) -> DataFrame:
    """Rows with the same products of columns as ``rows``: at most as many per task as a row has entries."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(_matrix(batch.column(0)))
            if sum(map(len, held)) >= BLOCK_ROWS:
                held = [np.linalg.qr(np.vstack(held), mode="r")]
        if held:
            yield pa.RecordBatch.from_pydict({"row": list(np.linalg.qr(np.vstack(held), mode="r"))})

    return rows.mapInArrow(reduce, "row array<double>")


def _directions(centred: DataFrame, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows, and their first ``count`` directions as columns."""
    reduced = written(_triangle(centred), "triangles")
    while (rows := reduced.count()) > BLOCK_ROWS + size:
        reduced = written(_triangle(reduced.repartition(-(-rows // (BLOCK_ROWS + size)))), "triangles")
    last = np.array([r.row for r in _triangle(reduced.repartition(1)).collect()]).reshape(-1, size)
    return largest_singular(np.vstack([last, np.zeros((size - len(last), size))]), count)


def _identity_error(whitened: DataFrame, n: int, count: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(count * count), "total": total.ravel()})

    cells = whitened.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    covariance = np.zeros(count * count)
    for cell, total in cells.collect():
        covariance[cell] = total / n
    return float(np.abs(covariance.reshape(count, count) - np.eye(count)).max())


def whiten(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 32) -> DataFrame:
    """Whitened coordinates of every vector: one row for each row of ``vectors`` that takes part.

    Returns (id_column, n, deviation, whitened, explained, identity_error). Entries are
    read as whole numbers (:func:`in_units`), so ``deviation``, the sum of
    squares of n times a vector minus the sum of all, is exact. ``whitened``
    and ``explained`` hold a value per component, by falling variance:
    the coordinate and the component's share of the whole variance.

    All rows that take part are fitted, repeated ones as often as they occur.
    Left out are vectors that are null, empty or hold null or non-finite
    entries, and those of another length than the most common one. Directions
    without variance are no components: a table of equal vectors has rows with
    empty lists. Ids may be null or repeat. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column), in_units(F.col(vector_column)).alias("units")).where("units IS NOT NULL")
    n, sums = _column_sums(rows.select("units"))
    size = len(sums)
    rows = rows.where(F.size("units") == size)

    @F.arrow_udf("array<double>")
    def centre(units: pa.Array) -> pa.Array:
        return pa.array(list((n * _matrix(units) - sums) / n), pa.list_(pa.float64()))

    values, directions = _directions(rows.select(centre("units")), size, components) if n else (np.zeros(0), np.zeros((0, 0)))
    kept = int((values[:components] > LEAST_DEVIATION * values.max(initial=0)).sum())
    scaled = directions[:, :kept] / values[:kept] * np.sqrt(n)
    explained = (values**2 / (values**2).sum())[:kept].tolist() if kept else []

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(units: pa.Array) -> pa.Array:
        apart = n * _matrix(units) - sums
        fits = np.abs(apart).max(initial=0) < np.sqrt(2.0**62 / size)
        squares = ((apart if fits else apart.astype(object)) ** 2).sum(1)  # a sum beyond a long is an error
        return pa.StructArray.from_arrays(
            [pa.array(squares, pa.int64()), pa.array(list(apart / n @ scaled), pa.list_(pa.float64()))],
            ["deviation", "whitened"])

    found = rows.select(id_column, project("units").alias("found")).select(id_column, "found.*")
    error = _identity_error(found.select("whitened"), n, kept) if kept else 0.0
    return found.select(id_column, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding, one row per component."""
    found = whiten(read_table(spark, root, "embeddings"))
    return found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
        F.get("explained", F.col("pos")).alias("explained"), "identity_error")
