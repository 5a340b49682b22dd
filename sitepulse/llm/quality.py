"""Quality filter: logistic regression on hashed word n-grams.

Features are the words of a text, their shapes (which kinds of characters they
hold), pairs of neighbours of both, and whether a word repeats the one before.
A text's score is a sparse dot product: the mean weight of its features. The
weights are learned with follow-the-regularised-leader updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.tables import read_table
from sitepulse.llm.words import NON_SPACE, find_words, mix, pieces

SLOTS = 1 << 18
MAX_TRAINING_ROWS = 6000
EPOCHS = 3
THRESHOLD = 0.7
KINDS = 5  # feature kinds per word
_SCALE = 20.0


def _character_kinds() -> np.ndarray:
    """One bit for each kind of character that a word can hold."""
    kinds = np.full(256, 128, np.uint8)
    for bit, characters in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                      b".,;:'\"()-", b"!?", b"#$%&*@^~", b"|/\\<>[]{}=_+"]):
        kinds[list(characters)] = 1 << bit
    kinds[0x80:] = 1
    kinds[~NON_SPACE] = 0
    return kinds


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words, ``KINDS`` for each, and each text's first word."""
    words = find_words(texts, NON_SPACE)
    if not len(words.hashes):
        return np.zeros((0, KINDS), np.int32), words.first
    shape = np.bitwise_or.reduceat(_character_kinds()[words.data], words.starts).astype(np.uint64)
    before = np.zeros(len(shape), np.int64)
    before[1:] = np.arange(len(shape) - 1)
    starts = words.first[:-1][np.diff(words.first) > 0]
    opening = np.zeros(len(shape), bool)
    opening[starts] = True
    word_before = np.where(opening, np.uint64(0), words.hashes[before])
    shape_before = np.where(opening, np.uint64(0), shape[before] + np.uint64(1))
    repeats = (words.hashes == word_before).astype(np.uint64)
    features = np.stack([
        words.hashes, mix(words.hashes * np.uint64(3) + word_before), mix(shape + np.uint64(1000)),
        mix(shape * np.uint64(512) + shape_before + np.uint64(1 << 20)), mix(repeats + np.uint64(5000)),
    ], axis=1)
    return (features & np.uint64(SLOTS - 1)).astype(np.int32), words.first


def train_weights(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, alpha: float = 0.5, beta: float = 1.0,
                  l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Weights by slot, and the intercept last, after ``epochs`` passes over the texts in order."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(slots):
        kept = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - l1, 0)
        return -kept / ((beta + np.sqrt(n[slots])) / alpha + l2)

    rows = []
    for piece in pieces(texts):
        features, first = text_features(piece)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            slots, counts = np.unique(features[low:high], return_counts=True)
            rows.append((np.append(slots, SLOTS).astype(np.int32),
                         np.append(counts * (_SCALE / max(1, (high - low) * KINDS)), 1.0).astype(np.float32)))
    for _ in range(epochs):
        for (slots, values), label in zip(rows, labels.tolist()):
            w = weights(slots)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            sigma = (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / alpha
            z[slots] += gradient - sigma * w
            n[slots] += gradient**2
    return weights(np.arange(SLOTS + 1)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Learn weights from labelled documents.

    Trains on at most ``max_rows`` labelled rows, chosen by a hash of their id,
    in one task; the weights have a fixed size. Null labels are left out.
    Without any labelled rows every text scores 0.5.
    """
    chosen = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"),
        F.xxhash64(id_column).alias("turn")).orderBy("turn", "id").limit(max_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("turn")
        found = train_weights(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"weights": [found.tobytes()]})

    # Only the chosen rows move to one task; documents are read and joined in parallel.
    trained = rows.select("text", "label", "turn").repartition(1).mapInArrow(train, "weights binary")
    found = trained.first()
    return np.frombuffer(found.weights, np.float32) if found else np.zeros(SLOTS + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Chance from 0 to 1 that a text is good; a null or empty text gets the intercept's."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for piece in pieces(texts):
            features, first = text_features(piece)
            sums = np.concatenate([[0], np.cumsum(weights[features].sum(1, dtype=np.float64))])
            total = sums[first[1:]] - sums[first[:-1]]
            count = np.maximum(1, np.diff(first) * KINDS)
            out.append(1 / (1 + np.exp(-np.clip(weights[-1] + _SCALE * total / count, -30, 30))))
        return pa.array(np.concatenate(out))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from, so that its accuracy can be measured on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether it passes the filter."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")
    weights = fit_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
