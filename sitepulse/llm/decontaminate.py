"""Benchmark decontamination: find and remove test passages in training texts.

The benchmark items' windows of ten consecutive words form a hash set that
every task receives. Tasks slide windows of the same length over whole texts
and confirm each hash hit by comparing the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitepulse.llm.tables import read_table, written
from sitepulse.llm.words import ALPHANUMERIC, Words, find_words, gram_hashes, pieces, text_bytes

WINDOW = 10
BLOCK_CHARS = 8_000_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("hit_words", pa.list_(pa.int32())), ("clean_text", pa.string())])
FOUND = "n_words long, n_hit long, items array<string>, hit_words array<int>, clean_text string"


def _words_at(words: Words, at: int, size: int) -> list[bytes]:
    return [words.data[a:b].tobytes().translate(_LOWER)
            for a, b in zip(words.starts[at:at + size].tolist(), words.ends[at:at + size].tolist())]


class WindowSet:
    """Windows of benchmark items, by length and hash.

    An item has one window for each run of ``window`` words. An item of fewer
    words is a single window, one without words has none.
    """

    def __init__(self, items: list[str], texts: pa.Array, window: int = WINDOW):
        self.items, self.words = items, find_words(texts, ALPHANUMERIC)
        first, counts = self.words.first[:-1], np.diff(self.words.first)
        self.by_size = {}
        for size in np.unique(np.minimum(counts, window)).tolist():
            own = counts >= window if size == window else counts == size
            if size:
                at = np.concatenate([np.arange(a, a + n - size + 1) for a, n in zip(first[own], counts[own])])
                hashes = gram_hashes(self.words.hashes, size)[at]
                order = np.argsort(hashes)
                self.by_size[size] = hashes[order], at[order]

    def hits(self, words: Words) -> list[tuple[int, int, list[str]]]:
        """(first word, length, items) of every run of words within one text that is an item's window."""
        found = []
        for size, (hashes, places) in self.by_size.items():
            grams = gram_hashes(words.hashes, size)
            low = np.searchsorted(hashes, grams)
            for at in np.flatnonzero(hashes.take(low, mode="clip") == grams).tolist():
                if at + size > words.first[np.searchsorted(words.first, at, "right")]:
                    continue  # it would run into the next text
                same = places[low[at]:np.searchsorted(hashes, grams[at], "right")]
                own = _words_at(words, at, size)
                same = [place for place in same.tolist() if _words_at(self.words, place, size) == own]
                if same:
                    texts = np.searchsorted(self.words.first, same, "right") - 1
                    found.append((at, size, [self.items[i] for i in texts]))
        return found


def _without(words: Words, low: int, hit: np.ndarray, start: int, end: int) -> str:
    """Text of bytes start to end, without hit words; parts that would touch get a space between them."""
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2) + low
    kept, at = [], start
    for a, b in edges.tolist():
        kept.append(words.data[at:words.starts[a]].tobytes().decode())
        at = int(words.ends[b - 1])
    text = ""
    for part in [*kept, words.data[at:end].tobytes().decode()]:
        part = part.strip(" ")
        text += part if not text or part[:1].isspace() or text[-1].isspace() else " " + part
    return text.strip()


def find_windows(text: Column, before: Column, windows: WindowSet) -> Column:
    """Words of a text that items' windows cover, added to those that ``before`` has found.

    Gives the text's number of words and of covered words, the items found,
    the covered words' positions, and the text without them (null if none is covered).
    """

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, done = [], 0
        for piece in pieces(texts):
            words, offsets = find_words(piece, ALPHANUMERIC), None
            hits: dict[int, list] = {}
            for at, size, items in windows.hits(words):
                hits.setdefault(int(np.searchsorted(words.first, at, "right")) - 1, []).append((at, size, items))
            for i, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                old = earlier[done + i].as_py() if earlier[done + i].is_valid else None
                if i not in hits:
                    out.append(old or {"n_words": high - low, "n_hit": 0, "items": [], "hit_words": []})
                    continue
                hit = np.zeros(high - low, bool)
                hit[old["hit_words"] if old else []] = True
                for at, size, _ in hits[i]:
                    hit[at - low:at - low + size] = True
                if offsets is None:
                    offsets = text_bytes(piece)[1]
                items = {item for *_, items in hits[i] for item in items}.union(old["items"] if old else ())
                out.append({"n_words": high - low, "n_hit": int(hit.sum()), "items": sorted(items),
                            "hit_words": np.flatnonzero(hit).tolist(),
                            "clean_text": _without(words, low, hit, int(offsets[i]), int(offsets[i + 1]))})
            done += len(piece)
        return pa.array(out, _FOUND)

    return scan(text, before)


def find_contamination(docs: DataFrame, items: DataFrame, *, text_column: str = "text", id_column: str = "item_id",
                       item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every text.

    Returns (doc, found), one row for each row of ``docs``: the whole input row
    as a struct, and what ``find_windows`` says about its text. Words are runs
    of letters, digits and non-ASCII characters; A-Z is read as a-z. A null text
    has no words. Items without an id or without words are found nowhere. Item
    ids are given as sorted texts, each once.

    The items reach the tasks in blocks of about ``BLOCK_CHARS`` characters.
    Each further block takes one more pass over the texts.
    """
    items = items.select(F.col(id_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    state = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(StructType.fromDDL(FOUND)).alias("found"))
    for block in range(blocks):
        if block:
            state = written(state, "found_passages")
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().toArrow()
        windows = WindowSet(part["item"].to_pylist(), part["text"].combine_chunks(), window)
        state = state.select("doc", find_windows(F.col("doc")[text_column], F.col("found"), windows).alias("found"))
    return state


def benchmark_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words in benchmark passages, and which items they come from."""
    found = find_contamination(
        read_table(spark, root, "documents").select("doc_id", "text"),
        read_table(spark, root, "benchmark"))
    return found.select("doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))
