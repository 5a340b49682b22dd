"""Language identification of whole and of mixed-language texts.

Each word is scored by language from the letter groups it is made of. The
word's script leaves only the languages that are written in it. A Viterbi pass
with a penalty for switching then labels every word, so a text falls into spans
of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.quality import is_held_out
from sitepulse.llm.tables import read_table
from sitepulse.llm.words import ALPHANUMERIC, Words, find_words, pieces

SLOTS = 1 << 16
MAX_TRAINING_ROWS = 8000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
_RULED_OUT = -100.0

# First UTF-8 bytes of the scripts that are told apart, in ascending order.
_SCRIPTS = {
    0x30: "digits", 0x41: "Latin", 0xCD: "Greek", 0xD0: "Cyrillic", 0xD5: "Armenian, Hebrew", 0xD8: "Arabic",
    0xE0: "Indic, Thai", 0xE1: "Georgian, Khmer, Ethiopic", 0xE2: "symbols", 0xE3: "Kana", 0xE4: "Han", 0xEA: "Hangul",
    0xEE: "others",
}
_SCRIPT_OF_BYTE = np.maximum(0, np.searchsorted(list(_SCRIPTS), np.arange(256), "right") - 1).astype(np.uint8)
_SCRIPT_OF_BYTE[0x80:0xC3] = 0  # later bytes of a character
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 32
_LOWER[~ALPHANUMERIC] = 0


def letter_groups(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the three bytes around each byte of the texts, and each word's script."""
    letters = np.zeros(len(words.data) + 2, np.uint32)
    letters[1:-1] = _LOWER[words.data]
    group = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    slots = ((group * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    scripts = np.maximum.reduceat(_SCRIPT_OF_BYTE[words.data], words.starts) if len(words.starts) else words.starts
    return slots, scripts


class LanguageModel:
    """Log-likelihood of letter groups, and of scripts, by language."""

    def __init__(self, languages: list[str], groups: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.weights = np.log((groups + 0.5) / (groups + 0.5).sum(0)).astype(np.float32)
        written = scripts >= 0.001 * scripts.sum(0)
        written |= ~written.any(1)[:, None]  # a script that no language was seen in rules out none
        self.ruled_out = np.where(written, 0, _RULED_OUT).astype(np.float32)

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        slots, scripts = letter_groups(words)
        scores = self.ruled_out[scripts]
        spans = np.stack([words.starts, words.ends], 1).ravel()
        for k in range(len(self.languages)):
            padded = np.append(self.weights[:, k][slots], np.float32(0))
            scores[:, k] += np.add.reduceat(padded, spans)[::2]
        return scores

    def label_words(self, words: Words) -> np.ndarray:
        """The most likely language of each word when every switch costs ``SWITCH_PENALTY``.

        All texts advance together, one word at a time.
        """
        scores = self.word_scores(words)
        lengths = np.diff(words.first)
        order = np.argsort(-lengths, kind="stable")
        first = words.first[:-1][order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        number = np.min_scalar_type(scores.shape[1])
        came_from = np.zeros(scores.shape, number)
        value = np.zeros((len(order), scores.shape[1]), np.float32)
        own = np.arange(scores.shape[1], dtype=number)
        for t, n in enumerate(active.tolist()):
            at, old = first[:n] + t, value[:n]
            best = old.argmax(1)
            switched = (old[np.arange(n), best] - SWITCH_PENALTY)[:, None]
            came_from[at] = np.where(old >= switched, own, best[:, None].astype(number))
            value[:n] = np.maximum(old, switched) + scores[at]
        labels = np.zeros(len(scores), number)
        label = value.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            at = first[:active[t]] + t
            labels[at] = label[:active[t]]
            label[:active[t]] = came_from[at, label[:active[t]]]
        return labels


def fit_languages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn letter groups from documents of known language.

    Reads at most ``max_rows`` documents, chosen by a hash of their id. The
    counts have a fixed size for each language.
    """
    known = docs.where(F.col(language_column).isNotNull())
    chosen = known.select(F.col(id_column).alias("id")).orderBy(F.xxhash64("id"), "id").limit(max_rows).distinct()
    rows = known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.col(language_column).cast("string").alias("language")).join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch["language"], language))["text"]
                total = counts.setdefault(language, np.zeros(SLOTS + len(_SCRIPTS), np.int64))
                for piece in pieces(texts):
                    words = find_words(piece, ALPHANUMERIC)
                    slots, scripts = letter_groups(words)
                    total[:SLOTS] += np.bincount(slots[ALPHANUMERIC[words.data]], minlength=SLOTS)
                    total[SLOTS:] += np.bincount(scripts, minlength=len(_SCRIPTS))
        for language, total in counts.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "language": pa.array([language] * len(slots), pa.string()), "slot": slots, "n": total[slots]})

    counted = rows.select("text", "language").mapInArrow(count, "language string, slot long, n long").groupBy(
        "language", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted.language.unique())
    total = np.zeros((SLOTS + len(_SCRIPTS), max(1, len(languages))))
    total[counted.slot, [languages.index(x) for x in counted.language]] = counted.n
    return LanguageModel(languages or [UNKNOWN], total[:SLOTS], total[SLOTS:])


def language_spans(text: Column, model: LanguageModel) -> Column:
    """Main language of a text, its share of the labelled bytes, and the spans of each language.

    Spans are given by their first word, number of words and language. A text
    without letters, or null, has the language ``und`` and score 0.
    """
    span = pa.struct([("word", pa.int32()), ("words", pa.int32()), ("language", pa.string())])
    result = pa.struct([("language", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    @F.arrow_udf("language string, score double, spans array<struct<word:int,words:int,language:string>>")
    def label(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        out, letters = [], iter(has_letters.to_pylist())
        names = model.languages
        for piece in pieces(texts, (1 << 25) // max(16, len(names))):  # memory grows with words times languages
            words = find_words(piece, ALPHANUMERIC)
            labels = model.label_words(words)
            sizes = words.ends - words.starts
            for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                if not next(letters) or low == high:
                    out.append({"language": UNKNOWN, "score": 0.0, "spans": []})
                    continue
                share = np.bincount(labels[low:high], sizes[low:high], len(names)) / sizes[low:high].sum()
                starts = np.flatnonzero(np.diff(labels[low:high].astype(np.int64), prepend=-1))
                counts = np.diff(starts, append=high - low).tolist()
                out.append({"language": names[int(share.argmax())], "score": float(share.max()), "spans": [
                    {"word": a, "words": n, "language": names[labels[low + a]]}
                    for a, n in zip(starts.tolist(), counts)]})
        return pa.array(out, result)

    return label(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language and how much of the text is in it."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_spans(F.col("text"), model).alias("found"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans"))
