"""Byte-level BPE: encode whole texts to token ids and decode them again.

Texts are cut into words as the vocabulary's own pattern cuts them. Frequent
words come from a lexicon automaton that holds their ids. All other words are
merged exactly by the vocabulary's ranks, many at once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.lexicon import Lexicon, gather
from sitepulse.llm.tables import read_table
from sitepulse.llm.words import pieces, span_hashes, text_bytes

LEXICON_WORDS = 20_000
CACHED_WORDS = 200_000
PIECE_BYTES = 1 << 19
MERGED_AT_ONCE = 2048
VOCABULARY_FILE = "byte_bpe_50k.json"
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def _character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    first = np.fromiter((ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)), np.uint8, 0x110000)
    kinds = np.select([first == ord("L"), first == ord("N")], [_LETTER, _NUMBER], _OTHER).astype(np.uint8)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        tokens, as_byte = found["model"]["vocab"], _byte_characters()
        self.special = {t["content"].encode(): t["id"] for t in found["added_tokens"]}
        texts = {i: bytes(map(as_byte.__getitem__, token)) for token, i in tokens.items()
                 if i not in self.special.values()} | {i: token for token, i in self.special.items()}
        size = max(texts) + 1
        self.lengths = np.array([len(texts.get(i, b"")) for i in range(size)], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in as_byte.items():
            self.byte_ids[byte] = tokens[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in found["model"]["merges"]]
        pairs = np.array([(tokens[a] << 32 | tokens[b], tokens[a + b]) for a, b in merges], np.int64)
        order = np.argsort(pairs[:, 0])
        self.pairs, self.merged, self.ranks = pairs[order, 0], pairs[order, 1], order

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting id of the pairs that begin ``at`` the given places."""
        if not len(at):
            return at, at
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(fits, self.ranks[found], len(self.pairs)), self.merged[found]

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as bytes end to end, and the number of ids of each word."""
        ends = np.cumsum(lengths)
        parts = [(slice(i, i + MERGED_AT_ONCE), slice(ends[i] - lengths[i], ends[min(i + MERGED_AT_ONCE, len(ends)) - 1]))
                 for i in range(0, len(lengths), MERGED_AT_ONCE)]
        merged = [self._merge(data[letters], lengths[words]) for words, letters in parts]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *(m[0] for m in merged)]), np.concatenate([none, *(m[1] for m in merged)])

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for some of the words.

        Each round merges, in every word, the pair of the lowest rank wherever
        it occurs. That equals merging one pair at a time: a merge's result
        takes part in later ranks only.
        """
        ids, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        never = len(self.pairs)
        rank, result = self._ranks(ids, word, np.arange(len(ids)))
        done_ids, done_words = [], []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            open_ = lowest < never
            done_ids.append(ids[~open_])
            done_words.append(word[~open_])
            take = (rank == lowest) & open_
            if (take[1:] & take[:-1]).any():  # of overlapping pairs, as in "aaa", every other one
                place = np.arange(len(take))
                run = np.maximum.accumulate(np.where(take, -1, place))
                take &= (place - run) % 2 == 1
            ids[take] = result[take]
            keep = open_
            keep[1:] &= ~take[:-1]
            ids, word, rank, result, take = ids[keep], word[keep], rank[keep], result[keep], take[keep]
            changed = take.copy()
            changed[:-1] |= take[1:]
            changed = np.flatnonzero(changed)
            rank[changed], result[changed] = self._ranks(ids, word, changed)
        word = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_ids)[order] if done_ids else word
        return ids, np.bincount(word, minlength=len(lengths))

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes, where their words start (with the end of all), and each text's first word.

        The rules are those of the pattern
        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
        Special tokens are words of their own, and texts end at both sides of them.
        """
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        if not len(codes):
            return data, np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
        at_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        bounds = [offsets]
        special = []
        for token in self.special:
            found = raw.find(token)
            while found >= 0:
                special.append((found, found + len(token)))
                found = raw.find(token, found + len(token))
        special = [(a, b) for a, b in special if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        bounds = np.searchsorted(at_byte, np.concatenate([offsets, np.array(special, np.int64).ravel()]))

        kind = _character_kinds()[codes]
        begins = np.zeros(len(codes) + 1, bool)
        begins[bounds] = begins[-1] = True
        start = begins.copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        before_word = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~begins[1:-1])
        start[before_word] = True
        start[before_word + 1] = codes[before_word] != ord(" ")
        quotes = np.flatnonzero((codes == ord("'")) & start[:-1])
        if len(quotes):
            padded = np.append(codes, [0, 0])
            one, two = padded[quotes + 1], padded[quotes + 2]
            is_char = lambda values, letters: np.isin(values, [ord(x) for x in letters])
            inside = ~begins[quotes + 1]
            short = inside & is_char(one, "stmd")
            long = inside & ~begins[np.minimum(quotes + 2, len(codes))] & (
                (is_char(one, "rv") & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
            start[quotes[short | long] + 1] = False
            start[quotes[short] + 2] = start[quotes[long] + 3] = True
        for a, b in bounds[len(offsets):].reshape(-1, 2):
            start[a + 1:b] = False
        starts = at_byte[np.flatnonzero(start)]
        return data, starts, np.searchsorted(starts, offsets)


def word_hash(word: bytes) -> int:
    return int(span_hashes(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0])


class Encoder:
    """Encodes texts with a lexicon of frequent words and a bounded cache of merged ones."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}  # hash of a word to its place in first
        special = self.vocabulary.special
        self.first, self.ids = np.arange(len(special) + 1), np.array(list(special.values()), np.int64)
        for place, token in enumerate(special):
            self.known[word_hash(token)] = place

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: list[int]) -> None:
        number = self.lexicon.find(data, starts, ends)
        stored = number >= 0
        ids, sizes = self.lexicon.outputs(number[stored])
        letters, lengths = gather(data, starts[~stored], (ends - starts)[~stored])
        merged, merged_sizes = self.vocabulary.merge(letters, lengths)
        counts = np.concatenate([sizes, merged_sizes])
        order = np.concatenate([np.flatnonzero(stored), np.flatnonzero(~stored)])
        place = len(self.first) - 1
        self.known.update((hashes[i], place + k) for k, i in enumerate(order.tolist()))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids, merged])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as one list each; none for a text that is null or empty."""
        data, bounds, first = self.vocabulary.cut(texts)
        starts, ends = bounds[:-1], bounds[1:]
        hashes, example, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        names = hashes.tolist()
        new = [i for i, name in enumerate(names) if name not in self.known]
        if new:
            at = example[new]
            self._learn(data, starts[at], ends[at], [names[i] for i in new])
        place = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[word]
        ids, sizes = gather(self.ids, self.first[place], self.first[place + 1] - self.first[place])
        total = np.concatenate([[0], np.cumsum(sizes)])
        return pa.ListArray.from_arrays(pa.array(total[first], pa.int32()), pa.array(ids, pa.int32()))


def frequent_words(texts: DataFrame, vocabulary: Vocabulary, count: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, up to ``count``.

    A word with a share of at least 1/count of all words has that share in at
    least one task's words, so a task reports only such words, at most ``count``.
    """

    def words(batches):
        counts: dict[int, int] = {}
        spelled: dict[int, bytes] = {}
        total = 0
        for batch in batches:
            for piece in pieces(batch.column(0), PIECE_BYTES):
                data, bounds, _ = vocabulary.cut(piece)
                hashes, at, n = np.unique(span_hashes(data, bounds[:-1], bounds[1:]), return_index=True,
                                          return_counts=True)
                total += len(bounds) - 1
                often = n * count >= len(bounds) - 1
                for name, i, k in zip(hashes[often].tolist(), at[often].tolist(), n[often].tolist()):
                    counts[name] = counts.get(name, 0) + k
                    if name not in spelled:
                        spelled[name] = data[bounds[i]:bounds[i + 1]].tobytes()
        kept = [name for name, n in counts.items() if n * count >= total]
        yield pa.RecordBatch.from_pydict({"word": pa.array([spelled[k] for k in kept], pa.binary()),
                                          "n": pa.array([counts[k] for k in kept], pa.int64())})

    found = texts.mapInArrow(words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in found.orderBy(F.desc("n"), "word").limit(count).collect()]


def compile_lexicon(words: list[bytes], vocabulary: Vocabulary) -> Lexicon:
    """A lexicon of words and their ids."""
    ids, sizes = vocabulary.merge(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))
    ends = np.cumsum(sizes).tolist()
    return Lexicon.compile({word: ids[end - size:end].tolist() for word, end, size in zip(words, ends, sizes.tolist())})


def encode_text(text: Column, vocabulary: Vocabulary, lexicon: Lexicon) -> Column:
    """Token ids of a text; an empty array for a null or empty one."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, lexicon.mapped())
        for texts in batches:
            yield pa.concat_arrays([encoder.encode(piece) for piece in pieces(texts, PIECE_BYTES)])

    return encode(text)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(lists), 500):
            part = lists.slice(at, 500)
            tokens = part.flatten().to_numpy()
            sizes = part.value_lengths().fill_null(0).to_numpy()
            data, lengths = gather(vocabulary.bytes, vocabulary.first[tokens], vocabulary.lengths[tokens])
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
            data = data.tobytes()
            out.extend(data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:]))
        return pa.array(out, pa.string())

    return decode(ids)


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text") -> DataFrame:
    """Token ids of every text: (doc, ids), the whole input row as a struct and the ids of its text."""
    words = frequent_words(docs.select(text_column), vocabulary)
    return docs.select(F.struct("*").alias("doc"),
                       encode_text(F.col(text_column), vocabulary, compile_lexicon(words, vocabulary)).alias("ids"))


def bpe_round_trip_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
