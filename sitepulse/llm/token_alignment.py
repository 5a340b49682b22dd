"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, the text splits into groups, and within a group every two tokens whose
bytes overlap are linked. The corpus-wide counts of linked pairs tell which tokens
of one vocabulary stand for which of the other.

Neither tokenizer joins a word with a space after it, so both cut a text before
each of those spaces. Texts are aligned in such segments, and a segment that
returns in a task is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, compress, islice
from operator import not_

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.bpe import _WHITE_SPACE, Vocabulary
from sitepulse.llm.lexicon import gather
from sitepulse.llm.tables import read_table, written
from sitepulse.llm.words import pieces

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER_SPACE = "".join(chr(code) for code in _WHITE_SPACE if code != ord(" "))
SEGMENT = re.compile(f" [ {_OTHER_SPACE}]*+[^ {_OTHER_SPACE}]*+(?:[{_OTHER_SPACE}][ {_OTHER_SPACE}]*+[^ {_OTHER_SPACE}]*+)*+")
MARK = "▁"  # stands for a space in pieces
KNOWN_SEGMENTS = 400_000
FREQUENT_PAIRS = 250_000
TEXT_BYTES = 1 << 19


def gallop(values: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value, the first place in the sorted ``ends`` that isn't below it.

    From each guess, steps of doubling length run towards the value until they
    pass it; halving what lies between the last two finds the place. All values
    search at once. The last of ``ends`` must not be below any value.
    """
    last = len(ends) - 1
    upwards = ends[guess] < values
    below, above = np.where(upwards, guess, -1), np.where(upwards, last, guess)
    live, step = np.arange(len(values)), 1
    while len(live):
        up = upwards[live]
        probe = np.clip(guess[live] + np.where(up, step, -step), 0, last)
        less = ends[probe] < values[live]
        below[live[less]], above[live[~less]] = probe[less], probe[~less]
        live, step = live[(less == up) & (probe > 0) & (probe < last)], 2 * step
    live = np.flatnonzero(above - below > 1)
    while len(live):
        middle = (above[live] + below[live]) >> 1
        less = ends[middle] < values[live]
        below[live[less]], above[live[~less]] = middle[less], middle[~less]
        live = live[above[live] - below[live] > 1]
    return above


def align(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and common ends of two lists of token ends over the same bytes.

    Returns the places of linked tokens in both lists, and the places of the
    tokens whose ends are common. The shorter list searches the longer one.
    """
    if len(first) > len(second):
        b, a, common_b, common_a = align(second, first)
        return a, b, common_a, common_b
    place = np.arange(len(first))
    at = gallop(first, second, place * len(second) // max(1, len(first)))
    common = second[at] == first
    # A token overlaps those from the first one that ends behind its start to the one that reaches its end.
    start = np.concatenate([[0], (at + common)[:-1]])[:len(first)]
    count = at - start + 1
    linked, _ = gather(np.arange(len(second)), start, count)
    return np.repeat(place, count), linked, place[common], at[common]


class Tokenizers:
    """A byte-level BPE (A) and a piece BPE (B), whose ids and token bytes are read from their files."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        found = Vocabulary(byte_definition)
        raw, special = found.bytes.tobytes(), set(found.special.values())
        ranks = {raw[at:at + n]: i for i, (at, n) in enumerate(zip(found.first.tolist(), found.lengths.tolist()))
                 if n and i not in special}
        self.bytes = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(MARK in text.lstrip(MARK) for text in texts):
            raise ValueError("the vocabulary has pieces that go on behind a word's end")
        self.piece_count, self.space = len(texts), self.pieces.piece_to_id(MARK)
        self.byte_lengths = found.lengths
        spelled = [bytes([int(text[3:5], 16)]) if self.pieces.is_byte(i) else text.replace(MARK, " ").encode()
                   for i, text in enumerate(texts)]
        self.piece_lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        # Ids as text, each before a comma and before the end of its part of a group.
        self.names = [f"{i}{end}" for count, ends in ((len(found.lengths), ",|"), (len(texts), ",;"))
                      for end in ends for i in range(count)]
        self.name_lengths = np.fromiter(map(len, self.names), np.int64, len(self.names))
        self.piece_first, self.piece_bytes = np.cumsum(self.piece_lengths) - self.piece_lengths, np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers with their segments' places: (a, segment of each a, b, segment of each b).

        A segment has no ids where the tokens' bytes are not its own.
        """
        spelled = [segment.encode() for segment in segments]
        sizes = np.fromiter(map(len, spelled), np.int64, len(segments))
        starts, place = np.cumsum(sizes) - sizes, np.arange(len(segments))
        # One text of many segments is cut where they begin, as any text is, unless white space comes before.
        joined = [not segment[-1].isspace() for segment in segments]
        alone = [self.bytes.encode_ordinary(segment) for segment in compress(segments, map(not_, joined))]
        a = np.array(self.bytes.encode_ordinary("".join(compress(segments, joined))) + sum(alone, []), np.int64)
        order = np.argsort(np.logical_not(joined), kind="stable")
        of_a = order[np.searchsorted(np.cumsum(sizes[order]), np.cumsum(self.byte_lengths[a]))]
        back = np.argsort(of_a, kind="stable")
        a, of_a = a[back], of_a[back]

        lists = self.pieces.encode([s[1:] for s in segments], num_threads=1)  # it adds the first space itself
        lists = [[self.space] if segment == " " else found for segment, found in zip(segments, lists)]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        b, of_b = np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), np.repeat(place, counts)
        same = np.bincount(of_b, self.piece_lengths[b], len(segments)) == sizes
        fitting = b[same[of_b]]
        got, _ = gather(self.piece_bytes, self.piece_first[fitting], self.piece_lengths[fitting])
        want, _ = gather(np.frombuffer(b"".join(spelled), np.uint8), starts[same], sizes[same])
        same[np.repeat(place[same], sizes[same])[got != want]] = False
        return a[same[of_a]], of_a[same[of_a]], b[same[of_b]], of_b[same[of_b]]


@lru_cache(1)
def load_tokenizers(byte_definition: str, piece_model: bytes) -> Tokenizers:
    """The tokenizers of these files, kept for the next tasks of the same process."""
    return Tokenizers(byte_definition, piece_model)


class Numbers(dict):
    """Numbers segments in the order in which they are first looked up."""

    def __missing__(self, segment: str) -> int:
        self[segment] = number = len(self)
        return number


class Segments:
    """Aligned segments by number: their token counts, links (as one number per id pair) and groups as text."""

    def __init__(self, tokenizers: Tokenizers, with_groups: bool = True):
        self.tokenizers, self.with_groups = tokenizers, with_groups
        self.numbers = Numbers()
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of A, tokens of B, groups
        self.first, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, segments: list[str]) -> None:
        a, of_a, b, of_b = self.tokenizers.encode(segments)
        links_a, links_b, common_a, common_b = align(
            np.cumsum(self.tokenizers.byte_lengths[a]), np.cumsum(self.tokenizers.piece_lengths[b]))
        count = lambda places: np.bincount(places, minlength=len(segments))
        self.sizes = np.concatenate([self.sizes, np.column_stack([count(of_a), count(of_b), count(of_a[common_a])])])
        self.pairs = np.concatenate([self.pairs, a[links_a] * self.tokenizers.piece_count + b[links_b]])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(count(of_a[links_a]))])
        if self.with_groups:
            self.groups += self._written(a, b, common_a, common_b, of_a[common_a], len(segments))

    def _written(self, a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray,
                 of_group: np.ndarray, count: int) -> list[str]:
        """Each segment's groups as text: tokens of A, then those of B, group by group."""
        in_a, in_b = (np.diff(common, prepend=-1) for common in (common_a, common_b))
        names = np.empty(len(a) + len(b), np.int64)
        size_a, size_b = len(self.tokenizers.byte_lengths), self.tokenizers.piece_count
        last_a, last_b = np.isin(np.arange(len(a)), common_a), np.isin(np.arange(len(b)), common_b)
        names[np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)] = a + size_a * last_a
        names[np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)] = b + size_b * last_b + 2 * size_a
        text = "".join(map(self.tokenizers.names.__getitem__, names.tolist()))
        tokens = np.cumsum(np.bincount(of_group, in_a + in_b, count).astype(np.int64))
        ends = np.concatenate([[0], np.cumsum(self.tokenizers.name_lengths[names])])[np.concatenate([[0], tokens])].tolist()
        return [text[start:max(start, end - 1)] for start, end in zip(ends, ends[1:])]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Segment numbers of all texts, and where each text's segments begin, with the end of all.

        A text without tokens has no segments: a null or empty one, or one that
        a tokenizer doesn't give back byte for byte.
        """
        found = [SEGMENT.findall(" " + text) if text else [] for text in texts.to_pylist()]
        count = np.fromiter(map(len, found), np.int64, len(found))
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(found)), np.int64, int(count.sum()))
        if len(self.numbers) > known:
            self.learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        text = np.repeat(np.arange(len(found)), count)
        failed = np.bincount(text[self.sizes[numbers, 0] == 0], minlength=len(found)) > 0
        return numbers[~failed[text]], np.concatenate([[0], np.cumsum(np.where(failed, 0, count))])

    def links(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of the given segments, and their number per segment."""
        return gather(self.pairs, self.first[numbers], self.first[numbers + 1] - self.first[numbers])


def count_pairs(texts: DataFrame, tokenizers_from: tuple[str, bytes], piece_count: int) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids: (pair, a, b, n, best).

    ``best`` tells whether no other pair with the same id of B has more links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*tokenizers_from)
        segments, seen = Segments(tokenizers, with_groups=False), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            often = np.flatnonzero(seen)
            links, sizes = segments.links(often)
            pairs, place = np.unique(links, return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, place, np.repeat(seen[often], sizes))
            return pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

        for batch in batches:
            for piece in pieces(batch.column(0), TEXT_BYTES):
                numbers, _ = segments.read(piece)
                more = np.bincount(numbers, minlength=len(segments.numbers))
                more[:len(seen)] += seen
                seen = more
                if len(seen) > KNOWN_SEGMENTS:
                    yield counted()
                    segments, seen = Segments(tokenizers, with_groups=False), np.zeros(0, np.int64)
        yield counted()

    counts = written(texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair_counts")
    b = F.pmod("pair", F.lit(piece_count)).cast("int").alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    return counts.select("pair", b, "n").join(F.broadcast(most), "b").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> tuple[int, pa.Table]:
    """A number of links that at most ``most`` pairs reach, and those pairs in order."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("pairs"), F.min("n").alias("n"))
    least, held = 2**62, 0
    for row in sorted(levels.collect(), key=lambda r: -r.n):  # at most 16 levels for each doubling
        held += row.pairs
        if held > most:
            break
        least = row.n
    return least, counts.where(F.col("n") >= least).toArrow().sort_by("pair").combine_chunks()


def align_tokens(docs: DataFrame, byte_definition: str, piece_model: bytes, *, id_column: str = "doc_id",
                 text_column: str = "text", frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece BPE (B) match in every text.

    Returns one row for each row of ``docs``: (id_column, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups). ``n_links`` counts the overlapping pairs of tokens.
    A pair of ids has as its count the links of the whole corpus that hold it:
    ``count_sum`` adds it up over the text's links, and ``n_best`` counts the
    links whose pair is the most frequent one of its B id, ties included.
    ``groups`` is the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer doesn't give back byte
    for byte, has zeros and an empty ``groups``. Ids may be null or repeat.
    Other columns are not read.

    Tasks look up the counts of the ``frequent_pairs`` most frequent pairs at
    most; links with any other pair are joined with the table of counts.
    """
    files = byte_definition, piece_model
    counts = written(count_pairs(docs.select(text_column), files, Tokenizers(*files).piece_count), "best_pairs")
    least, table = _frequent(counts, frequent_pairs)
    known, known_n, known_best = (table[name].to_numpy(zero_copy_only=False) for name in ("pair", "n", "best"))

    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rare array<long>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = load_tokenizers(*files)
        segments = Segments(tokenizers)
        sums = np.zeros((0, 3), np.int64)  # per segment: links, links with a best pair, counts of frequent pairs
        rare = np.zeros(0, bool)

        def look_up(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Places of the links' pairs among the known ones, and whether they are known at all."""
            if not len(known):
                return np.zeros(len(links), np.int64), np.zeros(len(links), bool)
            place = np.minimum(np.searchsorted(known, links), len(known) - 1)
            return place, known[place] == links

        def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, 0)])
            return total[first[1:]] - total[first[:-1]]

        for texts in batches:
            out = []
            for piece in pieces(texts, TEXT_BYTES):
                if len(segments.numbers) > KNOWN_SEGMENTS:
                    segments, sums, rare = Segments(tokenizers), sums[:0], rare[:0]
                numbers, first = segments.read(piece)
                links, sizes = segments.links(np.arange(len(sums), len(segments.numbers)))
                place, found = look_up(links)
                n, best = (np.where(found, column[place], 0) if len(known) else found for column in (known_n, known_best))
                sums = np.concatenate([sums, per_text(np.column_stack([np.ones(len(links), np.int64), best, n]),
                                                      np.concatenate([[0], np.cumsum(sizes)]))])
                rare = np.concatenate([rare, per_text(~found[:, None], np.concatenate([[0], np.cumsum(sizes)]))[:, 0] > 0])

                totals = per_text(np.column_stack([segments.sizes[numbers], sums[numbers]]), first)
                names = list(map(segments.groups.__getitem__, numbers.tolist()))
                ends = first.tolist()
                groups = [sha256(";".join(names[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
                odd = np.flatnonzero(rare[numbers])
                left, sizes = segments.links(numbers[odd])
                unknown = ~look_up(left)[1]
                per_odd = per_text(unknown[:, None], np.concatenate([[0], np.cumsum(sizes)]))[:, 0]
                cuts = np.concatenate([[0], np.cumsum(per_odd)])[np.searchsorted(odd, first)]
                out.append(pa.StructArray.from_arrays(
                    [*(pa.array(column) for column in totals.T), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(left[unknown]))],
                    ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"]))
            yield pa.concat_arrays(out)

    matched = written(docs.select(id_column, match(text_column).alias("m")).select(
        F.monotonically_increasing_id().alias("row"), id_column, "m"), "matched_texts")
    # Links with rare pairs: few, as they have fewer than ``least`` of the corpus each.
    others = matched.select("row", F.explode("m.rare").alias("pair")).groupBy("row", "pair").agg(
        F.count("*").alias("links")).join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
        F.sum(F.col("links") * F.col("n")).alias("more_count"))
    added = lambda name, more: (F.col(f"m.{name}") + F.coalesce(more, F.lit(0))).alias(name)
    return matched.join(others, "row", "left").select(
        id_column, "m.n_a", "m.n_b", "m.n_groups", "m.n_links", added("n_best", "more_best"),
        added("count_sum", "more_count"), "m.groups")


def token_alignment_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        model = file.read()
    found = align_tokens(read_table(spark, root, "documents"), definition, model)
    return found.withColumnRenamed("groups", "groups_sha256")
