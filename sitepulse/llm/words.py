"""Words and word n-grams of whole texts as 64-bit hashes.

The functions read a text column's UTF-8 bytes in place and work on arrays, so
their cost is a few nanoseconds per byte and no Python object is made per word.
Both word classes below treat every non-ASCII character as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
NON_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | ((_BYTES >= ord("A")) & (_BYTES <= ord("Z"))) | (_BYTES >= 0x80)
)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_CASELESS = np.where(_UPPER, _BYTES + 32, _BYTES)

# One random 64-bit value per byte, and an odd base for the positions in a word.
RANDOM = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_CASELESS_RANDOM = RANDOM[_CASELESS]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 16


class Words(NamedTuple):
    """Words of several texts in order; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about ``max_bytes``, to bound memory."""
    offsets = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and their n + 1 offsets. A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = RANDOM) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        size = int(ends[to - 1] - low)
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values.take(data[low:low + size]) * up[:size], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mix(hashes)


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of every text: longest runs of ``word_bytes``, hashed without regard to A-Z case."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes.take(data)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & before[cuts]]  # a word that ends a text right where the next one starts with a word
    edges = np.flatnonzero(inside != before)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, np.repeat(np.unique(cuts), 2)]), kind="stable")
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(data, starts, ends, _CASELESS_RANDOM)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each position on, over all texts alike."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out *= _GRAM_BASE
        out += hashes[k:k + count]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on short arrays several times faster than np.unique."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has its whole word sequence as its only shingle. A
    text that is null or has no words has an empty set.
    """
    for piece in pieces(texts):
        words = find_words(piece, NON_SPACE)
        grams = gram_hashes(words.hashes, size)
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if high - low >= size:
                yield distinct(grams[low:high - size + 1])
            else:
                yield gram_hashes(words.hashes[low:high], high - low) if high > low else grams[:0]
