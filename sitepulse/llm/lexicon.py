"""A minimal acyclic transducer: words in, their stored number sequences out.

Words that end alike share states, so the automaton stays small. Each transition
carries how many stored words come before it, and the sum along a path is the
word's number, which points to its output. The arrays can be memory-mapped.
"""

from __future__ import annotations

import tempfile

import numpy as np


class Lexicon:
    """Transitions sorted by (state, byte), and the outputs by word number."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, before: np.ndarray, final: np.ndarray,
                 first: np.ndarray, outputs: np.ndarray):
        self.arrays = keys, targets, before, final, first, outputs

    @classmethod
    def compile(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """Build the automaton from words in byte order, merging equal suffixes as they are completed."""
        register: dict[tuple, int] = {}
        states: list[tuple] = []

        def freeze(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            return register[key]

        path: list[list] = [[False, []]]  # open nodes along the last word: is it a word's end, its transitions
        last = b""
        words = sorted(entries)
        for word in [*words, b""]:
            common = 0
            while common < min(len(word), len(last)) and word[common] == last[common]:
                common += 1
            while len(path) > common + 1:
                node = path.pop()
                path[-1][1].append((last[len(path) - 1], freeze(node)))
            path.extend([False, []] for _ in word[common:])
            if word:
                path[-1][0] = True
            last = word
        root = freeze(path[0])

        counts = np.zeros(len(states), np.int64)  # words that start from a state; targets come before sources
        rows = []
        for state, (final, edges) in enumerate(states):
            n = int(final)
            for byte, target in edges:
                rows.append((state << 8 | byte, target, n))
                n += int(counts[target])
            counts[state] = n
        rows = np.array(rows or [(-1, 0, 0)], np.int64)
        lengths = [len(entries[word]) for word in words]
        final = np.array([final for final, _ in states] + [root], np.int64)  # the root's number comes last
        return cls(*(np.ascontiguousarray(column) for column in rows.T), final,
                   np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int64),
                   np.array([x for word in words for x in entries[word]], np.int64))

    def mapped(self) -> Lexicon:
        """The same lexicon with its arrays in an unnamed temporary file, mapped into memory."""
        arrays = []
        with tempfile.TemporaryFile() as file:
            for array in self.arrays:
                file.write(array.tobytes())
            file.flush()
            at = 0
            for array in self.arrays:
                arrays.append(np.memmap(file, array.dtype, "r", at, array.shape) if array.size else array)
                at += array.nbytes
        return Lexicon(*arrays)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word given as a span of ``data``, or -1 where it isn't stored."""
        keys, targets, before, final, *_ = self.arrays
        number = np.zeros(len(starts), np.int64)
        state = np.full(len(starts), final[-1])
        live, at = np.arange(len(starts)), starts.astype(np.int64)
        while len(live):
            ended = at[live] == ends[live]
            done = live[ended]
            number[done[final[state[done]] == 0]] = -1
            live = live[~ended]
            key = state[live] << 8 | data[at[live]]
            edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[edge] == key
            number[live[~known]] = -1
            live, edge = live[known], edge[known]
            number[live] += before[edge]
            state[live] = targets[edge]
            at[live] += 1
        return number

    def outputs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stored sequences of the given words, end to end, and the length of each."""
        first, outputs = self.arrays[4:]
        return gather(outputs, first[numbers], first[numbers + 1] - first[numbers])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs of ``values`` that begin at ``starts``; also gives their lengths."""
    offset = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if len(starts) else starts
    return values[offset + np.arange(len(offset))], lengths
