"""A word list as a minimal acyclic automaton that outputs each word's number.

Equal word ends share their states, so the automaton is small.  An edge stores how
many words come before those that follow it; the sum along a word's path is the
word's rank, and the rank finds the word's token ids in a flat array.  All parts
are plain arrays in one file that tasks map into memory instead of loading it.
"""

from __future__ import annotations

import numpy as np

LONGEST = 32  # bytes of a word in the lexicon


def build_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Compile words and their token ids; words of over ``LONGEST`` bytes or with a zero byte are left out."""
    words = sorted(w for w in entries if 0 < len(w) <= LONGEST and 0 not in w)
    # nodes are [final, {byte: node}]; the path of the last word is still open
    register: dict[tuple, int] = {}
    closed: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, {}]]

    def close(down_to: int, word: bytes) -> None:
        while len(path) - 1 > down_to:
            final, edges = path.pop()
            key = (final, tuple(edges.items()))
            if key not in register:
                register[key] = len(closed)
                closed.append(key)
            path[-1][1][word[len(path) - 1]] = register[key]

    last = b""
    for word in words:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        close(common, last)
        for _ in word[common:]:
            path.append([False, {}])
        path[-1][0] = True
        last = word
    close(0, last)
    closed.append((False, tuple(path[0][1].items())))  # the root

    below = np.zeros(len(closed), np.int64)  # words that can still be spelled from a state
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(closed):  # children are closed before their parents
        seen = int(final)
        for byte, child in edges:
            keys.append(state * 256 + byte)
            targets.append(child)
            skips.append(seen)
            seen += int(below[child])
        below[state] = seen
    ids = [entries[w] for w in words]
    return _pack(
        [
            np.array(keys, np.int64),
            np.array(targets, np.int64),
            np.array(skips, np.int64),
            np.array([final for final, _ in closed], np.int64),
            np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64),
            np.array([i for x in ids for i in x], np.int64),
        ]
    )


def _pack(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.array([len(parts), *map(len, parts)], np.int64), *parts])


class Lexicon:
    """Looks up many words at once, one letter of all words a step."""

    def __init__(self, path: str):
        flat = np.asarray(np.load(path, mmap_mode="r"))  # still mapped
        bounds = np.cumsum([1 + int(flat[0]), *flat[1 : 1 + int(flat[0])]])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = (
            flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])
        )

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank, or -1 for words that are not in the lexicon."""
        lengths = np.array([len(w) for w in words], np.int64)
        known = (lengths > 0) & (lengths <= LONGEST)
        rank = np.zeros(len(words), np.int64)
        if not len(self.keys) or not len(words):
            return np.full(len(words), -1)
        letters = np.array(words, dtype=f"S{LONGEST}").view(np.uint8).reshape(len(words), LONGEST)
        state = np.full(len(words), len(self.final) - 1)
        for at in range(min(LONGEST, int(lengths.max()))):
            live = np.flatnonzero(known & (lengths > at))
            wanted = state[live] * 256 + letters[live, at]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[edge] == wanted
            known[live[~found]] = False
            state[live] = self.targets[edge]
            rank[live] += self.skips[edge]
        return np.where(known & (self.final[state] == 1), rank, -1)

    def tokens(self, rank: int) -> np.ndarray:
        return self.ids[self.starts[rank] : self.starts[rank + 1]].astype("<i4")
