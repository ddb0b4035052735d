"""Words and their token ids in a minimal acyclic automaton that workers map into memory."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable

import numpy as np


class Lexicon:
    """A set of words as a deterministic automaton with shared prefixes and suffixes.

    Every transition carries the number of words that sort before the paths through it. Their sum along a word is the
    word's place in sorted order, and that place selects its token ids. `transitions` are sorted by state and byte.
    """

    FIELDS = ("transitions", "targets", "skips", "final", "ends", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, entries: Iterable[tuple[str, list[int]]]) -> Lexicon:
        """Compile words with their ids. Equal suffix states are merged as soon as no later word can change them."""
        entries = sorted((word.encode(), ids) for word, ids in entries)
        # A state is [is a word, {byte: state number}]; frozen states are found again by their content.
        frozen: dict[tuple, int] = {}
        states: list[tuple] = []
        path: list[list] = [[False, {}]]

        def freeze(state: list) -> int:
            content = (state[0], tuple(state[1].items()))
            if content not in frozen:
                frozen[content] = len(states)
                states.append(content)
            return frozen[content]

        def close(depth: int, word: bytes) -> None:
            while len(path) > depth + 1:
                done = freeze(path.pop())
                path[-1][1][word[len(path) - 1]] = done

        previous = b""
        for word, _ in entries:
            close(len(os.path.commonprefix([previous, word])), previous)
            path.extend([False, {}] for _ in range(len(word) - len(path) + 1))
            path[-1][0] = True
            previous = word
        close(0, previous)
        root = freeze(path[0])
        words = np.zeros(len(states), np.int64)
        rows = []
        for number, (is_word, arcs) in enumerate(states):
            before = int(is_word)
            for byte, target in arcs:
                rows.append((number << 8 | byte, target, before))
                before += int(words[target])
            words[number] = before
        table = np.array(rows, np.int64).reshape(-1, 3)
        return cls(
            transitions=table[:, 0].copy(),
            targets=table[:, 1].copy(),
            skips=table[:, 2].copy(),
            final=np.array([s[0] for s in states] + [root], np.int64),
            ends=np.cumsum([0] + [len(ids) for _, ids in entries]).astype(np.int64),
            ids=np.array([i for _, ids in entries for i in ids], np.int64),
        )

    def save(self) -> str:
        """Write one file with all arrays, which `load` maps without reading it."""
        parts = [np.asarray(getattr(self, f), np.int64) for f in self.FIELDS]
        handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
        with os.fdopen(handle, "wb") as out:
            np.array([len(p) for p in parts], np.int64).tofile(out)
            for part in parts:
                part.tofile(out)
        return path

    @classmethod
    def load(cls, path: str) -> Lexicon:
        data = np.memmap(path, np.int64, "r")
        ends = np.cumsum([len(cls.FIELDS), *data[: len(cls.FIELDS)]])
        return cls(**{f: data[a:b] for f, a, b in zip(cls.FIELDS, ends[:-1], ends[1:], strict=True)})

    def places(self, words: list[str]) -> np.ndarray:
        """The place of each word in the lexicon, or -1; all words take each step together."""
        coded = [w.encode() for w in words]
        length = np.array([len(c) for c in coded], np.int64)
        data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
        start = np.cumsum(length) - length
        place = np.full(len(words), -1, np.int64)
        at = np.arange(len(words))
        state, total, depth = np.full(len(words), self.final[-1]), np.zeros(len(words), np.int64), 0
        while len(at):
            ended = length[at] == depth
            found = ended & (self.final[state] > 0)
            place[at[found]] = total[found]
            at, state, total = at[~ended], state[~ended], total[~ended]
            if not len(at) or not len(self.transitions):
                break
            wanted = state << 8 | data[start[at] + depth]
            arc = np.minimum(np.searchsorted(self.transitions, wanted), len(self.transitions) - 1)
            known = self.transitions[arc] == wanted
            at, arc, total = at[known], arc[known], total[known]
            state, total, depth = self.targets[arc], total + self.skips[arc], depth + 1
        return place
