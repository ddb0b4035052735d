"""Restoring words that are written with digits, symbols, gaps or repeated letters, by Viterbi search."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiweave.llm.words import slices, utf8

LETTERS = " abcdefghijklmnopqrstuvwxyz"
#: Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": LETTERS[1:],
}
#: Letters of the longest word that is looked for; only restored letters count, not gaps or repeats.
LONGEST_WORD = 40
#: Costs in nats of writing a letter as a lookalike, of a repeated letter and of a gap.
LOOKALIKE_COST, REPEAT_COST, GAP_COST = 0.5, 0.5, 0.1

_GAPS = " .-_*"
_NUMBER = np.zeros(256, np.int32)
_NUMBER[97:123] = np.arange(1, 27)
_NUMBER[65:91] = np.arange(1, 27)
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$") + "«»“”„’…"
_PLAIN = re.compile(r"[a-z]+")
_REPEATED = re.compile(r"([a-z])\1\1")
_DOUBLED = re.compile(r"([a-z])\1")
_LETTER = re.compile(r"[a-z]")
_READABLE = re.compile(f"[a-z{re.escape(''.join(LOOKALIKES) + _GAPS)}]+")
_WITHOUT_GAPS = str.maketrans("", "", _GAPS)
_REPEATS = re.compile(r"(.)\1+", re.S)
#: Characters written more than three times in a row read as three.
_RUN = re.compile(r"(.)\1{3,}", re.S)
#: Four or more single characters with one gap character between each two.
SPACED = re.compile(r"(?<!\S)[a-z0-9@$!|](?:[ .\-_*][a-z0-9@$!|]){3,}(?!\S)")
#: One letter for all characters that may stand for each other; a gap stands for nothing.
_SHAPES = str.maketrans(
    {c: letters[0] for char, letters in LOOKALIKES.items() if char != "*" for c in char + letters} | dict.fromkeys(_GAPS)
)


def shape(word: str) -> str:
    """What all spellings of a word have in common, but for those with a star: no gaps, repeats or lookalikes."""
    return _REPEATS.sub(r"\1", word.translate(_SHAPES))
#: For outlines: one value for characters that may stand for each other, 0 for those left out.
_OUTLINE = np.zeros(256, np.uint8)
_OUTLINE[10] = 10
for _c in "0123456789abcdefghijklmnopqrstuvwxyz":
    _OUTLINE[ord(_c)] = ord(LOOKALIKES.get(_c, _c)[0])
_OUTLINE[[ord(c) for char in "@$!|+" for c in char + LOOKALIKES[char]]] = 0
_OUTLINE[_OUTLINE == ord("i")] = 0
for _c in "1457":
    _OUTLINE[ord(_c)] = 0


def outlines(words: list[str]) -> list[bytes]:
    """A cruder `shape` of many words at once, that punctuation around a word doesn't change either.

    It also leaves out all letters that a symbol may stand for.
    """
    codes = _OUTLINE[np.frombuffer("\n".join(words).encode(), np.uint8)]
    codes = codes[codes > 0]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (codes[1:] == 10)
    return codes[fresh].tobytes().split(b"\n")


def trigram_counts(documents: DataFrame) -> np.ndarray:
    """How often each letter follows each two letters in all texts; other characters count as a word's end.

    Each task adds up its own texts; 27^3 sums reach the driver at most.
    """
    size = len(LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size**3, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                letters = _NUMBER[utf8(part.column("text"))[0]]
                total += np.bincount(letters[:-2] * size**2 + letters[1:-1] * size + letters[2:], minlength=size**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["code", "n"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    counts = np.zeros(size**3)
    for code, n in texts.mapInArrow(count, "code LONG, n LONG").groupBy("code").agg(F.sum("n")).collect():
        counts[code] = n
    return counts.reshape(size, size, size)


class Restorer:
    """Turns words as written into words as meant, under a letter trigram model."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.1
        self.costs = -np.log(smooth / smooth.sum(2, keepdims=True))

    def word(self, token: str) -> str:
        """The plain form of a lower-case token: without outer punctuation, and decoded unless it is plain letters.

        Doubled letters belong to many words and stay; three in a row don't.
        """
        if token.isascii() and token.isalpha() and not _REPEATED.search(token):
            return token
        core = token.strip(_EDGES)
        bare = core.rstrip("@$")
        if len(core) - len(bare) > 1:
            core = bare
        if _PLAIN.fullmatch(core) and not _REPEATED.search(core):
            return core
        return self.decode(core) if self._may_hide_a_word(core) else core

    def find(self, token: str, wanted: Container[str], shapes: Container[str]) -> str | None:
        """The wanted word that a lower-case token stands for, if any: as `word` reads it, or with a letter too many.

        `shapes` holds the `shape` of every wanted word; a token of another shape can't decode to one.
        """
        inner = token.strip(_EDGES)
        readings = {inner, inner.rstrip("@$"), inner.strip("@$")}
        if "*" not in inner and not any(shape(r) in shapes for r in readings):
            return None
        word = self.word(token)
        if word in wanted:
            return word
        if _PLAIN.fullmatch(word) and not _DOUBLED.search(word):
            return None
        core = inner.strip("@$")
        for reading in (core, self.decode(core) if self._may_hide_a_word(core) else core):
            if reading in wanted:
                return reading
        return None

    @staticmethod
    def _may_hide_a_word(core: str) -> bool:
        """Whether a text has a letter, only characters that can stand for letters or gaps, and no more than a word's."""
        if not 3 <= len(core) or not _READABLE.fullmatch(core) or not _LETTER.search(core):
            return False
        letters = core.translate(_WITHOUT_GAPS)
        return len(letters) <= LONGEST_WORD or len(_REPEATS.sub(r"\1", letters)) <= LONGEST_WORD

    def decode(self, written: str) -> str:
        """The cheapest path through the letters that each character may stand for."""
        paths = {(0, 0): (0.0, "")}
        before = ""
        for char in _RUN.sub(r"\1\1\1", written):
            options = [(c, 0.0) for c in char if "a" <= c <= "z"]
            options += [(c, LOOKALIKE_COST) for c in LOOKALIKES.get(char, "")]
            skip = REPEAT_COST if char == before else GAP_COST if char in _GAPS else None
            if not options and skip is None:
                return written
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                if skip is not None:
                    new[a, b] = min(new.get((a, b), (np.inf, "")), (cost + skip, text))
                for letter, extra in options:
                    c = ord(letter) - 96
                    step = (cost + extra + float(self.costs[a, b, c]), text + letter)
                    new[b, c] = min(new.get((b, c), (np.inf, "")), step)
            paths, before = new, char
        return min((cost + float(self.costs[a, b, 0]), text) for (a, b), (cost, text) in paths.items())[1]
