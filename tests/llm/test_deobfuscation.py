"""Finding disguised words: the quick filters before decoding must not lose any spelling."""

import random

import numpy as np

from poiweave.llm.deobfuscation import Restorer, outlines, shape


class Everything:
    def __contains__(self, item):
        return True


def test_filters_lose_no_spelling():
    """Made-up spellings of mild insults and plain words, with lookalikes, gaps, repeats and wrong letters."""
    restorer = Restorer(np.random.default_rng(1).integers(0, 50, (27, 27, 27)).astype(float))
    wanted = {"idiot", "stupid", "loser", "trash", "gobble"}
    shapes, sketches = {shape(w) for w in wanted}, set(outlines(sorted(wanted)))
    looks = {"i": "i1!|", "s": "s5$", "t": "t7+", "o": "o0", "a": "a4@", "e": "e3", "b": "b8", "g": "g9", "l": "l1!|"}
    rng = random.Random(2)
    tokens = []
    for _ in range(5000):
        written = "".join(
            rng.choice(looks.get(c, c)) * rng.choice([1, 1, 1, 2, 3, 5]) + rng.choice(["", "", "", ".", "-", "*"])
            for c in rng.choice(sorted(wanted)))
        if rng.random() < 0.3:
            written = written.replace(rng.choice(written), rng.choice("xyzi$!'é«"))
        tokens.append(rng.choice(["", "(", "«", "$$"]) + written + rng.choice(["", "!!", "$$$", "@", ".", "»"]))
    found = 0
    for token, sketch in zip(tokens, outlines(tokens), strict=True):
        every = restorer.find(token, wanted, Everything())
        quick = restorer.find(token, wanted, shapes) if sketch in sketches or "*" in token else None
        assert every == quick, token
        found += every is not None
    assert found > 500
