"""Licence notices and licence texts in documents, by the Dice coefficient of word bigrams with known wordings."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiweave.llm.words import slices, split_words, window_hashes

MIN_DICE = 0.8


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices of the GNU licences in every version, so that none is taken for its neighbour."""
    for short, title, work, versions in (
        ("GPL", "GNU General Public License", "program", ("1", "2", "3")),
        ("LGPL", "GNU Library General Public License", "library", ("2",)),
        ("LGPL", "GNU Lesser General Public License", "library", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", "program", ("3",)),
    ):
        for v in versions:
            name = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            free = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {title}"
            yield name, f"This work is licensed under the {title}, version {v}."
            yield name, f"Licensed under the {title} v{v}."
            yield name, f"Licensed under the {short} v{v}."
            yield name, f"{free} version {v} as published by the Free Software Foundation."
            yield name, (f"{free} as published by the Free Software Foundation, either version {v} of the License, or (at "
                         "your option) any later version.")


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        for v, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            yield f"CC-{short}-{v}", f"Licensed under CC {short} {v}."
            yield f"CC-{short}-{v}", f"This work is licensed under a Creative Commons {title} {v} {scope} License."


#: Usual wordings of licence notices and the full licence texts, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    *((f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1", "2.0")),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License."),
    *_gnu_notices(),
    # What sets this licence's text apart from the GPL's.
    ("AGPL-3.0", "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
     "prominently offer all users interacting with it remotely through a computer network (if your version supports such "
     "interaction) an opportunity to receive the Corresponding Source of your version"),
    *_creative_commons_notices(),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.") for v in ("1.1", "2.0")),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
     "use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *((text.name.removesuffix(".txt"), text.read_text("utf-8"))
      for text in sorted(files("poiweave.llm").joinpath("licenses").iterdir(), key=lambda t: t.name)),
)

#: Letters in lower case; all other ASCII characters but digits and line breaks separate words.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32
_NORMAL[65:91] += 32


def _wording(text: str) -> tuple[np.ndarray, int]:
    """The distinct bigrams of a wording and their number with repeats."""
    bigrams = window_hashes(split_words(pa.array([text]), _NORMAL).hashes, 2)
    return np.unique(bigrams), len(bigrams)


def _best_window(bigrams: np.ndarray, wanted: np.ndarray, size: int) -> float:
    """The highest Dice coefficient of `wanted` with any run of `size` bigrams; runs may be cut off at either end."""
    n, place = len(bigrams), np.arange(len(bigrams))
    order = np.argsort(bigrams, kind="stable")
    again = np.flatnonzero(bigrams[order[1:]] == bigrams[order[:-1]])
    earlier = np.full(n, -size)
    earlier[order[again + 1]] = order[again]
    # A bigram is new to the runs that start after its last occurrence and reach it.
    first = np.maximum(earlier + 1, place - size + 1) + size - 1

    def distinct(chosen: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(first[chosen], minlength=n + size) - np.bincount(place[chosen] + size, minlength=n + size))

    common = distinct(np.flatnonzero(np.isin(bigrams, wanted)))
    return float((2 * common / (distinct(place) + len(wanted))).max())


def _scanner(templates: tuple, least: float, names: list[str]) -> Callable:
    """An Arrow function that adds the best licence of any passage, any line or the whole text."""
    known = [(name, *_wording(text)) for name, text in templates]
    every = np.unique(np.concatenate([wanted for _, wanted, _ in known]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member = [np.isin(every, wanted, assume_unique=True) for _, wanted, _ in known]

        def licenses(texts: pa.Array) -> dict[int, tuple[float, str]]:
            words = split_words(texts, _NORMAL)
            bigrams, bounds = window_hashes(words.hashes, 2), words.bounds
            place = np.minimum(np.searchsorted(every, bigrams), len(every) - 1)
            hits = np.flatnonzero(every[place] == bigrams)
            owner = np.searchsorted(bounds, hits, "right") - 1
            inside = hits + 1 < bounds[owner + 1]
            hits, owner = hits[inside], owner[inside]
            place = place[hits]
            edges = np.unique(np.concatenate([bounds, np.searchsorted(words.starts, np.flatnonzero(words.data == 10))]))
            line = np.searchsorted(edges, hits, "right") - 1
            result: dict[int, tuple[float, str]] = {}
            spans: dict[tuple[int, int], np.ndarray] = {}

            def add(row: int, dice: float, name: str) -> None:
                if dice >= least:
                    result[row] = max(result.get(row, (0.0, "")), (dice, name))

            for (name, wanted, size), among in zip(known, member, strict=True):
                # Fewer common bigrams cannot reach `least`, however short the passage.
                need = max(1, math.ceil(least * len(wanted) / (2 - least) - 1e-9))
                own = np.flatnonzero(among[place])
                start, end = own[: max(0, len(own) - need + 1)], own[need - 1 :]
                together = owner[start] == owner[end]
                start, end = start[together], end[together]
                near = hits[end] - hits[start] < size
                for row in np.unique(owner[start[near]]).tolist():
                    of_row = near & (owner[start] == row)
                    low = max(bounds[row], hits[start[of_row][0]] - size)
                    high = min(bounds[row + 1] - 1, hits[end[of_row][-1]] + size + 1)
                    add(row, _best_window(bigrams[low:high], wanted, size), name)
                lines = np.unique(line[start[line[start] == line[end]]])
                rows = np.unique(owner[start])
                for low, high in {*zip(edges[lines].tolist(), edges[lines + 1].tolist(), strict=True),
                                  *zip(bounds[rows].tolist(), bounds[rows + 1].tolist(), strict=True)}:
                    if (low, high) not in spans:
                        spans[low, high] = np.unique(bigrams[low : high - 1])
                    found = spans[low, high]
                    if 2 * min(len(found), len(wanted)) >= least * (len(found) + len(wanted)):
                        common = len(np.intersect1d(found, wanted, assume_unique=True))
                        add(int(np.searchsorted(bounds, low, "right")) - 1, 2 * common / (len(found) + len(wanted)), name)
            return result

        for batch in batches:
            for part in slices(batch, "text"):
                result = licenses(part.column("text"))
                new = {"license": pa.array([result.get(i, (0, None))[1] for i in range(part.num_rows)], pa.string()),
                       "dice": pa.array([result[i][0] if i in result else None for i in range(part.num_rows)], pa.float64())}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part.column(n) for n in names], names)

    return scan


def scan_licenses(documents: DataFrame, templates: tuple = TEMPLATES, least: float = MIN_DICE) -> DataFrame:
    """Name the licence whose wording a passage of the text, one of its lines or the whole text matches best.

    Texts are normalised to lower-case words without punctuation. Passages have as many words as the wording that they
    are compared with and may start anywhere, also within a line, and run over line breaks. Returns the columns of `documents` but `text`, `license` (an SPDX identifier) and `dice`,
    which replace input columns of those names. Both are null for texts without a notice and for null texts; of equal
    scores, the identifier later in the alphabet wins.
    """
    if not 0 < least <= 1 or math.isnan(least):
        raise ValueError("least must be above 0 and at most 1")
    documents = documents.drop("license", "dice").withColumn("text", F.col("text").cast("string"))
    others = [f for f in documents.schema.fields if f.name != "text"]
    schema = T.StructType([*others, T.StructField("license", T.StringType()), T.StructField("dice", T.DoubleType())])
    return documents.mapInArrow(_scanner(templates, least, schema.names), schema)
