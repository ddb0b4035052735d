"""Plain Python readings of what the corpus operators compute, to compare Spark results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

BLANK = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None) -> frozenset:
    w = words((text or "").translate(LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def near_duplicates(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Component of each id, comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    holders, parent = defaultdict(list), {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in sets.items():
        for j, common in Counter(j for s in own for j in holders[s]).items():
            if 100 * common >= 75 * (len(own) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in own:
            holders[s].append(i)
    return {i: root(i) for i in sets}


def top_k(rows: list[tuple[int, list]], k: int) -> list[tuple]:
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % 20 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in usable if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def url_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    place = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = place.partition("/")
    return host.translate(LOWER), slash + path


def site_rule(host: str, path: str, rules) -> tuple | None:
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def statistics(text: str | None) -> tuple:
    text = text or ""
    w = words(text)
    windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def without_repeated_lines(rows: list[tuple[int, str]]) -> list[tuple]:
    """(doc_id, lines, dropped lines, digest of the rest) with lines of 40 characters in 5 documents as repeated."""
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANK).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and i is not None:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(key(x), ())) < 5 or i == max(h)]
        out.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out
