"""Plain versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids: list, links: list[tuple]) -> dict:
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_duplicates(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Id to (size of the set, component)."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    holders: dict[tuple, list[int]] = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    shared = Counter(pair for of in holders.values() for pair in combinations(of, 2))
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(list(texts), links)
    return {i: (len(sets[i]), found[i]) for i in texts}


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    """Id to (words, words removed, digest of the words kept)."""
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    runs = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if runs[tuple(w[k : k + window])] > 1:
                gone[k : k + window] = [True] * window
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def linked_vectors(rows: list[tuple[int, object, list | None]], threshold: float) -> dict[int, tuple[int, int]]:
    """(id, label, vector) rows to id: (links, component)."""
    good = []
    for i, label, v in rows:
        if label is not None and v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good.append((i, label, np.asarray(v, dtype=np.float64)))
    links = []
    for label in {g[1] for g in good}:
        of = [g for g in good if g[1] == label]
        for size in {len(g[2]) for g in of}:
            same = [g for g in of if len(g[2]) == size]
            x = np.stack([g[2] for g in same])
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            links += [(same[p][0], same[q][0]) for p, q in zip(a, b)]
    n = Counter(i for link in links for i in link)
    found = components([r[0] for r in rows], links)
    return {r[0]: (n[r[0]], found[r[0]]) for r in rows}


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into some part of the text."""
    above = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        row = [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j - 1] + (c != d), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)
