"""Benchmark passages in documents, also slightly changed ones.

A passage changed by at most k edits still shares m + 1 - q - k q of its runs
of q characters with the original of length m (the q-gram lemma), and all on
diagonals at most k apart.  So documents are scanned for the benchmark's
runs, hits are counted in overlapping bands of diagonals, and only regions
with enough hits are aligned, within the band.

Case and the amount of white space don't count.  Lengths and edits are in
UTF-8 bytes of the text so simplified.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import stored
from wattline.llm.texts import SPACE, row_slices, text_bytes

RUN = 10
# Benchmark text searched for in one pass; larger benchmarks take several.
PASS_BYTES = 4 << 20
# Shared runs counted at once, and regions aligned at once.
MOST_HITS = 1 << 20
MOST_REGIONS = 1 << 12
FILTER_BITS = 24
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
PLAIN = np.where(SPACE, 32, np.arange(256)).astype(np.uint8)
# Alignment costs: one edit outweighs any choice of where to start.
EDIT = 1 << 24


def simplify(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with single spaces, where each begins, and which bytes stayed."""
    plain = PLAIN[data]
    space = plain == 32
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[bounds], keep


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the RUN bytes from every place on: two overlapping 8-byte numbers."""
    n = len(data) - RUN + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    data = np.ascontiguousarray(data)
    eight = lambda at: np.ndarray((n,), dtype="<u8", buffer=data, offset=at, strides=(1,))
    h = eight(0) * FACTORS[0]
    h ^= h >> np.uint64(29)
    h += eight(RUN - 8)
    return h * FACTORS[1]


@dataclass
class Passages:
    """The benchmark, indexed by its runs of characters."""

    ids: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    runs: np.ndarray
    order: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def index_passages(ids: list[int], texts: list[str], edit_rate: float) -> Passages:
    """Passages shorter than RUN can't be found and are left out."""
    simple = [simplify(*text_bytes(pa.array([t.lower().strip()])))[0] for t in texts]
    kept = [i for i, t in enumerate(simple) if len(t) >= RUN]
    simple, size = [simple[i] for i in kept], np.array([len(simple[i]) for i in kept], dtype=np.int64)
    # As many edits as still leave one shared run for certain.
    edits = np.minimum((size * edit_rate).astype(np.int64), (size - RUN) // RUN)
    hashes = [run_hashes(t) for t in simple]
    item = np.repeat(np.arange(len(simple)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, np.int64)])
    every = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    runs, run = np.unique(every[order], return_inverse=True)
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[runs >> np.uint64(64 - FILTER_BITS)] = True
    return Passages(np.array(ids, dtype=np.int64)[kept], simple, edits, size + 1 - RUN * (edits + 1), runs, run * len(simple) + item[order], item[order], place[order], known)


def shared_runs(data: np.ndarray, bounds: np.ndarray, of: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, run): where a text has one of the benchmark's runs."""
    hashes = run_hashes(data)
    hit = np.flatnonzero(of.filter[hashes >> np.uint64(64 - FILTER_BITS)])
    run = np.searchsorted(of.runs, hashes[hit])
    real = run < len(of.runs)
    real[real] = of.runs[run[real]] == hashes[hit[real]]
    hit, run = hit[real], run[real]
    row = np.searchsorted(bounds, hit, "right") - 1
    inside = hit + RUN <= bounds[row + 1]
    return row[inside], (hit - bounds[row])[inside], run[inside]


def candidates(data: np.ndarray, bounds: np.ndarray, of: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, item, diagonal): regions with enough shared runs, by the first diagonal of their band.

    A run may be in very many items.  Then some items at a time are counted,
    so that memory doesn't grow with the number of items that share it.
    """
    row, at, run = shared_runs(data, bounds, of)
    found = [(np.zeros(0, np.int64),) * 3]
    ranges = [(0, len(of.texts))] if len(run) else []
    while ranges:
        lo, hi = ranges.pop()
        # The places of a run are in the order of their items.
        first, last = (np.searchsorted(of.order, run * len(of.texts) + i) for i in (lo, hi))
        if (last - first).sum() > MOST_HITS and hi - lo > 1:
            ranges += [((lo + hi) // 2, hi), (lo, (lo + hi) // 2)]
        elif (last > first).any():
            found.append(full_bands(row, at, first, last - first, int(np.diff(bounds).max()), of))
    row, item, diagonal = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((diagonal, item, row))
    return row[order], item[order], diagonal[order]


def full_bands(row: np.ndarray, at: np.ndarray, first: np.ndarray, times: np.ndarray, longest_text: int, of: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands of diagonals in which the runs at `at`, each at `times` places of the benchmark, are enough."""
    longest = max(len(t) for t in of.texts)
    bands = longest_text + 2 * longest + 2
    key, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.searchsorted(np.cumsum(times), np.arange(MOST_HITS, times.sum() + MOST_HITS, MOST_HITS), "left") + 1
    for a, b in zip([0, *cuts], cuts):
        # One line for every place of the run in the benchmark.
        n = times[a:b]
        entry = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = of.item[entry]
        band = (np.repeat(at[a:b], n) - of.place[entry]) // (of.edits[item] + 1) + longest
        new, met = np.unique((np.repeat(row[a:b], n) * len(of.texts) + item) * bands + band, return_counts=True)
        key, back = np.unique(np.concatenate([key, new]), return_inverse=True)
        count = np.bincount(back, np.concatenate([count, met])).astype(np.int64)
    following = np.zeros(len(key), dtype=np.int64)
    following[:-1] = np.where(key[1:] == key[:-1] + 1, count[1:], 0)
    pair, band = np.divmod(key, bands)
    row, item = np.divmod(pair, len(of.texts))
    enough = count + following >= of.needed[item]
    return row[enough], item[enough], (band[enough] - longest) * (of.edits[item[enough]] + 1)


def align(data: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray, diagonal: np.ndarray, of: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its text, and that part's start and end.

    Texts are data[start:end].  All pairs advance one character of their
    passage at a time; column c of pair p stands for the diagonal
    `diagonal[p] - edits + c`.
    """
    edits, size = of.edits[item], np.array([len(of.texts[i]) for i in item])
    columns = np.arange(int(4 * (edits.max() + 1)))
    shift = (start + diagonal - edits)[:, None] + columns
    wide = columns < 4 * (edits + 1)[:, None]
    never = np.int64(EDIT) << 20
    cost = np.where(wide & (shift >= start[:, None]) & (shift <= end[:, None]), columns, never).astype(np.int64)
    # Left of the text's beginning a passage's first characters can only be dropped.
    early = wide & (shift < start[:, None])
    cost = np.where(early, EDIT * (start[:, None] - shift) + columns, cost)
    letters = np.zeros((len(item), int(size.max())), dtype=np.uint8)
    for p, i in enumerate(item):
        letters[p, : size[p]] = of.texts[i]
    best, begin, finish = np.full(len(item), never), np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    for k in range(int(size.max())):
        at = shift + k
        inside = (at >= start[:, None]) & (at < end[:, None])
        same = inside & (data[np.clip(at, 0, len(data) - 1)] == letters[:, k : k + 1])
        now = np.where(inside, cost + np.where(same, 0, EDIT), never)
        now[:, :-1] = np.minimum(now[:, :-1], cost[:, 1:] + EDIT)  # a passage character that is missing
        now = np.minimum.accumulate(now - EDIT * columns, axis=1) + EDIT * columns  # an added one
        cost = np.where(wide & (at + 1 <= end[:, None]), now, never)
        done = np.flatnonzero(size == k + 1)
        if len(done):
            c = cost[done].argmin(1)
            value = cost[done, c]
            best[done] = value // EDIT
            begin[done] = np.maximum(shift[done, np.minimum(value % EDIT, len(columns) - 1)], start[done])
            finish[done] = shift[done, c] + k + 1
    return best, begin, finish


FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))


def find_in_texts(texts: pa.RecordBatch, of: Passages) -> list[list[dict]]:
    raw, raw_bounds = text_bytes(texts.column("text"))
    data, bounds, keep = simplify(raw, raw_bounds)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    row, item, diagonal = candidates(data, bounds, of)
    if not len(row):
        return found
    pieces = [slice(a, a + MOST_REGIONS) for a in range(0, len(row), MOST_REGIONS)]
    aligned = [align(data, bounds[row[p]], bounds[row[p] + 1], item[p], diagonal[p], of) for p in pieces]
    edits, begin, end = (np.concatenate(x) for x in zip(*aligned))
    good = edits <= of.edits[item]
    places = np.flatnonzero(keep)
    # Characters, not bytes, before every place: a character's later bytes are 10xxxxxx.
    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    order = np.lexsort((edits[good], begin[good], item[good], row[good]))
    for r, i, e, a, b in zip(*(x[good][order].tolist() for x in (row, item, edits, begin, end))):
        a, b = (int(letters[p] - letters[raw_bounds[r]]) for p in (places[a], places[b - 1] + 1))
        last = found[r][-1] if found[r] else None
        if last and last["item_id"] == int(of.ids[i]) and a < last["end"]:
            if e < last["edits"]:  # the same region, seen from two bands
                last.update(start=a, end=b, edits=e)
        else:
            found[r].append({"item_id": int(of.ids[i]), "start": a, "end": b, "edits": e})
    return found


def search_for(passages: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf("array<struct<item_id:long,start:long,end:long,edits:long>>")
    def search(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([x for b in row_slices([batch], "text", 1 << 20) for x in find_in_texts(b, passages.value)], FOUND)

    return search


def find_passages(df: DataFrame, benchmark: DataFrame, edit_rate: float = 0.07, text: str = "text") -> DataFrame:
    """Add `leaks` to every row of `df`: the benchmark items (item_id, text) its text holds.

    A leak gives item_id, start and end in characters of the text (of its
    lower-case form, where that has another length), and the edits: at most
    `edit_rate` of the item's length.  Items under about 30 bytes may have
    fewer, those under RUN bytes aren't searched for; repeated items are
    found each.  Null and empty texts have no leak, nor has any text if the
    benchmark is empty.  An existing column `leaks` is replaced.

    The benchmark is indexed on the driver and sent to all executors, in
    parts of PASS_BYTES of text.  With several parts the documents are
    written after each one, so only one part is held at a time.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES) + 1
    df = df.withColumn("leaks", F.array().cast("array<struct<item_id:long,start:long,end:long,edits:long>>"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().to_pydict()
        index = index_passages([-1 if i is None else i for i in rows["item_id"]], rows["text"], edit_rate)
        shared = df.sparkSession.sparkContext.broadcast(index)
        df = df.withColumn("leaks", F.concat("leaks", search_for(shared)(F.lower(text))))
        if parts > 1:
            df = stored(df, "searched")
            shared.unpersist()
    return df
