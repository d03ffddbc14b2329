"""Removal of passages that occur more than once in a corpus.

Every run of `window` words gets a Rabin-Karp hash.  The hashes are dealt by
value, so equal ones meet in one group and are counted there; what returns to
a text is only which of its windows occur elsewhere.  Overlapping repeated
windows merge into maximal intervals of words, which are cut out.

A text is hashed in blocks of `BLOCK` windows.  A block sends each different
hash once, so a passage that half of all texts share costs each block one
entry and no group grows with the number of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import BASE, INVERSE, find_words, hash_words, mix, powers, row_slices, text_bytes, text_column

BLOCK = 1 << 15
# Hashes that meet in one group, at about one window per six bytes of text.
GROUP_BYTES = 24 << 20

TEXTS_OF_BLOCK = pa.list_(pa.struct([("doc", pa.int64()), ("digest", pa.int64()), ("first", pa.int32()), ("place", pa.int64())]))
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of `window` word hashes, from one running sum."""
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mix((sums[window:] - sums[:n]) * powers(INVERSE, n))


def sent_blocks(docs: DataFrame, window: int, groups: int) -> DataFrame:
    """The hashes of every block of windows, by group, and once per block which texts it holds."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in row_slices(batches, "text", 1 << 20):
            starts, ends, before = find_words(*(found := text_bytes(batch.column("text"))))
            words = hash_words(found[0], starts, ends)
            hashes, row, place = [], [], []
            for i, (a, b) in enumerate(zip(before[:-1], before[1:])):
                if b - a >= window:
                    hashes.append(window_hashes(words[a:b], window))
                    row.append(np.full(len(hashes[-1]), i))
                    place.append(np.arange(len(hashes[-1])))
            if not hashes:
                continue
            hashes, row, place = np.concatenate(hashes), np.concatenate(row), np.concatenate(place)
            for at in range(0, len(hashes), BLOCK):
                yield block_rows(block, batch, hashes[at : at + BLOCK], row[at : at + BLOCK], place[at : at + BLOCK])
                block += 1

    def block_rows(block: int, batch: pa.RecordBatch, hashes: np.ndarray, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        same = np.zeros(len(order) + 1, dtype=bool)
        same[1:-1] = ordered[1:] == ordered[:-1]
        once = ~same[:-1]
        here = np.sort(order[same[:-1] | same[1:]]).astype(np.uint16)
        sent, slots = ordered[once], order[once].astype(np.uint16)
        # Groups are equal ranges of hash values, so each lies in one piece.
        group = ((sent >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        ids, cuts = np.unique(group, return_index=True)
        cuts = [*cuts.tolist(), len(sent)]
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        texts = [
            {"doc": d, "digest": g, "first": int(f), "place": int(place[f])}
            for d, g, f in zip(batch.column("doc").take(row[first]).to_pylist(), batch.column("digest").take(row[first]).to_pylist(), first)
        ]
        n = len(ids)
        # What the whole block needs later goes with any one group, so that all get a share.
        carrier = int(mix(np.array([block + 1], np.uint64))[0]) % n
        along = lambda value: [value if i == carrier else None for i in range(n)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids.astype(np.int32)),
                pa.array([block] * n, pa.int64()),
                pa.array([sent[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([slots[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array(along(here.tobytes()), pa.binary()),
                pa.array(along(texts), TEXTS_OF_BLOCK),
            ],
            ["group", "block", "hashes", "slots", "here", "texts"],
        )

    return docs.mapInArrow(
        blocks,
        "group int, block long, hashes binary, slots binary, here binary, texts array<struct<doc:long,digest:long,first:int,place:long>>",
    )


def repeated_windows(docs: DataFrame, window: int, groups: int) -> DataFrame:
    """(doc, digest, spans): words of a text that lie in windows which occur elsewhere.

    `docs` has columns doc, digest (of the text) and text.  Texts longer than
    a block give several rows.
    """

    def count(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        ends = np.cumsum([len(x) for x in hashes])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        ordered = hashes[order]
        same = np.zeros(len(order) + 1, dtype=bool)
        same[1:-1] = ordered[1:] == ordered[:-1]
        again = np.zeros(len(order), dtype=bool)
        again[order[same[:-1] | same[1:]]] = True
        found = [
            np.frombuffer(s, np.uint16)[again[e - len(s) // 2 : e]].tobytes()
            for s, e in zip(table.column("slots").to_pylist(), ends)
        ]
        out = pa.table({"block": table.column("block"), "slots": pa.array(found, pa.binary()), "here": table.column("here"), "texts": table.column("texts")})
        return out.filter(pc.or_(table.column("texts").is_valid(), pa.chunked_array([pa.array([bool(x) for x in found], pa.bool_())])))

    def gather(table: pa.Table) -> pa.Table:
        marked = np.zeros(BLOCK, dtype=bool)
        texts = []
        for slots, here, of in zip(*(table.column(c).to_pylist() for c in ("slots", "here", "texts"))):
            marked[np.frombuffer(slots, np.uint16)] = True
            if of is not None:
                marked[np.frombuffer(here, np.uint16)] = True
                texts = of
        rows = []
        for text, nxt in zip(texts, [*(t["first"] for t in texts[1:]), BLOCK]):
            starts = np.flatnonzero(marked[text["first"] : nxt]) + text["place"]
            if len(starts):
                rows.append({"doc": text["doc"], "digest": text["digest"], "spans": merged(starts, window)})
        return pa.Table.from_pylist(rows, pa.schema([("doc", pa.int64()), ("digest", pa.int64()), ("spans", SPANS)]))

    counted = sent_blocks(docs, window, groups).groupBy("group").applyInArrow(
        count, "block long, slots binary, here binary, texts array<struct<doc:long,digest:long,first:int,place:long>>"
    )
    return counted.groupBy("block").applyInArrow(gather, "doc long, digest long, spans array<struct<start:long,end:long>>")


def merged(starts: np.ndarray, window: int) -> list[dict]:
    """Maximal intervals of words that windows beginning at `starts` (rising) cover."""
    cut = np.flatnonzero(np.diff(starts) > window)
    return [{"start": int(a), "end": int(b) + window} for a, b in zip(starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]])]


def remove_repeats(df: DataFrame, window: int = 50, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a run of `window` words found more than once.

    Runs are compared as written and may overlap; one that recurs within its
    own text counts too.  Adds to every row of `df`:

    - `n_words`, `n_removed`: words of the text, and those cut;
    - `removed`: the intervals cut, as word numbers from 0, end excluded;
    - `kept`: the remaining words joined by single spaces.

    A null text has no words and an empty `kept`.  Texts shorter than the
    window stay whole.  Repeated rows are copies of each other, so their
    texts go if long enough; ids may be null or repeated.  Existing columns
    of the names above are replaced.  Windows are told apart by 64-bit
    hashes: of 10^12 windows about 3 in 10^8 would be cut by mistake.
    """
    spark = df.sparkSession
    df = df.drop("n_words", "n_removed", "removed", "kept")
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), int(size * 8 / 6 / GROUP_BYTES) + 1)
    texts = df.select(F.col(doc).cast("long").alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    found = repeated_windows(texts.where(F.octet_length("text") >= 2 * window - 1), window, groups)
    found = found.groupBy("doc", "digest").agg(F.flatten(F.collect_list("spans")).alias("removed"))

    @F.arrow_udf("struct<n_words:long,n_removed:long,removed:array<struct<start:long,end:long>>,kept:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = []
        batch = pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])
        for part in row_slices([batch], "text"):
            data, bounds = text_bytes(part.column("text"))
            starts, ends, before = find_words(data, bounds)
            gone = np.zeros(len(starts) + 1, dtype=np.int32)
            removed = part.column("spans").to_pylist()
            for i, of in enumerate(removed):
                # Blocks of one long text may touch: join what they found.
                removed[i] = joined(of or [])
                for s in removed[i]:
                    gone[before[i] + s["start"]] += 1
                    gone[before[i] + s["end"]] -= 1
            stay = np.cumsum(gone[:-1]) == 0
            kept, new = keep_words(data, starts[stay], ends[stay], np.concatenate([[0], np.cumsum(stay)])[before])
            n = np.diff(before)
            n_removed = n - np.diff(np.concatenate([[0], np.cumsum(stay)])[before])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n), pa.array(n_removed), pa.array(removed, SPANS), text_column(kept, new).cast(pa.string())],
                ["n_words", "n_removed", "removed", "kept"],
            ))
        return pa.concat_arrays(parts)

    df = df.withColumn("_doc", F.col(doc).cast("long")).withColumn("_digest", F.xxhash64(text))
    found = found.select(F.col("doc").alias("_found_doc"), F.col("digest").alias("_found_digest"), F.col("removed").alias("_spans"))
    whole = df.join(found, df["_doc"].eqNullSafe(found["_found_doc"]) & (df["_digest"] == found["_found_digest"]), "left")
    whole = whole.withColumn("_cut", cut(F.col(text), F.col("_spans")))
    for c in ("n_words", "n_removed", "removed", "kept"):
        whole = whole.withColumn(c, F.col(f"_cut.{c}"))
    return whole.drop("_doc", "_digest", "_found_doc", "_found_digest", "_spans", "_cut")


def joined(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def keep_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words of each text with one space between two, and where each text begins.

    `before` counts the words of earlier texts.
    """
    last = np.zeros(len(starts), dtype=bool)
    last[before[1:][before[1:] > before[:-1]] - 1] = True
    # A word that isn't a text's last takes one byte more, for the space.
    lengths = ends - starts + ~last
    to = np.concatenate([[0], np.cumsum(lengths)])
    mask = np.zeros(len(data) + 2, dtype=np.int8)
    mask[starts] += 1
    mask[ends + ~last] -= 1
    out = data[np.cumsum(mask[: len(data)]).astype(bool)]
    out[to[1:][~last] - 1] = 32
    return out, to[before]
