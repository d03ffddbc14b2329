"""What each filter of a chain removes, in every order the filters could run.

Whether a text fails a filter depends on the text alone, so each document is
a set of failed filters, and every figure of every order is a sum over these
sets: documents are counted once per set, and the orders are worked out on
the counts.

One filter needs the whole corpus: a document fails if a smaller id has the
same text.  A counting Bloom filter finds the texts that can't have a copy;
only the others are shuffled and compared in full.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import stored

WORD_BREAKS = r"[ \t-\r]+"

# Counters of one row of the sketch.
CHUNK = 1 << 20
# Counters for each document, and the most there may be: a bit of each is sent to every worker.
# Beyond that the sketch fills up: more texts are compared, with the same result.
COUNTERS = 16
MOST_COUNTERS = 1 << 30


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, as written."""
    return F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")


def fewer_words(text: Column, least: int) -> Column:
    return F.size(words_of(text)) < least


def repeats_words(text: Column, percent: int) -> Column:
    """Fewer than `percent` % of the words are different ones."""
    return F.transform(F.array(words_of(text)), lambda w: 100 * F.size(F.array_distinct(w)) < percent * F.size(w))[0]


def many_capitals(text: Column, percent: int) -> Column:
    """More than `percent` % of the characters are A to Z."""
    return 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > percent * F.length(text)


def holds_any(text: Column, characters: str) -> Column:
    """Holds one of the given ASCII symbols."""
    return text.rlike("[" + "".join("\\" + c for c in characters) + "]")


def counters_of(digest: np.ndarray, n: int) -> np.ndarray:
    """The two counters of each text, as one row per counter.  `n` is a power of two."""
    bits = digest.view(np.uint64)
    return np.stack([bits & np.uint64(n - 1), (bits >> np.uint64(32)) & np.uint64(n - 1)]).astype(np.int64)


def repeated_counters(digests: DataFrame, n: int) -> list[np.ndarray]:
    """One array of bits for every CHUNK counters, set where more than one text was counted.

    Tasks count their own texts first and send the places they have touched,
    so the sketch costs a few bytes per text however large it is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [counters_of(batch.column("digest").to_numpy(), n).ravel() for batch in batches]
        if not found:
            return
        places, times = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.flatnonzero(np.r_[True, np.diff(places // CHUNK) > 0]) if len(places) else []
        for a, b in zip(cuts, [*cuts[1:], len(places)]):
            once = times[a:b] == 1
            inside = (places[a:b] % CHUNK).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([places[a] // CHUNK]), pa.array([inside[once].tobytes()], pa.binary()), pa.array([inside[~once].tobytes()], pa.binary())],
                ["chunk", "once", "more"],
            )

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(CHUNK, dtype=np.uint8)
        for part in parts:
            for once, more in zip(part.column("once").to_pylist(), part.column("more").to_pylist()):
                places = np.frombuffer(once, "<u4")  # each place once
                counters[places] = np.minimum(counters[places] + 1, 2)
                counters[np.frombuffer(more, "<u4")] = 2
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(counters == 2).tobytes()], pa.binary())], ["chunk", "bits"])

    touched = digests.mapInArrow(count, "chunk long, once binary, more binary")
    merged = touched.groupBy("chunk").applyInArrow(merge, "chunk long, bits binary")
    size = min(n, CHUNK)
    chunks = [np.zeros(size // 8, np.uint8) for _ in range(n // size)]
    for row in merged.toLocalIterator():
        chunks[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)[: size // 8]
    return chunks


def possible_copies(digests: DataFrame) -> Callable[[Column], Column]:
    """A test on digests: whether another row of `digests` (digest long) may have the same one.  False is certain."""
    n = 1 << min(MOST_COUNTERS, max(1024, COUNTERS * digests.count())).bit_length() - 1
    sketch = digests.sparkSession.sparkContext.broadcast(np.concatenate(repeated_counters(digests, n)))

    @F.arrow_udf("boolean")
    def look_up(digests: pa.Array) -> pa.Array:
        places = counters_of(digests.to_numpy(zero_copy_only=False), n)
        return pa.array(((sketch.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(0))

    return look_up


def failed_filters(df: DataFrame, filters: dict[str, Column], part: str, doc: str, text: str) -> DataFrame:
    """(doc, part, failed): a bit for each of `filters`, and the next one if a smaller `doc` has the same text.

    A text that very many documents share is reduced to its smallest id on
    every task before the shuffle.  Those ids, not the texts, are then looked
    up, so the copies never meet in one place.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    docs = df.select(F.col(doc).cast("long").alias("doc"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(plain).alias("digest"),
                     sum(bits, F.lit(0)).alias("failed"))
    docs = stored(docs, "filtered")
    repeated = possible_copies(docs.select("digest"))
    texts = df.select(F.col(doc).cast("long").alias("doc"), plain.alias("text")).where(repeated(F.xxhash64("text")))
    first = texts.groupBy("text").agg(F.min("doc").alias("doc")).select("doc", F.xxhash64("text").alias("digest"), F.lit(True).alias("first"))
    docs = docs.withColumn("suspect", repeated("digest")).join(first, ["doc", "digest"], "left")
    copy = F.col("suspect") & F.col("first").isNull() & F.col("doc").isNotNull()
    return docs.select("doc", "part", (F.col("failed") + F.when(copy, 1 << len(filters)).otherwise(0)).alias("failed"))


def orders(names: str) -> Column:
    """Every order of the filters, step by step: its own bit and those of the filters before it."""
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order):
            rows.append({"filter_order": "".join(names[j] for j in order), "step": step + 1, "own": 1 << i, "before": before})
            before |= 1 << i
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order:string,step:int,own:int,before:int>>")


def audit_filters(df: DataFrame, filters: dict[str, Column], copies: str, labels: DataFrame, part: str = "lang", doc: str = "doc_id", text: str = "text") -> DataFrame:
    """What each filter removes, per value of `part`, order of the filters and step.

    `filters` maps letters to failure conditions on the row; null is no
    failure.  One more filter, with the letter `copies`, fails a document if
    a smaller id anywhere has the same text.  `labels` (doc_id, quality,
    toxic) marks some documents.  Columns of the result, all counts of rows:

    - `kept`: left after this step; `removed`: taken by it;
    - `redundant`: would fail here, but went before;
    - `unique_fails`: fail this filter alone;
    - `good_lost`, `toxic_lost`: removed ones with quality or toxic 1;
    - `shapley`: removed by this filter, summed over all orders.

    A null text is empty and a null part the empty string.  Rows without id
    are no copies and have no labels; rows with equal ids are not copies of
    each other.  A table without rows gives none.
    """
    names = "".join(filters) + copies
    failed = failed_filters(df, filters, part, doc, text)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    count = lambda of: F.sum(F.when(of, F.col("n")).otherwise(0))
    sets = failed.join(marks, "doc", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = sets.select("*", F.explode(orders(names)).alias("at")).select("*", "at.*")
    own, before = F.col("own"), F.col("before")
    fails = F.col("failed").bitwiseAND(own) != 0
    gone = F.col("failed").bitwiseAND(before) != 0
    share = F.col("n") * factorial(len(names)) / F.greatest(F.bit_count("failed"), F.lit(1))
    lost = lambda c: F.sum(F.when(fails & ~gone, F.col(c)).otherwise(0))
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == own).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        # Among the filters that a document fails, each comes first equally often.
        F.sum(F.when(fails, share.cast("long")).otherwise(0)).alias("shapley"),
    )
