"""Near-duplicate texts by SetSketch registers (Ertl, 2021).

A text is the set of its word shingles.  Register i of its sketch is the
smallest exponentially distributed hash of the set, kept only as its order of
magnitude to base `STEP`: registers of two sets agree with a probability that
follows their similarity, and sketches merge by taking the larger register.

Texts that agree in a band of registers are compared in two steps.  First
every text meets one pivot of each of its bands.  Most copies are linked by
that.  Only bands whose other members are still apart go on to the second
step, which compares all of them in blocks of bounded size.  Both drop pairs
whose registers make the asked similarity next to impossible (by the joint
likelihood of the registers) and confirm the others on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import connected_components, stored
from wattline.llm.texts import CASELESS_VALUES, find_words, hash_words, mix, row_slices, text_bytes

BAND, BANDS = 5, 20
REGISTERS = BAND * BANDS
STEP, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
# Log-likelihood by which the asked similarity must fall behind the best one
# for a pair to be dropped unseen: about one in 10^8 true pairs.
DOUBT = 16.0
# Members of a band that one task compares.
MEMBERS = 256


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, rising, and where each text's begin."""
    starts, ends, before = find_words(data, bounds)
    words = hash_words(data, starts, ends, CASELESS_VALUES)
    sets = []
    factors = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    for a, b in zip(before[:-1], before[1:]):
        n = min(size, b - a)
        runs = np.zeros(max(0, b - a - n + 1) if n else 0, dtype=np.uint64)
        for k in range(n):
            runs = runs + words[a + k : a + k + len(runs)] * factors[k]
        sets.append(np.unique(mix(runs)))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sketches (rows of REGISTERS) of the given non-empty sets."""
    least = np.empty((len(bounds) - 1, REGISTERS), dtype=np.uint64)
    for i, seed in enumerate(SEEDS):
        least[:, i] = np.minimum.reduceat(hashes * seed, bounds[:-1])
    spaced = -np.log1p(-(least + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(spaced) / np.log(STEP)), 0, TOP).astype(np.uint16)


def merge_registers(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of the union of the sets."""
    return np.maximum.reduce(sketches)


def shares(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other where the sets differ by share x."""
    return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP), 1e-12)


def likelihood(above: np.ndarray, below: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of a similarity, given how many registers of the left set
    lie above and below the right one's, and both set sizes."""
    u = left / (left + right)
    up, down = shares(u - (1 - u) * similarity), shares((1 - u) - u * similarity)
    return above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, 1e-12))


def estimate(above: np.ndarray, below: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The similarity with the largest likelihood, to 1/64."""
    most = np.minimum(left / right, right / left)
    grid = np.linspace(0, 1, 65).reshape(-1, *([1] * np.ndim(above)))
    values = likelihood(above, below, left, right, grid * most)
    return np.take(grid.ravel(), values.argmax(0)) * most


def possible(above: np.ndarray, below: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs that may reach the threshold, by their sizes and registers."""
    most = np.minimum(left / right, right / left)
    best = estimate(above, below, left, right)
    gap = likelihood(above, below, left, right, best) - likelihood(above, below, left, right, np.minimum(threshold, most))
    return (most >= threshold - 1e-9) & ((best >= threshold) | (gap < DOUBT))


def enough(shared: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return (shared > 0) & (100 * shared >= percent * (left + right - shared))


def sketch_texts(df: DataFrame, size: int) -> DataFrame:
    """(doc, digest, set_id, n_shingles, sketch) of every row with columns doc, digest, text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 1 << 20):
            hashes, bounds = shingle_sets(*text_bytes(batch.column("text")), size)
            n = np.diff(bounds)
            full = n > 0
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
            ids = mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)).astype(np.int64)
            sketches = [None] * len(batch)
            if full.any():
                found = registers(hashes, np.r_[bounds[:-1][full], bounds[-1]])
                for i, x in zip(np.flatnonzero(full), found.astype(">u2")):
                    sketches[i] = x.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("digest"), pa.array(ids, mask=~full), pa.array(n), pa.array(sketches, pa.binary())],
                ["doc", "digest", "set_id", "n_shingles", "sketch"],
            )

    return df.mapInArrow(rows, "doc long, digest long, set_id long, n_shingles long, sketch binary")


def confirm(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, a_set, b_set: packed rising hashes) that are similar enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("a_set", "b_set"))
            shared = np.array([count_shared(x, y) for x, y in zip(left, right)], dtype=np.int64)
            sizes = [np.array([len(x) for x in of], dtype=np.int64) for of in (left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(enough(shared, *sizes, percent)))

    return pairs.mapInArrow(rows, "a long, b long")


def count_shared(x: np.ndarray, y: np.ndarray) -> int:
    """Common members of two rising sets."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    return int((both[1:] == both[:-1]).sum())


def compare_block(table: pa.Table, percent: int) -> pa.Table:
    """Links that join members of different components within one block.

    One link is enough to join two components, so those already joined here
    are not compared again.
    """
    ids = table.column("set_id").to_numpy()
    part = table.column("part").to_numpy()
    first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), ">u2").reshape(-1, REGISTERS).astype(np.int32)
    _, root = np.unique(table.column("component").to_numpy(), return_inverse=True)
    many = len(ids) > 32
    counts = shared_counts(sets) if many else None
    found = []
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        # Two parts meet in one task only; pairs within a part in its own.
        later = later[(root[later] != root[i]) & ((first == second) | (part[later] != part[i]))]
        later = later[100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])]
        if many:
            later = later[enough(counts[i, later], sizes[i], sizes[later], percent)]
        elif len(later):
            above, below = (sketches[i] > sketches[later]).sum(1), (sketches[i] < sketches[later]).sum(1)
            later = later[possible(above, below, sizes[i], sizes[later], percent / 100)]
        for j in later:
            if root[i] != root[j] and (many or enough(count_shared(sets[i], sets[j]), sizes[i], sizes[j], percent)):
                found.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all intersections, as a product of 0/1 tables of `width` hashes each."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    several = times > 1
    place = np.cumsum(several) - 1
    row, column = row[several[column]], place[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for at in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        table = np.zeros((len(sets), width), dtype=np.float32)
        table[row[a:b], column[a:b] - at] = 1
        out += table @ table.T
    return out.astype(np.int64)


def near_duplicates(df: DataFrame, shingle: int = 5, percent: int = 80, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of `percent` or more.

    A-Z count as a-z.  A text's set holds its distinct runs of `shingle`
    words, or all its words as one if it has fewer; a text without words has
    an empty set and is linked with nothing.  Adds to every row of `df`:

    - `n_shingles`: size of the set;
    - `component_id`: the smallest id of all texts linked to this one,
      directly or through others, itself included (the row's own id for an
      empty set);
    - `kept`: whether that is the row's own id.

    Repeated rows share an id and so are all kept or all not; rows with a
    null id are linked like others, but never kept, and don't name a
    component.  Existing columns of these names are replaced.  A pair right
    at 80 % is missed by all bands in 3 of 10,000 cases, at 85 % in 8 of a
    million, and only matters if nothing else links its groups.
    """
    df = df.drop("n_shingles", "component_id", "kept")
    keyed = df.select(F.col(doc).cast("long").alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    rows = stored(sketch_texts(keyed, shingle), "sketches")
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc", "digest")).alias("of"), F.min("sketch").alias("sketch"), F.min("n_shingles").alias("n")
    )
    sets = stored(sets, "sets")

    slots = sets.select("set_id", F.posexplode(F.array(*[
        F.xxhash64(F.substring("sketch", 2 * BAND * i + 1, 2 * BAND)) for i in range(BANDS)
    ])).alias("band", "value"))
    pivots = slots.groupBy("band", "value").agg(F.min("set_id").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    slots = stored(slots.join(pivots, ["band", "value"]), "bands")

    # The full sets of all that share a band, built again from their texts.
    wanted = slots.select("set_id").distinct().join(sets, "set_id").select("set_id", "of.doc", "of.digest")
    full = stored(shingle_table(keyed, wanted, shingle), "shingles")

    pairs = slots.where("set_id <> pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    links = stored(confirm(likely(pairs, sets, percent).join(packed(full, "a"), "a").join(packed(full, "b"), "b"), percent), "links")
    links = links.union(second_step(slots, connected_components(links), sets, full, percent))
    joined = connected_components(links)

    found = rows.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = found.withColumn("component", F.coalesce("component", "set_id"))
    names = found.where("set_id IS NOT NULL").groupBy("component").agg(F.min("doc").alias("component_id"))
    found = found.join(names, "component", "left").groupBy("doc", "digest").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id")
    )
    found = found.select(F.col("doc").alias("_of"), F.col("digest").alias("_digest_of"), "n_shingles", "component_id")
    df = df.withColumn("_doc", F.col(doc).cast("long")).withColumn("_digest", F.xxhash64(text))
    out = df.join(found, F.col("_doc").eqNullSafe(F.col("_of")) & (F.col("_digest") == F.col("_digest_of")), "left")
    out = out.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_doc")))
    return out.withColumn("kept", F.coalesce(F.col("_doc") == F.col("component_id"), F.lit(False))).drop("_doc", "_digest", "_of", "_digest_of")


def packed(full: DataFrame, name: str) -> DataFrame:
    return full.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set"))


def shingle_table(keyed: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, shingles): packed sets of the wanted texts (set_id, doc, digest)."""
    wanted = wanted.select("set_id", F.col("doc").alias("w_doc"), F.col("digest").alias("w_digest"))
    texts = keyed.join(wanted, keyed["doc"].eqNullSafe(wanted["w_doc"]) & (keyed["digest"] == wanted["w_digest"])).select("set_id", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 1 << 20):
            hashes, bounds = shingle_sets(*text_bytes(batch.column("text")), size)
            cells = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(cells, pa.binary())], ["set_id", "shingles"])

    # Repeated rows of one text give the same set.
    return texts.mapInArrow(rows, "set_id long, shingles binary").dropDuplicates(["set_id"])


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers leave room for the asked similarity."""
    sides = [sets.select(F.col("set_id").alias(x), F.col("sketch").alias(f"{x}_sketch"), F.col("n").alias(f"{x}_n")) for x in "ab"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (
                    np.frombuffer(b"".join(batch.column(f"{x}_sketch").to_pylist()), ">u2").reshape(-1, REGISTERS) for x in "ab"
                )
                sizes = [batch.column(f"{x}_n").to_numpy() for x in "ab"]
                keep = possible((left > right).sum(1), (left < right).sum(1), *sizes, percent / 100)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(rows, "a long, b long")


def second_step(slots: DataFrame, joined: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between members of a band that its pivot left in different components."""
    rest = slots.where("set_id <> pivot").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    rest = rest.withColumn("component", F.coalesce("component", "set_id"))
    # Members of a band's largest component are compared with the others only.
    parts = rest.groupBy("band", "value", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who"))
    apart = (
        parts.groupBy("band", "value")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("others"), F.sum("who").alias("who"))
        .where("main.n < others")
        # Bands with the same members are compared once.
        .groupBy("who", "others").agg(F.min(F.struct("band", "value", "main")).alias("key"))
        .select("key.*", F.ceil((F.col("others") - F.col("key.main.n")) / MEMBERS).alias("few"), F.ceil(F.col("key.main.n") / MEMBERS).alias("many"))
    )
    members = rest.join(apart, ["band", "value"]).withColumn("inner", F.col("component") == F.col("main.component"))
    spread = F.xxhash64("set_id")
    members = members.withColumn("part", F.when(F.col("inner"), F.col("few") + F.pmod(spread, "many")).otherwise(F.pmod(spread, "few")))
    last = F.when(F.col("inner"), F.col("few")).otherwise(F.col("few") + F.col("many")) - 1
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    members = members.select(
        "band", "value", "set_id", "component", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")
    )
    members = members.join(sets.select("set_id", "sketch"), "set_id").join(full, "set_id")
    return members.groupBy("band", "value", "first", "second").applyInArrow(lambda table: compare_block(table, percent), "a long, b long")
