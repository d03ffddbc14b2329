"""Clustering of whole-number vectors around moving centroids, with zone maps.

The vectors are put in the order of a Hilbert curve, so neighbours in space
become neighbours in the table, and cut into blocks.  Each block knows the
smallest and largest value of every component.  The distance from a centroid
to that box bounds its distance to every vector inside, which leaves each
block a few candidate centroids; only these are compared, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import stored

# Vectors of one block.
BLOCK = 512
# Bits of each component that the curve's order looks at.
CURVE_BITS = 4
# Larger components could take a squared distance out of 64 bits.
LARGEST = 1 << 26


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each row of `cells` (0 to 2 ** bits - 1) on the Hilbert curve, as rows of bytes that sort alike.

    Skilling's transform, on all rows at once: from the highest bit down, a
    component either flips the lower bits of the first one or swaps them with
    its own; then the bits are Gray-decoded and interleaved.
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for i in range(len(x)):
            flip = (x[i] >> np.uint32(level)) & np.uint32(1) == 1
            swap = np.where(flip, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    below = np.zeros(x.shape[1], dtype=np.uint32)
    for level in range(bits - 1, 0, -1):
        below ^= np.where((x[-1] >> np.uint32(level)) & np.uint32(1) == 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= below
    planes = [(x >> np.uint32(level)) & np.uint32(1) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def box_bounds(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance from each centroid to any point of a box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return (outside**2).sum(1), (farthest**2).sum(1)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector of a block, the smaller on a tie, and its squared distance."""
    least, greatest = box_bounds(low, high, centroids)
    candidates = np.flatnonzero(least <= greatest.min())
    cluster = np.full(len(vectors), candidates[0])
    distance = ((vectors - centroids[candidates[0]]) ** 2).sum(1)
    for c in candidates[1:]:
        other = ((vectors - centroids[c]) ** 2).sum(1)
        closer = other < distance
        cluster[closer], distance[closer] = c, other[closer]
    return cluster, distance


@dataclass
class Clusters:
    """`vectors`: id, cluster and distance of every vector; `centroids`: one row of whole numbers per cluster."""

    vectors: DataFrame
    centroids: np.ndarray


def whole_vectors(df: DataFrame, size: int, scale: float, id: str, vector: str) -> DataFrame:
    """(id, v): the usable vectors as whole numbers, each component floor(scale * x)."""
    kept = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale)  # NaN is the largest double
    kept = kept.where((F.size("v") == size) & F.forall("v", usable))
    return kept.withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale)))))


def component_matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def curve_blocks(whole: DataFrame, size: int) -> DataFrame:
    """(ids, vectors, low, high): blocks of vectors that are close on the Hilbert curve, with their boxes.

    Equal vectors, however many, are dealt by the row's place in the input,
    so they fill several blocks and tasks.
    """
    edge = whole.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    least, span = edge[0] or 0, max(1, (edge[1] or 0) - (edge[0] or 0) + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (component_matrix(batch.column("v"), size) - least) * (1 << CURVE_BITS) // span
            keys = [k.tobytes() for k in hilbert_keys(cells)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(keys, pa.binary())], ["id", "v", "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                v = component_matrix(part.column("v"), size)
                bounds = [pa.array([x.tobytes()], pa.binary()) for x in (v, v.min(0), v.max(0))]
                yield pa.RecordBatch.from_arrays([pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())), *bounds], ["ids", "vectors", "low", "high"])

    placed = whole.mapInArrow(place, "id long, v array<long>, curve binary").withColumn("turn", F.monotonically_increasing_id())
    placed = stored(placed, "curve").repartitionByRange("curve", "turn").sortWithinPartitions("curve", "turn")
    return stored(placed.select("id", "v").mapInArrow(cut, "ids array<long>, vectors binary, low binary, high binary"), "zone-maps")


def blocks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, *numbers in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors", "low", "high"))):
            vectors, low, high = (np.frombuffer(x, np.int64) for x in numbers)
            yield ids, vectors.reshape(-1, size), low, high


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without vectors stays.

    Each task adds up its own blocks, so one row per task and cluster is shuffled.
    """
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, vectors, low, high in blocks_of(batches, size):
            cluster, _ = nearest(vectors, low, high, centroids)
            counts += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(0)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    means = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    new = centroids.copy()
    for cluster, place, total, n in means.collect():  # clusters x components
        new[cluster, place] = int(total) // n
    return new


def cluster_vectors(df: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, seed: int = 1,
                    id: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Assign every vector to the nearest of `clusters` centroids after `rounds` moves.

    Vectors have `size` components, each taken as floor(scale * x).  The
    first centroids are the vectors whose SHA-256 of `seed:id` is smallest;
    with fewer vectors there are fewer clusters.  All arithmetic is in whole
    numbers, so the result doesn't depend on how the rows lie.

    Left out are vectors that are null or of another size, hold null, NaN or
    an infinity, or a component of 2 ** 26 / scale or more, whose distances
    64 bits could not hold.  Ids may be null (hashed as empty text) or
    repeated; every row gives one.  Without a usable vector both results are
    empty.
    """
    whole = whole_vectors(df, size, scale, id, vector)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(mark, "v").limit(clusters).select("v").collect()
    centroids = np.array([r["v"] for r in first], dtype=np.int64).reshape(-1, size)
    blocks = curve_blocks(whole, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, low, high in blocks_of(batches, size):
            cluster, distance = nearest(vectors, low, high, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)], [id, "cluster", "distance"])

    return Clusters(blocks.mapInArrow(assign, f"`{id}` long, cluster int, distance long"), centroids)


def with_inertia(found: Clusters) -> DataFrame:
    """The vectors with `cluster_inertia` and `inertia`, their distances summed over the cluster and over all,
    and `centroid_sha256`, the digest of the centroid's components joined by commas."""
    vectors = stored(found.vectors, "clustered")
    sums = {r["cluster"]: r["s"] for r in vectors.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(c, s, hashlib.sha256(",".join(map(str, found.centroids[c])).encode()).hexdigest()) for c, s in sums.items()]
    of = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")
    whole = vectors.join(F.broadcast(of), "cluster")  # one row per cluster
    return whole.withColumn("inertia", F.lit(sum(sums.values())).cast("long"))
