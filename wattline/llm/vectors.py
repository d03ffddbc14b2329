"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits its cells near the median along a random direction, again and
again, until a cell is small.  Vectors close to a split go to both sides, and a
cell so dense that any split would part many close pairs stays whole.  Deeper
trees part more pairs, so there are more of them, as many as RECALL takes.
Vectors are compared within leaves only, exactly.  A pair that shares several leaves is counted in
the first of them, so counts need no list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import connected_components, stored

# Expected share of the pairs at the threshold that some tree keeps together.
RECALL = 0.999
# Largest share of these pairs that one split may part.
PARTED = 0.06
LEAF = 1024
# Vectors of a leaf that one task compares, for leaves that no split divides.
PART = 2048
# Half the width of the overlap, as a share of how far a pair at the
# threshold differs along a random direction.
SPILL = 0.4
# A cell's values are cut at these shares; splits lie between two neighbours,
# in the first of the GAPS that is wide enough.
CUTS = [0.25, 0.35, 0.45, 0.55, 0.65, 0.75]
GAPS = [2, 1, 3, 0, 4]


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows scaled to length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def trees_needed(depth: int) -> int:
    """Trees that together keep RECALL of the pairs, if each of `depth` splits parts PARTED."""
    return math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - PARTED) ** depth))


def narrowest_gap(apart: float) -> float:
    """Width that a tenth of a cell must take up along a direction for a split there.

    A pair at the threshold differs by a normal number of deviation `apart`.
    It is parted if the whole overlap lies between its ends, so the share
    parted is the density at the split times the mean excess over the overlap.
    """
    overlap = 2 * SPILL
    excess = 2 * math.exp(-overlap * overlap / 2) / math.sqrt(2 * math.pi) - overlap * math.erfc(overlap / math.sqrt(2))
    return (CUTS[1] - CUTS[0]) * apart * excess / PARTED


def leaves(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, leaves): numbers of all leaves that hold a node, tree by tree."""
    largest = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    depth = max(0, int(np.ceil(np.log2(max(1, largest) / LEAF))))
    if depth == 0:
        return nodes.select("node", F.array(F.lit(0).cast("long")).alias("leaves"))
    trees = trees_needed(depth)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            along = np.zeros((len(batch), trees * depth))
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                directions = np.random.default_rng(int(n)).normal(size=(int(n), trees * depth))
                along[rows] = matrix(batch.column("vector").take(pa.array(rows))) @ directions
            values = pa.array(along.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, along.size + 1, along.shape[1]), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "label", "size")), lists], ["node", "label", "size", "along"])

    points = nodes.select("node", "label", "size", "vector").mapInArrow(project, "node long, label string, size int, along array<double>")
    points = points.withColumn("tree", F.explode(F.array(*map(F.lit, range(trees)))))
    points = points.select("node", "label", "size", "tree", F.lit(1).cast("long").alias("cell"),
                           F.slice("along", F.col("tree") * depth + 1, F.lit(depth)).alias("along"))
    # Projections of unit vectors onto normal directions differ by this much.
    apart = math.sqrt(max(0.0, 2 * (1 - threshold)))
    margin, least = SPILL * apart, narrowest_gap(apart)
    cell = ["label", "size", "tree", "cell"]
    for level in range(depth):
        points = stored(points, "cells")
        at = F.col("along")[level]
        splits = points.groupBy(*cell).agg(F.percentile_approx(at, CUTS, 200).alias("cuts"), F.count("*").alias("n")).where(F.col("n") > LEAF)
        cuts = F.col("cuts")
        middle = F.coalesce(*[F.when(cuts[i + 1] - cuts[i] >= least, (cuts[i] + cuts[i + 1]) / 2) for i in GAPS])
        splits = splits.select(*cell, middle.alias("middle"))
        low, high = F.when(at <= F.col("middle") + margin, 2 * F.col("cell")), F.when(at > F.col("middle") - margin, 2 * F.col("cell") + 1)
        sides = F.when(F.col("middle").isNull(), F.array("cell")).otherwise(F.array_compact(F.array(low, high)))
        points = points.join(splits, cell, "left").select("node", "label", "size", "tree", F.explode(sides).alias("cell"), "along")
    found = points.groupBy("node").agg(F.array_sort(F.collect_list(F.shiftleft(F.col("tree").cast("long"), 48) + F.col("cell"))).alias("leaves"))
    # A label that one tree leaves whole is compared there completely.
    whole = F.filter("leaves", lambda leaf: leaf % (1 << 48) == 1)
    return found.select("node", F.when(F.size(whole) > 0, F.slice(whole, 1, 1)).otherwise(F.col("leaves")).alias("leaves"))


def compare_leaf(table: pa.Table, threshold: float) -> pa.Table:
    """(node, links, root) of every vector of a leaf's part that is linked there.

    `links` counts rows linked in this leaf and in no earlier one.
    """
    node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    part = table.column("part").to_numpy()
    leaf, first, second = (table.column(c)[0].as_py() for c in ("leaf", "first", "second"))
    x = matrix(table.column("vector"))
    close = x @ x.T >= threshold
    np.fill_diagonal(close, False)
    if first != second:
        close &= part[:, None] != part[None, :]
    i, j = np.nonzero(np.triu(close))
    # Leaves before this one, as a table filled up with numbers that match nothing.
    before = [[c for c in cells if c < leaf] for cells in table.column("leaves").to_pylist()]
    width = max(map(len, before), default=0)
    held = np.array([c + [-1 - r] * (width - len(c)) for r, c in enumerate(before)], dtype=np.int64).reshape(len(node), width)
    links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
    for at in range(0, len(i), 1 << 18):
        a, b = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
        new = np.ones(len(a), dtype=bool)
        for k in range(width):
            new &= ~(held[a, k][:, None] == held[b]).any(1)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
    while True:  # the smallest place that each can reach
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            break
        root = least
    linked = close.any(1)
    return pa.table({"node": node[linked], "links": links[linked], "root": node[root][linked]})


def link_vectors(df: DataFrame, threshold: float = 0.93, vector: str = "embedding", label: str = "label", id: str = "vec_id") -> DataFrame:
    """Link vectors of one label whose cosine is `threshold` or more.

    Adds to every row of `df`:

    - `n_links`: other rows linked directly;
    - `component_id`: the smallest id reachable by links, the own included;
    - `kept`: whether that is the row's own id.

    Equal vectors of a label are compared as one and count once per row,
    repeated rows too.  A row has no link if its label or vector is null, or
    its vector is empty, zero or has a null, NaN or infinite part; vectors of
    different lengths aren't compared.  Rows with a null id are linked but
    never kept, and name no component.  Existing columns of the names above
    are replaced.
    """
    df = df.drop("n_links", "component_id", "kept")
    parts = F.col(vector).cast("array<double>")
    good = (
        F.col(label).isNotNull() & (F.size(parts) > 0) & F.exists(parts, lambda v: v != 0)
        & F.forall(parts, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    )
    keyed = df.withColumn("_node", F.when(good, F.xxhash64(F.col(label).cast("string"), parts)))
    nodes = keyed.where("_node IS NOT NULL").groupBy(F.col("_node").alias("node"), F.col(label).cast("string").alias("label"), parts.alias("vector")).agg(
        F.count("*").alias("copies"), F.min(F.col(id).cast("long")).alias("id")
    )
    nodes = stored(nodes.withColumn("size", F.size("vector")), "vectors")
    placed = nodes.join(leaves(nodes, threshold), "node")
    slots = stored(placed.select("node", "label", "size", F.explode("leaves").alias("leaf"), "copies", "vector", "leaves"), "leaves")
    cell = ["label", "size", "leaf"]
    parted = slots.join(slots.groupBy(*cell).agg(F.ceil(F.count("*") / PART).alias("parts")), cell).withColumn("part", F.pmod("node", "parts"))
    parted = parted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    parted = parted.select(*cell, "node", "copies", "vector", "leaves", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
    found = stored(parted.groupBy(*cell, "first", "second").applyInArrow(lambda t: compare_leaf(t, threshold), "node long, links long, root long"), "links")

    joined = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    whole = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left")
    whole = whole.withColumn("component", F.coalesce("component", "node"))
    names = whole.groupBy("component").agg(F.min("id").alias("component_id"))
    whole = whole.join(names, "component").select(
        F.col("node").alias("_node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = keyed.join(whole, "_node", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)))
    out = out.withColumn("component_id", F.when(F.col("_node").isNull(), F.col(id)).otherwise(F.col("component_id")))
    return out.withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(False))).drop("_node")
