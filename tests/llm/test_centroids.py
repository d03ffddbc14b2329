"""Clustering with zone maps against a plain version that compares everything."""

import hashlib
import math

import numpy as np
import pytest

from wattline.llm import centroids


def plain_clusters(rows, k, rounds):
    """(id, vector) pairs clustered by comparing all with all, in Python's whole numbers."""
    usable = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(usable, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]
    dist = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(centres)), key=lambda c: (dist(v, centres[c]), c))
    for _ in range(rounds):
        of = {}
        for _, v in usable:
            of.setdefault(near(v), []).append(v)
        for c, vs in of.items():
            centres[c] = [sum(x) // len(vs) for x in zip(*vs)]
    return sorted((str(i), near(v), dist(v, centres[near(v)])) for i, v in usable), centres


def test_curve_visits_every_cell_by_single_steps():
    for bits, size in ((3, 2), (2, 3), (1, 4), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size, indexing="ij"), -1).reshape(-1, size)
        keys = [k.tobytes() for k in centroids.hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_box_bounds_hold_for_all_vectors():
    rng = np.random.default_rng(5)
    vectors, centres = rng.integers(-20, 20, (300, 6)), rng.integers(-60, 60, (40, 6))
    least, greatest = centroids.box_bounds(vectors.min(0), vectors.max(0), centres)
    dist = ((vectors[:, None] - centres) ** 2).sum(2)
    assert (least <= dist.min(0)).all() and (greatest >= dist.max(0)).all()
    cluster, distance = centroids.nearest(vectors, vectors.min(0), vectors.max(0), centres)
    assert (cluster == dist.argmin(1)).all() and (distance == dist.min(1)).all()


def test_clusters_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 16)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(i % 5, 0.3, 4)]) for i in range(300)]
    rows += [(1000 + i, [0.5, -0.25, 1.0, 2.0]) for i in range(150)]  # a third are equal
    rows += [(7, None), (8, []), (9, [1.0, None, 0.0, 0.0]), (10, [math.nan, 0.0, 0.0, 0.0]), (11, [math.inf, 0.0, 0.0, 0.0]), (12, [1.0] * 5)]
    rows += [(None, [0.0, 0.0, 0.0, 0.0]), (3, rows[3][1])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, cluster string, distance int")
    found = centroids.cluster_vectors(df, clusters=6, rounds=3, size=4)
    expected, centres = plain_clusters(rows, 6, 3)
    out = centroids.with_inertia(found).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in out) == expected
    assert found.centroids.tolist() == centres
    for r in out:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in expected)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0, 3.0, 4.0])]])
def test_few_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = centroids.with_inertia(centroids.cluster_vectors(df, size=4)).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"], r["inertia"]) for r in out] == [(i, 0, 0, 0) for i, v in rows if v]
