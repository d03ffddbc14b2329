"""Blocked sequence operators against plain per-key computations."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wattline.operators.sequences import asof_latest, lag_values, last_rows, row_numbers


def _rows(seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    # Key 1 is hot; key None is one series; key 3 has two rows.
    for key, n in ((1, 400), (2, 37), (None, 12), (3, 2)):
        t = np.sort(rng.choice(5000, size=n, replace=False))
        for i, ti in enumerate(t):
            v = None if (key == 2 and i % 11 == 0) else float(rng.normal())
            rows.append((key, int(ti), v))
    return rows


def test_lags_match_pandas(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, t bigint, v double")
    # Tiny blocks: every key spans many blocks, some with fewer rows than lags.
    out = lag_values(df, ["k"], [F.col("t")], F.floor(F.col("t") / 97), "v", 3).collect()
    got = {(r.k, r.t): (r.lag_1, r.lag_2, r.lag_3) for r in out}
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"], na_position="last")
    want = {}
    for k, g in pdf.groupby(pdf.k.fillna(-1), sort=False):
        vals = [None if pd.isna(x) else x for x in g.v]
        for i in range(3, len(vals)):
            kk = None if k == -1 else int(k)
            want[(kk, int(g.t.iloc[i]))] = (vals[i - 1], vals[i - 2], vals[i - 3])
    assert got == want


def test_row_numbers_and_last_rows(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k bigint, t bigint, v double")
    idx = {(r.k, r.t): r.row_index for r in row_numbers(df, ["k"], [F.col("t")], F.floor(F.col("t") / 50)).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"])
    for k, g in pdf.groupby(pdf.k.fillna(-1)):
        kk = None if k == -1 else int(k)
        for i, t in enumerate(sorted(g.t)):
            assert idx[(kk, int(t))] == i + 1
    lim = F.when(F.col("k") == 1, 150).otherwise(5)
    last = last_rows(df, ["k"], [F.col("t").desc()], F.floor(F.col("t") / 50), lim).collect()
    got = {(r.k, r.t): r.recency for r in last}
    want = {}
    for k, g in pdf.groupby(pdf.k.fillna(-1)):
        kk = None if k == -1 else int(k)
        n = 150 if kk == 1 else 5
        for i, t in enumerate(sorted(g.t, reverse=True)[:n]):
            want[(kk, int(t))] = i + 1
    assert got == want


def test_asof_latest(spark):
    base = dt.datetime(2025, 1, 1)
    saves = [("p", base + dt.timedelta(hours=h), mid, nf) for h, mid, nf in ((1, 10, 1), (30, 11, 2), (30, 12, 3), (80, 13, 1))]
    saves += [("q", base + dt.timedelta(days=9), 20, 4)]
    asks = [(1, "p", base), (2, "p", base + dt.timedelta(hours=1)), (3, "p", base + dt.timedelta(hours=50)),
            (4, "p", base + dt.timedelta(days=20)), (5, "q", base), (6, "r", base), (7, "p", base + dt.timedelta(hours=30))]
    right = spark.createDataFrame(saves, "path string, saved_at timestamp, model_id bigint, n_features int")
    left = spark.createDataFrame(asks, "id bigint, path string, at timestamp")
    got = {r.id: r.model_id for r in asof_latest(left, right, ["path"], "at", "saved_at", "model_id",
                                                  ["model_id", "n_features"], block_seconds=3600).collect()}
    assert got == {1: None, 2: 10, 3: 12, 4: 13, 5: None, 6: None, 7: 12}
