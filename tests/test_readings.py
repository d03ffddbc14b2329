"""Reading and store-point jobs without a SQL statement, by brute force at sf0.01."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from wattline import queries as Q
from wattline.plans import readings


def _plain(v: float) -> str:
    r = repr(float(v))
    if "e" in r or "E" in r:
        from decimal import Decimal

        r = format(Decimal(r), "f")
    if r.endswith(".0"):
        r = r[:-2]
    return r


def _rank_ok(values, answer, q):
    s = np.sort(np.asarray(values))
    n = len(s)
    target = math.ceil(q * n)
    ranks = np.flatnonzero(s == answer) + 1
    return ranks.size > 0 and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_reading_quantiles(spark, sf001):
    valid = Q.validate_readings(spark, sf001).toPandas()
    got = Q.approx_reading_quantiles(spark, sf001).toPandas().set_index("meter_id")
    for m, g in valid.groupby("meter_id"):
        assert got.loc[m].n_rows == len(g)
        for q, c in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(g.value, got.loc[m][c], q)
    scored = Q.score_readings_per_meter(spark, sf001).toPandas()
    res = Q.approx_residual_quantiles(spark, sf001).toPandas().set_index("meter_id")
    for m, g in scored.groupby("meter_id"):
        e = (g.value - g.prediction).abs()
        for q, c in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert _rank_ok(e, res.loc[m][c], q)


def test_put_lines(spark, sf001):
    pts = pd.read_parquet(f"{sf001}/metric_points.parquet")
    got = Q.metric_points_sink(spark, sf001).toPandas().set_index("point_id").line
    keep = pts[pts.value.notna()]
    assert set(got.index) == set(keep.point_id)
    for _, p in keep.head(500).iterrows():
        parts = ["put", p.metric.strip(), str(int(p.ts.timestamp() // 1)), _plain(p.value)] + sorted(
            p.tags, key=lambda t: t.encode("utf-8"))
        assert got[p.point_id] == " ".join(parts)


def test_reading_put_lines(spark, sf001):
    got = Q.readings_to_metric_points(spark, sf001).toPandas()
    valid = Q.validate_readings(spark, sf001).toPandas()
    meters = pd.read_parquet(f"{sf001}/meters.parquet").set_index("meter_id")
    assert len(got) == valid.meter_id.isin(meters.index).sum()
    lines = got.set_index(["meter_id", "ts"]).line
    for _, r in valid[valid.meter_id.isin(meters.index)].head(300).iterrows():
        m = meters.loc[r.meter_id]
        want = (f"put energy.{m.kind.strip().lower()}.value {int(r.ts.timestamp() // 1)} {_plain(r.value)} "
                f"meter={m.meter_code.strip().upper()} unit={r.unit}")
        assert lines[(r.meter_id, r.ts)] == want


def test_later_readings_update_their_days_only(spark, tmp_path):
    # Made-up readings of two meters over ten days, then a revision and a new reading on single days.
    start = dt.datetime(2025, 3, 1)
    row = lambda i, m, day, value, later=0: (m, start + dt.timedelta(days=day), i, start + dt.timedelta(days=day, hours=later), None, value, "kW", "ok", None)
    first = [row(10 * m + d, m, d, float(d)) for m in (1, 2) for d in range(10)]
    later = [row(100, 1, 4, 99.0, later=1), row(101, 3, 7, 5.0), first[0]]
    schema = "meter_id long, ts timestamp, reading_id long, received_at timestamp, clock string, value double, unit string, status string, note string"
    files = lambda: {str(f.relative_to(tmp_path)) for f in tmp_path.rglob("*.parquet")}
    path = f"{tmp_path}/series"
    readings.upsert_series(spark.createDataFrame(first, schema), path)
    before = files()
    got = readings.upsert_series(spark.createDataFrame(later, schema), path)
    expected = {(r[0], r[1]): r for r in first} | {(r[0], r[1]): r for r in later}
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected.values()))
    day = (start - dt.datetime(1970, 1, 1)).days
    assert {f.split("/")[1] for f in before - files()} == {f"day={day + d}" for d in (0, 4, 7)}


CHECKED = "reading_id long, meter_id long, ts timestamp, received_at timestamp, value double, unit string, status string"
NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_a_unit_is_looked_up_once_per_reading(spark):
    rows = spark.createDataFrame([(1, 1, NOON, NOON, 1500.0, " w", "ok")], CHECKED)
    checked = readings.checked(rows, spark.createDataFrame([(1, "kW")], "meter_id long, unit string"))
    assert [(r.norm_value, r.norm_unit, r.reason) for r in checked.collect()] == [(1.5, "kW", None)]
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 1


def test_values_checked_before_the_latest_is_picked(spark):
    # Made-up revisions: to an error, to a usable value, of equal age, and in another order than they came.
    later = NOON + dt.timedelta(hours=1)
    rows = spark.createDataFrame(
        [
            (1, 1, NOON, NOON, 1.0, "kW", "ok"), (2, 1, NOON, later, 2.0, "kW", "err"),
            (3, 2, NOON, NOON, None, "kW", "ok"), (4, 2, NOON, later, 4000.0, "W", "ok"),
            (6, 3, NOON, NOON, 6.0, None, "ok"), (5, 3, NOON, NOON, 5.0, None, "ok"),
            (8, 4, NOON, later, 8.0, "kW", None), (9, 4, NOON, NOON, 9.0, "kW", "ok"),
        ],
        CHECKED,
    )
    meters = spark.createDataFrame([(1, "kW"), (2, "kW"), (3, "MW")], "meter_id long, unit string")
    got = readings.usable_values(rows, meters)
    assert sorted((r.meter_id, r.value) for r in got.collect()) == [(2, 4.0), (3, 6.0), (4, 8.0)]
    merged = readings.usable(readings.merge(rows, readings.CHECK_COLUMNS), meters)
    assert sorted(got.collect()) == sorted(merged.select("meter_id", "ts", "value").collect())
