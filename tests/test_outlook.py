"""The quarter-hour grid, the day-ahead forecast and the backtest by brute force."""

import numpy as np
import pandas as pd
import pytest

from wattline import queries as Q
from wattline.plans import outlook

QUARTER = pd.Timedelta(minutes=15)


@pytest.fixture(scope="module")
def valid(spark, sf0001):
    return Q.validate_readings(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def grid(spark, sf0001):
    return Q.quarter_hour_series(spark, sf0001).toPandas()


def fit(x, y):
    slope = 0.0 if np.ptp(x) == 0 else np.cov(x, y, bias=True)[0, 1] / np.var(x)
    return slope, y.mean() - slope * x.mean()


def test_grid(valid, grid):
    want = {}
    for (meter, unit), g in valid.groupby(["meter_id", "unit"]):
        slots = g.groupby(g.ts.dt.floor("15min")).value.agg(["mean", "size"])
        times = list(slots.index)
        for i, t in enumerate(times):
            want[meter, unit, t] = (slots["mean"].iloc[i], slots["size"].iloc[i], False)
            steps = (times[i + 1] - t) // QUARTER if i + 1 < len(times) else 1
            if 1 < steps <= 5:
                a, b = slots["mean"].iloc[i], slots["mean"].iloc[i + 1]
                for k in range(1, steps):
                    want[meter, unit, t + k * QUARTER] = (a + (b - a) * k / steps, 0, True)
    got = {(r.meter_id, r.unit, r.slot_start): (r.value, r.n_rows, r.filled) for r in grid.itertuples()}
    assert len(got) == len(grid) and got.keys() == want.keys()
    for key, (value, n, filled) in want.items():
        assert got[key][0] == pytest.approx(value, rel=1e-9, abs=1e-12) and got[key][1:] == (n, filled)


def test_gaps_across_midnight(spark):
    # One reading at 23:45, the next after a gap of four slots, then one after five.
    rows = spark.sql("""SELECT 1L AS meter_id, 'kW' AS unit, to_timestamp(t) AS ts, v AS value
        FROM VALUES ('2025-01-01 23:45:00', 0D), ('2025-01-02 01:00:00', 5D), ('2025-01-02 02:30:00', 9D) AS x(t, v)""")
    got = outlook.quarter_hours(rows).orderBy("slot").toPandas()
    assert list(got.value) == [0, 1, 2, 3, 4, 5, 9] and list(got.filled) == [False] + [True] * 4 + [False] * 2
    assert outlook.quarter_hours(rows.limit(0)).count() == 0


def test_day_ahead(spark, sf0001, grid, tmp_path):
    for _ in range(2):
        got = Q.day_ahead_forecast(spark, sf0001, str(tmp_path / "out")).toPandas()
    want = {}
    for (meter, unit), g in grid.groupby(["meter_id", "unit"]):
        s = g.set_index("slot_start").value
        x = s.copy()
        x.index = x.index + pd.Timedelta(days=1)
        pairs = pd.concat([s.rename("y"), x.rename("x")], axis=1, join="inner")
        if len(pairs):
            slope, b0 = fit(pairs.x.to_numpy(), pairs.y.to_numpy())
            want |= {(meter, unit, t): b0 + slope * v for t, v in x.items() if t > s.index.max()}
    assert want and len(got) == len(want)
    for r in got.itertuples():
        assert r.prediction == pytest.approx(want[r.meter_id, r.unit, r.slot_start], rel=1e-6, abs=1e-8)


def test_backtest(spark, sf0001, valid):
    got = Q.rolling_backtest(spark, sf0001).toPandas().set_index(["meter_id", "day"])
    n = 0
    for meter, g in valid.groupby("meter_id"):
        day, minute = g.ts.dt.date, (g.ts.dt.hour * 60 + g.ts.dt.minute).astype(float)
        for d in sorted(day.unique())[1:]:
            n += 1
            past, now = day < d, day == d
            slope, b0 = fit(minute[past].to_numpy(), g.value[past].to_numpy())
            errors, r = g.value[now] - b0 - slope * minute[now], got.loc[meter, d]
            assert (r.n_train, r.n_test) == (past.sum(), now.sum())
            assert r.mse == pytest.approx((errors**2).mean(), rel=1e-6, abs=1e-9)
            if np.ptp(g.value[now]) == 0:
                assert pd.isna(r.r2)
            else:
                assert r.r2 == pytest.approx(1 - (errors**2).mean() / np.var(g.value[now]), rel=1e-6, abs=1e-9)
    assert len(got) == n > 0
