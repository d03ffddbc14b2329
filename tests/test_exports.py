"""Meter exports: compared with stored readings, and as training data for weather models."""

import datetime as dt

import numpy as np
import pytest

from tests.test_reader import UPLOAD_COLS
from wattline import queries
from wattline.plans import exports

START = dt.datetime(2025, 3, 30)
READING = "meter_id bigint, ts timestamp, reading_id bigint, received_at timestamp, value double, unit string, status string"


def uploads(spark, rows):
    """rows: (upload_id, meter_id, hours after START at which it was submitted)."""
    full = [(u, START + dt.timedelta(hours=h), True, 1, "2", "2", "Both", "LinearRegressionType", "/m/", "/o/", None, m) for u, m, h in rows]
    return spark.createDataFrame(full, UPLOAD_COLS + ", meter_id bigint")


def lines(spark, files):
    return spark.createDataFrame([(u, i + 1, line) for u, ls in files.items() for i, line in enumerate(ls)], "upload_id bigint, line_no int, line string")


def test_labels_are_compared_with_the_series(spark):
    # Made-up exports: a repeated time, a day that doesn't exist, a time in another form, and a file without times.
    files = {
        1: ["time,v", "2025-03-30 00:00:00,5", " 2025-03-30 00:00:00 ,7", "2025-03-30 01:00:00,1", "2025-02-30 00:00:00,1", "2025-03-30 1:00:00,1"],
        2: ["time,v", "2025-03-30 00:00:00,5"],
        3: ["time,v", "noon,5"],
        4: ["time,v", "2025-03-30 00:00:00,5"],
    }
    up = uploads(spark, [(1, 10, 0), (2, 11, 0), (3, 10, 0), (4, None, 0)])
    read = [(10, START, 1, START, 4000.0, "W", "ok"), (10, START + dt.timedelta(hours=1), 2, START, 3.0, "MW", "ok"), (12, START, 3, START, 1.0, "kW", "ok")]
    meters = spark.createDataFrame([(10, "kW")], "meter_id bigint, unit string")
    got = exports.compare_with_series(up, lines(spark, files), spark.createDataFrame(read, READING), meters).collect()
    assert sorted(map(tuple, got)) == [(1, 10, 3, 2, 2.0, 3.0), (2, 11, 1, 0, None, None)]


def test_weather_model_uses_all_exports_of_a_meter(spark):
    rng = np.random.default_rng(2)
    at = [str(START + dt.timedelta(hours=i)) for i in range(40)]
    t, s = rng.normal(size=40).round(3), rng.normal(size=40).round(3) * 100
    p = (3 + 2 * t + 0.5 * s + rng.normal(size=40)).round(3)
    files = {
        1: ["timestamp,Temp_C, irradiance_wm2 ,power_kw", *(f"{at[i]},{t[i]},{s[i]},{p[i]}" for i in range(25))],
        # Later, in another order and with another column; its rows replace those of equal times.
        2: ["power_kw,note,timestamp,irradiance_wm2,temp_c", *(f"{p[i]},x,{at[i]},{s[i]},{t[i]}" for i in range(20, 40)), f"9,x,{at[3]},,1"],
        3: ["timestamp,temp_c,irradiance_wm2,power_kw", *(f"{at[i]},1,2,99" for i in range(22, 30))],
        4: ["timestamp,temp_c,temp_c,irradiance_wm2,power_kw", f"{at[0]},1,2,3,4"],  # one header twice
        5: ["timestamp,temp_c,irradiance_wm2,power_kw", *(f"{at[i]},7,{i},{2 * i}" for i in range(9))],
    }
    up = uploads(spark, [(1, 10, 1), (2, 10, 2), (3, 10, 0), (4, 10, 9), (5, 11, 0)])
    got = {r.meter_id: r for r in exports.weather_models(up, lines(spark, files)).collect()}
    x = np.column_stack([np.ones(40), t, s])
    best, *_ = np.linalg.lstsq(x, p, rcond=None)
    np.testing.assert_allclose([got[10].intercept, *got[10].coefficients], best, rtol=1e-6)
    mse = np.mean((p - x @ best) ** 2)
    assert (got[10].n_files, got[10].n_rows) == (2, 40)
    assert got[10].mse == pytest.approx(mse) and got[10].r2 == pytest.approx(1 - mse / p.var())
    np.testing.assert_allclose(got[11].coefficients, [0, 2], atol=1e-9)
    assert (got[11].mse, got[11].r2) == (0.0, 1.0)


def test_later_models_replace_those_of_their_meters(spark, sf0001, tmp_path):
    models = queries.meter_weather_job(spark, sf0001, str(tmp_path))
    queries.meter_weather_job(spark, sf0001, str(tmp_path))
    saved = spark.read.parquet(f"{tmp_path}/models").select(models.columns)
    assert sorted(map(repr, saved.collect())) == sorted(map(repr, models.collect()))
