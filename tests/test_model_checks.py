"""Medians, plausible readings, model choice and applied models against plain NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from wattline import queries as Q
from wattline.operators.quantiles import exact_medians
from wattline.plans import model_choice


def test_medians_are_exact(spark):
    rng = np.random.default_rng(6)
    groups = {n: rng.normal(size=n) for n in (1, 2, 3, 4, 7, 100, 20_001, 30_000)}
    groups |= {-1: rng.integers(0, 3, 20_000).astype(float), -2: np.r_[np.zeros(5000), np.ones(5000)]}
    df = spark.createDataFrame(pd.DataFrame([(g, v) for g, values in groups.items() for v in values], columns=["g", "v"])).repartition(5)
    assert {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()} == {g: np.median(v) for g, v in groups.items()}


def test_plausible_readings(spark, sf001, tmp_path):
    got = Q.plausible_readings_job(spark, sf001, str(tmp_path)).toPandas()
    valid = Q.validate_readings(spark, sf001).toPandas()
    valid["quarter"] = valid.ts.dt.hour * 4 + valid.ts.dt.minute // 15
    valid["usual"] = valid.groupby(["meter_id", "unit", "quarter"]).value.transform("median")
    off = (valid.value - valid.usual).abs()
    valid["spread"] = off.groupby([valid.meter_id, valid.unit]).transform("mean")
    both = got.merge(valid, on=["meter_id", "ts"], suffixes=("", "_x"))
    assert len(both) == len(got) == len(valid)
    np.testing.assert_allclose(both.usual, both.usual_x)
    np.testing.assert_allclose(both.spread, both.spread_x)
    sure = (off - 20 * valid.spread).abs() > 1e-9 * valid.spread
    assert (valid.assign(p=off <= 20 * valid.spread)[sure].merge(got, on=["meter_id", "ts"]).eval("p == plausible")).all()
    assert spark.read.parquet(f"{tmp_path}/readings").count() == got.plausible.sum()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == (~got.plausible).sum()


def test_models_are_chosen_by_the_last_week(spark):
    # Made-up series: one repeats every week, one every day, one is too short.
    rng, week = np.random.default_rng(9), 7 * 96
    slots = np.arange(5 * week)
    series = {1: rng.normal(size=week)[slots % week] * 3, 2: rng.normal(size=96)[slots % 96] * 3, 3: slots[: week + 9].astype(float)}
    rows = [(m, "kW", int(s), float(v + rng.normal() * 0.1)) for m, values in series.items() for s, v in zip(slots, values) if (m, s % 50) != (1, 7)]
    grid = spark.createDataFrame(pd.DataFrame(rows, columns=["meter_id", "unit", "slot", "value"]))
    got = {(r.meter_id, r.model): r for r in model_choice.choose_models(grid).collect()}
    assert {k for k, r in got.items() if r.chosen} <= {(1, "week"), (1, "elastic_net"), (2, "day"), (2, "week"), (2, "elastic_net")}
    assert len(got) == 8 and sum(r.chosen for r in got.values()) == 2
    for m in (1, 2):
        s = pd.DataFrame([r for r in rows if r[0] == m], columns=["m", "u", "slot", "y"]).set_index("slot").y
        x = pd.DataFrame({"y": s, "minute": s.index % 96 * 15.0, "day": s.reindex(s.index - 96).to_numpy(), "week": s.reindex(s.index - week).to_numpy()}).dropna()
        test = x.index > s.index.max() - week
        for name in ("minute", "day", "week"):
            line = np.polyfit(x[name][~test], x.y[~test], 1)
            r = got[m, name]
            assert (r.n_train, r.n_test) == ((~test).sum(), test.sum())
            assert r.mse == pytest.approx(np.mean((x.y[test] - np.polyval(line, x[name][test])) ** 2), rel=1e-6)


def test_applied_models_against_new_fits(spark, sf001):
    got = {r.upload_id: r for r in Q.applied_model_check(spark, sf001).collect()}
    applied = Q.apply_saved_model_job(spark, sf001).toPandas()
    rows = Q.prepare_dataset(spark, sf001).toPandas().merge(applied[["upload_id", "line_no", "prediction2"]], on=["upload_id", "line_no"])
    assert got.keys() == set(applied.upload_id) and got
    for upload, of in rows.groupby("upload_id"):
        y, x = of.label.to_numpy(), np.column_stack([np.ones(len(of)), np.stack(of.features)])
        best, *_ = np.linalg.lstsq(x, y, rcond=None)
        r = got[upload]
        assert r.n_rows == len(of) and r.refit_mse <= r.mse
        # Predictions are rounded to three places.
        assert np.sqrt(r.mse) == pytest.approx(np.sqrt(np.mean((y - of.prediction2) ** 2)), abs=1e-3)
        assert r.refit_mse == pytest.approx(np.mean((y - x @ best) ** 2), rel=1e-6, abs=1e-9 * np.mean(y * y))
        assert r.r2 is None if np.ptp(y) == 0 else r.r2 == pytest.approx(1 - r.mse / y.var(), rel=1e-6)
