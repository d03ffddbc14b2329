"""Jobs without a SQL statement, checked by brute force at sf0.01."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline import queries as Q
from wattline.plans import jobs as J


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return Q.prepare_dataset(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def uploads(sf001):
    return pd.read_parquet(f"{sf001}/uploads.parquet")


def _training(prepared, uploads):
    modes = uploads.set_index("upload_id").perform_type
    keep = prepared.upload_id.map(lambda u: modes[u] is None or modes[u] in ("Modeling", "Both"))
    return prepared[keep]


def _lstsq(g):
    X = np.array(g.features.tolist(), dtype=float).reshape(len(g), -1)
    A = np.column_stack([np.ones(len(g)), X])
    best, *_ = np.linalg.lstsq(A, g.label.to_numpy(), rcond=None)
    return A, best


def test_ols_fit_fitted_values(spark, sf001, prepared, uploads):
    fits = Q.ols_fit(spark, sf001).toPandas().set_index("upload_id")
    train = _training(prepared, uploads)
    assert set(fits.index) == set(train.upload_id)
    for u, g in train.groupby("upload_id"):
        A, best = _lstsq(g)
        mine = np.array([fits.loc[u].intercept, *fits.loc[u].coefficients])
        assert fits.loc[u].n_rows == len(g)
        np.testing.assert_allclose(A @ mine, A @ best, rtol=1e-7, atol=1e-7 * (1 + np.abs(g.label).max()))


def test_residual_law_and_metrics(spark, sf001):
    res = Q.residuals(spark, sf001).toPandas()
    for _, g in res.groupby("upload_id"):
        assert abs(g.residual.sum()) <= 1e-6 * g.label.abs().sum() + 1e-9
    met = Q.regression_metrics(spark, sf001).toPandas().set_index("upload_id")
    for u, g in res.groupby("upload_id"):
        mse = (g.residual ** 2).mean()
        assert met.loc[u].mse == pytest.approx(mse, rel=1e-6, abs=1e-9)
        sst = ((g.label - g.label.mean()) ** 2).sum()
        if sst == 0:
            assert met.loc[u].r2 is None or math.isnan(met.loc[u].r2)
        else:
            assert met.loc[u].r2 == pytest.approx(1 - mse * len(g) / sst, rel=1e-6, abs=1e-9)


def test_parameters_text(spark, sf001):
    for r in Q.model_parameters_text(spark, sf001).collect():
        vec, b0 = r.text.split(" ")
        assert list(r.parameters) == [vec, b0]
        assert vec.startswith("[") and vec.endswith("]")
        for t in vec[1:-1].split(",") + [b0]:
            assert "." in t or "E" in t
            float(t)


def test_train_then_apply_equals_both(spark, sf001):
    both = Q.train_and_apply_job(spark, sf001).toPandas()
    scored = Q.round_predictions(spark, sf001).toPandas()
    merged = both.merge(scored, on=["upload_id", "line_no"], suffixes=("", "_all"))
    assert len(merged) == len(both)
    np.testing.assert_allclose(merged.prediction2, merged.prediction2_all, rtol=0, atol=1e-9)


def test_model_save_latest_per_path(spark, sf001, uploads):
    saved = Q.model_save(spark, sf001).toPandas().set_index("model_path")
    fits = Q.ols_fit(spark, sf001).toPandas()
    cand = fits.merge(uploads, on="upload_id").sort_values(["submitted_at", "upload_id"])
    last = cand.groupby("model_path").tail(1).set_index("model_path")
    assert set(saved.index) == set(last.index)
    for p, r in last.iterrows():
        assert saved.loc[p].upload_id == r.upload_id
        np.testing.assert_allclose(saved.loc[p].coefficients, r.coefficients)


def test_model_feature_check_brute_force(spark, sf001, uploads):
    got = Q.model_feature_check(spark, sf001).toPandas().set_index("upload_id")
    models = pd.read_parquet(f"{sf001}/saved_models.parquet").drop_duplicates("model_id")
    valid = Q.validate_submissions(spark, sf001).toPandas().set_index("upload_id").valid
    apps = uploads[(uploads.perform_type == "Application") & uploads.upload_id.map(valid)]
    assert set(got.index) == set(apps.upload_id)
    for _, u in apps.iterrows():
        m = models[(models.model_path == u.model_path) & (models.saved_at <= u.submitted_at)]
        if m.empty:
            assert got.loc[u.upload_id].status == "no_model"
            continue
        best = m.sort_values(["saved_at", "model_id"]).iloc[-1]
        assert got.loc[u.upload_id].model_id == best.model_id


def test_model_load(spark, sf001):
    got = Q.model_load(spark, sf001).toPandas().set_index("model_path")
    models = pd.read_parquet(f"{sf001}/saved_models.parquet").drop_duplicates("model_id")
    for p, g in models.groupby("model_path"):
        best = g.sort_values(["saved_at", "model_id"]).iloc[-1]
        assert got.loc[p].model_id == best.model_id and got.loc[p].n_saves == len(g)


def test_predictions_sink_writes_latest(spark, sf001, tmp_path):
    b = J.Batch(*(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("uploads", "upload_lines", "saved_models")))
    out = b.scoring_outputs()
    J.write_predictions(out, str(tmp_path / "p"))
    back = spark.read.text(str(tmp_path / "p")).collect()
    assert sorted(r.value for r in back) == sorted(r.line for r in out.collect())
    for r in back[:50]:
        label, pred = r.value.split(";")
        float(label), float(pred)
        assert "." in pred or "E" in pred


def test_libsvm_round_trip_is_exact(spark, sf001, prepared):
    back = Q.libsvm_scan(spark, sf001).toPandas()
    key = lambda df: sorted((int(u), float(l), tuple(float(x) for x in f)) for u, l, f in zip(df.upload_id, df.label, df.features))
    assert key(back) == key(prepared)


def test_upload_autoregression(spark, sf001, prepared, uploads):
    got = Q.upload_autoregression_fit(spark, sf001).toPandas().set_index("upload_id")
    for u, g in _training(prepared, uploads).groupby("upload_id"):
        y = g.sort_values("line_no").label.to_numpy()
        if len(y) < 2:
            assert u not in got.index
            continue
        x, t = y[:-1], y[1:]
        slope = 0.0 if np.var(x) == 0 else np.cov(x, t, bias=True)[0, 1] / np.var(x)
        assert got.loc[u].n_rows == len(t)
        assert got.loc[u].coefficient == pytest.approx(slope, rel=1e-6, abs=1e-9)


def test_horizon_fits(spark, sf001, prepared, uploads):
    h = uploads.set_index("upload_id").horizon
    train = _training(prepared, uploads)
    win = Q.horizon_window_fit(spark, sf001).toPandas().set_index("upload_id")
    lagf = Q.horizon_lag_fit(spark, sf001).toPandas().set_index("upload_id")
    for u, g in train.groupby("upload_id"):
        hu = h[u]
        if pd.isna(hu) or hu < 1:
            assert u not in win.index and u not in lagf.index
            continue
        hu = int(hu)
        g = g.sort_values("line_no")
        last = g.tail(hu)
        A, best = _lstsq(last)
        mine = np.array([win.loc[u].intercept, *win.loc[u].coefficients])
        np.testing.assert_allclose(A @ mine, A @ best, rtol=1e-6, atol=1e-6 * (1 + last.label.abs().max()))
        y = g.label.to_numpy()
        if len(y) <= hu:
            assert u not in lagf.index
            continue
        L = np.column_stack([np.ones(len(y) - hu)] + [y[hu - j:len(y) - j] for j in range(1, hu + 1)])
        best, *_ = np.linalg.lstsq(L, y[hu:], rcond=None)
        mine = np.array([lagf.loc[u].intercept, *lagf.loc[u].coefficients])
        assert lagf.loc[u].n_rows == len(y) - hu
        np.testing.assert_allclose(L @ mine, L @ best, rtol=1e-6, atol=1e-6 * (1 + np.abs(y).max()))


def test_status_counts(spark, sf001, prepared):
    st = Q.submission_status(spark, sf001).toPandas().set_index("upload_id")
    usable = prepared.groupby("upload_id").size()
    for u, r in st.iterrows():
        if r.status == "ok":
            assert r.n_usable == usable.get(u, 0) > 0
        if r.status in ("invalid_form", "bad_positions", "no_algorithm"):
            assert r.n_usable == 0


def test_jobs_replace_only_the_paths_they_write(spark, sf001, tmp_path):
    # The tables again, but with three output folders for all submissions.
    root, tables = str(tmp_path / "service"), str(tmp_path)
    shared = spark.read.parquet(f"{sf001}/uploads.parquet").withColumn("out_path", F.concat(F.lit("/o/"), F.col("upload_id") % 3))
    shared.write.parquet(f"{tables}/uploads.parquet")
    for name in ("upload_lines", "saved_models"):
        shutil.copy(f"{sf001}/{name}.parquet", tables)
    uploads = shared.toPandas()
    trained = Q.train_job(spark, tables, root).toPandas()
    modelling = uploads[uploads.perform_type == "Modeling"]
    first = J.read_registry(spark, f"{root}/models").toPandas()
    assert set(first.upload_id) <= set(modelling.upload_id) and set(first.model_path) == set(trained.model_path)
    for _ in range(2):
        scored = Q.train_and_apply_job(spark, tables, root).toPandas()
    # Every folder holds the lines of the latest submission that names it.
    runs = uploads[uploads.upload_id.isin(scored.upload_id)].sort_values(["submitted_at", "upload_id"])
    assert runs.out_path.duplicated().any()
    last = runs.groupby("out_path").tail(1).set_index("out_path").upload_id
    folders = spark.read.parquet(f"{root}/out-folders")
    lines = spark.read.text(f"{root}/out").join(folders, "out_key").toPandas()
    assert set(lines.out_path) == set(last.index)
    for path, of in lines.groupby("out_path"):
        want = scored[scored.upload_id == last[path]]
        assert sorted(tuple(map(float, v.split(";"))) for v in of.value) == sorted(zip(want.label, want.prediction2))
    # Models of paths that the second job did not write are still there.
    both = J.read_registry(spark, f"{root}/models").toPandas()
    assert set(both.model_path) == set(first.model_path) | set(runs.model_path) and not both.model_path.duplicated().any()
    kept = first[~first.model_path.isin(runs.model_path)]
    assert set(kept.upload_id) <= set(both.upload_id)
    records = spark.read.json(f"{root}/records")
    assert records.count() == records.select("record_path").distinct().count() >= len(both)
