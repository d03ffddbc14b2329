"""Grouped least-squares and elastic-net fits from sufficient statistics.

A fit per group (per submission, per meter) needs only the group's row
count, means and co-moments of its features and label.  Every task reduces
its rows to one such record per group, and the records are merged in two
steps: a hot group holding a third of all rows costs one small record per
task, never one task holding the group.  NumPy solves the k-by-k normal
equations or the elastic net on the merged record.

Single-feature fits have closed forms and stay entirely in Spark SQL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Grouped Pandas tasks call helpers of this module; ship them with the task
# by value, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative size below which a variance is treated as zero (a constant column).
CONSTANT_TOLERANCE = 1e-24
# Relative singular-value cutoff for exactly collinear features.
COLLINEAR_RCOND = 1e-10

# The service's elastic-net setting: penalty lambda and L1 share alpha.
ELASTIC_NET_LAMBDA = 0.3
ELASTIC_NET_ALPHA = 0.8


# A task holds at most this many bytes of partial moments before it passes them on.
HELD_BYTES = 32 << 20
# A group's partial moments are merged in at most this many places, then in one.
MERGE_SLOTS = 256


def _pack(n: float, mean: np.ndarray, m2: np.ndarray) -> bytes:
    """Row count, means and co-moment matrix as one run of doubles."""
    return np.concatenate([[n], mean, m2.ravel()]).astype(float).tobytes()


def _unpack(part: bytes) -> tuple[float, np.ndarray, np.ndarray]:
    x = np.frombuffer(part)
    w = round((np.sqrt(4 * len(x) - 3) - 1) / 2)
    return x[0], x[1 : w + 1], x[w + 1 :].reshape(w, w)


def _moments(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and co-moment matrix of the columns of x."""
    mean = x.mean(axis=0)
    c = x - mean
    return len(x), mean, c.T @ c


def _merge_moments(parts: list[tuple[float, np.ndarray, np.ndarray]]):
    """Chan et al. pairwise merge of (n, mean, co-moment matrix) partials."""
    n, mean, m2 = parts[0]
    for nb, mb, m2b in parts[1:]:
        tot = n + nb
        delta = mb - mean
        mean = mean + delta * (nb / tot)
        m2 = m2 + m2b + np.outer(delta, delta) * (n * nb / tot)
        n = tot
    return n, mean, m2


def partial_moments(df: DataFrame, keys: list[str], features: str, label: str) -> DataFrame:
    """Packed moments of [features..., label] per task and group: keys..., part.

    A task merges its batches as it reads them, so a group leaves one row per
    task, however many rows it has.
    """
    rows = df.select(*keys, F.concat(F.col(features), F.array(F.col(label))).alias("_v"))
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("part", T.BinaryType())])

    def reduce(batches):
        held, size, types = {}, 0, None

        def flush():
            columns = [pa.array([key[i] for key in held], t) for i, t in enumerate(types)]
            parts = pa.array([_pack(*m) for m in held.values()], pa.binary())
            return pa.RecordBatch.from_arrays([*columns, parts], [*keys, "part"])

        for batch in batches:
            types = [batch.schema.field(k).type for k in keys]
            vectors = batch.column("_v")
            starts = vectors.offsets.to_numpy()
            values = vectors.values.to_numpy(zero_copy_only=False)
            table = pa.Table.from_batches([batch.select(keys)]).append_column("_at", pa.array(np.arange(len(batch))))
            for group in table.group_by(keys, use_threads=False).aggregate([("_at", "list")]).to_pylist():
                at = np.asarray(group["_at_list"])
                width = starts[at[0] + 1] - starts[at[0]]
                found = _moments(values[starts[at][:, None] + np.arange(width)])
                key = tuple(group[k] for k in keys)
                if key in held:
                    found = _merge_moments([held[key], found])
                else:
                    size += 8 * width * (width + 1)
                held[key] = found
            if size > HELD_BYTES:
                yield flush()
                held, size = {}, 0
        if held:
            yield flush()

    return rows.mapInArrow(reduce, schema)


def gathered_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: keys..., parts (at most MERGE_SLOTS packed moments).

    The parts of a group are first merged where they lie, by task number, so
    that no task gathers all parts of a very long group.
    """
    slots = parts.withColumn("_slot", F.spark_partition_id() % MERGE_SLOTS)
    slots = slots.groupBy(*keys, "_slot").agg(F.collect_list("part").alias("parts")).drop("_slot")

    def merge(batches):
        for pdf in batches:
            out = pdf[keys].copy()
            out["part"] = [_pack(*_merge_moments([_unpack(x) for x in of])) for of in pdf["parts"]]
            yield out

    merged = slots.mapInPandas(merge, parts.select(*keys, "part").schema)
    return merged.groupBy(*keys).agg(F.collect_list("part").alias("parts"))


def merged_moments(parts) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and covariances of all rows behind packed moments."""
    n, mean, m2 = _merge_moments([_unpack(x) for x in parts])
    return int(n), mean, m2 / n


def _scales(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    var = np.clip(np.diag(cov), 0.0, None)
    tol = CONSTANT_TOLERANCE * np.maximum(mean * mean, 1e-300)
    return np.where(var > tol, np.sqrt(var), 0.0)


def solve_ols(mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, float]:
    """Least-squares coefficients and intercept from means and covariances.

    The last index is the label.  Constant features get 0; for exactly
    collinear features the minimum-norm minimiser is returned.
    """
    k = len(mean) - 1
    if k == 0:
        return np.zeros(0), float(mean[0])
    s = _scales(mean, cov)[:k]
    live = s > 0
    beta = np.zeros(k)
    if live.any():
        sl = s[live]
        corr = cov[:k, :k][np.ix_(live, live)] / np.outer(sl, sl)
        rhs = cov[:k, k][live] / sl
        w, *_ = np.linalg.lstsq(corr, rhs, rcond=COLLINEAR_RCOND)
        beta[live] = w / sl
    intercept = float(mean[k] - beta @ mean[:k])
    return beta, intercept


def solve_elastic_net(
    mean: np.ndarray,
    cov: np.ndarray,
    lam: float = ELASTIC_NET_LAMBDA,
    alpha: float = ELASTIC_NET_ALPHA,
) -> tuple[np.ndarray, float, list[float]]:
    """Exact minimiser of the standardised elastic-net objective.

    Minimises (1/2n) sum r^2 + lam*alpha*sum s_j |b_j|
    + (lam*(1-alpha)/(2 s_y)) * sum (s_j b_j)^2 on the correlation matrix,
    with the intercept unpenalised.  Returns the coefficients, intercept and
    the objective after every sweep or step.
    """
    k = len(mean) - 1
    s = _scales(mean, cov)
    sy = s[k]
    beta = np.zeros(k)
    live = np.flatnonzero(s[:k] > 0)
    if live.size == 0 or sy == 0:
        return beta, float(mean[k]), []
    sl = s[live]
    problem = Penalised(
        cov[:k, :k][np.ix_(live, live)] / np.outer(sl, sl) + lam * (1 - alpha) / sy * np.eye(live.size),
        cov[:k, k][live] / sl,
        lam * alpha,
    )
    # Sweeps find most coefficients that are not zero; the steps end exactly.
    w, history = problem.sweep(np.zeros(live.size), SWEEPS)
    w, steps = problem.finish(w)
    beta[live] = w / sl
    intercept = float(mean[k] - beta @ mean[:k])
    return beta, intercept, [float(cov[k, k] / 2 + v) for v in history + steps]


# Sweeps over all coefficients before the exact steps begin.
SWEEPS = 100
# A step must lower the objective by this share of it to count as one.
ROUNDING = 1e-15


@dataclass(frozen=True)
class Penalised:
    """The function w'qw / 2 - r'w + l1 * sum |w_j| of a vector w, q positive semidefinite."""

    q: np.ndarray
    r: np.ndarray
    l1: float

    def value(self, w: np.ndarray) -> float:
        return float(w @ (self.q @ w) / 2 - self.r @ w + self.l1 * np.abs(w).sum())

    def sweep(self, w: np.ndarray, most: int, tol: float = 1e-12) -> tuple[np.ndarray, list[float]]:
        """Minimise over one coefficient after the other, at most `most` times over all."""
        w, values = w.copy(), []
        for _ in range(most):
            biggest = 0.0
            for j in range(len(w)):
                rho = self.r[j] - self.q[j] @ w + self.q[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - self.l1, 0.0) / self.q[j, j]
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
            values.append(self.value(w))
            if biggest <= tol * max(1.0, np.abs(w).max()):
                break
        return w, values

    def finish(self, w: np.ndarray) -> tuple[np.ndarray, list[float]]:
        """Go from `w` to the minimiser in a finite number of steps.

        With the signs of the coefficients given, the minimiser solves a
        linear system.  A step goes there, or to the lowest point on the way
        at which a coefficient becomes zero.  Where no step is lower, the zero
        coefficient with the steepest slope joins, until none has a slope
        beyond the penalty.  Every step lowers the value, so no choice of
        signs comes back, however alike the features are.
        """
        sign, low, values, joined = np.sign(w), self.value(w), [], False
        while True:
            on = np.flatnonzero(sign)
            if on.size:
                target = np.zeros_like(w)
                target[on] = np.linalg.lstsq(self.q[np.ix_(on, on)], self.r[on] - self.l1 * sign[on], rcond=None)[0]
                point = min(self._stops(w, target), key=self.value)
                if self.value(point) < low - ROUNDING * abs(low):
                    w, low, joined = point, self.value(point), False
                    sign = np.sign(w)
                    values.append(low)
                    continue
            slope = self.q @ w - self.r
            excess = np.where(w == 0, np.abs(slope) - self.l1, 0.0)
            j = int(excess.argmax())
            if joined or excess[j] <= 0:
                return w, values
            sign = np.sign(w)
            sign[j], joined = -np.sign(slope[j]), True

    @staticmethod
    def _stops(w: np.ndarray, target: np.ndarray) -> Iterator[np.ndarray]:
        """The target, and every point on the line to it at which a coefficient becomes zero."""
        yield target
        for j in np.flatnonzero(w * target < 0):
            point = w + (target - w) * (w[j] / (w[j] - target[j]))
            point[j] = 0.0
            yield point


def mean_squared_error(mean: np.ndarray, cov: np.ndarray, beta: np.ndarray, intercept: float) -> float:
    """Error of any linear model on the rows that the moments describe; rounding counts as 0."""
    weights = np.append(-np.asarray(beta, dtype=float), 1.0)
    shift = weights @ mean - intercept
    mse = max(0.0, float(weights @ cov @ weights)) + float(shift * shift)
    return mse if mse >= EXACT_SHARE * (cov[-1, -1] + mean[-1] ** 2) else 0.0


# A mean squared error below this share of the mean squared label is rounding.
EXACT_SHARE = 1e-9


def compare_with_refit(rows: DataFrame, models: DataFrame, key: str, features: str = "features", label: str = "label") -> DataFrame:
    """How well each group's given model fits its rows, and how well a new fit would.

    `models` has one row per key with coefficients and intercept, and maybe
    more columns, which are kept.  Adds n_rows, mse, r2 (null for a constant
    label) and refit_mse, the error of a new least-squares fit.  Groups
    without a model are left out.
    """
    parts = gathered_moments(partial_moments(rows, [key], features, label), [key]).join(models, key)
    kept = [c for c in models.columns if c not in ("coefficients", "intercept")]
    added = [T.StructField("n_rows", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in ("mse", "r2", "refit_mse")]

    def check(batches):
        for pdf in batches:
            found = []
            for of, beta, b0 in zip(pdf["parts"], pdf["coefficients"], pdf["intercept"]):
                n, mean, cov = merged_moments(of)
                mse = mean_squared_error(mean, cov, beta, b0)
                varies = _scales(mean, cov)[-1] > 0
                refit = mean_squared_error(mean, cov, *solve_ols(mean, cov))
                found.append((n, mse, 1 - mse / cov[-1, -1] if varies else None, min(mse, refit)))
            out = pdf[kept].reset_index(drop=True)
            yield out.join(pd.DataFrame(found, columns=[f.name for f in added]).astype({"r2": float}))

    return parts.mapInPandas(check, T.StructType([models.schema[c] for c in kept] + added))


def _fit_schema(keys_schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(keys_schema.fields)
        + [
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )


def fit_grouped(
    df: DataFrame,
    keys: list[str],
    features: str = "features",
    label: str = "label",
    method: str = "ols",
    lam: float = ELASTIC_NET_LAMBDA,
    alpha: float = ELASTIC_NET_ALPHA,
) -> DataFrame:
    """One fit per group of `df` (features: array<double> of equal length
    within a group; label: double).

    Columns: keys..., coefficients array<double>, intercept, n_rows.
    """
    return solve_groups(partial_moments(df, keys, features, label), keys, method, lam, alpha)


def solve_groups(
    parts: DataFrame,
    keys: list[str],
    method: str = "ols",
    lam: float = ELASTIC_NET_LAMBDA,
    alpha: float = ELASTIC_NET_ALPHA,
) -> DataFrame:
    """One fit per group from its packed moments (keys..., part)."""

    def solve(batches):
        # Whole Arrow batches of groups per call; each group is a tiny solve.
        for pdf in batches:
            out = pdf[keys].copy()
            coefs, b0s, counts = [], [], []
            for of in pdf["parts"]:
                n, mean, cov = merged_moments(of)
                if method == "ols":
                    beta, b0 = solve_ols(mean, cov)
                else:
                    beta, b0, _ = solve_elastic_net(mean, cov, lam, alpha)
                coefs.append([float(x) for x in beta])
                b0s.append(b0)
                counts.append(n)
            out["coefficients"] = coefs
            out["intercept"] = b0s
            out["n_rows"] = np.array(counts, dtype="int64")
            yield out

    schema = _fit_schema(T.StructType([parts.schema[k] for k in keys]))
    return gathered_moments(parts, keys).mapInPandas(solve, schema)


def objective_history(
    df: DataFrame,
    keys: list[str],
    features: str = "features",
    label: str = "label",
    lam: float = ELASTIC_NET_LAMBDA,
    alpha: float = ELASTIC_NET_ALPHA,
) -> DataFrame:
    """Objective value after every sweep and step of each group's elastic-net fit.
     Columns: keys..., iteration (1-based), objective."""
    gathered = gathered_moments(partial_moments(df, keys, features, label), keys)
    schema = T.StructType(
        [df.schema[k] for k in keys]
        + [T.StructField("iteration", T.IntegerType()), T.StructField("objective", T.DoubleType())]
    )

    def solve(batches):
        for pdf in batches:
            parts = []
            for i, of in enumerate(pdf["parts"]):
                _, mean, cov = merged_moments(of)
                _, _, hist = solve_elastic_net(mean, cov, lam, alpha)
                part = pd.DataFrame({"iteration": np.arange(1, len(hist) + 1, dtype="int32"), "objective": hist})
                for key in keys:
                    part[key] = pdf[key].iloc[i]
                parts.append(part[[*keys, "iteration", "objective"]])
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return gathered.mapInPandas(solve, schema)


# ---- single-feature closed forms, entirely in Spark SQL ---------------------


def simple_moments(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """n, means, population variances and covariance of (x, y) per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("cov_xy"),
    )


def _is_constant(var: Column, mean: Column) -> Column:
    return var <= F.lit(CONSTANT_TOLERANCE) * F.greatest(mean * mean, F.lit(1e-300))


def simple_ols(moments: DataFrame) -> DataFrame:
    """Adds coefficient and intercept of y on x; a constant x gets 0."""
    slope = F.when(
        _is_constant(F.col("var_x"), F.col("mean_x")), F.lit(0.0)
    ).otherwise(F.col("cov_xy") / F.col("var_x"))
    return moments.withColumn("coefficient", slope).withColumn(
        "intercept", F.col("mean_y") - F.col("coefficient") * F.col("mean_x")
    )


def simple_elastic_net(
    moments: DataFrame, lam: float = ELASTIC_NET_LAMBDA, alpha: float = ELASTIC_NET_ALPHA
) -> DataFrame:
    """Adds the one-feature elastic-net coefficient and intercept.

    coefficient = sign(c) * max(|c|/s_x - lam*alpha, 0) / (1 + lam*(1-alpha)/s_y) / s_x
    """
    sx = F.sqrt("var_x")
    sy = F.sqrt("var_y")
    c = F.col("cov_xy")
    raw = (
        F.signum(c)
        * F.greatest(F.abs(c) / sx - F.lit(lam * alpha), F.lit(0.0))
        / (F.lit(1.0) + F.lit(lam * (1 - alpha)) / sy)
        / sx
    )
    slope = F.when(
        _is_constant(F.col("var_x"), F.col("mean_x")) | _is_constant(F.col("var_y"), F.col("mean_y")),
        F.lit(0.0),
    ).otherwise(raw)
    return moments.withColumn("coefficient", slope).withColumn(
        "intercept", F.col("mean_y") - F.col("coefficient") * F.col("mean_x")
    )


def dot(coefficients: Column, features: Column) -> Column:
    """sum_j coefficients[j] * features[j]."""
    return F.aggregate(
        F.zip_with(coefficients, features, lambda b, x: b * x), F.lit(0.0), lambda acc, t: acc + t
    )


def error_metrics(scored: DataFrame, keys: list[str], label: str, prediction: str) -> DataFrame:
    """In-sample n_rows, mse, rmse and r2 per group.

    r2 = 1 - SSE/SST is null when the label is constant (SST = 0).
    """
    res = F.col(label) - F.col(prediction)
    m = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(res * res).alias("mse"),
        F.var_pop(label).alias("var_label"),
        F.avg(label).alias("mean_label"),
    )
    r2 = F.when(
        _is_constant(F.col("var_label"), F.col("mean_label")), F.lit(None).cast("double")
    ).otherwise(F.lit(1.0) - F.col("mse") / F.col("var_label"))
    return m.select(*keys, "n_rows", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


# ---- many-lag autoregressions: partial moments in blocks ---------------------

# Rows of one series are cut into blocks of at least this many positions.
LAG_BLOCK = 4096


def fit_lagged(indexed: DataFrame, key: str, idx: str, value: str, order: str) -> DataFrame:
    """Least squares of `value` on its `order` previous values, per key.

    `indexed` holds one row per position: key, idx (1-based, consecutive),
    value and the lag order h (constant per key).  Rows with fewer than h
    predecessors are not fitted.  Positions are cut into blocks of
    max(LAG_BLOCK, h); the last h rows of every block are copied into the
    next block, so each block task builds its own lag matrix and reduces it
    to partial moments, which are merged per key.
    """
    size = F.greatest(F.lit(LAG_BLOCK), F.col(order))
    pos = F.col(idx) - 1
    base = indexed.select(
        key, idx, value, order, F.floor(pos / size).alias("_b"), F.lit(False).alias("_copy")
    )
    copies = indexed.filter((pos % size) >= size - F.col(order)).select(
        key, idx, value, order, (F.floor(pos / size) + 1).alias("_b"), F.lit(True).alias("_copy")
    )
    rows = base.unionByName(copies)
    key_t = indexed.schema[key].dataType
    part_schema = T.StructType([T.StructField(key, key_t), T.StructField("part", T.BinaryType())])

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(idx)
        h = int(pdf[order].iloc[0])
        v = pdf[value].to_numpy(dtype=float)
        ix = pdf[idx].to_numpy()
        own = ~pdf["_copy"].to_numpy()
        # Position p in the block has its j-th predecessor at p - j when the
        # block's positions are consecutive, which the copies guarantee.
        sel = np.flatnonzero(own & (ix > h))
        sel = sel[sel >= h]
        if sel.size == 0:
            return pd.DataFrame(columns=[key, "part"])
        cols = [v[sel - j] for j in range(1, h + 1)] + [v[sel]]
        return pd.DataFrame([{key: pdf[key].iloc[0], "part": _pack(*_moments(np.column_stack(cols)))}])

    return solve_groups(rows.groupBy(key, "_b").applyInPandas(partial, part_schema), [key])


def forecast_recursive(tail: DataFrame, fits: DataFrame) -> DataFrame:
    """Forecast `horizon` steps beyond each series with its lag fit.

    tail: key upload_id, recency (1 = last), label, horizon; at most horizon
    rows per key.  Each step's forecast becomes lag 1 of the next step.
    Columns: upload_id, step, forecast.
    """
    j = tail.join(fits.select("upload_id", "coefficients", "intercept"), "upload_id")
    schema = T.StructType(
        [
            T.StructField("upload_id", T.LongType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("forecast", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("recency")
        beta = np.asarray(pdf["coefficients"].iloc[0], dtype=float)
        b0 = float(pdf["intercept"].iloc[0])
        h = int(pdf["horizon"].iloc[0])
        lags = list(pdf["label"].to_numpy(dtype=float))  # lag 1 first
        out = []
        for step in range(1, h + 1):
            x = np.asarray(lags[: len(beta)])
            y = b0 + float(beta[: len(x)] @ x)
            out.append((pdf["upload_id"].iloc[0], step, y))
            lags.insert(0, y)
        return pd.DataFrame(out, columns=["upload_id", "step", "forecast"])

    return j.groupBy("upload_id").applyInPandas(run, schema)
