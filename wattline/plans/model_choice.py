"""Choosing each series' forecasting model by its errors on the latest week."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators import least_squares as ls
from wattline.plans.outlook import DAY_SLOTS, SERIES

# Tasks solve the fits; ship this module with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEK_SLOTS = 7 * DAY_SLOTS
# Which of the predictors (minute of day, a day earlier, a week earlier) each model has.
MODELS = {"minute": [0], "day": [1], "week": [2], "elastic_net": [0, 1, 2]}


def predictors(grid: DataFrame) -> DataFrame:
    """meter_id, unit, test, features, label of every slot with a value a day and a week earlier.

    `test` marks the slots of the series' last week.
    """
    nothing = F.lit(None).cast("double")

    def moved(slots: int, name: str) -> DataFrame:
        values = [F.when(F.lit(name == n), F.col("value")).otherwise(nothing).alias(n) for n in ("y", "day", "week")]
        return grid.select(*SERIES, (F.col("slot") + slots).alias("slot"), *values)

    beside = moved(0, "y").union(moved(DAY_SLOTS, "day")).union(moved(WEEK_SLOTS, "week"))
    beside = beside.groupBy(*SERIES, "slot").agg(*[F.max(c).alias(c) for c in ("y", "day", "week")])
    ends = grid.groupBy(*SERIES).agg(F.max("slot").alias("last"))
    rows = beside.where("y IS NOT NULL AND day IS NOT NULL AND week IS NOT NULL").join(ends, SERIES)
    minute = (F.pmod("slot", F.lit(DAY_SLOTS)) * 15).cast("double")
    return rows.select(*SERIES, (F.col("slot") > F.col("last") - WEEK_SLOTS).alias("test"), F.array(minute, "day", "week").alias("features"), F.col("y").alias("label"))


def fit_model(name: str, mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients of all three predictors (0 for those the model hasn't) and intercept."""
    of = [*MODELS[name], len(mean) - 1]
    solve = ls.solve_elastic_net if name == "elastic_net" else ls.solve_ols
    found = solve(mean[of], cov[np.ix_(of, of)])
    beta = np.zeros(len(mean) - 1)
    beta[of[:-1]] = found[0]
    return beta, float(found[1])


def choose_models(grid: DataFrame) -> DataFrame:
    """Error of each model per series on its last week, fitted to everything before.

    `grid` has regular slots (see `outlook.quarter_hours`).  Columns:
    meter_id, unit, model, n_train, n_test, mse, chosen, and the model's
    coefficients and intercept when fitted to both parts together.  Series
    without rows in either part are left out.  The rows are read once: all
    fits and errors come from the moments of the two parts.
    """
    keys = [*SERIES, "test"]
    parts = ls.gathered_moments(ls.partial_moments(predictors(grid), keys, "features", "label"), keys)
    part = lambda test: F.max(F.when(F.col("test") == test, F.col("parts")))
    both = parts.groupBy(*SERIES).agg(part(False).alias("train"), part(True).alias("held")).where("train IS NOT NULL AND held IS NOT NULL")

    def compare(batches):
        for pdf in batches:
            rows = []
            for meter, unit, train, held in zip(pdf["meter_id"], pdf["unit"], pdf["train"], pdf["held"]):
                n, *past = ls.merged_moments(train)
                n_test, *last = ls.merged_moments(held)
                _, *whole = ls.merged_moments([*train, *held])
                errors = {name: ls.mean_squared_error(*last, *fit_model(name, *past)) for name in MODELS}
                best = min(errors, key=errors.get)
                for name, mse in errors.items():
                    beta, intercept = fit_model(name, *whole)
                    rows.append((meter, unit, name, n, n_test, mse, name == best, beta.tolist(), intercept))
            yield pd.DataFrame(rows, columns=["meter_id", "unit", "model", "n_train", "n_test", "mse", "chosen", "coefficients", "intercept"])

    return both.mapInPandas(
        compare, "meter_id long, unit string, model string, n_train long, n_test long, mse double, chosen boolean, coefficients array<double>, intercept double"
    )
