"""Per-submission model fitting, scoring and error reporting.

Every training submission gets its own least-squares (or elastic-net) fit
over its prepared rows.  Fits are computed for all submissions at once from
grouped moments (see `wattline.operators.least_squares`), scored by joining
the small fit table back to the rows, and evaluated with one more grouped
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import clock_text_minute
from wattline.functions.text import java_double_text
from wattline.operators import least_squares as ls
from wattline.operators.joins import keyed_join
from wattline.operators.sequences import lag_values, row_numbers
from wattline.plans import submissions as sub
from wattline.session import checkpoint_root
from wattline.sources import delimited

# Upload rows are numbered in blocks of this many lines, so that a very long
# file is never ordered inside one task.
LINE_BLOCK = 4096


def _line_block():
    return F.floor(F.col("line_no") / LINE_BLOCK)


def ols_fits(rows: DataFrame) -> DataFrame:
    """Least squares with intercept per upload: upload_id, coefficients, intercept, n_rows."""
    return ls.fit_grouped(rows, ["upload_id"], "features", "label", method="ols")


def elastic_net_fits(rows: DataFrame) -> DataFrame:
    """The service's elastic net (lambda 0.3, alpha 0.8) per upload."""
    return ls.fit_grouped(rows, ["upload_id"], "features", "label", method="elastic_net")


def score(rows: DataFrame, fits: DataFrame, fits_bytes: int | None = None) -> DataFrame:
    """Adds prediction = intercept + coefficients . features to every row.

    fits has one row per upload; fits_bytes bounds its size (measured when
    not given), deciding whether it is broadcast to the rows.
    """
    j = keyed_join(rows, fits.select("upload_id", "coefficients", "intercept"), "upload_id", small_bytes=fits_bytes)
    return j.withColumn("prediction", F.col("intercept") + ls.dot(F.col("coefficients"), F.col("features")))


def round_prediction(scored: DataFrame) -> DataFrame:
    """prediction2: the prediction rounded half away from zero to 3 decimals."""
    return scored.withColumn("prediction2", F.round("prediction", 3))


def residuals(scored: DataFrame) -> DataFrame:
    return scored.withColumn("residual", F.col("label") - F.col("prediction"))


def metrics(scored: DataFrame) -> DataFrame:
    """n_rows, mse, rmse, r2 per upload, from the scored rows."""
    return ls.error_metrics(scored, ["upload_id"], "label", "prediction")


def parameters_text(fits: DataFrame) -> DataFrame:
    """'[c1,c2] b0' as the form shows it, and its two space-separated parts."""
    vec = F.concat(
        F.lit("["), F.array_join(F.transform("coefficients", java_double_text), ","), F.lit("]")
    )
    text = F.concat(vec, F.lit(" "), java_double_text(F.col("intercept")))
    return fits.select("upload_id", text.alias("text"), F.split(text, " ").alias("parameters"))


# ---- whole-table plans -------------------------------------------------------


def training_set(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return sub.training_rows(uploads, lines)


def fit_all(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return ols_fits(training_set(uploads, lines))


def predictions(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Scored training rows.  The rows are prepared once, for the fit and the scores."""
    checkpoint_root(uploads.sparkSession)
    rows = training_set(uploads, lines).checkpoint()
    return score(rows, ols_fits(rows), delimited.per_upload_bytes(uploads))


def clock_feature_rows(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Training rows whose feature cells are read as clock times (minutes of day)."""
    sel = sub.cast_label(sub.select_cells(uploads, lines))
    feats = F.transform("feature_texts", lambda t: clock_text_minute(t).cast("double"))
    return (
        sel.filter(
            (F.col("algo_type") == sub.ALGORITHM)
            & sub.is_training(F.col("perform_type"))
            & F.col("label_ok")
        )
        .withColumn("features", feats)
        .filter(F.forall("features", lambda x: x.isNotNull()))
        .select("upload_id", "line_no", "label", "features")
    )


def label_autoregression(rows: DataFrame) -> DataFrame:
    """Least squares of each row's label on the previous row's label, per upload."""
    pairs = lag_values(
        rows.select("upload_id", "line_no", "label"),
        ["upload_id"],
        [F.col("line_no")],
        _line_block(),
        "label",
        1,
    )
    m = ls.simple_moments(pairs, ["upload_id"], "lag_1", "label")
    return ls.simple_ols(m).select("upload_id", "coefficient", "intercept", "n_rows")


def horizon_rows(rows: DataFrame) -> DataFrame:
    """Rows of uploads whose past-values field (horizon) is at least 1."""
    return rows.filter(F.col("horizon").isNotNull() & (F.col("horizon") >= 1))


def horizon_window(rows: DataFrame) -> DataFrame:
    """The last `horizon` rows of every upload, by line number."""
    from wattline.operators.sequences import last_rows

    return last_rows(
        horizon_rows(rows),
        ["upload_id"],
        [F.col("line_no").desc()],
        _line_block(),
        F.col("horizon"),
    )


def horizon_lag_fits(rows: DataFrame) -> DataFrame:
    """Autoregression of the label on its `horizon` previous labels, per upload."""
    h = horizon_rows(rows).select("upload_id", "line_no", "label", "horizon")
    indexed = row_numbers(h, ["upload_id"], [F.col("line_no")], _line_block(), "idx")
    return ls.fit_lagged(indexed, "upload_id", "idx", "label", "horizon")


def horizon_forecasts(rows: DataFrame) -> DataFrame:
    """Recursive forecast of the next `horizon` labels beyond each file.

    The autoregression of `horizon_lag_fits` is applied to the file's last
    `horizon` labels, each forecast feeding the next step.
    """
    fits = horizon_lag_fits(rows)
    tail = horizon_window(rows).select("upload_id", "recency", "label", "horizon")
    return ls.forecast_recursive(tail, fits)
