"""Named jobs over a folder of the service's tables.

Every function takes a SparkSession and the folder holding the Parquet
tables and returns a DataFrame; nothing is collected.  Jobs with side
effects (saving models, writing prediction files, quarantine tables, LIBSVM
files, put lines) write under a fresh folder below the session's checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import least_squares as ls
from wattline.plans import exports, jobs, metric_store, model_choice, outlook, readings, shared
from wattline.plans import submissions as sub
from wattline.plans import training as tr
from wattline.session import checkpoint_root, work_dir
from wattline.sources import delimited, libsvm
from wattline.sources.tables import Tables

UTC = dt.timezone.utc

# Store sum query of the PV power metric from the start of March 2025.
PV_METRIC = "energy.pv.power"
PV_SUM_START = dt.datetime(2025, 3, 1, tzinfo=UTC)

# Daily purchase sum over the shared events table from 8 January 2024.
EVENT_TYPE = "purchase"
EVENTS_START = dt.datetime(2024, 1, 8)


def _ul(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t.uploads, t.upload_lines


def _batch(spark: SparkSession, base: str, *modes: str) -> jobs.Batch:
    """All submissions, or those of the given modes (an unset mode acts as 'Both')."""
    t = Tables(spark, base)
    uploads = t.uploads
    if modes:
        uploads = uploads.filter(F.coalesce("perform_type", F.lit("Both")).isin(*modes))
    return jobs.Batch(uploads, t.upload_lines, t.saved_models)


# ---- reading uploaded files --------------------------------------------------


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every uploaded file as text cells."""
    return delimited.scan(*_ul(spark, base))


def csv_header_names(spark: SparkSession, base: str) -> DataFrame:
    """Column names by position for every uploaded file."""
    return delimited.header_names(*_ul(spark, base))


def csv_drop_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Only the records with exactly the file's width."""
    return delimited.drop_malformed(*_ul(spark, base))


def csv_permissive_scan(spark: SparkSession, base: str) -> DataFrame:
    """All records padded or cut to the width, with the raw text of bad ones."""
    return delimited.permissive(*_ul(spark, base))


def csv_failfast_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether a fail-fast reader fails on each file, and at which line."""
    return delimited.failfast(*_ul(spark, base))


def csv_dialect_scan(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed records with comment skipping and trimming."""
    return delimited.drop_malformed(*_ul(spark, base), delimited.DIALECT)


def csv_typed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the well-formed records as a typed double."""
    return delimited.typed_cells(*_ul(spark, base))


def csv_inferred_types(spark: SparkSession, base: str) -> DataFrame:
    """The narrowest type of every column of every uploaded file, from all its cells."""
    return delimited.inferred_types(*_ul(spark, base))


def upload_series_check(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded meter exports compared with the stored readings of their meter."""
    t = Tables(spark, base)
    return exports.compare_with_series(t.uploads, t.upload_lines, t.readings, t.meters)


def meter_weather_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One weather-to-power model per meter from all its exports, saved in place of its earlier one."""
    models = exports.weather_models(*_ul(spark, base)).checkpoint()
    jobs.write_meter_models(models, f"{root or work_dir(spark, 'weather')}/models")
    return models


# ---- submissions and training sets --------------------------------------------


def validate_submissions(spark: SparkSession, base: str) -> DataFrame:
    """The form's checks per submission, with its messages."""
    return sub.validate(*_ul(spark, base)).select("upload_id", "valid", "message")


def position_check(spark: SparkSession, base: str) -> DataFrame:
    """Typed positions of valid submissions against their file's width."""
    return sub.check_positions(*_ul(spark, base)).select("upload_id", "width", "ok", "bad_positions")


def select_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Label and feature cells of the well-formed records, by typed position."""
    return sub.select_cells(*_ul(spark, base)).select("upload_id", "line_no", "label_text", "feature_texts")


def cast_label(spark: SparkSession, base: str) -> DataFrame:
    """Label cells parsed as finite doubles."""
    return sub.cast_label(sub.select_cells(*_ul(spark, base))).select("upload_id", "line_no", "label", "label_ok")


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature cells as fixed-width arrays of finite doubles."""
    return sub.assemble_features(sub.select_cells(*_ul(spark, base))).select(
        "upload_id", "line_no", "features", "features_ok"
    )


def prepare_dataset(spark: SparkSession, base: str) -> DataFrame:
    """(features, label) training rows of every runnable submission."""
    return sub.prepare(*_ul(spark, base)).select("upload_id", "line_no", "label", "features")


def validate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Null and invalid cell counts per submission and chosen column."""
    return sub.cell_faults(sub.select_cells(*_ul(spark, base))).withColumn("position", F.col("position").cast("int"))


def quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records, written to a quarantine table and read back."""
    q = sub.quarantine(*_ul(spark, base))
    path = work_dir(spark, "quarantine")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def libsvm_scan(spark: SparkSession, base: str) -> DataFrame:
    """Training rows stored as LIBSVM text per submission and read back."""
    rows = sub.prepare(*_ul(spark, base)).select("upload_id", "label", "features")
    path = work_dir(spark, "libsvm")
    libsvm.write_libsvm(rows, path)
    return libsvm.read_libsvm(spark, path, _most_features(spark, base))


def _most_features(spark: SparkSession, base: str) -> int:
    """The largest number of feature positions typed in any form."""
    typed = F.size(sub.feature_positions(F.col("feature_indexes")))
    return Tables(spark, base).uploads.agg(F.max(typed)).first()[0] or 0


def libsvm_elastic_net_job(spark: SparkSession, base: str) -> DataFrame:
    """Elastic net per submission over its LIBSVM training file, with errors."""
    rows = sub.training_rows(*_ul(spark, base)).select("upload_id", "label", "features")
    path = work_dir(spark, "libsvm-train")
    libsvm.write_libsvm(rows, path)
    back = libsvm.read_libsvm(spark, path, _most_features(spark, base))
    fits = tr.elastic_net_fits(back)
    scored = tr.score(back, fits)
    err = ls.error_metrics(scored, ["upload_id"], "label", "prediction").select("upload_id", "rmse", "r2")
    return fits.join(err, "upload_id").select("upload_id", "coefficients", "intercept", "n_rows", "rmse", "r2")


# ---- fitting and scoring per submission ------------------------------------------


def ols_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares per training submission."""
    return tr.fit_all(*_ul(spark, base))


def elastic_net_fit(spark: SparkSession, base: str) -> DataFrame:
    """Elastic net (lambda 0.3, alpha 0.8) per training submission."""
    return tr.elastic_net_fits(tr.training_set(*_ul(spark, base)))


def elastic_net_objective_history(spark: SparkSession, base: str) -> DataFrame:
    """Objective value after every solver sweep of each elastic-net fit."""
    return ls.objective_history(tr.training_set(*_ul(spark, base)), ["upload_id"])


def predict(spark: SparkSession, base: str) -> DataFrame:
    """Training rows scored with their submission's least-squares fit."""
    return tr.predictions(*_ul(spark, base)).select("upload_id", "line_no", "label", "prediction")


def residuals(spark: SparkSession, base: str) -> DataFrame:
    """In-sample residual of every scored training row."""
    return tr.residuals(tr.predictions(*_ul(spark, base))).select(
        "upload_id", "line_no", "label", "prediction", "residual"
    )


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """In-sample mse, rmse and r2 of every least-squares fit."""
    return tr.metrics(tr.predictions(*_ul(spark, base)))


def round_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predictions rounded half away from zero to three decimals."""
    return tr.round_prediction(tr.predictions(*_ul(spark, base))).select(
        "upload_id", "line_no", "label", "prediction2"
    )


def model_parameters_text(spark: SparkSession, base: str) -> DataFrame:
    """Model parameters as the form renders them."""
    return tr.parameters_text(tr.fit_all(*_ul(spark, base)))


def clock_feature_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares with clock-text features read as minutes of day."""
    return tr.ols_fits(tr.clock_feature_rows(*_ul(spark, base)))


def upload_autoregression_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of each label on the previous row's label, per submission."""
    return tr.label_autoregression(tr.training_set(*_ul(spark, base)))


def horizon_window_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares over each submission's last `horizon` rows."""
    return tr.ols_fits(tr.horizon_window(tr.training_set(*_ul(spark, base))))


def horizon_lag_fit(spark: SparkSession, base: str) -> DataFrame:
    """Autoregression on `horizon` previous labels per submission."""
    return tr.horizon_lag_fits(tr.training_set(*_ul(spark, base)))


def horizon_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Recursive forecasts `horizon` steps beyond each submission's file."""
    return tr.horizon_forecasts(tr.training_set(*_ul(spark, base)))


# ---- jobs, models and outputs -----------------------------------------------------


# Jobs that write take an output root.  A later run on the same root replaces
# what is stored for the paths it writes and leaves all others.


def train_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Modeling runs: fit, errors, and the model saved with its job record."""
    b = _batch(spark, base, "Modeling")
    root = root or work_dir(spark, "train")
    jobs.write_registry(b.saved(), f"{root}/models")
    jobs.write_records(b.records(), f"{root}/records")
    return b.train_results()


def apply_saved_model_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Application runs scored with the registry's model; predictions written."""
    b = _batch(spark, base, "Application")
    out = b.applied().checkpoint(eager=True)
    jobs.write_predictions(b.scoring_outputs(out), f"{root or work_dir(spark, 'apply')}/out")
    return out


def train_and_apply_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Both runs: fit, save, then score the training rows and write them."""
    b = _batch(spark, base, "Both")
    root = root or work_dir(spark, "both")
    jobs.write_registry(b.saved(), f"{root}/models")
    jobs.write_records(b.records(), f"{root}/records")
    out = b.trained_and_applied().checkpoint(eager=True)
    jobs.write_predictions(b.scoring_outputs(out), f"{root}/out")
    return out


def model_save(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The model each path holds after all training runs, stored with its job record and read back."""
    b = _batch(spark, base, "Modeling", "Both")
    root = root or work_dir(spark, "saves")
    jobs.write_registry(b.saved(), f"{root}/models")
    jobs.write_records(b.records(), f"{root}/records")
    return jobs.read_registry(spark, f"{root}/models").select(
        "model_path", "upload_id", "n_features", "coefficients", "intercept"
    )


def model_load(spark: SparkSession, base: str) -> DataFrame:
    """The current model at every registry path, with its number of saves."""
    reg = _batch(spark, base).registry()
    cols = ["model_id", "saved_at", "n_features", "coefficients", "intercept"]
    return reg.groupBy("model_path").agg(
        F.max_by(F.struct(*cols), F.struct("saved_at", "model_id")).alias("m"),
        F.count(F.lit(1)).alias("n_saves"),
    ).select("model_path", *[F.col("m")[c].alias(c) for c in cols], "n_saves")


def applied_model_check(spark: SparkSession, base: str) -> DataFrame:
    """Errors of every applied model on its submission's rows, and what a new fit would reach."""
    found = _batch(spark, base, "Application").applied_model_errors()
    return found.select("upload_id", "model_id", "n_rows", "mse", "r2", "refit_mse")


def model_feature_check(spark: SparkSession, base: str) -> DataFrame:
    """Application runs matched with their model: ok, no_model or mismatch."""
    return _batch(spark, base).feature_check().select("upload_id", "model_id", "status")


def predictions_csv_sink(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The label;prediction lines each output folder holds after the batch."""
    b = _batch(spark, base)
    outputs = b.scoring_outputs()
    jobs.write_predictions(outputs, f"{root or work_dir(spark, 'predictions')}/out")
    return outputs


def job_records(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The job record each record path holds after the batch."""
    b = _batch(spark, base)
    rec = b.records()
    jobs.write_records(rec, f"{root or work_dir(spark, 'records')}/records")
    return rec


def submission_status(spark: SparkSession, base: str) -> DataFrame:
    """The stage at which every submission's run stops."""
    return _batch(spark, base).status()


def replay_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every submission replayed in time order."""
    return _batch(spark, base).replay()


# ---- shared tables ------------------------------------------------------------------


def lineitem_price_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of line price on quantity over all line items."""
    return shared.price_fit(Tables(spark, base).lineitem)


def lineitem_price_mllib_fit(spark: SparkSession, base: str) -> DataFrame:
    """The line-item price fit by MLlib's LinearRegression, with its summary errors."""
    return shared.price_fit_mllib(Tables(spark, base).lineitem)


def lineitem_price_scored(spark: SparkSession, base: str) -> DataFrame:
    """Every line's price with its rounded predicted price."""
    return shared.price_scored(Tables(spark, base).lineitem)


def events_daily_sum(spark: SparkSession, base: str) -> DataFrame:
    """Daily sum of purchase values from 8 January 2024."""
    return shared.daily_sum(Tables(spark, base).events, EVENT_TYPE, EVENTS_START)


def events_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Every event with its user's three previous values."""
    return shared.event_lags(Tables(spark, base).events)


def events_trailing_window(spark: SparkSession, base: str) -> DataFrame:
    """Each user's last ten events."""
    return shared.event_window(Tables(spark, base).events)


# ---- meter readings ---------------------------------------------------------------------


def _valid(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return readings.usable(readings.merge(t.readings, readings.CHECK_COLUMNS), t.meters)


def readings_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One reading per meter and time, the latest revision winning.

    With the `root` of an earlier run, the readings are merged into its series.
    """
    return readings.upsert_series(Tables(spark, base).readings, f"{root or work_dir(spark, 'readings')}/series")


def validate_readings(spark: SparkSession, base: str) -> DataFrame:
    """Usable readings in normalised units; rejects written to quarantine."""
    t = Tables(spark, base)
    # One pass: the checked readings are checkpointed, then split.
    checkpoint_root(spark)
    chk = readings.checked(readings.merge(t.readings, readings.CHECK_COLUMNS), t.meters).checkpoint(eager=True)
    readings.rejected_of(chk).write.mode("overwrite").parquet(work_dir(spark, "reading-quarantine"))
    return readings.usable_of(chk)


def quarantine_readings(spark: SparkSession, base: str) -> DataFrame:
    """Merged readings that cannot be used, with their raw value and unit and the reason."""
    t = Tables(spark, base)
    return readings.rejected(readings.merge(t.readings, readings.CHECK_COLUMNS), t.meters)


def reading_minute_of_day(spark: SparkSession, base: str) -> DataFrame:
    """Minute of day from each reading's clock text and timestamp."""
    return readings.minute_features(Tables(spark, base).readings)


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Every usable reading with its meter's three previous values."""
    return readings.lags(_valid(spark, base))


def trailing_window(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's latest 96 usable readings."""
    return readings.trailing(_valid(spark, base))


def per_meter_profile_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per meter least squares of the reading on its minute of day."""
    return readings.profile_fit(_valid(spark, base))


def autoregression_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per meter least squares of each reading on the previous one."""
    return readings.autoregression(_valid(spark, base))


def trailing_window_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per meter minute-of-day fit over the latest 96 readings."""
    return readings.window_fit(_valid(spark, base))


def per_meter_elastic_net(spark: SparkSession, base: str) -> DataFrame:
    """Per meter elastic net of the reading on its minute of day."""
    return readings.profile_elastic_net(_valid(spark, base))


def score_readings_per_meter(spark: SparkSession, base: str) -> DataFrame:
    """Every usable reading scored with its meter's minute-of-day fit."""
    return readings.scored(_valid(spark, base))


def per_meter_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per meter in-sample errors of the minute-of-day fit."""
    return readings.meter_metrics(_valid(spark, base))


def approx_residual_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per meter percentiles of absolute forecast error."""
    return readings.residual_quantiles(_valid(spark, base))


def approx_reading_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per meter 5th, 50th and 95th percentiles of usable readings."""
    return readings.value_quantiles(_valid(spark, base))


def energy_by_kind_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sums of usable readings per meter kind and unit."""
    return readings.energy_by_kind_hour(_valid(spark, base), Tables(spark, base).meters)


def readings_to_metric_points(spark: SparkSession, base: str) -> DataFrame:
    """Usable readings as put lines for the time-series store, also written as text."""
    lines = readings.metric_lines(_valid(spark, base), Tables(spark, base).meters)
    lines.select("line").write.mode("overwrite").text(work_dir(spark, "reading-puts"))
    return lines


def quarter_hour_series(spark: SparkSession, base: str) -> DataFrame:
    """Usable readings on a quarter-hour grid per meter and unit, short gaps filled."""
    start = outlook.slot_start(F.col("slot")).alias("slot_start")
    return outlook.quarter_hours(_valid(spark, base)).select("meter_id", "unit", start, "value", "n_rows", "filled")


def day_ahead_forecast(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each series' next day in quarter hours, where there is a value a day earlier.

    The models and the forecast are stored below `root`, replacing earlier ones.
    """
    root = root or work_dir(spark, "day-ahead")
    checkpoint_root(spark)
    pairs = outlook.with_day_before(outlook.quarter_hours(_valid(spark, base))).checkpoint()
    outlook.day_before_fits(pairs).write.mode("overwrite").parquet(f"{root}/models")
    forecast = outlook.next_day(pairs, spark.read.parquet(f"{root}/models"))
    forecast.write.mode("overwrite").parquet(f"{root}/forecast")
    return spark.read.parquet(f"{root}/forecast")


def rolling_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per meter and day, errors of the minute-of-day model fitted to earlier days."""
    return outlook.backtest(_valid(spark, base))


def model_choice_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Errors of four models per series on its latest week; the best is saved in place of the earlier one."""
    checkpoint_root(spark)
    found = model_choice.choose_models(outlook.quarter_hours(_valid(spark, base)).checkpoint()).checkpoint()
    jobs.write_meter_models(found.where("chosen").drop("chosen"), f"{root or work_dir(spark, 'choice')}/models")
    return found.drop("coefficients", "intercept")


def plausible_readings_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Usable readings with whether their size is possible; the others are written to quarantine."""
    root = root or work_dir(spark, "plausible")
    checkpoint_root(spark)
    found = readings.plausibility(_valid(spark, base).checkpoint()).checkpoint()
    for folder, rows in (("readings", found.where("plausible")), ("quarantine", found.where("NOT plausible"))):
        rows.write.mode("overwrite").parquet(f"{root}/{folder}")
    return found


# ---- time-series store points -------------------------------------------------------------


def metric_points_sink(spark: SparkSession, base: str) -> DataFrame:
    """Store points as put lines, also written as text."""
    lines = metric_store.put_lines(Tables(spark, base).metric_points)
    lines.select("line").write.mode("overwrite").text(work_dir(spark, "puts"))
    return lines


def metric_sum(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sum of the PV power metric across its series from March 2025."""
    return metric_store.hourly_sum(Tables(spark, base).metric_points, PV_METRIC, PV_SUM_START)


def approx_series_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tagged series and points per metric and day."""
    return metric_store.series_per_day(Tables(spark, base).metric_points)
