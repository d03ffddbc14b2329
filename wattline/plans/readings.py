"""Meter readings: merge, validation, minute-of-day models, lags and exports.

Readings arrive in arrival order with replays (same reading_id) and
revisions (same meter and time, later arrival).  The merged series keeps one
reading per (meter_id, ts); validation normalises units and sends the rest
to quarantine with a reason.  Per-meter models regress the reading on its
minute of day.  One feeder meter holds a large share of all rows, so every
per-meter computation is either a partial aggregation or runs in
(meter, day) blocks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.clock import clock_text_minute
from wattline.functions.numbers import ascii_trim, is_finite
from wattline.functions.text import plain_double_text
from wattline.operators import least_squares as ls
from wattline.operators.joins import split_ready
from wattline.operators.quantiles import exact_medians
from wattline.operators.sequences import lag_values
from wattline.sources.tables import replace_folders

READING_COLUMNS = ["meter_id", "ts", "reading_id", "received_at", "clock", "value", "unit", "status", "note"]

# Readings of one meter are processed in blocks of one UTC day.
DAY_MICROS = 86_400_000_000

# Trailing window: one day of quarter-hour readings.
WINDOW_READINGS = 96


def day_block(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS))


def minute_of_day(ts: Column) -> Column:
    """60 * hour + minute of an instant in UTC, independent of the session zone."""
    return (F.pmod(F.floor(F.unix_micros(ts) / F.lit(60_000_000)), F.lit(1440))).cast("int")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def epoch_seconds(ts: Column) -> Column:
    """Floor of an instant in epoch seconds."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


# Columns validation needs; the logger clock and note texts stay behind.
CHECK_COLUMNS = ["meter_id", "ts", "reading_id", "received_at", "value", "unit", "status"]


def merge(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One reading per (meter_id, ts): the latest received_at, ties by larger reading_id.

    Replayed copies collapse automatically.  A partial aggregation: hot
    meters are spread over their many timestamps.  `columns` limits the
    carried columns (default: all), so wide text columns are not shuffled
    when no later step reads them.
    """
    cols = columns or READING_COLUMNS
    pick = F.max_by(F.struct(*cols), F.struct("received_at", "reading_id"))
    return readings.groupBy("meter_id", "ts").agg(pick.alias("r")).select(*[F.col("r")[c].alias(c) for c in cols])


def upsert_series(arrived: DataFrame, path: str) -> DataFrame:
    """Merge readings into the series stored below `path`, and return the whole series.

    The series lies in one folder per UTC day.  Only days with arrived
    readings are read and written again; running the same arrivals twice
    changes nothing.
    """
    spark = arrived.sparkSession
    day = day_block(F.col("ts")).cast("int")
    new = merge(arrived)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        touched = [r.day for r in arrived.select(day.alias("day")).distinct().collect()]  # days of the calendar
        new = merge(new.unionByName(stored.where(F.col("day").isin(touched)).select(READING_COLUMNS)))
    replace_folders(new.withColumn("day", day), "day").parquet(path)
    return spark.read.parquet(path).select(READING_COLUMNS)


# Known units after trimming and lower-casing: canonical unit and the divisor
# that converts a value into it.
UNIT_RULES = {"kw": ("kW", 1.0), "w": ("kW", 1000.0), "mw": ("MW", 1.0), "m3/s": ("m3/s", 1.0)}


def _unit_key(u: Column) -> Column:
    return F.lower(ascii_trim(u))


def _canonical(key: Column) -> Column:
    e = F.lit(None).cast("string")
    for k, (name, _) in UNIT_RULES.items():
        e = F.when(key == k, F.lit(name)).otherwise(e)
    return e


def _divisor(key: Column) -> Column:
    e = F.lit(None).cast("double")
    for k, (_, f) in UNIT_RULES.items():
        e = F.when(key == k, F.lit(f)).otherwise(e)
    return e


def checked(merged: DataFrame, meters: DataFrame) -> DataFrame:
    """Merged readings with normalised value and unit and a reject reason.

    reason is null for usable readings.
    """
    m = meters.select("meter_id", F.col("unit").alias("meter_unit"))
    # Steps of their own, so that a unit is trimmed and looked up once per reading
    # and not in every expression that needs it.
    key = _unit_key(F.coalesce(F.col("unit"), F.col("meter_unit")))
    j = merged.join(m, "meter_id", "left").withColumn("unit_key", key)
    j = j.withColumns({"norm_unit": _canonical(F.col("unit_key")), "divisor": _divisor(F.col("unit_key"))})
    v = F.col("value")
    reason = (
        F.when(v.isNull(), "null_value")
        .when(~is_finite(v), "non_finite")
        .when(F.col("status") == "err", "error_status")
        .when(F.col("norm_unit").isNull(), "unknown_unit")
    )
    return j.select(
        *[c for c in READING_COLUMNS if c in merged.columns],
        (v / F.col("divisor")).alias("norm_value"),
        "norm_unit",
        reason.alias("reason"),
    )


def usable(merged: DataFrame, meters: DataFrame) -> DataFrame:
    """Usable readings: meter_id, ts, reading_id, value (normalised), unit."""
    return usable_of(checked(merged, meters))


def usable_of(chk: DataFrame) -> DataFrame:
    return chk.filter(F.col("reason").isNull()).select(
        "meter_id", "ts", "reading_id", F.col("norm_value").alias("value"), F.col("norm_unit").alias("unit")
    )


def usable_values(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """meter_id, ts, value of the usable readings, from readings not merged yet.

    Each reading is checked before the latest is picked, so that the pick sorts
    and shuffles one number a reading instead of its texts.
    """
    value = F.when(F.col("reason").isNull(), F.col("norm_value"))
    latest = F.max_by(value, F.struct("received_at", "reading_id"))
    return checked(readings, meters).groupBy("meter_id", "ts").agg(latest.alias("value")).where("value IS NOT NULL")


def rejected(merged: DataFrame, meters: DataFrame) -> DataFrame:
    """Quarantine: rejected readings with their reason."""
    return rejected_of(checked(merged, meters))


def rejected_of(chk: DataFrame) -> DataFrame:
    return chk.filter(F.col("reason").isNotNull()).select(
        "meter_id", "ts", "reading_id", "value", "unit", "status", "reason"
    )


def minute_features(readings: DataFrame) -> DataFrame:
    """Per distinct reading: minute of day from the clock text and from ts."""
    r = readings.groupBy("reading_id").agg(F.first("clock").alias("clock"), F.first("ts").alias("ts"))
    return r.select(
        "reading_id",
        clock_text_minute(F.col("clock")).alias("clock_minute"),
        minute_of_day(F.col("ts")).alias("ts_minute"),
    )


def lags(valid: DataFrame, n: int = 3) -> DataFrame:
    """Every reading with its meter's n previous values (first n have no row)."""
    return lag_values(
        valid.select("meter_id", "ts", "value"), ["meter_id"], [F.col("ts")], day_block(F.col("ts")), "value", n
    )


def trailing(valid: DataFrame, n: int = WINDOW_READINGS) -> DataFrame:
    """Each meter's latest n readings with recency 1 for the latest.

    A constant row limit over a ranked window lets Spark cut every meter to
    n rows before the shuffle (a partial window-group limit).
    """
    w = Window.partitionBy("meter_id").orderBy(F.col("ts").desc())
    return (
        valid.select("meter_id", "ts", "value")
        .withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= n)
    )


def with_minute(valid: DataFrame) -> DataFrame:
    return valid.withColumn("x", minute_of_day(F.col("ts")).cast("double"))


def profile_fit(valid: DataFrame) -> DataFrame:
    """Per meter least squares of value on minute of day."""
    m = ls.simple_moments(with_minute(valid), ["meter_id"], "x", "value")
    return ls.simple_ols(m).select("meter_id", "coefficient", "intercept", "n_rows")


def profile_elastic_net(valid: DataFrame) -> DataFrame:
    m = ls.simple_moments(with_minute(valid), ["meter_id"], "x", "value")
    return ls.simple_elastic_net(m).select("meter_id", "coefficient", "intercept", "n_rows")


def scored(valid: DataFrame, fits: DataFrame | None = None) -> DataFrame:
    """Usable readings with the meter's minute-of-day prediction, raw and rounded."""
    fits = profile_fit(valid) if fits is None else fits
    # One plan: the fits and the scored rows share the merged readings'
    # shuffle; the fit side is made splittable for a hot meter.
    fit_side = split_ready(fits.select("meter_id", "coefficient", "intercept"))
    j = with_minute(valid).join(fit_side, "meter_id")
    pred = F.col("intercept") + F.col("coefficient") * F.col("x")
    return j.select(
        "meter_id", "ts", "value", pred.alias("prediction"), F.round(pred, 3).alias("prediction2")
    )


def fit_errors(moments: DataFrame) -> DataFrame:
    """In-sample mse and r2 of the one-feature least-squares fit, from moments.

    For a least-squares fit with intercept, SSE / n = var_y - cov^2 / var_x,
    so no second pass over the rows is needed.
    """
    fit = ls.simple_ols(moments)
    const_x = F.col("coefficient") == 0
    mse = F.when(const_x, F.col("var_y")).otherwise(
        F.greatest(F.lit(0.0), F.col("var_y") - F.col("cov_xy") * F.col("cov_xy") / F.col("var_x"))
    )
    r2 = F.when(
        F.col("var_y") <= F.lit(ls.CONSTANT_TOLERANCE) * F.greatest(F.col("mean_y") ** 2, F.lit(1e-300)),
        F.lit(None).cast("double"),
    ).otherwise(F.lit(1.0) - F.col("mse") / F.col("var_y"))
    return fit.withColumn("mse", mse).withColumn("r2", r2).withColumn("rmse", F.sqrt("mse"))


def autoregression(valid: DataFrame) -> DataFrame:
    """Per meter least squares of each reading on the previous one, with errors."""
    pairs = lags(valid, 1)
    m = ls.simple_moments(pairs, ["meter_id"], "lag_1", "value")
    return fit_errors(m).select("meter_id", "coefficient", "intercept", "n_rows", "mse", "r2")


def window_fit(valid: DataFrame) -> DataFrame:
    """Minute-of-day fit over each meter's trailing window only."""
    return profile_fit(trailing(valid))


def meter_metrics(valid: DataFrame) -> DataFrame:
    """Per meter n_rows, mse, rmse, r2 of the minute-of-day fit (from residuals)."""
    return ls.error_metrics(scored(valid), ["meter_id"], "value", "prediction")


# Readings further from the usual value than this many times the usual distance are implausible.
IMPLAUSIBLE = 20


def plausibility(valid: DataFrame) -> DataFrame:
    """Usable readings with whether they are of a possible size for their series.

    usual is the median of the series' values in the same quarter hour of the
    day, spread the mean distance from it.  Columns: meter_id, ts, unit,
    value, usual, spread, plausible.
    """
    series = ["meter_id", "unit"]
    rows = valid.select(*series, "ts", "value", F.floor(minute_of_day(F.col("ts")) / 15).alias("quarter"))
    usual = exact_medians(rows, [*series, "quarter"], "value").withColumnRenamed("median", "usual")
    off = F.abs(F.col("value") - F.col("usual"))
    beside = rows.join(split_ready(usual), [*series, "quarter"])
    spread = beside.groupBy(*series).agg(F.avg(off).alias("spread"))
    return beside.join(split_ready(spread), series).select(
        "meter_id", "ts", "unit", "value", "usual", "spread", (off <= IMPLAUSIBLE * F.col("spread")).alias("plausible")
    )


# Percentile estimates use Spark's mergeable quantile sketch; this accuracy
# bounds the rank error far below 1% of a meter's readings.
QUANTILE_ACCURACY = 10_000


def residual_quantiles(valid: DataFrame) -> DataFrame:
    e = F.abs(F.col("value") - F.col("prediction"))
    q = F.percentile_approx(e, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return scored(valid).groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "meter_id", "n_rows", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def value_quantiles(valid: DataFrame) -> DataFrame:
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return valid.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "meter_id", "n_rows", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def meter_labels(meters: DataFrame) -> DataFrame:
    return meters.select(
        "meter_id",
        F.lower(ascii_trim(F.col("kind"))).alias("kind"),
        F.upper(ascii_trim(F.col("meter_code"))).alias("meter_code"),
    )


def energy_by_kind_hour(valid: DataFrame, meters: DataFrame) -> DataFrame:
    j = valid.join(meter_labels(meters).select("meter_id", "kind"), "meter_id", "left")
    return j.groupBy("kind", "unit", hour_start(F.col("ts")).alias("hour_start")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_rows")
    )


def metric_lines(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """'put energy.<kind>.value <epoch> <value> meter=<code> unit=<unit>' per reading."""
    j = valid.join(meter_labels(meters), "meter_id")
    line = F.concat_ws(
        " ",
        F.lit("put"),
        F.concat(F.lit("energy."), F.col("kind"), F.lit(".value")),
        epoch_seconds(F.col("ts")).cast("string"),
        plain_double_text(F.col("value")),
        F.concat(F.lit("meter="), F.col("meter_code")),
        F.concat(F.lit("unit="), F.col("unit")),
    )
    return j.select("meter_id", "ts", line.alias("line"))


# ---- SQL statements of the same results, for checking ---------------------------

MERGED_READINGS_SQL = """
SELECT meter_id, ts, reading_id, received_at, clock, value, unit, status, note
FROM readings
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
"""

USABLE_READINGS_SQL = f"""
WITH merged AS ({MERGED_READINGS_SQL}),
keyed AS (
  SELECT m.*, lower(trim(coalesce(m.unit, mt.unit))) AS ukey
  FROM merged m LEFT JOIN meters mt USING (meter_id)
)
SELECT meter_id, ts, reading_id,
       CASE WHEN ukey = 'w' THEN value / 1000 ELSE value END AS value,
       CASE ukey WHEN 'kw' THEN 'kW' WHEN 'w' THEN 'kW' WHEN 'mw' THEN 'MW' WHEN 'm3/s' THEN 'm3/s' END AS unit
FROM keyed
WHERE value IS NOT NULL AND isfinite(value) AND status IS DISTINCT FROM 'err'
  AND ukey IN ('kw', 'w', 'mw', 'm3/s')
"""

REJECTED_READINGS_SQL = f"""
WITH merged AS ({MERGED_READINGS_SQL}),
keyed AS (
  SELECT m.*, lower(trim(coalesce(m.unit, mt.unit))) AS ukey
  FROM merged m LEFT JOIN meters mt USING (meter_id)
),
checked AS (
  SELECT meter_id, ts, reading_id, value, unit, status,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT isfinite(value) THEN 'non_finite'
         WHEN status = 'err' THEN 'error_status'
         WHEN ukey IS NULL OR ukey NOT IN ('kw', 'w', 'mw', 'm3/s') THEN 'unknown_unit' END AS reason
  FROM keyed
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

READING_MINUTES_SQL = """
SELECT reading_id,
  CASE
    WHEN clock IS NULL THEN NULL
    WHEN contains(clock, ':') THEN
      CASE WHEN regexp_full_match(split_part(clock, ':', 1), '[+-]?[0-9]+')
            AND regexp_full_match(split_part(clock, ':', 2), '[+-]?[0-9]+')
           THEN TRY_CAST(split_part(clock, ':', 1) AS BIGINT) * 60 + TRY_CAST(split_part(clock, ':', 2) AS BIGINT) END
    WHEN regexp_full_match(clock, '[0-9]+') THEN (TRY_CAST(clock AS BIGINT) // 100) * 60 + TRY_CAST(clock AS BIGINT) % 100
  END::INTEGER AS clock_minute,
  ((epoch_us(ts) // 60000000) % 1440)::INTEGER AS ts_minute
FROM (SELECT DISTINCT reading_id, clock, ts FROM readings)
"""

READING_LAGS_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL}),
l AS (
  SELECT meter_id, ts, value,
    lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
    row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
)
SELECT meter_id, ts, value, lag_1, lag_2, lag_3 FROM l WHERE rn > 3
"""

TRAILING_WINDOW_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL})
SELECT meter_id, ts, value, recency::INTEGER AS recency FROM (
  SELECT meter_id, ts, value, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) AS recency FROM v
) WHERE recency <= 96
"""

PROFILE_FIT_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL}),
x AS (SELECT meter_id, value, ((epoch_us(ts) // 60000000) % 1440)::DOUBLE AS x FROM v)
SELECT meter_id,
  CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(x, value) / var_pop(x) END AS coefficient,
  avg(value) - (CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(x, value) / var_pop(x) END) * avg(x) AS intercept,
  count(*) AS n_rows
FROM x GROUP BY meter_id
"""

TRAILING_WINDOW_FIT_SQL = f"""
WITH v AS ({TRAILING_WINDOW_SQL}),
x AS (SELECT meter_id, value, ((epoch_us(ts) // 60000000) % 1440)::DOUBLE AS x FROM v)
SELECT meter_id,
  CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(x, value) / var_pop(x) END AS coefficient,
  avg(value) - (CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(x, value) / var_pop(x) END) * avg(x) AS intercept,
  count(*) AS n_rows
FROM x GROUP BY meter_id
"""

PROFILE_ELASTIC_NET_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL}),
x AS (SELECT meter_id, value, ((epoch_us(ts) // 60000000) % 1440)::DOUBLE AS x FROM v),
m AS (
  SELECT meter_id, count(*) AS n_rows, avg(x) AS mx, avg(value) AS my,
         stddev_pop(x) AS sx, stddev_pop(value) AS sy, covar_pop(x, value) AS c
  FROM x GROUP BY meter_id
),
b AS (
  SELECT *, CASE WHEN sx = 0 OR sy = 0 THEN 0.0
    ELSE sign(c) * greatest(abs(c) / sx - 0.24, 0) / (1 + 0.06 / sy) / sx END AS coefficient
  FROM m
)
SELECT meter_id, coefficient, my - coefficient * mx AS intercept, n_rows FROM b
"""

SCORED_READINGS_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL}),
f AS ({PROFILE_FIT_SQL}),
s AS (
  SELECT v.meter_id, v.ts, v.value,
    f.intercept + f.coefficient * ((epoch_us(v.ts) // 60000000) % 1440)::DOUBLE AS prediction
  FROM v JOIN f USING (meter_id)
)
SELECT meter_id, ts, value, prediction, round(prediction, 3) AS prediction2 FROM s
"""

METER_METRICS_SQL = f"""
WITH s AS ({SCORED_READINGS_SQL})
SELECT meter_id, count(*) AS n_rows,
  avg((value - prediction) ^ 2) AS mse, sqrt(avg((value - prediction) ^ 2)) AS rmse,
  CASE WHEN var_pop(value) = 0 THEN NULL ELSE 1 - avg((value - prediction) ^ 2) / var_pop(value) END AS r2
FROM s GROUP BY meter_id
"""

AUTOREGRESSION_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL}),
p AS (
  SELECT meter_id, value AS y, lag(value) OVER (PARTITION BY meter_id ORDER BY ts) AS x,
         row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS rn
  FROM v
),
f AS (
  SELECT meter_id, count(*) AS n_rows,
    CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(x, y) / var_pop(x) END AS coefficient,
    avg(y) AS my, avg(x) AS mx, var_pop(y) AS vy
  FROM p WHERE rn > 1 GROUP BY meter_id
),
e AS (
  SELECT f.meter_id, avg((p.y - (f.my - f.coefficient * f.mx) - f.coefficient * p.x) ^ 2) AS mse
  FROM p JOIN f USING (meter_id) WHERE p.rn > 1 GROUP BY f.meter_id
)
SELECT f.meter_id, f.coefficient, f.my - f.coefficient * f.mx AS intercept, f.n_rows, e.mse,
  CASE WHEN f.vy = 0 THEN NULL ELSE 1 - e.mse / f.vy END AS r2
FROM f JOIN e USING (meter_id)
"""

ENERGY_BY_KIND_HOUR_SQL = f"""
WITH v AS ({USABLE_READINGS_SQL})
SELECT lower(trim(m.kind)) AS kind, v.unit,
  to_timestamp((epoch_us(v.ts) // 3600000000) * 3600) AS hour_start,
  sum(v.value) AS total, count(*) AS n_rows
FROM v LEFT JOIN meters m USING (meter_id)
GROUP BY ALL
"""
