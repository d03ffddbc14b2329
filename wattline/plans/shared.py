"""The service's jobs applied to the shared line-item and events tables.

These run the same operators on generic business tables: a one-feature
price model over all line items, the store's daily sum query over events,
and lag features and trailing windows per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import ascii_trim, is_finite
from wattline.operators import least_squares as ls
from wattline.operators.sequences import lag_values


def usable_lines(lineitem: DataFrame) -> DataFrame:
    return lineitem.filter(is_finite(F.col("l_extendedprice")) & is_finite(F.col("l_quantity")))


def price_fit(lineitem: DataFrame) -> DataFrame:
    """Least squares of l_extendedprice on l_quantity with its in-sample errors.

    One pass: global moments, then the closed form of slope, intercept,
    mse (var_y - cov^2/var_x) and r2.
    """
    from wattline.plans.readings import fit_errors

    m = ls.simple_moments(usable_lines(lineitem), [], "l_quantity", "l_extendedprice")
    return fit_errors(m).select("coefficient", "intercept", "n_rows", "mse", "r2")


def price_fit_mllib(lineitem: DataFrame) -> DataFrame:
    """The same fit with MLlib's LinearRegression, as the form's jobs run it.

    MLlib aggregates the normal equations over all partitions and solves
    the tiny system on the driver; its training summary supplies the
    in-sample errors.  Returns the one-row fit report as a DataFrame.
    """
    from pyspark.sql import types as T

    from wattline import forecast

    rows = usable_lines(lineitem).select(
        F.col("l_extendedprice").alias("label"), F.array(F.col("l_quantity")).alias("features")
    )
    model = forecast.fit(rows, 1)
    summ = model.summary
    r2 = summ.r2
    schema = T.StructType([
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ])
    row = (
        float(model.coefficients[0]),
        float(model.intercept),
        int(summ.numInstances),
        float(summ.meanSquaredError),
        None if r2 is None or r2 != r2 else float(r2),
    )
    return lineitem.sparkSession.createDataFrame([row], schema)


def price_scored(lineitem: DataFrame) -> DataFrame:
    """Every usable line with its price and rounded predicted price.

    Training is one aggregation pass whose single result row (two numbers)
    is brought back like a fitted model; scoring is then a narrow map over
    the table with the coefficients as literals.
    """
    fit = price_fit(lineitem).select("coefficient", "intercept").first()
    rows = usable_lines(lineitem)
    pred = F.lit(fit["intercept"]) + F.lit(fit["coefficient"]) * F.col("l_quantity")
    return rows.select(
        "l_orderkey",
        "l_linenumber",
        F.col("l_extendedprice").alias("label"),
        F.round(pred, 3).alias("prediction2"),
    )


def daily_sum(events: DataFrame, event_type: str, start: dt.datetime) -> DataFrame:
    """Sum of value per calendar day for one event type from `start`."""
    e = events.filter(
        (F.lower(ascii_trim(F.col("event_type"))) == event_type.lower())
        & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    )
    return e.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_rows")
    )


def _event_order():
    return [F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last(), F.col("value").asc_nulls_last()]


def event_lags(events: DataFrame, n: int = 3) -> DataFrame:
    """Every event with its user's n previous values; rows sort by ts, event_id
    and value, nulls last, and a null user is one user."""
    e = events.select("event_id", "user_id", "ts", "value")
    block = F.unix_date(F.to_date("ts"))
    return lag_values(e, ["user_id"], _event_order(), block, "value", n)


def event_window(events: DataFrame, n: int = 10) -> DataFrame:
    """Each user's last n events; the constant limit is applied before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("ts").desc_nulls_first(), F.col("event_id").desc_nulls_first(), F.col("value").desc_nulls_first()
    )
    return (
        events.select("event_id", "user_id", "ts", "value")
        .withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= n)
    )


# ---- SQL statements of the same results, for checking ---------------------------

PRICE_FIT_SQL = """
WITH l AS (
  SELECT l_quantity AS x, l_extendedprice AS y FROM lineitem
  WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND isfinite(l_quantity) AND isfinite(l_extendedprice)
),
f AS (
  SELECT count(*) AS n_rows, avg(x) AS mx, avg(y) AS my, var_pop(y) AS vy,
    CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(x, y) / var_pop(x) END AS coefficient
  FROM l
),
e AS (SELECT avg((l.y - (f.my - f.coefficient * f.mx) - f.coefficient * l.x) ^ 2) AS mse FROM l, f)
SELECT coefficient, my - coefficient * mx AS intercept, n_rows, mse,
  CASE WHEN vy = 0 THEN NULL ELSE 1 - mse / vy END AS r2
FROM f, e
"""

PRICE_SCORED_SQL = f"""
WITH f AS ({PRICE_FIT_SQL})
SELECT l_orderkey, l_linenumber, l_extendedprice AS label,
  round(f.intercept + f.coefficient * l_quantity, 3) AS prediction2
FROM lineitem, f
WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND isfinite(l_quantity) AND isfinite(l_extendedprice)
"""

EVENTS_DAILY_SUM_SQL = """
SELECT CAST(ts AS DATE) AS day, sum(value) AS total, count(*) AS n_rows
FROM events
WHERE lower(trim(event_type)) = 'purchase' AND ts >= TIMESTAMP '2024-01-08 00:00:00'
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1
"""

EVENTS_LAGS_SQL = """
WITH l AS (
  SELECT event_id, user_id, ts, value,
    lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
    row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST, value NULLS LAST)
)
SELECT event_id, user_id, ts, value, lag_1, lag_2, lag_3 FROM l WHERE rn > 3
"""

EVENTS_WINDOW_SQL = """
SELECT event_id, user_id, ts, value, recency::INTEGER AS recency FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, event_id DESC NULLS FIRST, value DESC NULLS FIRST) AS recency
  FROM events
) WHERE recency <= 10
"""
