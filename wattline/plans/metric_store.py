"""Time-series store points: put-line export, hourly sums and series counts.

A series is a metric with its tags sorted by code point.  The store keeps
one point per series and timestamp (the latest arrival), and its sum query
adds the kept points of all series per time bucket without interpolation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import ascii_trim
from wattline.functions.text import plain_double_text
from wattline.plans.readings import epoch_seconds, hour_start


def series_tags(tags: Column) -> Column:
    """Tags sorted by code point (UTF-8 byte order), repeats kept."""
    return F.array_sort(tags)


def put_lines(points: DataFrame) -> DataFrame:
    """'put <metric> <epoch seconds> <value> <sorted tags...>' per point with a value."""
    p = points.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    head = F.concat_ws(
        " ",
        F.lit("put"),
        ascii_trim(F.col("metric")),
        epoch_seconds(F.col("ts")).cast("string"),
        plain_double_text(F.col("value")),
    )
    tags = F.array_join(series_tags(F.col("tags")), " ")
    line = F.when(F.size("tags") > 0, F.concat(head, F.lit(" "), tags)).otherwise(head)
    return p.select("point_id", line.alias("line"))


def kept_points(points: DataFrame, metric: str, start: dt.datetime) -> DataFrame:
    """Points of one metric from `start`, one per series and ts (latest arrival)."""
    sel = points.filter(
        (F.lower(ascii_trim(F.col("metric"))) == metric.lower()) & (F.col("ts") >= F.lit(start))
    ).withColumn("series", series_tags(F.col("tags")))
    pick = F.max_by(F.col("value"), F.struct("received_at", "point_id"))
    return sel.groupBy("series", "ts").agg(pick.alias("value"))


def hourly_sum(points: DataFrame, metric: str, start: dt.datetime) -> DataFrame:
    """Sum of one metric across its series per UTC hour from `start`."""
    k = kept_points(points, metric, start).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return k.groupBy(hour_start(F.col("ts")).alias("bucket_start")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_points")
    )


def series_per_day(points: DataFrame) -> DataFrame:
    """Distinct series and points per (metric, UTC day).

    Two grouped aggregations: first to one row per (metric, day, series),
    then counting those rows.  Both combine on the map side, so the number
    of points per day never reaches a single task.
    """
    p = points.select(
        F.lower(ascii_trim(F.col("metric"))).alias("metric"),
        F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day"),
        series_tags(F.col("tags")).alias("series"),
    )
    per_series = p.groupBy("metric", "day", "series").agg(F.count(F.lit(1)).alias("n"))
    return per_series.groupBy("metric", "day").agg(
        F.count(F.lit(1)).alias("series"), F.sum("n").alias("n_points")
    )


# ---- SQL statements of the same results, for checking ---------------------------

PV_HOURLY_SUM_SQL = """
WITH p AS (
  SELECT list_sort(tags) AS series, ts, value, received_at, point_id FROM metric_points
  WHERE lower(trim(metric)) = 'energy.pv.power' AND ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
),
k AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY series, ts ORDER BY received_at DESC, point_id DESC) = 1
)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS bucket_start, sum(value) AS total, count(*) AS n_points
FROM k WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1
"""

SERIES_PER_DAY_SQL = """
SELECT lower(trim(metric)) AS metric, CAST(to_timestamp((epoch_us(ts) // 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT list_sort(tags)) AS series, count(*) AS n_points
FROM metric_points GROUP BY 1, 2
"""
