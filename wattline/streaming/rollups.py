"""Hourly, daily and monthly totals of store points, kept current as points arrive.

A point may be sent again with another value, which also takes back an
earlier minimum or maximum.  So the points are kept as a change log by day,
and a micro-batch works out anew just the hours its points fall in, then the
days from their hours and the months from their days.  Long spans are then
summed from a few totals instead of single points.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.numbers import ascii_trim
from wattline.plans.metric_store import series_tags
from wattline.plans.readings import day_block, hour_start
from wattline.streaming import changelog as cl

TOTALS = ["total", "n_points", "min_value", "max_value"]


def day_start(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 86400) * 86400)


def month_start(ts: Column) -> Column:
    """Start of the UTC month holding an instant, independent of the session zone."""
    date = F.date_from_unix_date(day_block(ts).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(date, "month")).cast("long") * 86400)


def month_number(ts: Column) -> Column:
    """Months since year 0, to find a month's files by."""
    date = F.date_from_unix_date(day_block(ts).cast("int"))
    return F.year(date) * 12 + F.month(date) - 1


LEVELS = {"hour": hour_start, "day": day_start, "month": month_start}


# Of the points of one series and time, the one with the largest version counts.
VERSION = ["received_at", "point_id"]


def _pruned(log: DataFrame, by: str, touched: DataFrame) -> DataFrame:
    """The log's rows whose `by` occurs in `touched`, a number per day or month of the calendar."""
    return log.where(F.col(by).isin([r[0] for r in touched.select(by).distinct().collect()]))


def _points(log: DataFrame) -> DataFrame:
    """Current points as totals of one value each."""
    value = F.col("value")
    return cl.current(log, ["metric", "series", "ts"], ["value"], VERSION).select(
        "metric", F.col("ts").alias("bucket_start"), value.alias("total"), F.lit(1).cast("long").alias("n_points"), value.alias("min_value"), value.alias("max_value")
    )


def _add_up(parts: DataFrame, *by: Column | str) -> DataFrame:
    return parts.groupBy(*by).agg(
        F.sum("total").alias("total"), F.sum("n_points").alias("n_points"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")
    )


def start_rollups(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, levels: Iterable[str] = LEVELS) -> StreamingQuery:
    """Keep totals per metric and hour, day and month below `root`.

    Progress is in `checkpoint`; a batch that was cut short replaces its own
    output when it runs again.  `levels` are the first of LEVELS that are wanted.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select(
            F.lower(ascii_trim(F.col("metric"))).alias("metric"), series_tags(F.col("tags")).alias("series"), "ts", *VERSION, "value",
            (F.col("value").isNull() | F.isnan("value")).alias("deleted"), day_block(F.col("ts")).cast("int").alias("day"),
        )
        cl.write_batch(arrived, f"{root}/points", batch_id, by="day")
        days = [r.day for r in arrived.select("day").distinct().collect()]  # days of the calendar
        points = cl.read_log(spark, f"{root}/points", arrived.schema, "day", days)
        hour = hour_start(F.col("ts")).alias("bucket_start")
        touched = points.where(F.col("batch") == batch_id).select("metric", hour, "day", month_number(F.col("ts")).alias("month")).distinct().persist()
        try:
            lower = _points(points)
            for level in levels:
                bucket = LEVELS[level](F.col("bucket_start")).alias("bucket_start")
                buckets = touched.select("metric", bucket, "month").distinct()
                now = buckets.join(_add_up(lower, "metric", bucket), ["metric", "bucket_start"], "left")
                cl.write_batch(now.withColumn("deleted", F.col("n_points").isNull()), f"{root}/{level}", batch_id, by="month")
                lower = cl.current(_pruned(_level_log(spark, root, level), "month", touched), ["metric", "bucket_start"], TOTALS)
        finally:
            touched.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def _level_log(spark: SparkSession, root: str, level: str) -> DataFrame:
    return cl.read_log(spark, f"{root}/{level}", _TOTALS_SCHEMA)


def level_table(spark: SparkSession, root: str, level: str) -> DataFrame:
    """The current totals of every bucket of one level: metric, bucket_start and TOTALS."""
    return cl.current(_level_log(spark, root, level), ["metric", "bucket_start"], TOTALS)


def rollups_table(spark: SparkSession, root: str) -> DataFrame:
    """metric, level, bucket_start, total, n_points, min_value, max_value of every bucket with a value."""
    tables = [
        level_table(spark, root, level).select("metric", F.lit(level).alias("level"), "bucket_start", *TOTALS)
        for level in LEVELS
    ]
    return tables[0].union(tables[1]).union(tables[2])


def sum_since(spark: SparkSession, root: str, metric: str, start: dt.datetime) -> DataFrame:
    """One row with the metric's totals from `start` on.

    Whole months, days and hours come from their totals; points are read only
    for the rest of the hour that `start` lies in.
    """
    start = start.astimezone(dt.timezone.utc)
    hour = start + (dt.datetime.min - start.replace(tzinfo=None)) % dt.timedelta(hours=1)
    day = hour + (dt.datetime.min - hour.replace(tzinfo=None)) % dt.timedelta(days=1)
    month = day if day.day == 1 else (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    points = spark.read.parquet(f"{root}/points").where(F.col("day") == (start.date() - dt.date(1970, 1, 1)).days)
    parts = _points(points).where((F.col("bucket_start") >= F.lit(start)) & (F.col("bucket_start") < F.lit(hour)))
    for level, a, b in (("hour", hour, day), ("day", day, month), ("month", month, None)):
        log = spark.read.parquet(f"{root}/{level}").where(F.col("month") >= a.year * 12 + a.month - 1).where(F.col("bucket_start") >= F.lit(a))
        log = log if b is None else log.where((F.col("month") <= b.year * 12 + b.month - 1) & (F.col("bucket_start") < F.lit(b)))
        parts = parts.unionByName(cl.current(log, ["metric", "bucket_start"], TOTALS))
    return _add_up(parts.where(F.col("metric") == metric.strip().lower()))
