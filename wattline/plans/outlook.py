"""Forecasts of meter series: a regular grid, the next day, and a backtest.

Readings are first reduced to quarter hours or days, by aggregations that
combine before the shuffle.  What follows works on these short tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators import least_squares as ls
from wattline.plans.readings import day_block, with_minute

SLOT_MICROS = 900_000_000
DAY_SLOTS = 96
# Gaps of up to this many quarter hours are filled.
LONGEST_GAP = 4

SERIES = ["meter_id", "unit"]


def slot_start(slot: Column) -> Column:
    return F.timestamp_micros(slot * SLOT_MICROS)


def quarter_hours(valid: DataFrame) -> DataFrame:
    """Mean reading of every quarter hour per meter and unit, short gaps filled.

    Columns: meter_id, unit, slot (number of the quarter hour since 1970),
    value, n_rows, filled.  Gaps of up to LONGEST_GAP slots lie on the line
    between their neighbours; longer ones have no rows.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(SLOT_MICROS))
    seen = valid.groupBy(*SERIES, slot.alias("slot")).agg(F.avg("value").alias("value"), F.count("*").alias("n_rows"))
    # Every day is ordered by itself, with the start of the next day added.
    day = F.floor(F.col("slot") / DAY_SLOTS)
    near = F.col("slot") % DAY_SLOTS <= LONGEST_GAP
    days = seen.withColumn("day", F.explode(F.when(near, F.array(day - 1, day)).otherwise(F.array(day))))
    following = F.lead(F.struct("slot", "value")).over(Window.partitionBy(*SERIES, "day").orderBy("slot"))
    pairs = days.withColumn("next", following).where(F.col("day") == day)
    steps = F.col("next.slot") - F.col("slot")
    last = F.when(steps <= LONGEST_GAP + 1, steps - 1).otherwise(0)
    rows = pairs.withColumn("steps", steps).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    filled = F.col("i") > 0
    between = F.col("value") + (F.col("next.value") - F.col("value")) * F.col("i") / F.col("steps")
    return rows.select(
        *SERIES,
        (F.col("slot") + F.col("i")).alias("slot"),
        F.when(filled, between).otherwise(F.col("value")).alias("value"),
        F.when(filled, 0).otherwise(F.col("n_rows")).alias("n_rows"),
        filled.alias("filled"),
    )


def with_day_before(grid: DataFrame) -> DataFrame:
    """Every slot's value y beside x, the value 24 hours earlier; either may be null.

    Slots up to one day beyond a series' end have x only.
    """
    now = grid.select(*SERIES, "slot", F.col("value").alias("y"), F.lit(None).cast("double").alias("x"))
    later = grid.select(*SERIES, (F.col("slot") + DAY_SLOTS).alias("slot"), F.lit(None).cast("double").alias("y"), F.col("value").alias("x"))
    return now.unionByName(later).groupBy(*SERIES, "slot").agg(F.max("y").alias("y"), F.max("x").alias("x"))


def day_before_fits(pairs: DataFrame) -> DataFrame:
    """Least squares of each value on the one 24 hours earlier, per series.

    Columns: meter_id, unit, coefficient, intercept, n_rows, last_slot.
    """
    moments = ls.simple_moments(pairs.where("x IS NOT NULL AND y IS NOT NULL"), SERIES, "x", "y")
    ends = pairs.where("y IS NOT NULL").groupBy(*SERIES).agg(F.max("slot").alias("last_slot"))
    return ls.simple_ols(moments).join(ends, SERIES).select(*SERIES, "coefficient", "intercept", "n_rows", "last_slot")


def next_day(pairs: DataFrame, fits: DataFrame) -> DataFrame:
    """Forecast of the day that follows each series' last quarter hour.

    A quarter hour whose value a day earlier is missing has no forecast.
    """
    ahead = pairs.where("x IS NOT NULL AND y IS NULL").join(fits, SERIES).where("slot > last_slot")
    prediction = F.col("intercept") + F.col("coefficient") * F.col("x")
    return ahead.select(
        *SERIES, slot_start(F.col("slot")).alias("slot_start"), prediction.alias("prediction"), F.round(prediction, 3).alias("prediction2")
    )


def backtest(valid: DataFrame) -> DataFrame:
    """Errors of each meter's minute-of-day model on every day, fitted to earlier days only.

    Readings are reduced to moments per meter and day; a running sum of these
    gives each day's model, and the day's own moments give its errors.
    """
    days = ls.simple_moments(with_minute(valid).withColumn("day", day_block(F.col("ts"))), ["meter_id", "day"], "x", "value")
    by_day = Window.partitionBy("meter_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Means are taken relative to the first day's, so that sums stay small.
    u, v, n = F.col("u"), F.col("v"), F.col("n_rows")
    days = days.withColumn("u", F.col("mean_x") - F.first("mean_x").over(by_day))
    days = days.withColumn("v", F.col("mean_y") - F.first("mean_y").over(by_day))
    past = days.select(
        "*",
        F.sum(n).over(earlier).alias("n_train"),
        F.sum(n * u).over(earlier).alias("sum_u"),
        F.sum(n * v).over(earlier).alias("sum_v"),
        F.sum(n * (F.col("var_x") + u * u)).over(earlier).alias("sum_uu"),
        F.sum(n * (F.col("cov_xy") + u * v)).over(earlier).alias("sum_uv"),
    ).where("n_train IS NOT NULL")
    mean_u, mean_v = F.col("sum_u") / F.col("n_train"), F.col("sum_v") / F.col("n_train")
    spread = F.col("sum_uu") / F.col("n_train") - mean_u * mean_u
    # Minutes are whole numbers: any real spread is far above rounding errors.
    slope = F.when(spread > 1e-8, (F.col("sum_uv") / F.col("n_train") - mean_u * mean_v) / spread).otherwise(0.0)
    fitted = past.withColumn("slope", slope).withColumn("offset", (v - mean_v) - F.col("slope") * (u - mean_u))
    b = F.col("slope")
    mse = F.col("var_y") - 2 * b * F.col("cov_xy") + b * b * F.col("var_x") + F.col("offset") * F.col("offset")
    constant = F.col("var_y") <= F.lit(ls.CONSTANT_TOLERANCE) * F.col("mean_y") * F.col("mean_y")
    return fitted.withColumn("mse", F.greatest(mse, F.lit(0.0))).select(
        "meter_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "n_train",
        n.alias("n_test"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(~constant, 1 - F.col("mse") / F.col("var_y")).alias("r2"),
    )
