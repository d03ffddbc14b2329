"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch finds two values around the median, this share of the rows apart
# from it; its own rank error is ten times smaller.
MARGIN = 0.001


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """keys..., median: the middle value, or the mean of the middle two.

    A mergeable sketch gives two values that surround the median.  Only the
    few rows between them are gathered, and counted on from the rows below.
    `value` is a finite double; keys are never null.
    """
    sketch = F.percentile_approx(value, [0.5 - MARGIN, 0.5 + MARGIN], int(10 / MARGIN))
    bounds = df.groupBy(*keys).agg(sketch.alias("_b"), F.count(value).alias("_n"))
    v, low, high = F.col(value), F.col("_b")[0], F.col("_b")[1]
    near = df.select(*keys, value).join(bounds, keys).where(v <= high)
    # Equal values are gathered once, with their number.
    near = near.groupBy(*keys, F.when(v >= low, v).alias("_v")).agg(F.count("*").alias("_c"), F.first("_n").alias("_n"))
    runs = near.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_v", "_c")))).alias("_runs"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_c")).otherwise(0)).alias("_below"),
        F.first("_n").alias("_n"),
    )

    def ranked(rank):
        """The value of a rank, from 1: each run says how many rows end before it."""
        start = F.struct(F.col("_below").alias("end"), F.lit(None).cast("double").alias("found"))
        step = lambda s, r: F.struct(
            (s["end"] + r["_c"]).alias("end"), F.when((s["end"] < rank) & (rank <= s["end"] + r["_c"]), r["_v"]).otherwise(s["found"]).alias("found")
        )
        return F.aggregate("_runs", start, step)["found"]

    middle = (ranked(F.floor((F.col("_n") + 1) / 2)) + ranked(F.floor(F.col("_n") / 2) + 1)) / 2
    return runs.select(*keys, middle.alias("median"))
