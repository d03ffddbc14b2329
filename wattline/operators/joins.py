"""Joining a large table with a per-key table (at most one row per key).

Per-key tables (one row per upload, per meter, per fit) are usually small
next to the rows they describe, but nothing guarantees it: at scale there
can be millions of uploads or meters.  `keyed_join` therefore broadcasts the
per-key side only when a measured upper bound of its size is within the
session's broadcast threshold.  Beyond it the per-key side is written to
the shared checkpoint folder and the join is a shuffle join, in which a hot
key (one upload or meter holding a large share of all rows) is cut into
chunks by adaptive execution's skew-join splitting; the session settings of
`wattline.session` force it on even where a later aggregation reuses the
join's partitioning.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's default broadcast threshold, used when the session does not set one.
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}

# Bytes charged per value of a fixed-width type, and per variable-width value
# on top of its content (an UnsafeRow slot plus offset and length).
SLOT_BYTES = 8
VARIABLE_OVERHEAD = 16


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is off)."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if text is None:
        return DEFAULT_BROADCAST_BYTES
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", str(text))
    if not m or m.group(2).lower() not in _UNITS:
        return DEFAULT_BROADCAST_BYTES
    n = int(m.group(1)) * _UNITS[m.group(2).lower()]
    return max(n, 0)


def _value_bytes(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.lit(VARIABLE_OVERHEAD) + F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(dt, T.ArrayType):
        each = F.aggregate(c, F.lit(0).cast("long"), lambda acc, e: acc + _value_bytes(e, dt.elementType))
        return F.lit(VARIABLE_OVERHEAD) + F.coalesce(each, F.lit(0))
    if isinstance(dt, T.MapType):
        keys = _value_bytes(F.map_keys(c), T.ArrayType(dt.keyType))
        vals = _value_bytes(F.map_values(c), T.ArrayType(dt.valueType))
        return F.coalesce(keys + vals, F.lit(VARIABLE_OVERHEAD))
    if isinstance(dt, T.StructType):
        total = F.lit(VARIABLE_OVERHEAD).cast("long")
        for f in dt.fields:
            total = total + _value_bytes(c[f.name], f.dataType)
        return F.coalesce(total, F.lit(VARIABLE_OVERHEAD))
    return F.lit(SLOT_BYTES)


def row_bytes(schema: T.StructType) -> Column:
    """An upper bound of a row's in-memory size, as a column expression."""
    total = F.lit(SLOT_BYTES).cast("long")
    for f in schema.fields:
        total = total + _value_bytes(F.col(f"`{f.name}`"), f.dataType)
    return total


def measured_bytes(df: DataFrame) -> int:
    """Total bytes of `df` by `row_bytes`: one aggregation job over `df`.

    Call it on a table that is cheap to evaluate (a base table or a
    materialised result), not on a plan that re-reads a large input.
    """
    r = df.select(row_bytes(df.schema).alias("b")).agg(F.sum("b").alias("b")).first()
    return int(r["b"] or 0)


def fits_broadcast(spark, nbytes: int | None) -> bool:
    """True when a side of `nbytes` (measured) may be broadcast."""
    limit = broadcast_limit(spark)
    return nbytes is not None and limit > 0 and nbytes <= limit


def keyed_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    small_bytes: int | None = None,
) -> DataFrame:
    """Join `big` with the per-key table `small` on `on`.

    small_bytes is a measured upper bound of `small`'s size (see
    `measured_bytes`; callers can bound a per-key table by the base table
    its keys come from).  Without one, `small` is measured here.  `how` is
    one of inner, left, left_semi, left_anti, with `big` on the left.
    """
    if small_bytes is None:
        small_bytes = measured_bytes(small)
    if fits_broadcast(big.sparkSession, small_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(_written(small), on, how)


def _written(small: DataFrame) -> DataFrame:
    """`small` written once to the shared checkpoint folder and read back.

    Adaptive execution splits a hot key's partition only when both sides of
    the join are plain shuffles.  A per-key table built by joins of other
    per-key tables arrives already partitioned and would block the split;
    read back from Parquet it is shuffled like the large side.  Writing it
    also cuts its lineage, so a lost executor never recomputes its inputs.
    """
    from wattline.session import work_dir

    spark = small.sparkSession
    path = work_dir(spark, "keyed")
    small.write.parquet(path)
    return spark.read.parquet(path)


def split_ready(small: DataFrame) -> DataFrame:
    """A per-key table redistributed so a join with it can split hot keys.

    Adaptive execution splits a skewed join partition only when both sides
    reach the join through their own hash shuffle.  A per-key table that
    comes straight out of an aggregation on the join key does not; after
    this cheap round-robin redistribution (the table has one row per key)
    the join shuffles it again, and adaptive execution may still turn the
    join into a broadcast at run time when the table proves small.  Use it
    where the per-key table is computed in the same plan as the rows.
    """
    return small.repartition(small.sparkSession.sparkContext.defaultParallelism)
