"""Ordered per-key sequences without one task per key.

A window partitioned only by a series key (a meter, a user, an uploaded
file) sends the whole series to one task; one meter may hold a third of all
rows.  These operators partition by (key, block) instead, where the block is
a coarse, order-preserving bucket of the first ordering column (a day of
time, a range of line numbers).  The little that crosses block borders (the
last few rows of each block, or one row count per block) is carried over
through small per-block tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_small(big: DataFrame, small: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join a small per-(key, block) table onto the rows, null keys matching.

    The small table's join columns are renamed first, so tables derived
    from the same rows never collide.
    """
    renamed = small.select(
        *[F.col(c).alias(f"_s_{c}") for c in cols], *[c for c in small.columns if c not in cols]
    )
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols])
    return big.join(renamed, on, how).drop(*[f"_s_{c}" for c in cols])


def lag_values(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    block: Column,
    value: str,
    n: int,
    prefix: str = "lag_",
    complete_only: bool = True,
) -> DataFrame:
    """Adds `<prefix>1..n`: `value` of the 1st..n-th earlier row of the key.

    `order` sorts rows within a key; `block` must be non-decreasing along
    that order (for example the day of the time column), with a null block
    sorting last.  Lags count rows,
    not time.  With complete_only, rows with fewer than n earlier rows are
    dropped.  Null keys form one series.
    """
    bk = "_blk"
    d = df.withColumn(bk, block)
    part = Window.partitionBy(*keys, bk)
    w_in = part.orderBy(*order)
    d1 = d.withColumn("_rn", F.row_number().over(w_in)).withColumn(
        "_cnt", F.count(F.lit(1)).over(part)
    )
    for i in range(1, n + 1):
        d1 = d1.withColumn(f"_in{i}", F.lag(value, i).over(w_in))

    # Tails: the last n rows of every block.  The n rows before a block are
    # always among the tails of earlier blocks.
    tails = d1.filter(F.col("_cnt") - F.col("_rn") < n).select(*keys, bk, "_rn", "_cnt", value)
    w_t = Window.partitionBy(*keys).orderBy(F.col(bk).asc_nulls_last(), "_rn")
    t = tails
    for i in range(1, n + 1):
        t = t.withColumn(f"_c{i}", F.lag(value, i).over(w_t))
    t = t.withColumn("_before", F.row_number().over(w_t) - 1)
    carry = t.filter(F.col("_rn") == F.greatest(F.lit(1), F.col("_cnt") - n + 1)).select(
        *keys, bk, "_before", *[f"_c{i}" for i in range(1, n + 1)]
    )

    heads = d1.filter(F.col("_rn") <= n)
    hj = _join_small(heads, carry, [*keys, bk], "left")
    head_cols = []
    for i in range(1, n + 1):
        e = F.when(F.col("_rn") > i, F.col(f"_in{i}"))
        for r in range(1, i + 1):
            e = e.when(F.col("_rn") == r, F.col(f"_c{i - r + 1}"))
        head_cols.append(e.alias(f"{prefix}{i}"))
    head_out = hj.select(
        *df.columns,
        *head_cols,
        (F.col("_rn") - 1 + F.coalesce(F.col("_before"), F.lit(0))).alias("_earlier"),
    )
    rest = d1.filter(F.col("_rn") > n).select(
        *df.columns,
        *[F.col(f"_in{i}").alias(f"{prefix}{i}") for i in range(1, n + 1)],
        F.lit(n).cast("long").alias("_earlier"),
    )
    out = head_out.unionByName(rest)
    if complete_only:
        out = out.filter(F.col("_earlier") >= n)
    return out.drop("_earlier")


def row_numbers(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    block: Column,
    name: str = "row_index",
) -> DataFrame:
    """Adds the exact 1-based position of every row within its key.

    Rows are numbered inside (key, block) partitions; each block's offset is
    a running sum over the small table of per-block counts.
    """
    bk = "_blk"
    d = df.withColumn(bk, block)
    d1 = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, bk).orderBy(*order)))
    counts = d.groupBy(*keys, bk).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(bk).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    j = _join_small(d1, offsets, [*keys, bk])
    return j.select(*df.columns, (F.col("_rn") + F.col("_off")).alias(name))


def block_sizes(df: DataFrame, keys: list[str], block: Column) -> DataFrame:
    """Row count per (key, block): keys..., _blk, _n."""
    return df.withColumn("_blk", block).groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))


def last_rows(
    df: DataFrame,
    keys: list[str],
    latest_first: list[Column],
    block: Column,
    limit: Column,
    name: str = "recency",
) -> DataFrame:
    """Keeps the last `limit` rows of every key (limit may differ per key).

    `latest_first` sorts a key's rows from the last to the first; `block`
    must be non-decreasing along the ascending order.  recency is 1 for the
    last row.  Whole blocks beyond the limit are cut using per-block counts,
    and ranks are computed only inside the remaining blocks.
    """
    bk = "_blk"
    d = df.withColumn(bk, block).withColumn("_lim", limit)
    counts = d.groupBy(*keys, bk).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(bk).desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = counts.withColumn("_after", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    j = _join_small(d, after, [*keys, bk]).filter(F.col("_after") < F.col("_lim"))
    ranked = j.withColumn(
        "_rr", F.row_number().over(Window.partitionBy(*keys, bk).orderBy(*latest_first))
    ).withColumn(name, (F.col("_after") + F.col("_rr")).cast("int"))
    return ranked.filter(F.col(name) <= F.col("_lim")).drop(bk, "_lim", "_after", "_rr")


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    payload: list[str],
    block_seconds: int = 86400,
    prefix: str = "",
) -> DataFrame:
    """For every left row, the latest right row of the same key with
    right_time <= left_time (ties: larger right_tiebreak).

    Adds the payload columns (prefixed), null when there is none.  Rows are
    processed in (key, time block) partitions; the last right row of every
    block is carried forward through a small per-block table, so a key with
    many rows never lands in one task and no pairs are formed.
    """
    pay_t = right.select(F.struct(*[F.col(c) for c in payload]).alias("p")).schema["p"].dataType
    row_t = left.select(F.struct(*[F.col(c) for c in left.columns]).alias("r")).schema["r"].dataType
    tb_t = right.schema[right_tiebreak].dataType
    lsel = left.select(
        *keys,
        F.col(left_time).cast("timestamp").alias("_t"),
        F.lit(1).alias("_tag"),
        F.lit(None).cast(tb_t).alias("_tb"),
        F.lit(None).cast(pay_t).alias("_pay"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
    )
    rsel = right.select(
        *keys,
        F.col(right_time).cast("timestamp").alias("_t"),
        F.lit(0).alias("_tag"),
        F.col(right_tiebreak).alias("_tb"),
        F.struct(*[F.col(c) for c in payload]).alias("_pay"),
        F.lit(None).cast(row_t).alias("_row"),
    )
    u = rsel.unionByName(lsel).withColumn(
        "_blk", F.floor(F.unix_micros("_t") / F.lit(block_seconds * 1_000_000))
    )
    order = [F.col("_t").asc_nulls_first(), "_tag", F.col("_tb").asc_nulls_first()]
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    u1 = u.withColumn("_run", F.last("_pay", ignorenulls=True).over(w_in))
    per_block = (
        u.filter(F.col("_tag") == 0)
        .groupBy(*keys, "_blk")
        .agg(F.max_by("_pay", F.struct("_t", "_tb")).alias("_bl"))
        .withColumn("_m", F.lit(1))
    )
    markers = (
        u.filter(F.col("_tag") == 1)
        .groupBy(*keys, "_blk")
        .agg(F.lit(None).cast(pay_t).alias("_bl"))
        .withColumn("_m", F.lit(0))
    )
    w_c = Window.partitionBy(*keys).orderBy(F.col("_blk").asc_nulls_first(), "_m").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        per_block.unionByName(markers)
        .withColumn("_carry", F.last("_bl", ignorenulls=True).over(w_c))
        .filter(F.col("_m") == 0)
        .select(*keys, "_blk", "_carry")
    )
    lrows = u1.filter(F.col("_tag") == 1)
    j = _join_small(lrows, carry, [*keys, "_blk"], "left")
    found = F.coalesce(F.col("_run"), F.col("_carry"))
    return j.select(
        *[F.col("_row")[c].alias(c) for c in left.columns],
        *[found[c].alias(prefix + c) for c in payload],
    )
