"""Access to the service's Parquet tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

TABLES = (
    "meters",
    "readings",
    "uploads",
    "upload_lines",
    "saved_models",
    "metric_points",
    "lineitem",
    "events",
)


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session's parallelism.

    A Parquet row group is never split, so one large row group (or a single
    small file) is read by one task, and every row-wise step fused into the
    scan's stage (tokenizing, parsing, partial aggregation) would run on one
    core.  Such an input holds at most (splits x the largest split) bytes, so
    its round-robin redistribution is a small shuffle; a well-split input is
    returned unchanged.  Column pruning and filters still reach the scan.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


# Tables whose rows carry heavy row-wise work (every line is tokenized by a
# regular expression and its cells parsed).  For the others a round-robin
# redistribution, which sorts its input to stay deterministic on retry,
# costs more than the row-wise work it would spread.
SPREAD_TABLES = ("upload_lines",)


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read table `name` from `<base_dir>/<name>.parquet`.

    spread: pass the scan through `spread_scan` (default: for SPREAD_TABLES).
    Column pruning and filters of later steps reach the Parquet scan.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if spread is None:
        spread = name in SPREAD_TABLES
    return spread_scan(df) if spread else df


class Tables:
    """Lazy accessor: `Tables(spark, base_dir).readings` reads the table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def replace_folders(rows: DataFrame, key: str) -> DataFrameWriter:
    """A writer that replaces the folders of the keys in `rows` and no others.

    One task writes each small folder; adaptive execution splits a large one
    into several files.
    """
    writer = rows.hint("rebalance", key).write.mode("overwrite").partitionBy(key)
    return writer.option("partitionOverwriteMode", "dynamic")
