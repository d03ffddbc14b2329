"""Sparse LIBSVM text: `label i:v ...` with 1-based, rising indices.

Training rows of many submissions are written in one distributed text
write, one folder per submission (partitioned by feature count and
submission), and read back with Spark's LIBSVM reader.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.text import java_double_text


def libsvm_line(label: Column, features: Column) -> Column:
    """The label, then 'i:v' for every non-zero feature (shortest round-trip text)."""
    pairs = F.filter(
        F.transform(features, lambda v, i: F.struct((i + 1).alias("i"), v.alias("v"))),
        lambda p: p["v"] != 0,
    )
    items = F.transform(pairs, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), java_double_text(p["v"])))
    return F.concat_ws(" ", java_double_text(label), F.array_join(items, " "))


def write_libsvm(rows: DataFrame, path: str, key: str = "upload_id") -> None:
    """Write one LIBSVM file per key; rows need key, label, features."""
    out = rows.select(
        F.size("features").alias("n_features"),
        F.col(key),
        F.trim(libsvm_line(F.col("label"), F.col("features"))).alias("value"),
    )
    out.repartition(key).write.mode("overwrite").partitionBy("n_features", key).text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int, key: str = "upload_id") -> DataFrame:
    """Read back all files as (key, label, features array of its own width).

    `num_features` is the widest feature count over all files; each row's
    array is cut to its own file's count, taken from the folder name.
    """
    df = spark.read.format("libsvm").option("numFeatures", max(num_features, 1)).load(path)
    arr = vector_to_array(F.col("features"))
    return df.select(
        F.col(key).cast("long").alias(key),
        F.col("label"),
        F.when(F.col("n_features") > 0, F.slice(arr, F.lit(1), F.col("n_features")))
        .otherwise(F.array().cast("array<double>"))
        .alias("features"),
    )
