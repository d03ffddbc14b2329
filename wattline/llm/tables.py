"""Intermediate tables in the shared folder, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the checkpoint folder and return the written table.

    Cuts the lineage: later steps read the files, also after executors were
    lost, and never run the steps before them again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Label every node of `links` (columns a, b) with its component.

    Returns (node, component): the smallest node reachable, itself included.
    Links may be repeated, reversed or from a node to itself; rows with a
    null end are ignored.

    Every round moves each node's links to the smallest node it knows of,
    first for larger, then for smaller neighbours (Kiveris et al., 2014), so
    a chain shortens by a factor each round and a star is left as it is.
    Both steps are a `min` that combines on the map side and a join in which
    a node with very many links is split by adaptive execution.
    """
    links = links.select("a", "b").where("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a")
        small = moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    # Every node now links to the smallest of its component alone.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
