"""Keyed joins: size bounds, the broadcast and shuffle paths, scan spreading."""

import contextlib

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import compare, duck
from wattline import queries as Q
from wattline.operators import joins
from wattline.plans import submissions
from wattline.sources import delimited
from wattline.sources.tables import read_table


@contextlib.contextmanager
def broadcast_threshold(spark, value):
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_limit_parses_sizes(spark):
    with broadcast_threshold(spark, "20MB"):
        assert joins.broadcast_limit(spark) == 20 * 1024 * 1024
    with broadcast_threshold(spark, "-1"):
        assert joins.broadcast_limit(spark) == 0
        assert not joins.fits_broadcast(spark, 1)


def test_measured_bytes_bounds_rows(spark):
    df = spark.createDataFrame(
        [(1, "abc", [1.0, 2.0]), (2, None, None), (3, "", [])], "k long, s string, xs array<double>"
    )
    # Per row: a slot for the row, the key, and each variable value's overhead plus content.
    expected = 3 * (8 + 8 + 16 + 16) + len("abc") + 2 * 8
    assert joins.measured_bytes(df) == expected


def test_keyed_join_paths_agree(spark):
    big = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    # Key 0 is hot: it holds far more rows than the others.
    big = big.unionByName(spark.range(0, 3000).select(F.lit(0).cast("long").alias("k"), F.col("id").alias("v")))
    small = spark.createDataFrame([(k, f"name{k}") for k in range(6)], "k long, name string")
    with broadcast_threshold(spark, "10MB"):
        b = joins.keyed_join(big, small, "k", "left")
        assert "BroadcastHashJoin" in _plan(b)
        rows_b = sorted(b.collect())
    with broadcast_threshold(spark, "-1"):
        s = joins.keyed_join(big, small, "k", "left")
        assert "BroadcastHashJoin" not in _plan(s)
        rows_s = sorted(s.collect())
    assert rows_b == rows_s
    assert len(rows_b) == 8000
    assert sum(1 for r in rows_b if r.name is None) == len([r for r in rows_b if r.k == 6])


@pytest.mark.parametrize("name,sql", [
    ("csv_scan", delimited.CSV_SCAN_SQL),
    ("csv_header_names", delimited.HEADER_NAMES_SQL),
    ("prepare_dataset", submissions.PREPARE_DATASET_SQL),
    ("quarantine_rows", submissions.QUARANTINE_SQL),
])
def test_reader_without_broadcast(spark, sf0001, name, sql):
    # Per-upload tables too large to broadcast: shuffle joins and min_by heads.
    with broadcast_threshold(spark, "-1"):
        df = getattr(Q, name)(spark, sf0001)
        if name != "quarantine_rows":
            assert "BroadcastHashJoin" not in _plan(df)
        ok, msg = compare(df, duck(sf0001), sql)
    assert ok, msg


def test_spread_scan_splits_single_file(spark, sf0001):
    df = read_table(spark, sf0001, "upload_lines")
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    raw = read_table(spark, sf0001, "upload_lines", spread=False)
    assert df.count() == raw.count()


def test_per_upload_tables_within_bound(spark, sf0001):
    up = read_table(spark, sf0001, "uploads")
    ln = read_table(spark, sf0001, "upload_lines")
    bound = delimited.per_upload_bytes(up)
    facts = delimited.file_heads(up, ln).select("upload_id", "head_line_no", "width", "has_header", "sep").join(
        submissions.form_facts(up, ln), "upload_id"
    )
    from wattline.plans import training

    fits = training.ols_fits(submissions.training_rows(up, ln))
    assert joins.measured_bytes(facts) <= bound
    assert joins.measured_bytes(fits) <= bound


def test_hot_upload_is_split_without_broadcast(spark):
    # Made-up uploads: upload 1 holds almost all lines, the others a few.
    rows = [(1, i, f"{i},{2 * i + 1}") for i in range(1, 20001)]
    rows += [(u, i, f"{i},{i}") for u in range(2, 9) for i in range(1, 6)]
    lines = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    uploads = spark.createDataFrame(
        [(u, False, 1, "2", "1", "LinearRegressionType", "Both", None) for u in range(1, 9)],
        "upload_id long, has_header boolean, delimiter_code int, label_index string, "
        "feature_indexes string, algo_type string, perform_type string, horizon int",
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    prev = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        counts = submissions.select_cells(uploads, lines).groupBy("upload_id").count()
        got = counts.collect()
        # The final adaptive plan of the query that ran.
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in prev.items():
            spark.conf.set(k, v)
    assert dict((r.upload_id, r["count"]) for r in got) == {1: 20000, **{u: 5 for u in range(2, 9)}}
    assert "skew=true" in plan


def test_hot_meter_is_split_when_scoring(spark):
    import datetime as dt

    from wattline.plans import readings

    # Made-up usable readings: meter 1 holds most rows.
    start = dt.datetime(2025, 1, 1)
    valid = spark.range(0, 30000).select(
        F.when(F.col("id") < 24000, F.lit(1)).otherwise(F.col("id") % 7 + 2).cast("long").alias("meter_id"),
        (F.lit(start).cast("timestamp") + F.make_interval(secs=F.col("id") * 60)).alias("ts"),
        F.col("id").alias("reading_id"),
        (F.col("id") % 97).cast("double").alias("value"),
        F.lit("kW").alias("unit"),
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    prev = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        per_meter = readings.scored(valid).groupBy("meter_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("s")
        )
        got = {r.meter_id: r.n for r in per_meter.collect()}
        plan = per_meter._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in prev.items():
            spark.conf.set(k, v)
    assert got[1] == 24000 and sum(got.values()) == 30000
    assert "skew=true" in plan


def _scans(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "FileScan" in line and f"/{table}.parquet" in line]


def test_scans_read_only_needed_columns(spark, sf0001):
    # The per-meter fit never reads the logger's clock or note text.
    scans = _scans(Q.per_meter_profile_fit(spark, sf0001), "readings")
    assert scans and all("note#" not in s and "clock#" not in s for s in scans)
    # The store sum filters its start time at the scan.
    plan = Q.metric_sum(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
