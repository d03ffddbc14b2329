"""Totals of store points kept by a stream, against adding up the points that count."""

import datetime as dt
import random

import pytest

from wattline.streaming import rollups

UTC = dt.timezone.utc
SCHEMA = "point_id long, metric string, tags array<string>, ts timestamp, received_at timestamp, value double"
START = dt.datetime(2025, 1, 30, 22, 10, tzinfo=UTC)
STARTS = {"hour": dict(minute=0, second=0), "day": dict(hour=0, minute=0, second=0), "month": dict(day=1, hour=0, minute=0, second=0)}


def made_up_points():
    """Points of three metrics over two months; many are sent again, with another value or none."""
    draw = random.Random(3)
    times = [START + dt.timedelta(minutes=draw.choice((7, 400, 1500)) * i) for i in range(30)]
    tags = [["a=1", "b=2"], ["b=2", "a=1"], ["c=3"], []]
    return [
        (i, draw.choice((" PV", "pv", "load")), draw.choice(tags), draw.choice(times), START + dt.timedelta(seconds=draw.randint(0, 99)),
         draw.choice((None, float("nan"), 1.5, -4.0, 100.0, float(i))))
        for i in range(400)
    ]


def counted(points):
    latest = {}
    for i, metric, tags, ts, received, value in points:
        key = (metric.strip().lower(), tuple(sorted(tags)), ts)
        latest[key] = max(latest.get(key, (START - dt.timedelta(1), 0, 0)), (received, i, value), key=lambda v: v[:2])
    return [(metric, ts, value) for (metric, _, ts), (*_, value) in latest.items() if value is not None and value == value]


def totals(values):
    return pytest.approx((sum(values), len(values), min(values), max(values)))


def test_totals_follow_late_and_repeated_points(spark, tmp_path):
    points, land, root, progress = made_up_points(), str(tmp_path / "land"), str(tmp_path / "totals"), str(tmp_path / "progress")
    for stop in (3, 4):  # the second start continues after the first one's files
        for part in range(stop - 3 and 3, stop):
            spark.createDataFrame(points[part::4], SCHEMA).coalesce(1).write.mode("append").parquet(land)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(land)
        rollups.start_rollups(stream, root, progress).awaitTermination()
    # The job keeps the points in its own log, not as the state of its query.
    assert not (tmp_path / "progress" / "state").exists()
    kept = counted(points)
    expected = {}
    for metric, ts, value in kept:
        for level, fields in STARTS.items():
            expected.setdefault((metric, level, ts.replace(microsecond=0, **fields).timestamp()), []).append(value)
    got = {(r.metric, r.level, r.bucket_start.timestamp()): tuple(r)[3:] for r in rollups.rollups_table(spark, root).collect()}
    assert got.keys() == expected.keys()
    assert all(got[key] == totals(values) for key, values in expected.items())
    for start in (START, START + dt.timedelta(days=1, hours=2, minutes=13), dt.datetime(2025, 2, 1, tzinfo=UTC), START - dt.timedelta(days=400)):
        assert tuple(rollups.sum_since(spark, root, "PV", start).first()) == totals([v for m, ts, v in kept if m == "pv" and ts >= start])
