"""Meter exports among the uploaded files: rows with a time, from a known meter.

An export is checked against the readings stored for its meter, and all
exports of a meter together train its weather model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import written_time
from wattline.functions.numbers import ascii_trim, parse_finite
from wattline.operators import least_squares as ls
from wattline.operators.joins import keyed_join
from wattline.plans import readings as rd
from wattline.plans import submissions as sub
from wattline.session import checkpoint_root
from wattline.sources import delimited

EXPORT_UNIT = "kW"


def cell_time(cell: Column) -> Column:
    """UTC instant of a cell written as yyyy-MM-dd HH:mm:ss, else null."""
    return written_time(ascii_trim(cell))


def compare_with_series(uploads: DataFrame, lines: DataFrame, readings: DataFrame, meters: DataFrame) -> DataFrame:
    """How far the labels of each uploaded export lie from its meter's usable readings.

    Columns: upload_id, meter_id, n_timed (training rows with a time),
    n_matched (those with a reading at that time), mean_abs_diff and
    max_abs_diff.  The two large tables are joined by meter and time, so one
    meter's rows are spread over all tasks.
    """
    of = uploads.where("meter_id IS NOT NULL").select("upload_id", "meter_id")
    timed = sub.prepare(uploads, lines, carry=("first_text",)).select("upload_id", "label", cell_time(F.col("first_text")).alias("ts"))
    timed = keyed_join(timed.where("ts IS NOT NULL"), of, "upload_id", small_bytes=delimited.per_upload_bytes(uploads))
    stored = readings.join(of.select("meter_id").distinct(), "meter_id", "left_semi")
    series = rd.usable(rd.merge(stored, rd.CHECK_COLUMNS), meters).where(F.col("unit") == EXPORT_UNIT)
    diff = F.abs(F.col("label") - F.col("value"))
    return timed.join(series.select("meter_id", "ts", "value"), ["meter_id", "ts"], "left").groupBy("upload_id", "meter_id").agg(
        F.count("*").alias("n_timed"), F.count("value").alias("n_matched"), F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff")
    )


WEATHER = ("temp_c", "irradiance_wm2")
POWER = "power_kw"


def weather_rows(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """meter_id, ts, upload_id, features (WEATHER), label (POWER) of all exports with these headers.

    Of rows with equal meter and time, that of the latest upload counts.
    """
    names = ("timestamp", *WEATHER, POWER)
    exports = uploads.where("has_header AND meter_id IS NOT NULL")
    heads = delimited.file_heads(exports, lines).withColumn("names", F.transform("head_cells", lambda c: F.lower(ascii_trim(c))))
    wanted = F.filter("names", lambda c: c.isin(*names))
    places = heads.where(F.array_sort(wanted) == F.array(*map(F.lit, sorted(names)))).select("upload_id", F.array(*[F.array_position("names", n) for n in names]).alias("places"))
    places = places.join(exports.select("upload_id", "meter_id", "submitted_at"), "upload_id")
    rows = delimited.records(exports, lines, per_upload=places).where("well_formed")
    cell = [F.get("cells", F.col("places")[i].cast("int") - 1) for i in range(len(names))]
    rows = rows.select(
        "meter_id", cell_time(cell[0]).alias("ts"), "upload_id", "submitted_at", "line_no",
        F.array(*[parse_finite(c) for c in cell[1:-1]]).alias("features"), parse_finite(cell[-1]).alias("label"),
    )
    rows = rows.where(F.col("ts").isNotNull() & F.col("label").isNotNull() & F.forall("features", lambda x: x.isNotNull()))
    latest = F.max_by(F.struct("upload_id", "features", "label"), F.struct("submitted_at", "upload_id", "line_no"))
    return rows.groupBy("meter_id", "ts").agg(latest.alias("r")).select("meter_id", "ts", "r.*")


def weather_models(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per meter, least squares of power on the weather over all its exports.

    Columns: meter_id, coefficients, intercept, n_files, n_rows, mse, r2.
    """
    checkpoint_root(uploads.sparkSession)
    rows = weather_rows(uploads, lines).checkpoint()
    fits = ls.compare_with_refit(rows, ls.fit_grouped(rows, ["meter_id"]).withColumn("model", F.struct("coefficients", "intercept")).drop("n_rows"), "meter_id")
    files = rows.select("meter_id", "upload_id").distinct().groupBy("meter_id").agg(F.count("*").alias("n_files"))
    return fits.join(files, "meter_id").select("meter_id", "model.*", "n_files", "n_rows", "mse", "r2")


# ---- SQL statements of the same results, for checking ---------------------------

SERIES_CHECK_SQL = f"""
WITH rows AS ({sub.PREPARE_DATASET_SQL}),
records AS ({delimited.DROP_MALFORMED_SQL}),
series AS ({rd.USABLE_READINGS_SQL}),
timed AS (
  SELECT upload_id, u.meter_id, label, trim(cells[1], {delimited.SQL_ASCII_SPACE}) AS t
  FROM rows JOIN records USING (upload_id, line_no) JOIN uploads u USING (upload_id) WHERE u.meter_id IS NOT NULL
),
real AS (
  SELECT upload_id, meter_id, label, TRY_CAST(t || '+00' AS TIMESTAMPTZ) AS ts FROM timed
  WHERE regexp_full_match(t, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
)
SELECT upload_id, r.meter_id, count(*) AS n_timed, count(s.value) AS n_matched,
  avg(abs(label - s.value)) AS mean_abs_diff, max(abs(label - s.value)) AS max_abs_diff
FROM real r LEFT JOIN series s ON s.meter_id = r.meter_id AND s.ts = r.ts AND s.unit = 'kW'
WHERE r.ts IS NOT NULL GROUP BY upload_id, r.meter_id
"""
