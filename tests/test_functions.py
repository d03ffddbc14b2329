"""Column functions on small rows built here, including odd ones."""

import math

from pyspark.sql import functions as F
from wattline.functions.numbers import parse_finite, parse_int32, parse_number
from wattline.functions.text import java_double_text, plain_double_text


def _col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_number_syntax(spark):
    cells = ["1", " 2.5 ", "00", "1e3", ".5", "5.", "-3", "+4E-2", "\t7\n", None, "", "kW", "1,5", "NaN", "inf",
             "1d", "−1", "1e400", "—", "2025-01-01", "1 2"]
    got = _col(spark, cells, "string", parse_number)
    assert got[:9] == [1.0, 2.5, 0.0, 1000.0, 0.5, 5.0, -3.0, 0.04, 7.0]
    assert got[9:17] == [None] * 8
    assert got[17] == math.inf
    assert got[18:] == [None] * 3
    finite = _col(spark, ["1e400", "-1e400", "3"], "string", parse_finite)
    assert finite == [None, None, 3.0]


def test_int32_form_fields(spark):
    got = _col(spark, ["3", "+3", "-1", "007", " 3", "3.0", "2147483647", "2147483648", "-2147483648", "", "c"],
               "string", parse_int32)
    assert got == [3, 3, -1, 7, None, None, 2147483647, None, -2147483648, None, None]


def test_java_double_text(spark):
    vals = [1120.0, -0.5, 12345678.5, 1.0e-4, 0.001, 1.0e7, 3.0, 7.161722e-4]
    got = _col(spark, vals, "double", java_double_text)
    assert got == ["1120.0", "-0.5", "1.23456785E7", "1.0E-4", "0.001", "1.0E7", "3.0", "7.161722E-4"]


def test_plain_double_text(spark):
    vals = [155.0, 49.981, 0.0001, -12.0, 1.0e7, 12345678.5, 1.5e-7, -2.5e-5, 0.0, 1.0e21, 123.456]
    got = _col(spark, vals, "double", plain_double_text)
    assert got == ["155", "49.981", "0.0001", "-12", "10000000", "12345678.5", "0.00000015", "-0.000025", "0",
                   "1000000000000000000000", "123.456"]
    # Every text reads back to the same double.
    for v, t in zip(vals, got):
        assert float(t) == v


def test_half_up_rounding(spark):
    got = _col(spark, [2.0625, 0.5005, -1.2345, 2.0624, 1.0], "double", lambda c: F.round(c, 3))
    assert got == [2.063, 0.501, -1.235, 2.062, 1.0]
