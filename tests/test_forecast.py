"""The single-file jobs on small files written by the test."""

import pytest

from wattline import forecast


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_text(text)
    return str(p)


def test_exact_line_both_modes(spark, tmp_path):
    # A made-up file on y = 3x - 1, with an empty first header cell and a ragged record.
    text = '"",x,y\n"1",-2,-7\n"2",-1,-4\n"3",0,-1\n"4",1,2\n"5",2,5\n"6",3\n'
    path = _write(tmp_path, "line.csv", text)
    rep = forecast.train_and_apply(spark, path, 3, [2], str(tmp_path / "m"), str(tmp_path / "out"), has_header=True)
    assert rep.coefficients == pytest.approx([3.0]) and rep.intercept == pytest.approx(-1.0)
    assert rep.n_rows == 5 and rep.mse == pytest.approx(0.0, abs=1e-12) and rep.r2 == pytest.approx(1.0)
    assert rep.parameters_text().startswith("[3.0")
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect())
    assert lines == sorted(["-7.0;-7.0", "-4.0;-4.0", "-1.0;-1.0", "2.0;2.0", "5.0;5.0"])
    forecast.apply_saved_model(spark, path, 3, [2], str(tmp_path / "m"), str(tmp_path / "out2"), has_header=True)
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out2")).collect()) == lines


def test_semicolon_file_and_bad_cells(spark, tmp_path):
    # Made-up quarter-hour readings with a unit column and one non-numeric value.
    text = "0;00;0;kW\n1;15;2;kW\n2;30;4;kW\n3;45;x;kW\n4;100;8;kW\n"
    path = _write(tmp_path, "pv.csv", text)
    rows = forecast.select_positions(forecast.read_delimited(spark, path, False, ";"), 3, [1])
    assert rows.count() == 4
    with pytest.raises(ValueError):
        forecast.select_positions(forecast.read_delimited(spark, path, False, ";"), 3, [5])
    with pytest.raises(Exception):
        forecast.select_positions(forecast.read_delimited(spark, path, False, ";"), 3, [4], on_invalid="error").count()
