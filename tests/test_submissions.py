"""Form checks and training-set preparation on made-up submissions."""

import datetime as dt

from wattline.plans import submissions as sub

UPLOAD_COLS = ("upload_id bigint, submitted_at timestamp, has_header boolean, delimiter_code int, label_index string, "
               "feature_indexes string, perform_type string, algo_type string, model_path string, out_path string, "
               "horizon int")
F_MSG, L_MSG, X_MSG = sub.FILE_MESSAGE, sub.LABEL_MESSAGE, sub.FEATURES_MESSAGE


def _uploads(spark, rows):
    full = [(u, dt.datetime(2025, 1, 1, 0, 0, u), True, 1, lab, feats, "Both", algo, "/m/", "/o/", None)
            for u, lab, feats, algo in rows]
    return spark.createDataFrame(full, UPLOAD_COLS)


def _lines(spark, ids, lines):
    return spark.createDataFrame([(u, i + 1, ln) for u in ids for i, ln in enumerate(lines)],
                                 "upload_id bigint, line_no int, line string")


def test_form_messages(spark):
    cases = [
        (1, "3", "2", "LinearRegressionType", True, ""),
        (2, " 3", "2", "LinearRegressionType", False, L_MSG),
        (3, "3", "2 3", "LinearRegressionType", False, X_MSG),
        (4, "3", "2, 3", "LinearRegressionType", True, ""),
        (5, "3", "2,3,", "LinearRegressionType", True, ""),
        (6, "3", "2,,3", "LinearRegressionType", False, X_MSG),
        (7, "3.0", "", "LinearRegressionType", False, L_MSG + X_MSG),
        (8, "3", " 2 ", "LinearRegressionType", False, X_MSG),
        (9, "3", "2", "LinearRegressionType", False, F_MSG),
        (10, "-1", "0", "MoreSoon", True, ""),
        (11, "99999999999", "2", "LinearRegressionType", False, L_MSG),
    ]
    u = _uploads(spark, [(c[0], c[1], c[2], c[3]) for c in cases])
    ln = _lines(spark, [c[0] for c in cases if c[0] != 9], ["x,y,z", "1,2,3"])
    got = {r.upload_id: (r.valid, r.message) for r in sub.validate(u, ln).collect()}
    assert got == {c[0]: (c[4], c[5]) for c in cases}


def test_positions_and_preparation(spark):
    u = _uploads(spark, [(1, "3", "2", "LinearRegressionType"), (2, "3", "2,9,0", "LinearRegressionType"),
                         (3, "3", "1,2,2", "LinearRegressionType"), (4, "3", "2", "MoreSoon")])
    # Made-up file: a bad label, a decimal comma, a NaN and a ragged record.
    lines = ["a,b,c", "1,2,3", "2,3,kW", "3,1,5,9", "4,1,5", "5,1,5", "6,NaN,7", "7,\"1,5\",8"]
    ln = _lines(spark, [1, 2, 3, 4], lines)
    pc = {r.upload_id: (r.width, r.ok, list(r.bad_positions)) for r in sub.check_positions(u, ln).collect()}
    assert pc[1] == (3, True, []) and pc[2] == (3, False, [9, 0]) and pc[3] == (3, True, [])
    rows = sub.parsed_rows(u, ln).collect()
    one = {r.line_no: (r.label, r.label_ok, r.features, r.features_ok) for r in rows if r.upload_id == 1}
    assert one[2] == (3.0, True, [2.0], True)
    assert one[3] == (None, False, [3.0], True)
    assert 4 not in one
    assert one[7] == (7.0, True, None, False)
    assert one[8] == (8.0, True, None, False)
    three = {r.line_no: list(r.features) for r in rows if r.upload_id == 3 and r.features_ok}
    assert three[5] == [4.0, 1.0, 1.0]
    prep = sub.prepare(u, ln).collect()
    assert {r.upload_id for r in prep} == {1, 3}
    assert sorted(r.line_no for r in prep if r.upload_id == 1) == [2, 5, 6]
    faults = {(r.upload_id, r.role, r.position): (r.n_rows, r.n_null, r.n_invalid)
              for r in sub.cell_faults(sub.select_cells(u, ln)).collect()}
    assert faults[(1, "label", 3)] == (6, 0, 1)
    assert faults[(1, "feature", 2)] == (6, 0, 2)
    assert faults[(3, "feature", 2)] == (6, 0, 2)
