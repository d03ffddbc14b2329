"""The uploaded-file reader on made-up files with awkward lines."""

import datetime as dt

from wattline.sources import delimited

UPLOAD_COLS = ("upload_id bigint, submitted_at timestamp, has_header boolean, delimiter_code int, label_index string, "
               "feature_indexes string, perform_type string, algo_type string, model_path string, out_path string, "
               "horizon int")


def _uploads(spark, rows):
    full = [(u, dt.datetime(2025, 1, 1, 0, 0, u), h, d, "3", "2", "Both", "LinearRegressionType", "/m/", f"/o/{u}/", None)
            for u, h, d in rows]
    return spark.createDataFrame(full, UPLOAD_COLS)


def _lines(spark, files):
    rows = [(u, i + 1, line) for u, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id bigint, line_no int, line string")


def test_scan_header_and_quotes(spark):
    # A made-up file: BOM, CR line ends, an empty line, quoted cells and ragged records.
    files = {
        1: ['\ufeff"",time,value\r', '"1",1871,1120\r', '', '"2",1872,"1,5"', '"3",1873,"a\\"b"', '4,,', '5,1,2,3'],
        2: ['0;00;0;kW', '1;15;0;kW', '2;30'],
    }
    u = _uploads(spark, [(1, True, 1), (2, False, 2)])
    ln = _lines(spark, files)
    recs = {(r.upload_id, r.line_no): r for r in delimited.records(u, ln).collect()}
    assert (1, 1) not in recs and (1, 3) not in recs
    assert list(recs[(1, 2)].cells) == ["1", "1871", "1120"]
    assert list(recs[(1, 4)].cells) == ["2", "1872", "1,5"]
    assert list(recs[(1, 5)].cells) == ["3", "1873", 'a"b']
    assert list(recs[(1, 6)].cells) == ["4", None, None]
    assert recs[(1, 7)].well_formed is False and recs[(1, 7)].width == 3
    assert list(recs[(2, 1)].cells) == ["0", "00", "0", "kW"]
    assert recs[(2, 3)].well_formed is False
    names = {(r.upload_id, r.position): r.name for r in delimited.header_names(u, ln).collect()}
    assert names == {(1, 1): "_c0", (1, 2): "time", (1, 3): "value",
                     (2, 1): "_c0", (2, 2): "_c1", (2, 3): "_c2", (2, 4): "_c3"}
    ff = {r.upload_id: (r.fails, r.first_bad_line) for r in delimited.failfast(u, ln).collect()}
    assert ff == {1: (True, 7), 2: (True, 3)}
    perm = {(r.upload_id, r.line_no): (list(r.cells), r.corrupt) for r in delimited.permissive(u, ln).collect()}
    assert perm[(1, 7)] == (["5", "1", "2"], "5,1,2,3")
    assert perm[(2, 3)] == (["2", "30", None, None], "2;30")
    assert perm[(1, 2)][1] is None


def test_quoted_empty_and_separator_mismatch(spark):
    files = {3: ['a;b', '"";x', ';y'], 4: ['x;y;z', '1;2;3']}
    u = _uploads(spark, [(3, False, 2), (4, False, 1)])
    ln = _lines(spark, files)
    recs = {(r.upload_id, r.line_no): list(r.cells) for r in delimited.records(u, ln).collect()}
    assert recs[(3, 2)] == ["", "x"] and recs[(3, 3)] == [None, "y"]
    # Code 1 means ',', so this ';' file has a single column.
    assert recs[(4, 2)] == ["1;2;3"]


def test_dialect_comments_and_trimming(spark):
    # Made-up file with a comment line before the header and padded cells.
    files = {5: ['# exported', 'a , b', '  1 ,  " 2 " ', '# note', ' , 3', '1,2,3']}
    u = _uploads(spark, [(5, True, 1)])
    ln = _lines(spark, files)
    got = {r.line_no: list(r.cells) for r in delimited.drop_malformed(u, ln, delimited.DIALECT).collect()}
    assert got == {3: ["1", " 2 "], 5: [None, "3"]}


def test_typed_cells(spark):
    files = {6: ['a,b,c,d,e,f,g,h,i,j,k', ' 1 ,n/a,NaN,Inf,-Infinity,kW,1e3,,+Inf,inf,1d']}
    u = _uploads(spark, [(6, True, 1)])
    ln = _lines(spark, files)
    got = {r.position: (r.value, r.bad) for r in delimited.typed_cells(u, ln).collect()}
    assert got[1] == (1.0, False) and got[2] == (None, False)
    assert got[3][0] != got[3][0] and got[3][1] is False
    assert got[4] == (float("inf"), False) and got[5] == (float("-inf"), False)
    assert got[6] == (None, True) and got[7] == (1000.0, False) and got[8] == (None, False)
    assert got[9] == (float("inf"), False) and got[10] == (None, True) and got[11] == (None, True)


def test_open_quotes_and_the_field_limit(spark):
    # Made-up lines: a quoted cell left open at a backslash, and cells at the character limit.
    full = "x" * 1_000_000
    files = {1: ['a,"b\\', f'a, "{full}" ', f'a,"{full}x"', 'a,"b\nc\\\nd"']}
    recs = {r.line_no: r for r in delimited.records(_uploads(spark, [(1, False, 1)]), _lines(spark, files), delimited.DIALECT).collect()}
    assert list(recs[1].cells) == ["a", '"b\\'] and list(recs[4].cells) == ["a", "b\nc\\\nd"]
    assert recs[2].well_formed and len(recs[2].cells[1]) == 1_000_000 and not recs[3].well_formed


def test_quote_and_escape_are_settings(spark):
    # Made-up lines in two dialects: an apostrophe escaped by ^, and a quote doubled inside quotes.
    u = _uploads(spark, [(1, False, 1)])
    own = _lines(spark, {1: ["a,b,c", "'x,^'y',\"2\",", "'open,^"]})
    got = {r.line_no: list(r.cells) for r in delimited.records(u, own, delimited.ReaderOptions(quote="'", escape="^")).collect()}
    assert got == {1: ["a", "b", "c"], 2: ["x,'y", '"2"', None], 3: ["'open,^"]}
    doubled = _lines(spark, {1: ['a,b', '"x ""y"", z",1', '"",""""']})
    got = {r.line_no: list(r.cells) for r in delimited.records(u, doubled, delimited.ReaderOptions(escape='"')).collect()}
    assert got == {1: ["a", "b"], 2: ['x "y", z', "1"], 3: ["", '"']}


def test_one_cell_changes_a_type(spark):
    # Made-up columns, each with one cell that decides its type.
    columns = {
        "bigint": ["007", "+9223372036854775807", "n/a"],
        "double": ["1", "9223372036854775808", " -Inf "],
        "date": ["2024-02-29", "", "2025-01-01"],
        "timestamp": ["2024-02-29", "2025-03-30 02:30:00", "n/a"],
        "string": ["2025-01-01", "2025-02-29", "2025-01-01"],
        "string ": ["1", "2025-01-01", "3"],
        "string  ": ["", "n/a", " "],
    }
    lines = [",".join(columns), *map(",".join, zip(*columns.values()))]
    got = delimited.inferred_types(_uploads(spark, [(1, True, 1)]), _lines(spark, {1: lines})).collect()
    assert {r.name: r.type for r in got} == {name: name.strip() for name in columns}
    assert {r.name: r.n_values for r in got}["string  "] == 0
    german = delimited.Markers(null=("-",), date="dd.MM.yyyy", timestamp="dd.MM.yyyy HH:mm")
    got = delimited.inferred_types(
        _uploads(spark, [(1, False, 1)]), _lines(spark, {1: ["30.01.2025,30.01.2025 07:05,n/a", "-,31.01.2025,-"]}), german
    ).collect()
    assert [r.type for r in sorted(got)] == ["date", "timestamp", "string"]
