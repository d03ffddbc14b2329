"""Form submissions: validation, position checks and training-set preparation.

A submission (one row of `uploads`) names a file, its reader settings, a
1-based label position and comma-separated feature positions typed into the
form.  These functions reproduce the form's checks as column expressions and
turn every runnable submission's file into `(features, label)` rows, all in
one distributed pass over `upload_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import ascii_trim, is_finite, is_number_text, parse_finite, parse_int32
from wattline.sources import delimited

ALGORITHM = "LinearRegressionType"
TRAINING_MODES = ("Modeling", "Both")

# The form's error messages, in the order the checks run.
FILE_MESSAGE = "File not found: Please provide a valid path to a file! "
LABEL_MESSAGE = "Wrong label input: Please type in a number! "
FEATURES_MESSAGE = "Wrong features input: Please type in numbers like: 2,3,4 "


def feature_positions(text: Column) -> Column:
    """Integers typed in the features field, in order, repeats kept.

    With a comma, spaces are deleted and empty pieces at the end ignored;
    every other piece must be an integer (else it maps to null).  Without a
    comma the whole text must be one integer.
    """
    squeezed = F.regexp_replace(F.replace(text, F.lit(" "), F.lit("")), ",+$", "")
    pieces = F.when(squeezed == "", F.array().cast("array<string>")).otherwise(
        F.split(squeezed, ",", -1)
    )
    return F.when(
        F.contains(text, F.lit(",")), F.transform(pieces, parse_int32)
    ).otherwise(F.array(parse_int32(text)))


def is_training(perform_type: Column) -> Column:
    """Modes that fit a model: 'Modeling', 'Both', or unset (acts as 'Both')."""
    return perform_type.isNull() | perform_type.isin(*TRAINING_MODES)


def validate(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """The form's three checks per submission, with its messages.

    Columns: upload_id, valid, message, plus the parsed label_position and
    positions (feature positions) for later stages.
    """
    has_file = lines.groupBy("upload_id").agg(F.lit(True).alias("has_file"))
    u = uploads.join(has_file, "upload_id", "left")
    file_ok = F.coalesce(F.col("has_file"), F.lit(False))
    label_pos = parse_int32(F.col("label_index"))
    positions = feature_positions(F.col("feature_indexes"))
    label_ok = label_pos.isNotNull()
    features_ok = (F.length("feature_indexes") > 0) & ~F.exists(positions, lambda p: p.isNull())
    message = F.concat(
        F.when(~file_ok, F.lit(FILE_MESSAGE)).otherwise(""),
        F.when(~label_ok, F.lit(LABEL_MESSAGE)).otherwise(""),
        F.when(~features_ok, F.lit(FEATURES_MESSAGE)).otherwise(""),
    )
    return u.select(
        "upload_id",
        (file_ok & label_ok & features_ok).alias("valid"),
        message.alias("message"),
        label_pos.alias("label_position"),
        positions.alias("positions"),
    )


def check_positions(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Range check of typed positions against each valid file's width.

    Columns: upload_id, width, ok, bad_positions, label_position, positions.
    A file with no non-empty line has width 0, so every position is bad.
    """
    v = validate(uploads, lines).filter("valid")
    w = delimited.widths(uploads, lines)
    j = v.join(w, "upload_id", "left").withColumn("width", F.coalesce("width", F.lit(0)))
    all_pos = F.concat(F.array("label_position"), F.col("positions"))
    bad = F.filter(all_pos, lambda p: (p < 1) | (p > F.col("width")))
    return j.select(
        "upload_id",
        F.col("width").cast("int").alias("width"),
        (F.size(bad) == 0).alias("ok"),
        bad.alias("bad_positions"),
        "label_position",
        "positions",
    )


def runnable(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Submissions with a valid form and positions in range, with settings.

    Columns: upload_id, label_position, positions, algo_type, perform_type.
    """
    ok = check_positions(uploads, lines).filter("ok").select(
        "upload_id", "label_position", "positions"
    )
    return ok.join(
        uploads.select("upload_id", "algo_type", "perform_type", "horizon"), "upload_id"
    )


def form_facts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid submissions' parsed positions and settings, one row per upload.

    Columns: upload_id, label_position, positions, algo_type, perform_type,
    horizon.
    """
    return validate(uploads, lines).filter("valid").join(
        uploads.select("upload_id", "algo_type", "perform_type", "horizon"), "upload_id"
    ).select("upload_id", "label_position", "positions", "algo_type", "perform_type", "horizon")


def _in_range() -> Column:
    all_pos = F.concat(F.array("label_position"), F.col("positions"))
    return F.forall(all_pos, lambda p: (p >= 1) & (p <= F.col("width")))


def _label_text() -> Column:
    # Filters may be evaluated in any order, so out-of-range reads must be safe.
    return F.get("cells", F.col("label_position") - 1)


def _feature_texts() -> Column:
    return F.transform("positions", lambda p: F.get(F.col("cells"), p - 1))


def select_cells(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Label and feature cells of every well-formed record of runnable uploads.

    Columns: upload_id, line_no, label_text, feature_texts, label_position,
    positions, algo_type, perform_type, horizon, first_text (the record's
    first cell, where exports have the time).  Every record carries its
    file's width and form, joined to the lines once, so the range check of
    the typed positions is a row-level filter and the files are read once.
    """
    rec = delimited.records(uploads, lines, per_upload=form_facts(uploads, lines))
    return rec.filter(F.col("well_formed") & _in_range()).select(
        "upload_id",
        "line_no",
        _label_text().alias("label_text"),
        _feature_texts().alias("feature_texts"),
        "label_position",
        "positions",
        "algo_type",
        "perform_type",
        "horizon",
        F.get("cells", F.lit(0)).alias("first_text"),
    )


def cast_label(selected: DataFrame) -> DataFrame:
    """Adds label (finite double or null) and label_ok."""
    lab = parse_finite(F.col("label_text"))
    return selected.withColumn("label", lab).withColumn("label_ok", lab.isNotNull())


def assemble_features(selected: DataFrame) -> DataFrame:
    """Adds features (fixed-width array of finite doubles, or null) and features_ok."""
    parsed = F.transform("feature_texts", parse_finite)
    ok = F.forall(parsed, lambda x: x.isNotNull())
    return selected.withColumn("features_ok", ok).withColumn(
        "features", F.when(ok, parsed)
    )


def parsed_rows(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """select_cells with label and features parsed, one row per record."""
    return assemble_features(cast_label(select_cells(uploads, lines)))


def prepare(uploads: DataFrame, lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Training set of every runnable regression submission.

    Columns: upload_id, line_no, label, features, perform_type, horizon,
    n_features, and those of `select_cells` named by `carry`.  Rows with an
    unusable label or feature are left out.
    """
    p = parsed_rows(uploads, lines).filter(
        (F.col("algo_type") == ALGORITHM) & F.col("label_ok") & F.col("features_ok")
    )
    return p.select(
        "upload_id",
        "line_no",
        "label",
        "features",
        "perform_type",
        "horizon",
        F.size("positions").alias("n_features"),
        *carry,
    )


def training_rows(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Prepared rows of submissions whose mode trains a model."""
    return prepare(uploads, lines).filter(is_training(F.col("perform_type")))


def quarantine(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of runnable regression submissions that cannot be used, with a reason.

    reason: 'malformed' (wrong field count), 'bad_label', else 'bad_feature';
    line is the record's text as uploaded.  One pass over the records: a
    runnable upload has every position in range, so each of its well-formed
    records is selected and parsed in place.
    """
    form = form_facts(uploads, lines).filter(F.col("algo_type") == ALGORITHM)
    rec = delimited.records(uploads, lines, per_upload=form)
    label_ok = parse_finite(_label_text()).isNotNull()
    features_ok = F.forall(_feature_texts(), lambda t: parse_finite(t).isNotNull())
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~label_ok, "bad_label")
        .when(~features_ok, "bad_feature")
    )
    return rec.filter(_in_range()).select(
        "upload_id", "line_no", reason.alias("reason"), "line"
    ).filter(F.col("reason").isNotNull())


def cell_faults(selected: DataFrame) -> DataFrame:
    """Null and invalid counts per submission and chosen column.

    One row for the label and one per distinct feature position, each with
    the submission's number of rows that can be fitted.
    """
    parsed = assemble_features(cast_label(selected))
    usable = (F.col("algo_type") == ALGORITHM) & F.col("label_ok") & F.col("features_ok")
    chosen = F.concat(
        F.array(F.struct(F.lit("label").alias("role"), F.col("label_position").alias("position"), F.col("label_text").alias("cell"))),
        F.transform(
            F.array_distinct(F.arrays_zip(F.col("positions").alias("position"), F.col("feature_texts").alias("cell"))),
            lambda s: F.struct(F.lit("feature").alias("role"), s["position"].alias("position"), s["cell"].alias("cell")),
        ),
    )
    ex = parsed.select("upload_id", usable.alias("usable"), F.inline(chosen))
    t = ascii_trim(F.col("cell"))
    is_null = t.isNull() | (t == "")
    v = F.when(is_number_text(t), t.try_cast("double"))
    invalid = ~is_null & ~is_finite(v)
    # array_distinct above folds a position typed twice into one cell.
    return ex.groupBy("upload_id", "role", "position").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_null).alias("n_null"),
        F.count_if(invalid).alias("n_invalid"),
        F.count_if("usable").alias("n_usable"),
    )


# ---- SQL statements of the same results, for checking ---------------------------

_INT32 = r"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"

FORM_CHECK_CTES = r"""
WITH has_file AS (SELECT DISTINCT upload_id FROM upload_lines),
pieces AS (
  SELECT upload_id, feature_indexes AS fi,
    CASE WHEN regexp_replace(replace(feature_indexes, ' ', ''), ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(replace(feature_indexes, ' ', ''), ',+$', ''), ',') END AS parts
  FROM uploads
),
chk AS (
  SELECT u.upload_id,
    hf.upload_id IS NOT NULL AS file_ok,
    coalesce(""" + _INT32.format(x="u.label_index") + r""", false) AS label_ok,
    CASE WHEN contains(p.fi, ',')
      THEN list_transform(p.parts, lambda x: CASE WHEN """ + _INT32.format(x="x") + r""" THEN TRY_CAST(x AS INTEGER) END)
      ELSE [CASE WHEN """ + _INT32.format(x="p.fi") + r""" THEN TRY_CAST(p.fi AS INTEGER) END]
    END AS positions,
    CASE WHEN """ + _INT32.format(x="u.label_index") + r""" THEN TRY_CAST(u.label_index AS INTEGER) END AS label_position
  FROM uploads u LEFT JOIN has_file hf USING (upload_id) JOIN pieces p USING (upload_id)
),
form AS (
  SELECT *, length(fi.feature_indexes) > 0 AND NOT list_contains(list_transform(positions, lambda x: x IS NULL), true) AS features_ok
  FROM chk JOIN (SELECT upload_id, feature_indexes FROM uploads) fi USING (upload_id)
)
"""

VALIDATE_SUBMISSIONS_SQL = FORM_CHECK_CTES + r"""
SELECT upload_id, file_ok AND label_ok AND features_ok AS valid,
  (CASE WHEN file_ok THEN '' ELSE 'File not found: Please provide a valid path to a file! ' END) ||
  (CASE WHEN label_ok THEN '' ELSE 'Wrong label input: Please type in a number! ' END) ||
  (CASE WHEN features_ok THEN '' ELSE 'Wrong features input: Please type in numbers like: 2,3,4 ' END) AS message
FROM form
"""


def _with_records(final: str) -> str:
    """Form checks and the reader's records in one statement."""
    return (
        delimited.UPLOAD_RECORDS_CTES
        + ",\n"
        + FORM_CHECK_CTES.strip()[len("WITH "):]
        + final
    )


POSITION_CHECK_SQL = _with_records(r"""
, pc AS (
  SELECT form.upload_id, coalesce(h.width, 0)::INTEGER AS width,
    list_filter(list_prepend(form.label_position, form.positions), lambda p: p < 1 OR p > coalesce(h.width, 0)) AS bad_positions,
    form.label_position, form.positions
  FROM form LEFT JOIN h USING (upload_id)
  WHERE form.file_ok AND form.label_ok AND form.features_ok
)
SELECT upload_id, width, len(bad_positions) = 0 AS ok, bad_positions FROM pc
""")

SELECTED_CELLS_CTES = r"""
, pc AS (
  SELECT form.upload_id, coalesce(h.width, 0) AS width, form.label_position, form.positions,
    len(list_filter(list_prepend(form.label_position, form.positions), lambda p: p < 1 OR p > coalesce(h.width, 0))) = 0 AS ok
  FROM form LEFT JOIN h USING (upload_id)
  WHERE form.file_ok AND form.label_ok AND form.features_ok
),
sel AS (
  SELECT r.upload_id, r.line_no, r.cells[pc.label_position] AS label_text,
    list_transform(pc.positions, lambda p: r.cells[p]) AS feature_texts
  FROM r JOIN pc USING (upload_id) WHERE pc.ok AND r.n_fields = r.width
),
num AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(label_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(label_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS label_raw,
    list_transform(feature_texts, lambda t:
      CASE WHEN regexp_full_match(trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                  '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS feats_raw
  FROM sel
),
parsed AS (
  SELECT upload_id, line_no, label_text, feature_texts,
    CASE WHEN isfinite(label_raw) THEN label_raw END AS label,
    list_transform(feats_raw, lambda v: CASE WHEN isfinite(v) THEN v END) AS feats
  FROM num
)
"""

SELECT_BY_POSITION_SQL = _with_records(SELECTED_CELLS_CTES + """
SELECT upload_id, line_no, label_text, feature_texts FROM parsed
""")

CAST_LABEL_SQL = _with_records(SELECTED_CELLS_CTES + """
SELECT upload_id, line_no, label, label IS NOT NULL AS label_ok FROM parsed
""")

ASSEMBLE_FEATURES_SQL = _with_records(SELECTED_CELLS_CTES + """
SELECT upload_id, line_no,
  CASE WHEN NOT list_contains(list_transform(feats, lambda v: v IS NULL), true) THEN feats END AS features,
  NOT list_contains(list_transform(feats, lambda v: v IS NULL), true) AS features_ok
FROM parsed
""")

PREPARE_DATASET_SQL = _with_records(SELECTED_CELLS_CTES + """
SELECT p.upload_id, p.line_no, p.label, p.feats AS features
FROM parsed p JOIN uploads u USING (upload_id)
WHERE u.algo_type = 'LinearRegressionType' AND p.label IS NOT NULL
  AND NOT list_contains(list_transform(p.feats, lambda v: v IS NULL), true)
""")

_USABLE_CTE = r"""
, usable AS (
  SELECT p.upload_id, count(*) AS n_usable FROM parsed p JOIN uploads u USING (upload_id)
  WHERE u.algo_type = 'LinearRegressionType' AND p.label IS NOT NULL
    AND NOT list_contains(list_transform(p.feats, lambda v: v IS NULL), true)
  GROUP BY p.upload_id
)
"""

VALIDATE_ROWS_SQL = _with_records(SELECTED_CELLS_CTES + _USABLE_CTE + r"""
, chosen AS (
  SELECT s.upload_id, s.line_no, 'label' AS role, pc.label_position AS position, s.label_text AS cell
  FROM sel s JOIN pc USING (upload_id)
  UNION ALL
  SELECT r.upload_id, r.line_no, 'feature' AS role, d.position, r.cells[d.position] AS cell
  FROM r JOIN (SELECT DISTINCT upload_id, unnest(positions) AS position FROM pc WHERE ok) d USING (upload_id)
  WHERE r.n_fields = r.width
),
cls AS (SELECT *, trim(cell, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM chosen)
SELECT c.upload_id, c.role, c.position::INTEGER AS position, count(*) AS n_rows,
  count(*) FILTER (WHERE t IS NULL OR t = '') AS n_null,
  count(*) FILTER (WHERE NOT (t IS NULL OR t = '') AND NOT coalesce(
    regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE)), false)) AS n_invalid,
  coalesce(max(us.n_usable), 0) AS n_usable
FROM cls c LEFT JOIN usable us USING (upload_id)
GROUP BY c.upload_id, c.role, c.position
""")

QUARANTINE_SQL = _with_records(SELECTED_CELLS_CTES + r"""
, q AS (
  SELECT r.upload_id, r.line_no, r.line, r.n_fields <> r.width AS malformed, p.label, p.feats
  FROM r JOIN pc USING (upload_id) JOIN uploads u USING (upload_id)
  LEFT JOIN parsed p ON p.upload_id = r.upload_id AND p.line_no = r.line_no
  WHERE pc.ok AND u.algo_type = 'LinearRegressionType'
)
SELECT upload_id, line_no,
  CASE WHEN malformed THEN 'malformed' WHEN label IS NULL THEN 'bad_label' ELSE 'bad_feature' END AS reason, line
FROM q
WHERE malformed OR label IS NULL OR list_contains(list_transform(feats, lambda v: v IS NULL), true)
""")

_FEATURE_CHECK_CTES = r"""
, saves AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_id) = 1),
apps AS (
  SELECT u.upload_id, u.model_path, u.submitted_at, len(f.positions) AS k
  FROM uploads u JOIN form f USING (upload_id)
  WHERE u.perform_type = 'Application' AND f.file_ok AND f.label_ok AND f.features_ok
),
pick AS (
  SELECT a.upload_id, a.k, s.model_id, s.n_features,
    row_number() OVER (PARTITION BY a.upload_id ORDER BY s.saved_at DESC NULLS LAST, s.model_id DESC NULLS LAST) AS rn
  FROM apps a LEFT JOIN saves s ON s.model_path = a.model_path AND s.saved_at <= a.submitted_at
),
fc AS (
  SELECT upload_id, model_id,
    CASE WHEN model_id IS NULL THEN 'no_model' WHEN n_features <> k THEN 'mismatch' ELSE 'ok' END AS status
  FROM pick WHERE rn = 1
)
"""

MODEL_FEATURE_CHECK_SQL = FORM_CHECK_CTES + _FEATURE_CHECK_CTES + "SELECT upload_id, model_id, status FROM fc"

SUBMISSION_STATUS_SQL = _with_records(SELECTED_CELLS_CTES + _USABLE_CTE + _FEATURE_CHECK_CTES + r"""
, nrec AS (SELECT upload_id, count(*) AS n_records FROM r GROUP BY upload_id),
st AS (
  SELECT u.upload_id, coalesce(u.perform_type, 'Both') AS mode,
    CASE
      WHEN NOT (f.file_ok AND f.label_ok AND f.features_ok) THEN 'invalid_form'
      WHEN NOT coalesce(pc.ok, false) THEN 'bad_positions'
      WHEN u.algo_type IS DISTINCT FROM 'LinearRegressionType' THEN 'no_algorithm'
      WHEN coalesce(us.n_usable, 0) = 0 THEN 'no_rows'
      WHEN coalesce(u.perform_type, 'Both') = 'Application' AND fc.status <> 'ok' THEN fc.status
      ELSE 'ok'
    END AS status,
    coalesce(nrec.n_records, 0) AS n_records, coalesce(us.n_usable, 0) AS n_usable
  FROM uploads u JOIN form f USING (upload_id)
  LEFT JOIN pc USING (upload_id) LEFT JOIN usable us USING (upload_id)
  LEFT JOIN fc USING (upload_id) LEFT JOIN nrec USING (upload_id)
)
SELECT upload_id, mode, status, n_records,
  CASE WHEN status IN ('invalid_form', 'bad_positions', 'no_algorithm') THEN 0 ELSE n_usable END AS n_usable
FROM st
""")
