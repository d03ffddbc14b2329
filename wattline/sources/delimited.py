"""Uploaded delimited files, tokenized as the forecast service's reader sees them.

Each upload's file is stored line by line in `upload_lines`; its reader
settings (header flag, separator code) are in `uploads`.  Tokenizing is a
single regular expression per line evaluated inside the JVM, so the scan is a
narrow, codegen-friendly projection.  Per-file facts (settings, the first
line and the width) form one table of a row per upload, built from partial
aggregations, and are joined to the lines once (`keyed_join`): no window or
task ever holds a whole file, however skewed file sizes are.

Reader semantics:

* A file is its upload's lines in `line_no` order.  One U+FEFF at the start
  of line 1 and one trailing carriage return of every line are removed;
  lines then empty are skipped (and, with comment skipping, lines starting
  with '#').
* The separator is ';' for delimiter code 2, else ','.
* Fields are split at separators outside double quotes.  A field wrapped in
  double quotes loses them; inside quotes the separator is literal and a
  backslash-quote stands for a quote.  An unquoted empty field is null, a
  quoted empty field is ''.
* With a header, the first remaining line names the columns and gives no
  record; the width of a file is the field count of that first line.
"""

from __future__ import annotations

import re
import weakref
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import DATE, TIMESTAMP, written_time
from wattline.functions.numbers import INTEGER_SYNTAX, ascii_trim, is_number_text
from wattline.operators.joins import fits_broadcast, keyed_join, measured_bytes


@dataclass(frozen=True)
class ReaderOptions:
    """Reader dialect.

    comment: lines whose first character is this one are skipped.
    trim: remove spaces and tabs around unquoted fields (empty -> null).
    max_columns / max_chars: a record with more fields, or a field with more
    characters, is malformed.
    quote / escape: the characters around a field that holds separators, and
    before a quote inside it.  They may be the same.
    """

    comment: str | None = None
    trim: bool = False
    max_columns: int | None = None
    max_chars: int | None = None
    quote: str = '"'
    escape: str = "\\"


PLAIN = ReaderOptions()
# Comment skipping and trimming, with the classic reader's record limits.
DIALECT = ReaderOptions(comment="#", trim=True, max_columns=20480, max_chars=1_000_000)


def separator(delimiter_code: Column) -> Column:
    """';' for delimiter code 2, ',' for any other code."""
    return F.when(delimiter_code == 2, F.lit(";")).otherwise(F.lit(","))


def _field_pattern(sep: str, opts: ReaderOptions) -> str:
    # A field: runs of characters other than the separator and the quote, or a
    # quoted section with escapes (possibly unterminated at the end of the
    # line).  Possessive quantifiers keep long quoted cells linear.
    s, q, e = re.escape(sep), re.escape(opts.quote), re.escape(opts.escape)
    if opts.quote == opts.escape:
        inside, end = rf"[^{q}]++|{q}{q}", rf"{q}|\z"
    else:
        inside, end = rf"[^{q}{e}]++|{e}(?s:.)", rf"{q}|{e}?\z"
    # Every match starts with a separator: the line is prefixed with one, so
    # no match is ever empty and empty fields are never skipped.
    return rf"{s}((?:[^{s}{q}]++|{q}(?:{inside})*+(?:{end}))*+)"


def split_fields(line: Column, sep: Column, opts: ReaderOptions = PLAIN) -> Column:
    """Raw fields of a line (quotes still in place), as array<string>."""
    fields = {s: F.regexp_extract_all(F.concat(F.lit(s), line), F.lit(_field_pattern(s, opts)), 1) for s in ";,"}
    return F.when(sep == ";", fields[";"]).otherwise(fields[","])


def _unquote(f: Column, opts: ReaderOptions) -> Column:
    wrapped = (F.length(f) >= 2) & f.startswith(opts.quote) & f.endswith(opts.quote)
    inner = F.substr(f, F.lit(2), F.length(f) - 2)
    return F.when(wrapped, F.replace(inner, F.lit(opts.escape + opts.quote), F.lit(opts.quote)))


def field_cell(f: Column, opts: ReaderOptions) -> Column:
    """Cell value of one raw field under the reader options."""
    if opts.trim:
        f = F.trim(f, F.lit(" \t"))
    unq = _unquote(f, opts)
    return F.when(f == "", F.lit(None).cast("string")).when(unq.isNotNull(), unq).otherwise(f)


def tokenize(line: Column, sep: Column, opts: ReaderOptions = PLAIN) -> Column:
    """Cells of a line as array<string>, following the reader semantics."""
    return F.transform(split_fields(line, sep, opts), lambda f: field_cell(f, opts))


def oversized(cells: Column, opts: ReaderOptions) -> Column:
    """True when a record breaks the reader's column or field-size limits."""
    cond = F.lit(False)
    if opts.max_columns is not None:
        cond = cond | (F.size(cells) > opts.max_columns)
    if opts.max_chars is not None:
        cond = cond | F.exists(cells, lambda c: F.coalesce(F.length(c), F.lit(0)) > opts.max_chars)
    return cond


def clean_line(line: Column, line_no: Column) -> Column:
    """Line text after removing a leading BOM on line 1 and one trailing CR."""
    no_bom = F.when(
        (line_no == 1) & line.startswith("\ufeff"), F.substr(line, F.lit(2))
    ).otherwise(line)
    return F.when(
        no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)
    ).otherwise(no_bom)


def _skipped(text: Column, opts: ReaderOptions) -> Column:
    skip = text == ""
    if opts.comment is not None:
        skip = skip | text.startswith(opts.comment)
    return skip


# Reader and form columns of `uploads`.  Every per-upload table of the reader
# and form stages (settings, first lines' widths, parsed positions, fits)
# has at most one row per upload and at most PER_UPLOAD_FACTOR times the
# bytes of these columns: a feature position parsed from the form text takes
# at most 9 bytes per character of it, a coefficient 8.
FORM_COLUMNS = [
    "upload_id", "has_header", "delimiter_code", "label_index", "feature_indexes",
    "algo_type", "perform_type", "horizon",
]
PER_UPLOAD_FACTOR = 10

_bounds: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def per_upload_bytes(uploads: DataFrame) -> int:
    """Measured upper bound of any per-upload table built from `uploads`.

    One small aggregation over the uploads' form columns, remembered for the
    DataFrame; it decides whether per-upload tables are broadcast to the
    (much larger) line tables.
    """
    if uploads not in _bounds:
        _bounds[uploads] = PER_UPLOAD_FACTOR * measured_bytes(uploads.select(*FORM_COLUMNS))
    return _bounds[uploads]


def settings(uploads: DataFrame) -> DataFrame:
    """upload_id, has_header, sep of every upload."""
    return uploads.select("upload_id", "has_header", separator(F.col("delimiter_code")).alias("sep"))


def cleaned_lines(lines: DataFrame, opts: ReaderOptions = PLAIN) -> DataFrame:
    """Remaining lines: upload_id, line_no, line (raw), text (cleaned)."""
    return lines.select(
        "upload_id", "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("text")
    ).filter(~_skipped(F.col("text"), opts))


def first_lines(uploads: DataFrame, lines: DataFrame, opts: ReaderOptions = PLAIN) -> DataFrame:
    """upload_id, head_line_no, text of the first remaining line of every upload.

    When per-upload tables may be broadcast, the first line number comes
    from a fixed-width partial aggregation and the line itself from a
    broadcast lookup: no sort and no shuffle of the lines.  Otherwise a
    partial min_by aggregation picks it, so only one row per upload and map
    task is shuffled, however large a file is.
    """
    cl = cleaned_lines(lines, opts)
    if fits_broadcast(uploads.sparkSession, per_upload_bytes(uploads)):
        # Restricted to known uploads, so the uploads' bound holds for it.
        first = cl.groupBy("upload_id").agg(F.min("line_no").alias("head_line_no")).join(
            uploads.select("upload_id"), "upload_id", "left_semi"
        )
        return cl.select("upload_id", F.col("line_no").alias("head_line_no"), "text").join(
            F.broadcast(first), ["upload_id", "head_line_no"]
        )
    h = cl.groupBy("upload_id").agg(F.min_by(F.struct("line_no", "text"), F.col("line_no")).alias("h"))
    return h.select("upload_id", F.col("h.line_no").alias("head_line_no"), F.col("h.text").alias("text"))


def file_heads(uploads: DataFrame, lines: DataFrame, opts: ReaderOptions = PLAIN) -> DataFrame:
    """One row per upload with remaining lines: its first line and width.

    Columns: upload_id, head_line_no, head_cells, width, has_header, sep.
    """
    h = first_lines(uploads, lines, opts).join(settings(uploads), "upload_id")
    cells = tokenize(F.col("text"), F.col("sep"), opts)
    return h.select(
        "upload_id",
        "head_line_no",
        cells.alias("head_cells"),
        F.size(cells).alias("width"),
        "has_header",
        "sep",
    )


def records(
    uploads: DataFrame,
    lines: DataFrame,
    opts: ReaderOptions = PLAIN,
    per_upload: DataFrame | None = None,
) -> DataFrame:
    """Every record of every upload, with its width and well-formedness.

    Columns: upload_id, line_no, line (raw text), text (cleaned), cells,
    n_fields, width, well_formed, then the columns of `per_upload`.  The
    header line, when the upload has one, gives no record.

    per_upload: optional table of one row per upload (built from `uploads`)
    whose columns every record should carry; only its uploads are read.  All
    per-upload facts are joined to the lines in one keyed join.
    """
    facts = file_heads(uploads, lines, opts).select("upload_id", "head_line_no", "width", "has_header", "sep")
    extra: list[str] = []
    if per_upload is not None:
        facts = facts.join(per_upload, "upload_id")
        extra = [c for c in per_upload.columns if c != "upload_id"]
    j = keyed_join(cleaned_lines(lines, opts), facts, "upload_id", small_bytes=per_upload_bytes(uploads))
    j = j.filter(~(F.col("has_header") & (F.col("line_no") == F.col("head_line_no"))))
    tok = j.select(
        "upload_id", "line_no", "line", "text", "width", *extra,
        tokenize(F.col("text"), F.col("sep"), opts).alias("cells"),
    )
    bad = oversized(F.col("cells"), opts)
    return tok.select(
        "upload_id",
        "line_no",
        "line",
        "text",
        "cells",
        F.size("cells").alias("n_fields"),
        "width",
        ((F.size("cells") == F.col("width")) & ~bad).alias("well_formed"),
        *extra,
    )


def header_names(uploads: DataFrame, lines: DataFrame, opts: ReaderOptions = PLAIN) -> DataFrame:
    """Column names by position: header fields, or '_c<position-1>'."""
    heads = file_heads(uploads, lines, opts)
    return heads.select(
        "upload_id", "has_header", F.posexplode("head_cells").alias("pos", "field")
    ).select(
        "upload_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.when(
            F.col("has_header") & F.col("field").isNotNull() & (F.col("field") != ""),
            F.col("field"),
        )
        .otherwise(F.concat(F.lit("_c"), F.col("pos").cast("string")))
        .alias("name"),
    )


def widths(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """upload_id, width for every upload with a non-empty line."""
    return file_heads(uploads, lines).select("upload_id", "width")


def scan(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """All records as text cells, whatever their width."""
    return records(uploads, lines).select("upload_id", "line_no", "cells")


def drop_malformed(uploads: DataFrame, lines: DataFrame, opts: ReaderOptions = PLAIN) -> DataFrame:
    """Only records with exactly the file's width (and within the limits)."""
    return (
        records(uploads, lines, opts)
        .filter("well_formed")
        .select("upload_id", "line_no", "cells")
    )


def permissive(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """All records padded with nulls or cut to the width, raw text of bad ones."""
    rec = records(uploads, lines)
    padded = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("width"), F.lit(1))),
        lambda i: F.try_element_at(F.col("cells"), i),
    )
    cells = F.when(F.col("width") >= 1, padded).otherwise(F.array().cast("array<string>"))
    return rec.select(
        "upload_id",
        "line_no",
        cells.alias("cells"),
        F.when(~F.col("well_formed"), F.col("text")).alias("corrupt"),
    )


def failfast(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether a fail-fast reader would fail on each upload, and where first."""
    heads = file_heads(uploads, lines).select("upload_id")
    rec = records(uploads, lines)
    bad = rec.groupBy("upload_id").agg(
        F.min(F.when(~F.col("well_formed"), F.col("line_no"))).alias("first_bad_line")
    )
    return heads.join(bad, "upload_id", "left").select(
        "upload_id",
        F.col("first_bad_line").isNotNull().alias("fails"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
    )


@dataclass(frozen=True)
class Markers:
    """Texts that stand for values, and the patterns of dates and times in cells.

    Cells are trimmed of ASCII white space first.
    """

    null: tuple[str, ...] = ("", "n/a")
    nan: tuple[str, ...] = ("NaN",)
    infinity: tuple[str, ...] = ("Inf", "+Inf", "Infinity")
    negative_infinity: tuple[str, ...] = ("-Inf", "-Infinity")
    date: str = DATE
    timestamp: str = TIMESTAMP

    def missing(self, t: Column) -> Column:
        return t.isNull() | t.isin(*self.null)

    def is_double(self, t: Column) -> Column:
        return t.isin(*self.nan, *self.infinity, *self.negative_infinity) | is_number_text(t)

    def double(self, t: Column) -> Column:
        return (
            F.when(self.missing(t), F.lit(None).cast("double"))
            .when(t.isin(*self.nan), F.lit(float("nan")))
            .when(t.isin(*self.infinity), F.lit(float("inf")))
            .when(t.isin(*self.negative_infinity), F.lit(float("-inf")))
            .when(is_number_text(t), t.try_cast("double"))
        )


def _trimmed_cells(uploads: DataFrame, lines: DataFrame, opts: ReaderOptions) -> DataFrame:
    """upload_id, line_no, position, t: every cell of the well-formed records."""
    cells = drop_malformed(uploads, lines, opts).select("upload_id", "line_no", F.posexplode("cells").alias("pos", "cell"))
    return cells.select("upload_id", "line_no", (F.col("pos") + 1).cast("int").alias("position"), ascii_trim(F.col("cell")).alias("t"))


def typed_cells(uploads: DataFrame, lines: DataFrame, markers: Markers = Markers(), opts: ReaderOptions = PLAIN) -> DataFrame:
    """Every cell of every well-formed record as a typed double.

    Columns: upload_id, line_no, position, value, bad.
    """
    t = F.col("t")
    known = markers.missing(t) | markers.is_double(t)
    return _trimmed_cells(uploads, lines, opts).select(
        "upload_id", "line_no", "position", markers.double(t).alias("value"), (~known).alias("bad")
    )


def inferred_types(uploads: DataFrame, lines: DataFrame, markers: Markers = Markers(), opts: ReaderOptions = PLAIN) -> DataFrame:
    """The narrowest type that fits all cells of each column of each file.

    Columns: upload_id, position, name, type ('bigint', 'double', 'date',
    'timestamp' or 'string') and n_values, the cells that aren't missing.  A
    column without values is a string.  Every task keeps one small row per
    column, which says for each type whether all cells so far fit it.
    """
    t = F.col("t")
    date = written_time(t, markers.date).isNotNull()
    fits = {
        "bigint": t.rlike(INTEGER_SYNTAX) & t.try_cast("bigint").isNotNull(),
        "double": markers.is_double(t),
        "date": date,
        "timestamp": date | written_time(t, markers.timestamp).isNotNull(),
    }
    found = _trimmed_cells(uploads, lines, opts).filter(~markers.missing(t)).groupBy("upload_id", "position").agg(
        F.count("*").alias("n_values"), *[F.bool_and(fit).alias(name) for name, fit in fits.items()]
    )
    kind = F.coalesce(*[F.when(F.col(name), name) for name in fits], F.lit("string"))
    return header_names(uploads, lines, opts).join(found, ["upload_id", "position"], "left").select(
        "upload_id", "position", "name", kind.alias("type"), F.coalesce("n_values", F.lit(0).cast("long")).alias("n_values")
    )


# ---- SQL statements of the same results, for checking ---------------------------
# The CTEs below re-state the reader in DuckDB SQL; each query appends its own
# final SELECT.

def upload_records_ctes(dialect: bool = False) -> str:
    """The reader as DuckDB CTEs; `dialect` adds comment skipping, trimming and limits."""
    skip = "l2.text <> ''" + (" AND NOT starts_with(l2.text, '#')" if dialect else "")
    field = "x"
    if dialect:
        field = "trim(x, ' ' || chr(9))"
    oversized = "len(raw) > 20480 OR list_contains(list_transform(raw, lambda x: length(x) > 1000000), true)" if dialect else "false"
    return r"""
WITH u AS (
  SELECT upload_id, has_header, CASE WHEN delimiter_code = 2 THEN ';' ELSE ',' END AS sep FROM uploads
),
l1 AS (
  SELECT upload_id, line_no, line,
    CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t0
  FROM upload_lines
),
l2 AS (
  SELECT upload_id, line_no, line,
    CASE WHEN ends_with(t0, chr(13)) THEN substr(t0, 1, length(t0) - 1) ELSE t0 END AS text
  FROM l1
),
f AS (
  SELECT l2.upload_id, l2.line_no, l2.line, l2.text, u.has_header,
    CASE WHEN u.sep = ';'
      THEN regexp_extract_all(';' || l2.text, ';((?:[^;"]|"(?:[^"\\]|\\.)*(?:"|$))*)', 1)
      ELSE regexp_extract_all(',' || l2.text, ',((?:[^,"]|"(?:[^"\\]|\\.)*(?:"|$))*)', 1)
    END AS raw
  FROM l2 JOIN u USING (upload_id) WHERE """ + skip + r"""
),
c AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN """ + field + r""" = '' THEN NULL
      WHEN length(""" + field + r""") >= 2 AND starts_with(""" + field + r""", '"') AND ends_with(""" + field + r""", '"')
      THEN replace(substr(""" + field + r""", 2, length(""" + field + r""") - 2), '\"', '"') ELSE """ + field + r""" END) AS cells,
    """ + oversized + r""" AS oversized
  FROM f
),
h AS (
  SELECT upload_id, min(line_no) AS head_line_no, arg_min(len(cells), line_no) AS width,
         arg_min(cells, line_no) AS head_cells, bool_or(has_header) AS has_header
  FROM c GROUP BY upload_id
),
r AS (
  SELECT c.upload_id, c.line_no, c.line, c.text, c.cells, len(c.cells) AS n_fields, h.width, c.oversized
  FROM c JOIN h USING (upload_id)
  WHERE NOT (c.has_header AND c.line_no = h.head_line_no)
)
"""


UPLOAD_RECORDS_CTES = upload_records_ctes()

CSV_SCAN_SQL = UPLOAD_RECORDS_CTES + "SELECT upload_id, line_no, cells FROM r"

HEADER_NAMES_SQL = UPLOAD_RECORDS_CTES + r"""
SELECT upload_id, pos::INTEGER AS position,
  CASE WHEN has_header AND head_cells[pos] IS NOT NULL AND head_cells[pos] <> '' THEN head_cells[pos]
       ELSE '_c' || CAST(pos - 1 AS VARCHAR) END AS name
FROM h, range(1, width + 1) t(pos)
"""

DROP_MALFORMED_SQL = UPLOAD_RECORDS_CTES + "SELECT upload_id, line_no, cells FROM r WHERE n_fields = width"

PERMISSIVE_SQL = UPLOAD_RECORDS_CTES + r"""
SELECT upload_id, line_no,
  list_transform(range(1, width + 1), lambda i: cells[i]) AS cells,
  CASE WHEN n_fields <> width THEN text END AS corrupt
FROM r
"""

FAILFAST_SQL = UPLOAD_RECORDS_CTES + r"""
SELECT h.upload_id, min(r.line_no) FILTER (WHERE r.n_fields <> r.width) IS NOT NULL AS fails,
  (min(r.line_no) FILTER (WHERE r.n_fields <> r.width))::INTEGER AS first_bad_line
FROM h LEFT JOIN r USING (upload_id) GROUP BY h.upload_id
"""

DIALECT_SCAN_SQL = upload_records_ctes(dialect=True) + (
    "SELECT upload_id, line_no, cells FROM r WHERE n_fields = width AND NOT oversized"
)

# ASCII white space for DuckDB's trim.
SQL_ASCII_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
SQL_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

TYPED_SCAN_SQL = UPLOAD_RECORDS_CTES + r"""
, cells AS (
  SELECT upload_id, line_no, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
  FROM r WHERE n_fields = width
),
t AS (SELECT upload_id, line_no, position, trim(cell, """ + SQL_ASCII_SPACE + r""") AS t FROM cells)
SELECT upload_id, line_no, position::INTEGER AS position,
  CASE WHEN t IS NULL OR t IN ('', 'n/a') THEN NULL
       WHEN t = 'NaN' THEN 'NaN'::DOUBLE
       WHEN t IN ('Inf', '+Inf', 'Infinity') THEN 'inf'::DOUBLE
       WHEN t IN ('-Inf', '-Infinity') THEN '-inf'::DOUBLE
       WHEN regexp_full_match(t, """ + SQL_NUMBER + r""") THEN TRY_CAST(t AS DOUBLE) END AS value,
  NOT (t IS NULL OR t IN ('', 'n/a', 'NaN', 'Inf', '+Inf', 'Infinity', '-Inf', '-Infinity')
       OR regexp_full_match(t, """ + SQL_NUMBER + r""")) AS bad
FROM t
"""

INFERRED_TYPES_SQL = UPLOAD_RECORDS_CTES + r"""
, names AS (
  SELECT upload_id, pos::INTEGER AS position,
    CASE WHEN has_header AND head_cells[pos] IS NOT NULL AND head_cells[pos] <> '' THEN head_cells[pos]
         ELSE '_c' || CAST(pos - 1 AS VARCHAR) END AS name
  FROM h, range(1, width + 1) t(pos)
),
cells AS (
  SELECT upload_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell FROM r WHERE n_fields = width
),
t AS (
  SELECT upload_id, position, trim(cell, """ + SQL_ASCII_SPACE + r""") AS t FROM cells
),
fits AS (
  SELECT upload_id, position, count(*) AS n_values,
    bool_and(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL) AS whole,
    bool_and(t IN ('NaN', 'Inf', '+Inf', 'Infinity', '-Inf', '-Infinity') OR regexp_full_match(t, """ + SQL_NUMBER + r""")) AS number,
    bool_and(regexp_full_match(t, '\d{4}-\d\d-\d\d') AND TRY_CAST(t AS DATE) IS NOT NULL) AS date,
    bool_and(regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL) AS time
  FROM t WHERE t NOT IN ('', 'n/a') GROUP BY upload_id, position
)
SELECT upload_id, position, name,
  CASE WHEN whole THEN 'bigint' WHEN number THEN 'double' WHEN date THEN 'date' WHEN time THEN 'timestamp' ELSE 'string' END AS type,
  coalesce(n_values, 0) AS n_values
FROM names LEFT JOIN fits USING (upload_id, position)
"""
