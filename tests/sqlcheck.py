"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["meters", "readings", "uploads", "upload_lines", "saved_models", "metric_points", "lineitem", "events"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def _flat(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        out = []
        for x in v:
            out.extend(_flat(x))
        return out
    return [v]


def _close(rows, drows, rel: float) -> bool:
    def key(r):
        return repr(tuple(norm(x, 3) if isinstance(x, float) else norm(x) for x in r))

    for ra, rb in zip(sorted(rows, key=key), sorted(drows, key=key)):
        fa, fb = _flat(list(ra)), _flat(list(rb))
        if len(fa) != len(fb):
            return False
        for x, y in zip(fa, fb):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) and math.isnan(y):
                    continue
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif norm(x) != norm(y):
                return False
    return True


def compare(df, con, sql: str, rel: float = 1e-6) -> tuple[bool, str]:
    """Order-insensitive comparison; floats equal within a relative tolerance."""
    rows = df.collect()
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    if [c.lower() for c in df.columns] != [c.lower() for c in dcols]:
        return False, f"columns differ: {df.columns} vs {dcols}"
    a = Counter(tuple(norm(x) for x in r) for r in rows)
    b = Counter(tuple(norm(x) for x in r) for r in drows)
    if a == b:
        return True, f"{len(rows)} rows equal"
    if len(rows) == len(drows) and _close(rows, drows, rel):
        return True, f"{len(rows)} rows equal within {rel} relative"
    return False, (
        f"spark {len(rows)} rows, sql {len(drows)} rows; only in spark e.g. {list((a - b).elements())[:3]}; "
        f"only in sql e.g. {list((b - a).elements())[:3]}"
    )
