"""Compare a Spark result with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_reports", "stations", "report_files", "fog_requests", "form_inputs"]


def duck_rows(sql: str, folder: str, features: str | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables in ``folder`` and, as view ``features``, a stored feature table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if features:
        con.execute(f"CREATE VIEW features AS SELECT * FROM read_parquet('{features}/*.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel_tol: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(
    spark_df, sql: str, folder: str, features: str | None = None, rel_tol: float = 1e-9, abs_tol: float = 1e-9
):
    """The Spark result and the SQL result hold the same rows as multisets.

    Columns are matched by name; doubles compare within the given tolerances.
    """
    cols, duck = duck_rows(sql, folder, features)
    assert sorted(cols) == sorted(spark_df.columns), (cols, spark_df.columns)
    ours = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck]
    assert len(ours) == len(theirs), (len(ours), len(theirs))
    ours.sort(key=_sort_key)
    theirs.sort(key=_sort_key)
    for a, b in zip(ours, theirs):
        if not _close(a, b, rel_tol, abs_tol):
            diffs = [
                (c, x, y) for c, x, y in zip(cols, a, b) if not _close(x, y, rel_tol, abs_tol)
            ]
            raise AssertionError(f"rows differ: {diffs}\nspark={a}\nsql={b}")
