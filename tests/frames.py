"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

LANDING_TABLES = ("season_files", "season_lines", "rating_categories", "file_withdrawals")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


class DuckResult:
    """Column names and rows of a DuckDB query; NULL stays None and NaN stays NaN."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duck_result(sql: str, folder: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import glob

    for t in LANDING_TABLES:
        pattern = os.path.join(folder, f"{t}*.parquet")
        if glob.glob(pattern):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, [tuple(_plain(v) for v in r) for r in cur.fetchall()])


def _plain(v):
    """Python scalar (or tuple) with NULL as None and NaN kept as float NaN."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    try:
        if pd.isna(v) and not isinstance(v, float):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row, digits: int = 3):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "NaN" if math.isnan(x) else round(x, digits) + 0.0
        out.append((x is None, type(x).__name__, str(x)))
    return tuple(out)


def frame_rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in rec) for rec in df.astype(object).itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def close(x, y, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(p, q, rel, abs_tol) for p, q in zip(x, y))
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, bool) or isinstance(y, bool):
        return isinstance(x, bool) and isinstance(y, bool) and x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        fx, fy = float(x), float(y)
        if math.isnan(fx) or math.isnan(fy):
            return math.isnan(fx) and math.isnan(fy)
        return math.isclose(fx, fy, rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_same(spark_df, duck_df: DuckResult, key=None, rel: float = 1e-7, abs_tol: float = 1e-9) -> None:
    """Equal column names and equal multisets of rows, floats within a tolerance.

    With ``key`` (column names), rows are matched on their exact key values;
    otherwise both sides are sorted on coarsely rounded values.
    """
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    a = spark_rows(spark_df)
    b = duck_df.rows
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if key:
        idx = [list(spark_df.columns).index(k) for k in key]
        ka = {tuple(r[i] for i in idx): r for r in a}
        kb = {tuple(r[i] for i in idx): r for r in b}
        assert len(ka) == len(a), "key not unique in the Spark result"
        missing = set(ka) ^ set(kb)
        assert not missing, f"keys on one side only: {list(missing)[:3]}"
        pairs = [(ka[k], kb[k]) for k in ka]
    else:
        pairs = list(zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key)))
    bad = [(x, y) for x, y in pairs if not close(x, y, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
