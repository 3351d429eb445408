"""Compare a Spark query result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "churnlab" / "sql"
TABLES = ["telco_customers", "campaign_contacts", "survival_scores", "uplift_scores",
          "budget_requests"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x)
                         if not isinstance(x, (list, tuple)) else tuple(x) for x in rec))
    return sorted(out, key=lambda r: tuple(
        (x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def compare(spark_df, tables_dir: str, name: str) -> list[str]:
    """Differences between a Spark DataFrame and the named SQL statement, if any."""
    sql = (SQL_DIR / f"{name}.sql").read_text()
    expected = duckdb_result(tables_dir, sql)
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    a, b = rows(got, list(got.columns)), rows(expected, list(expected.columns))
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b)
           if len(x) != len(y) or not all(_same(u, v) for u, v in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0]}")
    return problems
