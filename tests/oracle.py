"""Compare a Spark DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

ATLAS_TABLES = ("taxa", "checklist_pages", "density_features", "occurrences", "sst_grids")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ATLAS_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def compare(df, tables_dir: str, sql: str, digits: int = 6) -> list[str]:
    """Differences between ``df`` and the SQL result as multisets of rows
    (floats rounded to ``digits``); an empty list means they agree."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = Counter(_norm(tuple(r), digits) for r in df.collect())
    want = Counter(_norm(tuple(r), digits) for r in expected)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return problems
