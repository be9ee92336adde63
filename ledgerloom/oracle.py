"""Compare a job's DataFrame with reference SQL run in DuckDB.

Used by the test-suite: the tables of a folder are registered in DuckDB as
views under their names, the SQL is run there, and both results are
compared as multisets after normalising numbers and NULLs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v)
    return v


def duckdb_rows(sql: str, root: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare(df: DataFrame, sql: str, root: str, tables: list[str],
            digits: int = 6) -> tuple[bool, str]:
    """True when the job and the SQL return the same multiset of rows."""
    cols, ref = duckdb_rows(sql, root, tables)
    got_rows = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in got_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in ref)
    if a == b:
        return True, f"{len(got_rows)} rows match"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"{len(got_rows)} vs {len(ref)} rows; job only: {only_a}; "
                   f"sql only: {only_b}")
