"""Text builders for the reference SQL (DuckDB) that tests compare jobs with."""

from __future__ import annotations


def mean2(expr: str, where: str | None = None) -> str:
    """DuckDB text for an exact mean rounded half up to 2 decimals.

    Works on cents as integers so no binary floating point is involved.
    """
    f = f" FILTER (WHERE {where})" if where else ""
    s = f"CAST(round(sum({expr}){f} * 100) AS HUGEINT)"
    c = f"NULLIF(count({expr}){f}, 0)"
    return (f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {c}) // (2 * {c})) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))")


def vol2(expr: str, where: str | None = None) -> str:
    """DuckDB text for round(sum(expr), 2) as decimal(38,2)."""
    f = f" FILTER (WHERE {where})" if where else ""
    return f"CAST(round(sum({expr}){f}, 2) AS DECIMAL(38,2))"


def cnt(expr: str, where: str | None = None) -> str:
    f = f" FILTER (WHERE {where})" if where else ""
    return f"count({expr}){f}"
