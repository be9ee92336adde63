"""Text clean-up expressions: country codes, fold keys, trimmed case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Uncategorized"

# Full country names that the operational data uses in place of ISO-2 codes.
COUNTRY_ALIASES = {"FRANCE": "FR"}


def norm_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def recode_country(c: Column | str, unknown: str = UNKNOWN_COUNTRY) -> Column:
    """Trim and upper-case a country; map full names to ISO-2; blank/NULL to a label."""
    raw = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    out = raw
    for name, code in COUNTRY_ALIASES.items():
        out = F.when(raw == F.lit(name), F.lit(code)).otherwise(out)
    return F.when(raw.isNull() | (raw == F.lit("")), F.lit(unknown)).otherwise(out)


def fold_key(c: Column | str) -> Column:
    """Lower-cased text with every character that is not a letter or digit removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(col), r"[^\p{L}\p{Nd}]", "")


def contains_any(c: Column, patterns: list[str] | tuple[str, ...]) -> Column:
    """True when ``c`` contains any of ``patterns``; NULL ``c`` gives false."""
    if not patterns:
        return F.lit(False)
    cond = None
    for p in patterns:
        t = F.coalesce(c.contains(p), F.lit(False))
        cond = t if cond is None else (cond | t)
    return cond
