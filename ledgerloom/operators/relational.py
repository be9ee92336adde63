"""General relational helpers the reports are written with.

Each is a thin, declarative composition of DataFrame operations, kept here
so that jobs state the same semantics the same way (NULL handling,
tie-breaking, inclusive and half-open ranges).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range on numbers, timestamps or their text."""
    return df.where(F.col(col).between(lo, hi))


def filter_patterns(df: DataFrame, col: str, include: Sequence[str] = (), exclude: Sequence[str] = (),
                    exclude_exact: Sequence[str] = (), ignore_case: bool = True) -> DataFrame:
    """Rows matching any include pattern (SQL LIKE) and no exclude pattern or exact name."""
    c = F.col(col)
    like = (lambda p: c.ilike(p)) if ignore_case else (lambda p: c.like(p))
    cond = F.lit(True)
    if include:
        inc = None
        for p in include:
            inc = like(p) if inc is None else inc | like(p)
        cond = cond & F.coalesce(inc, F.lit(False))
    for p in exclude:
        cond = cond & ~F.coalesce(like(p), F.lit(False))
    if exclude_exact:
        names = [n.lower() for n in exclude_exact] if ignore_case else list(exclude_exact)
        key = F.lower(c) if ignore_case else c
        cond = cond & ~F.coalesce(key.isin(names), F.lit(False))
    return df.where(cond)


def recode(col: Column | str, rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching (condition, value) rule wins; otherwise ``default`` (a value or a column)."""
    out = default if isinstance(default, Column) else F.lit(default)
    for cond, value in reversed(list(rules)):
        out = F.when(F.coalesce(cond, F.lit(False)), value if isinstance(value, Column) else F.lit(value)).otherwise(out)
    return out


def drop_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows holding a missing, NaN or infinite number in any listed column."""
    cond = F.lit(True)
    for c in columns:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return df.where(cond)


def lookup_rows(df: DataFrame, key: str, values: Sequence, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows (or cells) by key values."""
    out = df.where(F.col(key).isin(list(values)))
    return out.select(key, *columns) if columns else out


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Count and percent of all rows per value (NULL is a value), percent to 2 decimals."""
    total = df.agg(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    pct = F.round(F.try_divide(F.lit(100) * F.col("rows").cast("decimal(20,0)"), total), 2)
    return g.withColumn("pct", pct.cast("decimal(38,2)"))


def crosstab(df: DataFrame, rows: str, col: str, values: Sequence) -> DataFrame:
    """Counts with ``col`` values as columns; an absent pair is NULL, not 0."""
    return df.groupBy(rows).pivot(col, list(values)).count()


def arg_extremes(df: DataFrame, key: str, value: str) -> DataFrame:
    """Key of the largest and of the smallest value; ties go to the smallest key."""
    v = F.col(value)
    return df.where(v.isNotNull()).agg(
        F.min_by(F.col(key), F.struct(-v if isinstance(df.schema[value].dataType, T.NumericType) else v,
                                      F.col(key))).alias(f"{key}_of_max"),
        F.min_by(F.col(key), F.struct(v, F.col(key))).alias(f"{key}_of_min"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first n rows per group under ``order`` (give a tie-breaker in ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows under ``order``; planned as a per-task top-k."""
    return df.orderBy(*order).limit(k)


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int) -> DataFrame:
    """Rows at positions [start, stop) under ``order``."""
    return df.orderBy(*order).offset(start).limit(max(0, stop - start))


def align_columns(frames: dict[str, DataFrame], key: str) -> DataFrame:
    """Place the value columns of several frames side by side by an explicit key.

    Each frame's non-key columns are prefixed with its name; keys missing
    from a frame get NULLs (a full outer join).
    """
    out = None
    for name, df in frames.items():
        d = df.select(key, *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != key])
        out = d if out is None else out.join(d, key, "full")
    return out


def aggregate_twice(df: DataFrame, inner_keys: Sequence[str], inner: Sequence[Column],
                    outer_keys: Sequence[str], outer: Sequence[Column]) -> DataFrame:
    """Aggregate of aggregates, such as the mean group size per period."""
    return df.groupBy(*inner_keys).agg(*inner).groupBy(*outer_keys).agg(*outer)


def bucket_of(col: str, lo: float, hi: float, n: int) -> Column:
    """WIDTH_BUCKET: 0 below the range, n + 1 from ``hi`` up."""
    return F.width_bucket(F.col(col), F.lit(lo), F.lit(hi), F.lit(n))


def alter_columns(df: DataFrame, add: dict[str, str] | None = None, drop: Sequence[str] = (),
                  retype: dict[str, str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Add NULL columns of a type, drop, retype and rename columns, in that order."""
    out = df
    for name, typ in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(typ))
    out = out.drop(*drop)
    for name, typ in (retype or {}).items():
        out = out.withColumn(name, F.col(name).cast(typ))
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


# Tasks that rows with a NULL key are spread over.
NULL_KEY_TASKS = 1024


def left_join_nonnull(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join that spreads rows with a NULL key over many tasks.

    A NULL key never matches, but a shuffled join would send every row with one
    to the same task. A second key, 0 for all rows that can match, deals them
    out by a hash of the row; the left side is read once.
    """
    hashed = [c for c, t in zip(left.columns, left.schema) if not isinstance(t.dataType, (T.MapType, T.VariantType))]
    spread = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*hashed), F.lit(NULL_KEY_TASKS)) + 1).otherwise(0).cast("int")
    dealt = right.withColumn("_zero", F.lit(0))
    rows = left.withColumn("_spread", spread).join(dealt, (F.col(left_key) == dealt[right_key]) & (F.col("_spread") == F.col("_zero")), "left")
    return rows.drop("_spread", "_zero")


def top_n_by(df: DataFrame, key: Column, n: int, descending: bool = False,
             tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The n rows with the smallest (or largest) numeric ``key``, exactly.

    A plain ``orderBy().limit(n)`` sends n rows from every partition to one
    task, which grows with the number of partitions. Here a threshold on the
    key is found first (approximate percentile, widened until at least n rows
    pass it), and only those candidates are ordered. Rows with a NULL key come
    last and are kept when fewer than n others exist.
    """
    keyed = df.agg(F.count(key)).first()[0]
    frac = min(1.0, (1.1 * n + 10 * n ** 0.5 + 100) / max(keyed, 1))
    k = key.alias("_key")
    while True:
        q = 1.0 - frac if descending else frac
        thr = df.agg(F.percentile_approx(k, q, 10000)).first()[0]
        passes = key >= F.lit(thr) if descending else key <= F.lit(thr)
        cand = df.where(passes | key.isNull()) if keyed < n else df.where(passes)
        if frac >= 1.0 or cand.count() >= n:
            break
        frac = min(1.0, frac * 2)
    first = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return cand.orderBy(first, *tiebreak).limit(n)
