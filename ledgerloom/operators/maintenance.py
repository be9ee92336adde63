"""Table maintenance as DataFrame transforms followed by a write.

Plain Parquet tables cannot be updated in place, so UPDATE, DELETE and
MERGE become projections and joins whose result is written as a new
version; ``publish`` then points the catalog name at it, so readers see
either the old or the new version, never a partial one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column | object]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; NULL conditions change nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({
        c: F.when(hit, v if isinstance(v, Column) else F.lit(v).cast(df.schema[c].dataType))
        .otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_from(target: DataFrame, patch: DataFrame, key: str, columns) -> DataFrame:
    """Copy columns from matching patch rows, NULLs included; insert nothing.

    The patch must hold each key once. A match flag, not ``coalesce``,
    decides, so a NULL in the patch overwrites the target value.
    """
    p = patch.select(F.col(key).alias("_pk"), F.lit(True).alias("_hit"),
                     *[F.col(c).alias(f"_p_{c}") for c in columns])
    j = target.join(p, target[key] == p["_pk"], "left")
    out = j.withColumns({c: F.when(F.col("_hit"), F.col(f"_p_{c}")).otherwise(F.col(c))
                         for c in columns})
    return out.select(*target.columns)


def replace_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose key is in the batch, then append the whole batch.

    Duplicates inside the batch all survive; target rows with a NULL key
    always stay because they match nothing in the anti join.
    """
    keys = batch.select(F.col(key).alias("_bk")).where(F.col("_bk").isNotNull()).distinct()
    kept = target.join(keys, target[key] == keys["_bk"], "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def archived_rows(live: DataFrame, archive: DataFrame, cursor_col: str, after: str,
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Archive rows strictly after a cursor, cast to the live schema, ready to be appended.

    Missing columns become NULL; ``defaults`` replaces NULLs.
    """
    rows = archive.where(F.col(cursor_col) > F.lit(after).cast(live.schema[cursor_col].dataType))
    cols = []
    for f in live.schema.fields:
        c = F.col(f.name) if f.name in rows.columns else F.lit(None)
        c = c.cast(f.dataType)
        if defaults and f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def version_name(table: str) -> str:
    """A new, unique version name: table__yyyyMMddHHmmss_<suffix>."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{table}__{stamp}_{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, store: str, table: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a new version folder of ``table`` under ``store``."""
    path = f"{store.rstrip('/')}/{table}/{version_name(table)}"
    df.write.mode(mode).parquet(path)
    return path


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Point a catalog view at a version folder; readers switch atomically."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def materialize(spark: SparkSession, df: DataFrame, store: str, table: str) -> DataFrame:
    """Refresh a stored report: write a new version, repoint the name, read back.

    A refresh never appends: the name always resolves to exactly one
    complete version, and earlier versions stay as the archive.
    """
    path = write_version(df, store, table)
    publish(spark, table, path)
    return spark.table(table)


def create_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], location: str,
                 defaults: dict[str, str] | None = None) -> None:
    """Create a typed Parquet table if absent, with column defaults (SQL literals)."""
    cols = []
    for col, typ in columns:
        d = (defaults or {}).get(col)
        cols.append(f"`{col}` {typ}" + (f" DEFAULT {d}" if d is not None else ""))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet LOCATION '{location}'")


def insert_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append a frame's rows to a table; columns the frame lacks take their defaults."""
    view = f"_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    try:
        spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
