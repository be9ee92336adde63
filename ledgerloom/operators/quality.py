"""Data-quality checks and reconciliation as distributed aggregations.

Every check is an aggregation with map-side partial results, so a hot key
(one company or source holding a third of the rows) adds work to the
partial aggregates, not to one task holding its raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timefn import units_between_boundaries


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row counts; NULL keys skipped."""
    return (df.dropna(subset=list(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def purge_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop every row of a key held more than once, keeping no copy.

    Rows with a NULL key never match the duplicate list in the anti join,
    so they stay.
    """
    dups = duplicate_keys(df, [key]).select(key)
    return df.join(dups, key, "left_anti")


def dedupe_rows(df: DataFrame, copies_name: str = "copies") -> DataFrame:
    """One row per distinct row, with how many input rows were equal to it.

    Grouping treats NULLs in the same column as equal, as DISTINCT does.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_name))


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id",
            child_id: str = "id") -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key."""
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    c = child.where(F.col(fk).isNotNull())
    return (c.join(parents, c[fk] == parents["_pk"], "left_anti")
            .select(F.col(child_id).cast("string").alias("child_id"),
                    F.col(fk).cast("string").alias("fk_value")))


def null_counts_and_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per check: NULLs per column ('null:c') and rows meeting each rule.

    All checks are computed in one aggregation pass and then unpivoted.
    A rule whose condition is NULL for a row does not count that row.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in df.columns]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"rule:{name}")
             for name, cond in rules.items()]
    wide = df.agg(*aggs)
    names = [f"null:{c}" for c in df.columns] + [f"rule:{n}" for n in rules]
    checks = F.array(*[F.struct(F.lit(n).alias("check_name"),
                                F.col(f"`{n}`").cast("bigint").alias("failing_rows"))
                       for n in names])
    return wide.select(F.explode(checks).alias("c")).select("c.*")


def control_totals(source: DataFrame, target: DataFrame, measure: str = "amount") -> DataFrame:
    """Exact decimal sums and counts of a measure on two copies, in one pass.

    Both sides are tagged and unioned, so one aggregation (with partial
    sums per task) replaces two aggregations and a join.
    """
    both = (source.select(F.lit(True).alias("_src"), F.col(measure).alias("_m"))
            .unionByName(target.select(F.lit(False).alias("_src"), F.col(measure).alias("_m"))))
    s = F.when(F.col("_src"), F.col("_m"))
    t = F.when(~F.col("_src"), F.col("_m"))
    out = both.agg(F.sum(s).cast("decimal(38,2)").alias("source_sum"),
                   F.sum(t).cast("decimal(38,2)").alias("target_sum"),
                   F.count(s).alias("source_count"), F.count(t).alias("target_count"))
    return out.withColumn("difference",
                          (F.col("target_sum") - F.col("source_sum")).cast("decimal(38,2)"))


@dataclass(frozen=True)
class CopyPair:
    """A source table, its warehouse copy and the freshness column to compare."""

    name: str
    source: DataFrame
    target: DataFrame
    ts: str


def reconcile(pairs: Iterable[CopyPair]) -> DataFrame:
    """Counts, latest timestamps, differences, ratios and lag per copied table.

    Each pair becomes one tagged union aggregated once; tables whose
    source is empty are left out.
    """
    parts = []
    for p in pairs:
        parts.append(p.source.select(F.lit(p.name).alias("table_name"), F.lit(True).alias("_src"),
                                     F.col(p.ts).cast("timestamp_ntz").alias("_ts")))
        parts.append(p.target.select(F.lit(p.name).alias("table_name"), F.lit(False).alias("_src"),
                                     F.col(p.ts).cast("timestamp_ntz").alias("_ts")))
    u = parts[0]
    for x in parts[1:]:
        u = u.unionByName(x)
    agg = (u.groupBy("table_name")
           .agg(F.count_if(F.col("_src")).alias("source_rows"),
                F.count_if(~F.col("_src")).alias("target_rows"),
                F.max(F.when(F.col("_src"), F.col("_ts"))).alias("source_latest"),
                F.max(F.when(~F.col("_src"), F.col("_ts"))).alias("target_latest"))
           .where(F.col("source_rows") > 0))
    src = F.col("source_rows").cast("decimal(20,0)")
    diff = F.col("target_rows") - F.col("source_rows")
    return agg.select(
        "table_name", "source_rows", "target_rows", "source_latest", "target_latest",
        diff.alias("row_diff"),
        F.round(F.try_divide(diff.cast("decimal(20,0)"), src), 2).cast("decimal(38,2)").alias("diff_ratio"),
        F.round(F.try_divide(F.col("target_rows").cast("decimal(20,0)"), src), 2)
        .cast("decimal(38,2)").alias("coverage"),
        units_between_boundaries("hour", "target_latest", "source_latest").alias("lag_hours"))


def table_size(df: DataFrame, name: str) -> DataFrame:
    """Row count and stored megabytes of a file-backed table in one scan.

    File sizes come from the scan's hidden ``_metadata`` column, taken once
    per distinct file.
    """
    per_file = (df.select("_metadata.file_path", "_metadata.file_size")
                .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("file_size").alias("bytes")))
    return per_file.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.round(F.coalesce(F.sum("bytes"), F.lit(0)).cast("decimal(38,6)") / F.lit(1048576), 2)
        .cast("decimal(38,2)").alias("megabytes"))


def load_coverage(spark: SparkSession, expected: Sequence[str], loaded: dict[str, DataFrame]) -> DataFrame:
    """Which expected tables were loaded and which are missing, with row counts.

    Names are compared trimmed and lower-cased. Each loaded table is
    counted by its own distributed job; only the per-table counts meet.
    """
    exp = spark.createDataFrame([(n.strip().lower(),) for n in expected], "table_name string").distinct()
    counts = None
    for name, df in loaded.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.strip().lower()).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        counts = spark.createDataFrame([], "table_name string, rows bigint")
    counts = counts.groupBy("table_name").agg(F.sum("rows").cast("bigint").alias("rows"))
    j = (exp.withColumn("_e", F.lit(True))
         .join(counts.withColumn("_l", F.lit(True)), "table_name", "full"))
    return j.select("table_name", F.coalesce("_e", F.lit(False)).alias("expected"),
                    F.coalesce("_l", F.lit(False)).alias("loaded"), "rows")
