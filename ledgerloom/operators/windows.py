"""Ordered 'previous row' values without putting a whole group in one task.

A plain ``lag`` window sorts each partition key in a single task, so a
group holding a third of the rows (or a global order with no key at all)
would run on one core. ``previous_values`` instead range-partitions the
rows on (keys, order), takes ``lag`` inside each range bucket, and repairs
each bucket's first row per key from the last row of the same key in the
nearest earlier bucket. The repair table holds one row per (bucket, key),
so even a hot key adds at most one row per bucket. The bucketed rows are
checkpointed once, which also cuts the lineage for recovery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import reuse


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], prefix: str = "prev_",
                    buckets: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the previous row's value within
    the key group under ``order`` (ascending, NULLs first), NULL on the first
    row, plus ``_has_prev`` telling whether a previous row exists.
    """
    keys, order, values = list(keys), list(order), list(values)
    n = _bucket_count(df, buckets)
    # Bucket ids come from the partition a row lands in; the rows are written
    # once so the in-bucket pass and the repair table see the same buckets.
    ranged = reuse(df.repartitionByRange(n, *keys, *order).withColumn("_b", F.spark_partition_id()))
    w = Window.partitionBy("_b", *keys).orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(w))
    for v in values:
        local = local.withColumn(f"_lag_{v}", F.lag(v).over(w))

    order_struct = F.struct(*[F.col(c) for c in order])
    value_struct = F.struct(*[F.col(v).alias(v) for v in values])
    last = ranged.groupBy("_b", *keys).agg(F.max_by(value_struct, order_struct).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_b").alias("_kb"),
                        F.lag("_last").over(wb).alias("_carry"))
    cond = F.col("_b") == F.col("_kb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    # Only a bucket's first row per key needs the repair; the rest keep their lag.
    firsts = local.where(F.col("_rn") == 1).join(carry, cond, "left")
    firsts = firsts.withColumns({f"{prefix}{v}": F.col(f"_carry.{v}") for v in values}) \
        .withColumn("_has_prev", F.col("_carry").isNotNull())
    rest = local.where(F.col("_rn") > 1).withColumns(
        {f"{prefix}{v}": F.col(f"_lag_{v}") for v in values}).withColumn("_has_prev", F.lit(True))
    drop = ["_b", "_rn", "_kb", "_carry"] + [f"_lag_{v}" for v in values] + [f"_k_{k}" for k in keys]
    return firsts.drop(*drop).unionByName(rest.drop(*[d for d in drop if d in rest.columns]))


def lag_difference(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   default: Column | None = None, name: str = "delta") -> DataFrame:
    """value minus the previous value in the group; ``default`` stands in on the first row."""
    out = previous_values(df, keys, order, [value], prefix="_p_")
    prev = F.when(F.col("_has_prev"), F.col(f"_p_{value}")).otherwise(
        default if default is not None else F.lit(None))
    return out.withColumn(name, F.col(value) - prev).drop(f"_p_{value}", "_has_prev")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   name: str = "running", buckets: int | None = None) -> DataFrame:
    """Add the cumulative sum of ``value`` up to and including each row, per key group.

    Bucketed like ``previous_values``: a running sum
    inside each range bucket plus, per (bucket, key), the total of the same
    key in all earlier buckets.
    """
    keys, order = list(keys), list(order)
    n = _bucket_count(df, buckets)
    ranged = reuse(df.repartitionByRange(n, *keys, *order).withColumn("_b", F.spark_partition_id()))
    w = (Window.partitionBy("_b", *keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(value).over(w))
    totals = ranged.groupBy("_b", *keys).agg(F.sum(value).alias("_t"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_b").alias("_kb"),
                            F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_offset"))
    cond = F.col("_b") == F.col("_kb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    j = local.join(offsets, cond, "left")
    out = j.withColumn(name, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
    return out.drop("_b", "_local", "_kb", "_offset", *[f"_k_{k}" for k in keys])
