"""Exact percentiles without an unbounded group in one task.

Values are first reduced to distinct (group, value, count) rows. These are
ranked with skew-safe running totals, and each order statistic is picked by an
equi-join on the group with a rank-range condition, so no task holds a group's
values, however large that group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.windows import running_totals
from ledgerloom.session import reuse


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = ()) -> DataFrame:
    """Percentiles with linear interpolation at position p * (n - 1), per group.

    Returns one row per group with a column ``p<i>`` for each requested
    probability (in the order given) and ``n``, the count of non-null values.
    """
    by = list(by)
    x = F.col(value).cast("double")
    counts = reuse(df.where(F.col(value).isNotNull()).groupBy(*by, x.alias("_x"))
                   .agg(F.count(F.lit(1)).alias("_c")))
    ranked = running_totals(counts, by, ["_x"], "_c", name="_end")
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c"))
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("n"))
    targets = sizes.select(*by, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("pos"))
        for i, p in enumerate(probs)])).alias("_t")).select(*by, "n", "_t.i", "_t.pos")
    targets = targets.withColumn("_klo", F.floor("pos").cast("bigint")) \
        .withColumn("_khi", F.least(F.col("_klo") + 1, F.col("n") - 1))
    cond = F.lit(True)
    for k in by:
        cond = cond & F.col(f"_r_{k}").eqNullSafe(F.col(k))
    r = ranked.select(*[F.col(k).alias(f"_r_{k}") for k in by], "_x", "_start", "_end")
    if not by:
        # One row per requested probability: a bounded table to send to every task.
        targets = F.broadcast(targets)
    lo = targets.join(r, cond & (F.col("_start") <= F.col("_klo")) & (F.col("_klo") < F.col("_end")))
    lo = lo.select(*by, "n", "i", "pos", "_khi", F.col("_x").alias("_xlo"))
    hi = lo.join(r, cond & (F.col("_start") <= F.col("_khi")) & (F.col("_khi") < F.col("_end")))
    q = hi.select(*by, "n", "i", (F.col("_xlo") + (F.col("pos") - F.floor("pos")) * (F.col("_x") - F.col("_xlo")))
                  .alias("q"))
    wide = q.groupBy(*by, "n").pivot("i", list(range(len(probs)))).agg(F.first("q"))
    return wide.select(*by, "n", *[F.col(str(i)).alias(f"p{i}") for i in range(len(probs))])
