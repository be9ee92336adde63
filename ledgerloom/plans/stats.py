"""Statistics over the ledger: correlations, summaries, chart data, sampling, splits.

Everything is an aggregation with partial results per task. Exact
quantiles come from ``exact_percentiles``: distinct values with counts,
ranked by skew-safe running totals, so no task holds a group's values. Values shared across all rows (global
minimum and maximum, fitted means and deviations) come from one
aggregation each, so only those few numbers reach the driver; per-group
values (bandwidths, quartiles) are aggregates joined back by group. Inputs
read by several passes are checkpointed once to the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.quantiles import exact_percentiles
from ledgerloom.operators.relational import top_n_by
from ledgerloom.plans.series import fuel_log
from ledgerloom.plans.spine import card_spend
from ledgerloom.session import reuse
from ledgerloom.sources.tables import Tables

LEDGER_MEASURES = ("amount", "vehicle_kilometers", "vehicle_fuel_volume")
HISTOGRAM_BINS = 10
DENSITY_POINTS = 50


def correlations(df: DataFrame, columns) -> DataFrame:
    """Pearson r for every unordered pair (col_a < col_b), over rows where both are set."""
    cols = sorted(columns)
    rows = []
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            tag = f"{a}__{b}"
            aggs += [F.count(x).alias(f"n_{tag}"), F.corr(x, y).alias(f"r_{tag}"),
                     F.var_samp(x).alias(f"vx_{tag}"), F.var_samp(y).alias(f"vy_{tag}")]
            rows.append((a, b, tag))
    wide = df.agg(*aggs)
    structs = []
    for a, b, tag in rows:
        ok = (F.col(f"n_{tag}") >= 2) & (F.col(f"vx_{tag}") > 0) & (F.col(f"vy_{tag}") > 0)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"n_{tag}").alias("n"),
                                F.when(ok, F.col(f"r_{tag}")).alias("r")))
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between amount, odometer and fuel volume."""
    return correlations(Tables(spark, root).expenses, LEDGER_MEASURES)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND var_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
        AND var_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
       THEN corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) END AS r FROM expenses"""
    for a, b in (("amount", "vehicle_fuel_volume"), ("amount", "vehicle_kilometers"),
                 ("vehicle_fuel_volume", "vehicle_kilometers")))


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of numeric columns.

    The columns are stacked into (column_name, value) rows so that one
    grouped pass serves them all.
    """
    cols = list(columns)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in cols])).alias("s")
    ).select("s.*")
    # One global aggregate, so that an empty table still has a row for each column.
    moments = df.agg(*[F.struct(
        F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")).alias(c) for c, v in ((c, F.col(c).cast("double")) for c in cols)])
    moments = moments.select(F.explode(F.array(*cols)).alias("m")).select("m.*")
    q = exact_percentiles(stacked, "_v", [0.25, 0.5, 0.75], by=["column_name"]).drop("n")
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        F.col("p0").alias("q25"), F.col("p1").alias("q50"), F.col("p2").alias("q75"), "max",
        F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"))


def describe_text(df: DataFrame, column: str) -> DataFrame:
    """Count, exact distinct count, most frequent value (ties: smallest) and its count."""
    freq = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    top = F.min_by(F.col("v"), F.struct(-F.col("c"), F.col("v")))
    return freq.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("count"),
                    F.count(F.lit(1)).alias("distinct"), top.alias("top"),
                    F.max("c").alias("freq")).select(
        F.lit(column).alias("column_name"), "count",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
        "distinct", "top", "freq")


def describe_columns(spark: SparkSession, root: str, numeric=("amount", "vehicle_fuel_volume"),
                     text=("currency", "source_type")) -> DataFrame:
    """Summary statistics: spread and exact quartiles for numbers, frequencies for text."""
    e = Tables(spark, root).expenses
    parts = [describe_numeric(e, numeric)] + [describe_text(e, c) for c in text]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
  stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min,
  quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, max(CAST({c} AS DOUBLE)) AS max,
  CAST(NULL AS BIGINT) AS distinct, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM expenses"""
     for c in ("amount", "vehicle_fuel_volume")]
    + [f"""SELECT '{c}', (SELECT count({c}) FROM expenses), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  (SELECT count(DISTINCT {c}) FROM expenses),
  (SELECT {c} FROM expenses WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
  (SELECT count(*) FROM expenses WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)"""
       for c in ("currency", "source_type")])


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group."""
    x = F.col(value).cast("double")
    d = df.where(F.col(value).isNotNull()).select(F.col(by), x.alias("_x"))
    q = (exact_percentiles(d, "_x", [0.25, 0.5, 0.75], by=[by])
         .select(by, F.col("p0").alias("q1"), F.col("p1").alias("median"), F.col("p2").alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = d.join(q, by)
    inside = (F.col("_x") >= lo) & (F.col("_x") <= hi)
    return j.groupBy(by, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))


def amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot data of expense amounts per source type."""
    return box_stats(Tables(spark, root).expenses, "amount", "source_type")


AMOUNT_BOX_STATS_SQL = """
WITH q AS (
  SELECT source_type, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3
  FROM expenses WHERE amount IS NOT NULL GROUP BY 1
)
SELECT q.source_type, q1, median, q3, q3 - q1 AS iqr,
  min(CAST(e.amount AS DOUBLE)) FILTER (WHERE CAST(e.amount AS DOUBLE) >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(CAST(e.amount AS DOUBLE)) FILTER (WHERE CAST(e.amount AS DOUBLE) <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE CAST(e.amount AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(e.amount AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outliers
FROM expenses e JOIN q ON e.source_type = q.source_type WHERE e.amount IS NOT NULL
GROUP BY q.source_type, q1, median, q3
"""


def _channel_values(t: Tables) -> DataFrame:
    s = card_spend(t).where(F.col("amount").isNotNull())
    return s.select(F.when(F.col("pos") == 1, "Internet").otherwise("Physical").alias("channel"),
                    (-F.col("amount")).cast("double").alias("x"))


def _bounds(values: DataFrame, value: str):
    """Overall minimum and maximum in one aggregation (two numbers reach the driver)."""
    r = values.agg(F.min(value), F.max(value)).first()
    return r[0], r[1]


def histogram(values: DataFrame, by: str, value: str = "x", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per group over shared equal-width bins; the maximum goes to the last bin."""
    lo, hi = _bounds(values, value)
    if lo is None:
        return values.sparkSession.createDataFrame(
            [], f"{by} string, bin int, bin_lo double, bin_hi double, count bigint")
    lo, hi = F.lit(lo), F.lit(hi)
    w = (hi - lo) / F.lit(bins)
    raw = F.floor((F.col(value) - lo) / w).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counted = values.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(by, "bin", (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
                          (lo + F.col("bin") * w).alias("bin_hi"), "count")


def spend_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Card spend counts per channel over ten shared equal-width bins."""
    return histogram(reuse(_channel_values(Tables(spark, root))), "channel")


_CHANNEL_SQL = """
v AS (
  SELECT CASE WHEN m.pos = 1 THEN 'Internet' ELSE 'Physical' END AS channel, CAST(-e.amount AS DOUBLE) AS x
  FROM expenses e JOIN card_expenses ce ON e.source_id = ce.id JOIN merchants m ON ce.merchant_id = m.id
  WHERE e.source_type = 'CardExpense' AND e.amount IS NOT NULL
),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v)"""
SPEND_HISTOGRAM_SQL = f"""
WITH {_CHANNEL_SQL},
b AS (
  SELECT channel, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin,
    lo, (hi - lo) / 10 AS w
  FROM v, r
)
SELECT channel, bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi, count(*) AS count
FROM b GROUP BY channel, bin, lo, w
"""


def kernel_density(values: DataFrame, by: str, value: str = "x", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per group on a shared grid, Scott's bandwidth.

    Equal values are counted first, and each distinct one contributes to the
    fixed grid of ``points`` positions with its count; the per-(group, grid
    point) sums are combined map-side, so shuffled data is one partial sum
    per grid point per task.
    """
    lo, hi = _bounds(values, value)
    if lo is None:
        return values.sparkSession.createDataFrame([], f"{by} string, grid_index int, x double, density double")
    lo, hi = F.lit(lo), F.lit(hi)
    band = (values.groupBy(by).agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"))
            .where((F.col("_n") >= 2) & (F.col("_s") > 0))
            .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    step = (hi - lo) / F.lit(points - 1)
    counts = values.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_c"))
    j = counts.join(F.broadcast(band), by).withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    g = lo + F.col("grid_index") * step
    u = (g - F.col(value)) / F.col("_h")
    phi = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    summed = j.groupBy(by, "grid_index", "_n", "_h").agg(F.sum(F.col("_c") * phi).alias("_k"))
    return summed.select(by, F.col("grid_index").cast("int"), (lo + F.col("grid_index") * step).alias("x"),
                         (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))


def spend_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of card spend per channel on a 50-point grid."""
    return kernel_density(reuse(_channel_values(Tables(spark, root))), "channel")


SPEND_DENSITY_SQL = f"""
WITH {_CHANNEL_SQL},
h AS (
  SELECT channel, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS bw FROM v GROUP BY 1
  HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (SELECT i AS grid_index, lo + i * (hi - lo) / 49 AS gx FROM r, range(0, 50) t(i))
SELECT v.channel, CAST(g.grid_index AS INTEGER) AS grid_index, g.gx AS x,
  sum(exp(-0.5 * ((g.gx - v.x) / h.bw) * ((g.gx - v.x) / h.bw)) / sqrt(2 * pi())) / (h.n * h.bw) AS density
FROM v JOIN h ON v.channel = h.channel, g
GROUP BY v.channel, g.grid_index, g.gx, h.n, h.bw
"""


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for a seed.

    Rows are ranked by a seeded hash of all their columns (ties broken by
    the columns themselves) and the first n kept. Candidates below a hash
    threshold are selected first, so only about n rows are ever ordered.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return top_n_by(df, key, n, tiebreak=[F.col(c) for c in df.columns])


def sample_expenses(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable random draw of ledger rows for manual review."""
    e = Tables(spark, root).expenses.select("id", "company_id", "source_type", "amount", "created_at", "updated_at")
    return sample_rows(e, n, seed)


def split_column(key: Column, fraction: float, seed: int) -> Column:
    """'test' for about ``fraction`` of keys, else 'train'; a function of key and seed only."""
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(scale))
    return F.when(bucket < F.lit(int(round(fraction * scale))), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(spark: SparkSession, root: str, fraction: float = 1 / 3, seed: int = 42) -> DataFrame:
    """Seeded, repeatable hold-out split of companies; one third to test."""
    c = Tables(spark, root).companies
    return c.select("id", split_column(F.col("id"), fraction, seed).alias("split"))


@dataclass(frozen=True)
class Scale:
    """Mean and population deviation of a column; turns values into z-scores and back."""

    mean: float | None
    deviation: float | None

    def apply(self, value: Column, constant: float | None = None) -> Column:
        """z-score of a value; ``constant`` if the column didn't vary when the scale was fitted."""
        if not self.deviation:
            return F.lit(constant).cast("double")
        return (value.cast("double") - F.lit(self.mean)) / F.lit(self.deviation)

    def undo(self, z: Column | float) -> Column | float:
        """The value behind a z-score."""
        return z * (self.deviation or 0.0) + self.mean


def fit_scales(df: DataFrame, columns: Sequence[str], train: Column | None = None) -> dict[str, Scale]:
    """Scales of numeric columns in one scan, fitted on the rows where ``train`` holds."""
    values = {c: F.col(c).cast("double") if train is None else F.when(train, F.col(c).cast("double")) for c in columns}
    fitted = df.agg(*(f(x).alias(f"{f.__name__} {c}") for c, x in values.items() for f in (F.avg, F.stddev_pop))).first()
    return {c: Scale(fitted[f"avg {c}"], fitted[f"stddev_pop {c}"]) for c in columns}


def standardize(df: DataFrame, train: Column, columns: dict[str, str]) -> DataFrame:
    """Z-scores with mean and population deviation fitted on training rows only."""
    scales = fit_scales(df, list(columns), train)
    return df.withColumns({name: scales[src].apply(F.col(src)) for src, name in columns.items()})


def standardize_features(spark: SparkSession, root: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Refuel distance and volume z-scored with training-only statistics."""
    log = reuse(fuel_log(Tables(spark, root).expenses))
    train = F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")
    z = standardize(log, train, {"distance_km": "z_distance", "vehicle_fuel_volume": "z_volume"})
    return z.select("vehicle_id", "created_at", "vehicle_kilometers", "vehicle_fuel_volume", "amount",
                    "z_distance", "z_volume")


STANDARDIZE_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT vehicle_id, created_at, vehicle_kilometers, vehicle_fuel_volume, amount FROM expenses
  WHERE vehicle_id IS NOT NULL AND vehicle_kilometers IS NOT NULL AND vehicle_fuel_volume IS NOT NULL
),
l AS (
  SELECT *, CAST(vehicle_kilometers - lag(vehicle_kilometers, 1, 0) OVER (PARTITION BY vehicle_id
    ORDER BY created_at, vehicle_kilometers, vehicle_fuel_volume, amount NULLS FIRST) AS DOUBLE) AS d,
    CAST(vehicle_fuel_volume AS DOUBLE) AS v
  FROM r
),
s AS (
  SELECT avg(d) FILTER (WHERE created_at < TIMESTAMP '2023-01-01') AS md, stddev_pop(d) FILTER (WHERE created_at < TIMESTAMP '2023-01-01') AS sd,
    avg(v) FILTER (WHERE created_at < TIMESTAMP '2023-01-01') AS mv, stddev_pop(v) FILTER (WHERE created_at < TIMESTAMP '2023-01-01') AS sv
  FROM l
)
SELECT vehicle_id, created_at, vehicle_kilometers, vehicle_fuel_volume, amount,
  CASE WHEN sd <> 0 THEN (d - md) / sd END AS z_distance, CASE WHEN sv <> 0 THEN (v - mv) / sv END AS z_volume
FROM l, s
"""
