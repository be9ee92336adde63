"""Models on MLlib: refuel-volume regression, churn classifier, spend-change clusters.

Training data is assembled with DataFrame aggregations and fitted with
``pyspark.ml``; only model coefficients and fixed-size summaries (k centres,
a bounded histogram of bins) ever reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.clustering import kmeans, nearest_centre
from ledgerloom.plans.series import fuel_log
from ledgerloom.plans.spine import CARD_EXPENSE
from ledgerloom.plans.stats import fit_scales, split_column
from ledgerloom.session import reuse, shared_dir
from ledgerloom.sources.tables import Tables

# Hand-picked feature sets of the refuel-volume model.
FEATURE_SETS = (("distance", ("distance_km",)), ("spend", ("spend",)), ("both", ("distance_km", "spend")))
# Bins that the seeding of one-dimensional k-means starts from, and how much of
# the clusters' cost may lie within its bins when it ends.
SEED_BINS = 256
SEED_ERROR = 0.005


# --------------------------------------------------------------------------
# Refuel-volume regression
# --------------------------------------------------------------------------

def refuel_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Refuels with positive distance and an amount: label and features as double.

    The rows are checkpointed once, since fitting, summarising and scoring
    each read them.
    """
    log = fuel_log(Tables(spark, root).expenses)
    return reuse(log.where((F.col("distance_km") > 0) & F.col("amount").isNotNull())
                 .select("created_at", F.col("vehicle_fuel_volume").cast("double").alias("label"),
                         F.col("distance_km").cast("double").alias("distance_km"),
                         (-F.col("amount")).cast("double").alias("spend")))


def fit_ols(rows: DataFrame, features, label: str = "label"):
    """Least squares with intercept on the normal equations; None without rows or when singular."""
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    if rows.isEmpty():
        return None, data
    try:
        return lr.fit(data), data
    except Exception as error:
        if "singular" not in str(error).lower():
            raise
        return None, data


def full_rank(rows: DataFrame, features) -> bool:
    """Whether no feature is constant or a combination of the others."""
    pairs = [F.covar_pop(a, b) for a in features for b in features]
    moments = rows.agg(F.count(F.lit(1)), *pairs).first()
    if moments[0] <= len(features):
        return False
    covariance = np.array(moments[1:], dtype=float).reshape(len(features), -1)
    scale = np.sqrt(np.diag(covariance))
    return bool((scale > 0).all()) and np.linalg.matrix_rank(covariance / np.outer(scale, scale), tol=1e-9) == len(features)


def fuel_volume_regression(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of litres per refuel on distance and spend."""
    rows = refuel_training_rows(spark, root)
    features = ("distance_km", "spend")
    model = fit_ols(rows, features)[0] if full_rank(rows, features) else None
    terms = ["intercept", *features]
    schema = "term string, estimate double, std_error double, t_value double, p_value double"
    if model is None:
        return spark.createDataFrame([(t, None, None, None, None) for t in terms], schema)
    s = model.summary
    se, tv, pv = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    est = [float(model.intercept), *[float(c) for c in model.coefficients]]
    # MLlib lists the intercept's statistics last.
    order = [len(features), *range(len(features))]
    out = [(terms[i], est[i], se[j], tv[j], pv[j]) for i, j in enumerate(order)]
    return spark.createDataFrame(out, schema)


def fit_statistics(scored: DataFrame, n_features: int, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """RSS, MAE, MSE, RMSE, R², adjusted R² and F from scored rows, in one pass."""
    r = F.col(prediction) - F.col(label)
    a = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("rss"), F.avg(F.abs(r)).alias("mae"),
                   F.var_pop(label).alias("_vp"))
    tss = F.col("_vp") * F.col("n")
    p = F.lit(n_features)
    dof = F.col("n") - p - 1
    r2 = F.lit(1.0) - F.try_divide(F.col("rss"), tss)
    return a.select("n", "rss", "mae", (F.col("rss") / F.col("n")).alias("mse"),
                    F.sqrt(F.col("rss") / F.col("n")).alias("rmse"), r2.alias("r2")).select(
        "n", "rss", "mae", "mse", "rmse", "r2",
        (F.lit(1.0) - F.try_divide((F.lit(1.0) - F.col("r2")) * (F.col("n") - 1), dof)).alias("adj_r2"),
        F.try_divide(F.col("r2") / p, F.try_divide(F.lit(1.0) - F.col("r2"), dof)).alias("f_stat"))


def regression_fit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics of the refuel-volume model on all its rows."""
    rows = refuel_training_rows(spark, root)
    model, data = fit_ols(rows, ("distance_km", "spend"))
    if model is None:
        missing = [F.lit(None).cast("double").alias(c) for c in ("rss", "mae", "mse", "rmse", "r2", "adj_r2", "f_stat")]
        return rows.agg(F.count(F.lit(1)).alias("n")).select("n", *missing)
    return fit_statistics(model.transform(data), 2)


def regression_feature_sets(spark: SparkSession, root: str, cutoff: str = "2023-07-01",
                            sets=FEATURE_SETS) -> DataFrame:
    """Test RMSE and R² of each feature set on a time-based hold-out."""
    rows = refuel_training_rows(spark, root)
    is_train = F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")
    train, test = rows.where(is_train), rows.where(~is_train)
    out = None
    for name, features in sets:
        model, _ = fit_ols(train, features)
        scored_test = VectorAssembler(inputCols=list(features), outputCol="features").transform(test)
        if model is None:
            scored = scored_test.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored = model.transform(scored_test)
        r = F.col("prediction") - F.col("label")
        m = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.sum(r * r).alias("_rss"),
                       (F.var_pop("label") * F.count(F.lit(1))).alias("_tss"))
        row = m.select(F.lit(name).alias("feature_set"), "test_rows",
                       F.when(F.col("test_rows") > 0, F.sqrt(F.col("_rss") / F.col("test_rows"))).alias("rmse"),
                       F.when(F.col("test_rows") > 0, F.lit(1.0) - F.try_divide(F.col("_rss"), F.col("_tss"))).alias("r2"))
        out = row if out is None else out.unionByName(row)
    return out


# --------------------------------------------------------------------------
# Churn classifier
# --------------------------------------------------------------------------

def churn_features(t: Tables) -> DataFrame:
    """Per company: distinct cards, spend in thousands, loads, distinct licences, label."""
    cards = t.cards.groupBy("company_id").agg(F.count_distinct("id").alias("cards"))
    spend = t.expenses.groupBy("company_id").agg((F.sum(-F.col("amount")) / 1000).cast("double").alias("spend_k"))
    loads = t.payins.groupBy("company_id").agg(F.count(F.lit(1)).alias("loads"))
    lic = t.licenses.groupBy("company_id").agg(F.count_distinct("id").alias("licences"))
    c = t.companies.select(F.col("id").alias("company_id"),
                           F.col("closed_at").isNotNull().cast("int").alias("label"))
    for part in (cards, spend, loads, lic):
        c = c.join(part, "company_id", "left")
    return c.select("company_id", "label",
                    *[F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x)
                      for x in ("cards", "spend_k", "loads", "licences")])


def company_churn_classifier(spark: SparkSession, root: str, fraction: float = 1 / 3, seed: int = 42,
                             model_dir: str | None = None) -> DataFrame:
    """Logistic model of company closure, fitted on the training split, scoring every company.

    The penalty is (1 / 2n) times the squared weights (n training rows),
    unstandardised, intercept free. When the session names a checkpoint
    directory, the fitted model is saved under it (or under ``model_dir``).
    """
    t = Tables(spark, root)
    data = reuse(churn_features(t).withColumn("split", split_column(F.col("company_id"), fraction, seed)))
    features = ["cards", "spend_k", "loads", "licences"]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    train = data.where(F.col("split") == "train")
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=200, tol=1e-9)
    model = lr.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data)
    prob = vector_to_array("probability")[1]
    out = scored.select("company_id", "split", F.col("label").cast("int"), prob.alias("probability"),
                        (prob >= 0.5).cast("int").alias("prediction"))
    target = model_dir or _model_dir(spark)
    if target:
        model.write().overwrite().save(f"{target}/model")
        coefficients = [("intercept", float(model.intercept))] + [
            (name, float(c)) for name, c in zip(features, model.coefficients)]
        spark.createDataFrame(coefficients, "term string, coefficient double") \
            .write.mode("overwrite").parquet(f"{target}/coefficients")
        accuracy_table(out).write.mode("overwrite").parquet(f"{target}/accuracy")
    return out


def _model_dir(spark: SparkSession) -> str | None:
    try:
        return shared_dir(spark, "churn-model")
    except RuntimeError:
        return None


def accuracy_table(scored: DataFrame) -> DataFrame:
    """Rows and accuracy per split."""
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


# --------------------------------------------------------------------------
# Before / after subscription
# --------------------------------------------------------------------------

def _sides(t: Tables) -> DataFrame:
    subs = t.licenses.where(F.col("user_profile_id").isNotNull()).groupBy("user_profile_id").agg(
        F.min("started_at").alias("_sub"))
    e = (t.expenses.where(F.col("amount").isNotNull() & F.col("user_profile_id").isNotNull())
         .select("user_profile_id", "created_at", (-F.col("amount")).alias("spend")))
    return e.join(subs, "user_profile_id").withColumn("_after", F.col("created_at") >= F.col("_sub"))


def _side_measures(prefix: str, is_after: bool):
    s = F.when(F.col("_after") == is_after, F.col("spend"))
    mean = F.try_divide(F.sum(s).cast("decimal(20,2)"), F.count(s).cast("decimal(20,0)"))
    return [F.sum(s).alias(f"_{prefix}_sum"), F.count(s).alias(f"_{prefix}_n"),
            F.bround(F.sum(s), 3).cast("decimal(38,3)").alias(f"{prefix}_total"),
            F.bround(mean, 3).cast("decimal(38,3)").alias(f"{prefix}_mean")]


def before_after_users(spark: SparkSession, root: str, threshold: float = 1.0) -> DataFrame:
    """Cardholders with spend on both sides of their first licence, and the relative change."""
    per = (_sides(Tables(spark, root)).groupBy("user_profile_id")
           .agg(*_side_measures("before", False), *_side_measures("after", True))
           .where((F.col("_before_n") > 0) & (F.col("_after_n") > 0)))
    change = F.bround(F.try_divide((F.col("_after_sum") - F.col("_before_sum")).cast("decimal(21,2)"),
                                   F.when(F.col("_before_sum") != 0, F.col("_before_sum")).cast("decimal(21,2)")),
                      3).cast("double")
    return (per.withColumn("change", change)
            .select("user_profile_id", "before_total", "before_mean", "after_total", "after_mean", "change",
                    F.when(F.col("change") > threshold, "above").otherwise("below").alias("group")))


def before_after_months(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals and means before and after subscription, over shared months."""
    t = Tables(spark, root)
    cohort = before_after_users(spark, root).select("user_profile_id")
    rows = _sides(t).join(cohort, "user_profile_id", "left_semi")
    out = (rows.groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("period"))
           .agg(*_side_measures("before", False), *_side_measures("after", True))
           .where((F.col("_before_n") > 0) & (F.col("_after_n") > 0)))
    return out.select("period", "before_total", "before_mean", "after_total", "after_mean")


_COHORT_SIDES_SQL = """
s AS (SELECT user_profile_id, min(started_at) AS sub FROM licenses WHERE user_profile_id IS NOT NULL GROUP BY 1),
e AS (
  SELECT e.user_profile_id, e.created_at, -e.amount AS spend, e.created_at >= s.sub AS after
  FROM expenses e JOIN s ON e.user_profile_id = s.user_profile_id WHERE e.amount IS NOT NULL
)"""


def _half_even_sql(expr: str) -> str:
    # DuckDB rounds half away from zero; banker's rounding at 3 decimals on a
    # value with at most 2 decimals (or an exact quotient) needs an explicit rule.
    return f"round_even(CAST({expr} AS DECIMAL(38,12)), 3)"


BEFORE_AFTER_USERS_SQL = f"""
WITH {_COHORT_SIDES_SQL},
p AS (
  SELECT user_profile_id,
    sum(spend) FILTER (WHERE NOT after) AS bs, count(spend) FILTER (WHERE NOT after) AS bn,
    sum(spend) FILTER (WHERE after) AS a_s, count(spend) FILTER (WHERE after) AS an
  FROM e GROUP BY 1 HAVING count(spend) FILTER (WHERE NOT after) > 0 AND count(spend) FILTER (WHERE after) > 0
)
SELECT user_profile_id, CAST(bs AS DECIMAL(38,3)) AS before_total,
  CAST({_half_even_sql('CAST(bs AS DECIMAL(38,12)) / bn')} AS DECIMAL(38,3)) AS before_mean,
  CAST(a_s AS DECIMAL(38,3)) AS after_total,
  CAST({_half_even_sql('CAST(a_s AS DECIMAL(38,12)) / an')} AS DECIMAL(38,3)) AS after_mean,
  CAST(CASE WHEN bs <> 0 THEN {_half_even_sql('CAST(a_s - bs AS DECIMAL(38,12)) / bs')} END AS DOUBLE) AS change,
  CASE WHEN bs <> 0 AND round_even(CAST(CAST(a_s - bs AS DECIMAL(38,12)) / bs AS DECIMAL(38,12)), 3) > 1.0 THEN 'above' ELSE 'below' END AS "group"
FROM p
"""


# --------------------------------------------------------------------------
# One-dimensional k-means
# --------------------------------------------------------------------------

def _bin_summary(points: DataFrame, value: str, cuts: list[float]) -> tuple[np.ndarray, ...]:
    """Counts, sums, squared deviations, least and greatest values of the bins between cuts."""
    b = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol=value, outputCol="_bin").transform(points)
    rows = (b.groupBy("_bin").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var"),
                                  F.min(value).alias("lo"), F.max(value).alias("hi")).orderBy("lo").collect())
    n, mean, var, lo, hi = (np.array([r[c] for r in rows], dtype=float) for c in ("n", "mean", "var", "lo", "hi"))
    return n, mean, n * var, lo, hi


def _binned_seed(points: DataFrame, value: str, k: int) -> list[float]:
    """Centres of the best split of bins of values into k runs.

    Bins with much of the squared deviation are halved until what lies within
    bins is at most ``SEED_ERROR`` of the clusters' cost. So a few extreme
    values get bins of their own, and only bin summaries reach the driver.
    """
    edges = points.agg(F.percentile_approx(value, [i / SEED_BINS for i in range(1, SEED_BINS)], 100000)).first()[0] or []
    cuts = sorted(set(map(float, edges)))
    while True:
        n, mean, within, lo, hi = _bin_summary(points, value, cuts)
        if not len(n):
            return []
        centres, cost = _best_runs(n, mean, within, k)
        allowed = SEED_ERROR * cost
        if within[hi > lo].sum() <= allowed:
            return centres
        wide = (hi > lo) & (within > allowed / (2 * len(n)))
        # Cuts belong to the upper bin, so each one is above the bin's least value.
        middle = np.where(mean > lo, mean, hi)[wide]
        cuts = sorted({*cuts, *middle.tolist()})


def _best_runs(n: np.ndarray, mean: np.ndarray, within: np.ndarray, k: int) -> tuple[list[float], float]:
    """Centres and cost of the cheapest split of ordered bins into k runs (dynamic programming)."""
    # Around the common mean, sums of squares keep their digits.
    middle = float((n * mean).sum() / n.sum())
    s = n * (mean - middle)
    q = within + s * (mean - middle)
    m = len(n)
    k = min(k, m)
    cn, cs, cq = (np.concatenate([[0.0], np.cumsum(a)]) for a in (n, s, q))

    def cost(i, j):  # bins i..j-1, vectorised over i
        cnt = cn[j] - cn[i]
        sm = cs[j] - cs[i]
        return (cq[j] - cq[i]) - np.where(cnt > 0, sm * sm / np.maximum(cnt, 1), 0.0)

    inf = float("inf")
    best = np.full((k + 1, m + 1), inf)
    arg = np.zeros((k + 1, m + 1), dtype=int)
    best[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, m + 1):
            i = np.arange(c - 1, j)
            vals = best[c - 1, i] + cost(i, j)
            t = int(np.argmin(vals))
            best[c, j] = vals[t]
            arg[c, j] = i[t]
    cuts, j = [], m
    for c in range(k, 0, -1):
        i = arg[c, j]
        cuts.append((i, j))
        j = i
    centres = []
    for i, j in reversed(cuts):
        cnt = cn[j] - cn[i]
        centres.append(middle + float((cs[j] - cs[i]) / cnt))
    return sorted(centres), float(best[k, m])


def _assign(value: str, centres: list[float]):
    """Cluster index: the nearer centre, exact ties going to the lower index."""
    idx = F.lit(0)
    for a, b in zip(centres, centres[1:]):
        idx = idx + (F.abs(F.col(value) - F.lit(a)) > F.abs(F.col(value) - F.lit(b))).cast("int")
    return idx


def kmeans_1d(points: DataFrame, value: str, k: int) -> list[float]:
    """Sorted centres from a binned optimal seed, moved to their rows' means until no row changes its cluster."""
    centres = _binned_seed(points, value, k)
    before = None
    while centres:
        own = _assign(value, centres)
        moved = F.lit(True) if before is None else own != _assign(value, before)
        found = points.groupBy(own.alias("_c")).agg(F.avg(value).alias("mean"), F.count_if(moved).alias("moves")).collect()
        if not sum(r["moves"] for r in found):
            break
        means = {r["_c"]: r["mean"] for r in found}
        before, centres = centres, sorted(means.get(i, c) for i, c in enumerate(centres))
    return centres


def _change_points(spark: SparkSession, root: str) -> DataFrame:
    return (before_after_users(spark, root).where(F.col("change").isNotNull())
            .select("user_profile_id", "change"))


def spend_change_clusters(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Cardholders split into k groups by relative spend change (one-dimensional k-means)."""
    points = reuse(_change_points(spark, root))
    centres = kmeans_1d(points, "change", k)
    cluster = _assign("change", centres)
    centre = F.element_at(F.array(*[F.lit(c) for c in centres]), cluster + 1)
    return points.select("user_profile_id", "change", cluster.cast("int").alias("cluster"),
                         centre.alias("centre"))


def elbow_curve(spark: SparkSession, root: str, ks=range(1, 7)) -> DataFrame:
    """Within-cluster sum of squares for each k, for choosing the number of clusters."""
    points = reuse(_change_points(spark, root))
    distinct = points.select("change").distinct().count()
    rows = []
    for k in ks:
        if k > distinct:
            break
        if k == 1:
            wss = points.agg(F.var_pop("change") * F.count(F.lit(1))).first()[0]
        else:
            centres = kmeans_1d(points, "change", k)
            centre = F.element_at(F.array(*[F.lit(c) for c in centres]), _assign("change", centres) + 1)
            wss = points.agg(F.sum((F.col("change") - centre) ** 2)).first()[0]
        rows.append((int(k), float(wss) if wss is not None else None))
    return spark.createDataFrame(rows, "k int, wss double")


BEFORE_AFTER_MONTHS_SQL = f"""
WITH {_COHORT_SIDES_SQL},
c AS (
  SELECT user_profile_id FROM e GROUP BY 1
  HAVING count(spend) FILTER (WHERE NOT after) > 0 AND count(spend) FILTER (WHERE after) > 0
),
m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS period,
    sum(spend) FILTER (WHERE NOT after) AS bs, count(spend) FILTER (WHERE NOT after) AS bn,
    sum(spend) FILTER (WHERE after) AS a_s, count(spend) FILTER (WHERE after) AS an
  FROM e WHERE user_profile_id IN (SELECT user_profile_id FROM c) GROUP BY 1
  HAVING count(spend) FILTER (WHERE NOT after) > 0 AND count(spend) FILTER (WHERE after) > 0
)
SELECT period, CAST(bs AS DECIMAL(38,3)) AS before_total,
  CAST({_half_even_sql('CAST(bs AS DECIMAL(38,12)) / bn')} AS DECIMAL(38,3)) AS before_mean,
  CAST(a_s AS DECIMAL(38,3)) AS after_total,
  CAST({_half_even_sql('CAST(a_s AS DECIMAL(38,12)) / an')} AS DECIMAL(38,3)) AS after_mean
FROM m
"""


# --------------------------------------------------------------------------
# Segments of companies
# --------------------------------------------------------------------------

SEGMENT_FEATURES = ("spend", "payments", "mean_ticket")


def company_spending(expenses: DataFrame) -> DataFrame:
    """Card spend, number of payments and mean ticket of each company that has any."""
    amounts = expenses.where((F.col("source_type") == CARD_EXPENSE) & F.col("amount").isNotNull())
    sums = amounts.groupBy("company_id").agg(F.sum(-F.col("amount")).cast("decimal(38,2)").alias("spend"), F.count("amount").alias("payments"))
    return sums.withColumn("mean_ticket", F.col("spend").cast("double") / F.col("payments"))


def company_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Companies in k groups of similar card spending, with each group's centre in original units.

    Features are standardised first, so that none outweighs the others. Groups
    are numbered by the spend of their centre.
    """
    companies = reuse(company_spending(Tables(spark, root).expenses))
    scales = fit_scales(companies, SEGMENT_FEATURES)
    columns = [f"z_{c}" for c in SEGMENT_FEATURES]
    points = companies.withColumns({f"z_{c}": scale.apply(F.col(c), constant=0.0) for c, scale in scales.items()})
    centres = sorted([scales[c].undo(z) for c, z in zip(SEGMENT_FEATURES, centre)] + centre for centre in kmeans(points, columns, k))
    segment = nearest_centre(columns, [c[len(columns):] for c in centres]) if centres else F.lit(None).cast("int")
    centre = {f"centre_{c}": F.get(F.array(*(F.lit(float(row[i])) for row in centres)).cast("array<double>"), F.col("segment"))
              for i, c in enumerate(SEGMENT_FEATURES)}
    return points.withColumn("segment", segment).withColumns(centre).drop(*columns)
