import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import models, stats
from ledgerloom.plans.series import fuel_log
from ledgerloom.sources.tables import Tables


def _refuels(spark, root):
    return models.refuel_training_rows(spark, root).toPandas()


def test_ols_matches_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pdf = _refuels(spark, root)
    X = np.column_stack([np.ones(len(pdf)), pdf.distance_km, pdf.spend])
    beta, *_ = np.linalg.lstsq(X, pdf.label, rcond=None)
    res = X @ beta - pdf.label
    n, p = len(pdf), 2
    sigma2 = (res @ res) / (n - p - 1)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in models.fuel_volume_regression(spark, root).collect()}
    for i, term in enumerate(["intercept", "distance_km", "spend"]):
        assert got[term].estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-5)
        assert got[term].t_value == pytest.approx(beta[i] / se[i], rel=1e-5)
    fit = models.regression_fit_stats(spark, root).first()
    tss = ((pdf.label - pdf.label.mean()) ** 2).sum()
    r2 = 1 - (res @ res) / tss
    assert fit.n == n and fit.rss == pytest.approx(res @ res, rel=1e-6)
    assert fit.r2 == pytest.approx(r2, rel=1e-6)
    assert fit.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p - 1), rel=1e-6)
    assert fit.f_stat == pytest.approx((r2 / p) / ((1 - r2) / (n - p - 1)), rel=1e-6)


def _best_split_cost(values, k):
    v = np.sort(values)
    n = len(v)
    cs, cq = np.concatenate([[0], np.cumsum(v)]), np.concatenate([[0], np.cumsum(v * v)])
    cost = lambda i, j: (cq[j] - cq[i]) - (cs[j] - cs[i]) ** 2 / (j - i)
    best = np.full((k + 1, n + 1), np.inf)
    best[0, 0] = 0
    for c in range(1, k + 1):
        for j in range(c, n + 1):
            best[c, j] = min(best[c - 1, i] + cost(i, j) for i in range(c - 1, j))
    return best[k, n]


def test_kmeans_fixed_point_near_optimal(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = models.spend_change_clusters(spark, root).toPandas()
    x = got.change.to_numpy()
    centres = sorted(got.groupby("cluster").centre.first())
    assert list(got.groupby("cluster").centre.first().index) == [0, 1]
    for c, grp in got.groupby("cluster"):
        assert grp.change.mean() == pytest.approx(grp.centre.iloc[0], rel=1e-6, abs=1e-9)
    d = np.abs(x[:, None] - np.array(centres)[None, :])
    assert (d[np.arange(len(x)), got.cluster] <= d.min(axis=1) + 1e-12).all()
    wss = ((x - got.centre) ** 2).sum()
    assert wss <= 1.01 * _best_split_cost(x, 2) + 1e-9
    elbow = {r.k: r.wss for r in models.elbow_curve(spark, root).collect()}
    assert elbow[1] == pytest.approx(((x - x.mean()) ** 2).sum(), rel=1e-9)
    assert elbow[2] == pytest.approx(wss, rel=1e-6)
    for k in range(2, max(elbow) + 1):
        assert elbow[k] <= elbow[k - 1] + 1e-9
        assert elbow[k] <= 1.01 * _best_split_cost(x, k) + 1e-6


def test_churn_classifier_beats_majority(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = models.company_churn_classifier(spark, root).toPandas()
    assert len(scored) == Tables(spark, root).companies.count()
    train, test = scored[scored.split == "train"], scored[scored.split == "test"]
    majority = int(train.label.mean() >= 0.5)
    if len(test):
        assert (test.prediction == test.label).mean() >= (test.label == majority).mean() - 0.05
    acc = {r.split: r.accuracy for r in models.accuracy_table(spark.createDataFrame(scored)).collect()}
    assert set(acc) <= {"train", "test"}


def test_split_is_a_function_of_id_and_seed(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    a = stats.train_test_split(spark, root)
    b = stats.train_test_split(spark, root).repartition(7)
    assert a.exceptAll(b).count() == 0
    n, t = a.count(), a.where(F.col("split") == "test").count()
    f = 1 / 3
    assert abs(t - f * n) <= 3 * (n * f * (1 - f)) ** 0.5 + 1


def test_sample_is_exact_repeatable_submultiset(spark, odd):
    a = stats.sample_expenses(spark, odd, n=500, seed=7)
    b = stats.sample_expenses(spark, odd, n=500, seed=7)
    assert a.count() == 500 and a.exceptAll(b).count() == 0
    src = Tables(spark, odd).expenses.select(*a.columns)
    assert a.exceptAll(src).count() == 0
    assert stats.sample_expenses(spark, odd, n=10 ** 7, seed=1).count() == src.count()


def test_histogram_and_density_brute_force(spark):
    # Made-up values: two channels, one constant.
    vals = [("A", float(v)) for v in [0, 1, 2, 3, 4, 5, 9.999, 10]] + [("B", 5.0), ("B", 5.0)]
    df = spark.createDataFrame(vals, "channel string, x double")
    h = {(r.channel, r.bin): r["count"] for r in stats.histogram(df, "channel").collect()}
    assert h[("A", 1)] == 1 and h[("A", 10)] == 2 and h[("B", 6)] == 2
    dens = stats.kernel_density(df, "channel").toPandas()
    assert set(dens.channel) == {"A"} and len(dens) == 50
    xs = np.array([0, 1, 2, 3, 4, 5, 9.999, 10])
    hbw = xs.std(ddof=1) * len(xs) ** -0.2
    g = 10 * 7 / 49
    expect = np.exp(-0.5 * ((g - xs) / hbw) ** 2).sum() / np.sqrt(2 * np.pi) / (len(xs) * hbw)
    assert dens.set_index("grid_index").density[7] == pytest.approx(expect, rel=1e-9)


def test_standardize_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True), (3.0, True), (10.0, False)], "v double, tr boolean")
    z = [r.z for r in stats.standardize(df, F.col("tr"), {"v": "z"}).orderBy("v").collect()]
    assert z[:3] == pytest.approx([-1.2247449, 0.0, 1.2247449], rel=1e-6)
    assert z[3] == pytest.approx((10 - 2) / (2 / 3) ** 0.5)


def test_fuel_log_first_refuel_is_whole_reading(spark, small):
    log = fuel_log(Tables(spark, small).expenses).toPandas()
    first = log.sort_values(["vehicle_id", "created_at"]).groupby("vehicle_id").head(1)
    assert (first.distance_km == first.vehicle_kilometers).all()
