"""Clusters of made-up points against many random starts, and company segments."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import clustering
from ledgerloom.plans.models import company_segments
from ledgerloom.plans.stats import fit_scales
from tests.conftest import write_tables


def lowest_cost(x, k, starts=100):
    """Least sum of squared distances that k-means reaches from random starts."""
    rng, least = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres, own = x[rng.choice(len(x), k, replace=False)], None
        while True:
            now = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            if own is not None and (now == own).all():
                break
            own = now
            centres = np.array([x[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
        least = min(least, ((x - centres[own]) ** 2).sum())
    return least


@pytest.mark.parametrize("k", [2, 4, 7])
def test_clusters_settle_near_the_best_of_many_starts(spark, monkeypatch, k):
    monkeypatch.setattr(clustering, "CELLS", 300)
    rng = np.random.default_rng(k)
    x = np.concatenate([rng.normal(rng.normal(0, 5, 3), rng.uniform(0.2, 2), (80, 3)) for _ in range(6)] + [[[400.0, 0, 0]]])
    points = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    centres = np.array(clustering.kmeans(points, ["a", "b", "c"], k))
    distances = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = distances.argmin(axis=1)
    for i in range(k):
        assert np.abs(x[own == i].mean(axis=0) - centres[i]).max() < 1e-6
    assert distances.min(axis=1).sum() <= 1.1 * lowest_cost(x, k)


def test_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame([(1.0,), (1.0,), (1.0 + 1e-7,)], "a double")
    assert len(clustering.kmeans(points, ["a"], 4)) == 2
    assert clustering.kmeans(points.limit(0), ["a"], 4) == []


def test_scales_can_be_undone(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (100, 5)], "x int, same int")
    scales = fit_scales(df, ["x", "same"], F.col("x") < 10)
    assert [round(r[0], 4) for r in df.select(scales["x"].apply(F.col("x"))).collect()][:3] == [-1.2247, 0.0, 1.2247]
    back = df.select(scales["x"].undo(scales["x"].apply(F.col("x"))), scales["same"].undo(scales["same"].apply(F.col("same"), constant=0.0))).collect()
    assert all(abs(a - b) < 1e-9 for row, (x, same) in zip(back, df.collect()) for a, b in zip(row, (x, same)))


def test_segments_have_centres_in_original_units(spark, small, workdir):
    rows = company_segments(spark, small).collect()
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    for i in range(4):
        members = [r for r in rows if r.segment == i]
        for feature in ("spend", "payments", "mean_ticket"):
            mean = sum(float(r[feature]) for r in members) / len(members)
            assert all(abs(r[f"centre_{feature}"] - mean) < 1e-6 * max(1, abs(mean)) for r in members)
    assert rows[0].centre_spend <= max(r.centre_spend for r in rows)
    order = sorted({(r.centre_spend, r.segment) for r in rows})
    assert [segment for _, segment in order] == [0, 1, 2, 3]

    rng = random.Random(1)
    expenses = [("a", "CardExpense", -10.0), ("b", "CardExpense", -10.0), ("c", "Load", 5.0), ("d", "CardExpense", None), ("e", "CardExpense", -20.0)]
    rng.shuffle(expenses)
    few = spark.createDataFrame(expenses, "company_id string, source_type string, amount double").withColumn("amount", F.col("amount").cast("decimal(9,2)"))
    root = write_tables(spark, workdir, {"expenses": few})
    found = {r.company_id: (r.segment, r.centre_spend) for r in company_segments(spark, root).collect()}
    assert found == {"a": (0, 10.0), "b": (0, 10.0), "e": (1, 20.0)}
    root = write_tables(spark, f"{workdir}/none", {"expenses": few.limit(0)})
    assert company_segments(spark, root).collect() == []
