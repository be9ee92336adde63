"""Rows, ties and NULLs that upserts, models and reports must get right, on made-up tables."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import relational
from ledgerloom.plans import models, reports, risk, stats, web
from tests.conftest import write_tables

USERS = "id long, name string, created_at timestamp_ntz, updated_at timestamp_ntz"
DAY = dt.datetime(2023, 1, 1)


def test_top_rows_keep_null_keys_last(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
    rows = relational.top_n_by(df, F.col("k"), 600).collect()
    assert len(rows) == 600 and sum(r.k is None for r in rows) == 100
    assert relational.top_n_by(df.limit(0), F.col("k"), 5).count() == 0


@pytest.mark.parametrize("k", [2, 6])
def test_clusters_with_extreme_values_are_near_the_optimum(spark, k):
    rng = np.random.default_rng(k)
    values = np.concatenate([rng.normal(0, 1, 20_000), 10.0 ** np.arange(1, 9)])
    points = spark.createDataFrame([(float(v),) for v in values], "v double").cache()
    centres = np.array(models.kmeans_1d(points, "v", k))
    got = (np.abs(values[:, None] - centres).min(axis=1) ** 2).sum()
    one = np.ones(2_000)
    # The optimum, with the bulk of the values in fine bins.
    bulk = np.sort(values)[:20_000].reshape(-1, 10)
    n = np.concatenate([one * 10, np.ones(8)])
    mean = np.concatenate([bulk.mean(axis=1), np.sort(values)[20_000:]])
    best = models._best_runs(n, mean, np.concatenate([bulk.var(axis=1) * 10, np.zeros(8)]), k)[1]
    assert got <= 1.01 * best


def test_share_is_rounded_once(spark):
    partials = spark.createDataFrame(
        [("m", "FuelMax", 1, Decimal("1234499.96")), ("m", "Other", 5541, Decimal("10000000.00"))],
        "period string, merchant_name string, category_code int, _sum decimal(38,2)").withColumn("_n", F.lit(1).cast("long"))
    assert reports.market_share(partials).first().share_pct == Decimal("12.34")


def test_rank_deficient_regression_has_no_estimates(spark, monkeypatch):
    rows = spark.createDataFrame([(DAY, float(i % 7), float(i), 2.0 * i) for i in range(1, 40)],
                                 "created_at timestamp_ntz, label double, distance_km double, spend double")
    monkeypatch.setattr(models, "refuel_training_rows", lambda *_: rows)
    assert all(r.estimate is None and r.std_error is None for r in models.fuel_volume_regression(spark, "").collect())
    monkeypatch.setattr(models, "refuel_training_rows", lambda *_: rows.limit(0))
    assert [tuple(r) for r in models.regression_fit_stats(spark, "").collect()] == [(0, *[None] * 7)]


def test_void_and_self_closed_elements_are_listed(spark):
    html = ('<img class="listing-name"><p class="listing-address">A street</p>'
            '<b class="listing-name">Second</b><p class="listing-address">B street</p><i class="listing-name"/><p class="listing-address">C</p>')
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    got = [(r.name, r.address) for r in web.listings_from_pages(pages).orderBy("position").collect()]
    assert got == [("", "A street"), ("Second", "B street"), ("", "C")]


def test_describe_has_a_row_for_each_column_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a double, b int")
    assert sorted((r.column_name, r["count"], r.q50) for r in stats.describe_numeric(empty, ["a", "b"]).collect()) == [("a", 0, None), ("b", 0, None)]


def test_address_without_at_sign_is_no_free_mail(spark, small, workdir, monkeypatch):
    companies = spark.createDataFrame([("c1", "u1"), ("c2", "u2")], "id string, owner_id string")
    monkeypatch.setattr(risk, "risk_population", lambda _: companies)
    domain = risk.FREE_MAIL_DOMAINS[0]
    root = write_tables(spark, workdir, {
        "companies": companies,
        "users": spark.createDataFrame([("u1", domain), ("u2", f"a@{domain}")], "id string, email string"),
        "addresses": spark.createDataFrame([], "addressable_id string, addressable_type string, carrier_name string")})
    assert [tuple(r) for r in risk.contact_risk(spark, root).collect()] == [("c2", 1, 0)]
