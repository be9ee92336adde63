import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import maintenance, quality
from ledgerloom.operators.windows import lag_difference, previous_values


def test_purge_duplicate_keys_keeps_no_copy(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")], "id long, v string")
    got = sorted(((r.id, r.v) for r in quality.purge_duplicate_keys(df, "id").collect()), key=str)
    assert got == sorted([(2, "b"), (None, "c"), (None, "d")], key=str)


def test_dedupe_rows_counts_copies_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", ""), ("A", None)], "x string, y string")
    got = {(r.x, r.y): r.copies for r in quality.dedupe_rows(df).collect()}
    assert got == {("a", None): 2, ("a", ""): 1, ("A", None): 1}


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 20)], "id int, d int")
    got = sorted(r.id for r in maintenance.delete_where(df, F.col("d") < 10).collect())
    assert got == [2, 3]


def test_update_from_copies_nulls_and_inserts_nothing(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "id string, s int, t string")
    patch = spark.createDataFrame([("a", None), ("b", 9), ("zz", 7)], "id string, s int")
    got = sorted(tuple(r) for r in maintenance.update_from(target, patch, "id", ["s"]).collect())
    assert got == [("a", None, "x"), ("b", 9, "y"), ("c", 3, "z")]


def test_replace_by_key(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, v int")
    batch = spark.createDataFrame([("a", 10), ("a", 11), (None, 12)], "id string, v int")
    got = sorted((tuple(r) for r in maintenance.replace_by_key(target, batch, "id").collect()), key=str)
    assert got == sorted([("b", 2), (None, 3), ("a", 10), ("a", 11), (None, 12)], key=str)


def _brute_prev(pdf, keys, order, value):
    pdf = pdf.sort_values(keys + order, na_position="first", kind="mergesort")
    prev = pdf.groupby(keys, dropna=False)[value].shift(1) if keys else pdf[value].shift(1)
    has = pdf.groupby(keys, dropna=False).cumcount() > 0 if keys else pd.Series(range(len(pdf)), index=pdf.index) > 0
    return pdf.assign(prev=prev, has=has)


def test_previous_values_across_buckets_with_hot_key(spark):
    # Made-up rows: one key holds most rows, so it spans several range buckets.
    rows = [("hot", i, float(i % 7)) for i in range(300)] + [("cold", i, float(i)) for i in range(0, 40, 3)]
    rows += [("hot", 1000, None), ("nil", None, 1.0), ("nil", 2, 2.0)]
    df = spark.createDataFrame(rows, "k string, o long, v double")
    got = previous_values(df, ["k"], ["o"], ["v"], buckets=7).toPandas()
    ref = _brute_prev(df.toPandas(), ["k"], ["o"], "v")
    m = got.merge(ref, on=["k", "o"], suffixes=("", "_ref"))
    assert len(m) == len(rows)
    assert (m["_has_prev"] == m["has"]).all()
    same = (m["prev_v"].isna() & m["prev"].isna()) | (m["prev_v"] == m["prev"])
    assert same.all()


def test_global_lag_difference(spark):
    df = spark.createDataFrame([(i, float(i * i)) for i in range(50)], "o long, v double")
    got = {r.o: r.delta for r in lag_difference(df, [], ["o"], "v", default=F.lit(0.0)).collect()}
    assert got[0] == 0.0 and got[10] == 100.0 - 81.0 and got[49] == 49 * 49 - 48 * 48


def test_exact_percentiles_with_a_hot_group(spark):
    import numpy as np
    from ledgerloom.operators.quantiles import exact_percentiles
    from ledgerloom.operators.windows import running_totals
    rng = np.random.default_rng(3)
    # Made-up values: one group holds most rows, with repeats; one group has one row.
    hot = [("hot", float(v)) for v in rng.integers(0, 50, 400)]
    rows = hot + [("cold", float(v)) for v in (5, 1, 9, 9)] + [("one", 7.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.p0, r.p1, r.p2) for r in exact_percentiles(df, "x", [0.25, 0.5, 0.9], by=["g"]).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        expect = np.quantile(vals, [0.25, 0.5, 0.9], method="linear")
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1:], expect)
    rt = running_totals(df.where("x is not null").groupBy("g", "x").count(), ["g"], ["x"], "count",
                        buckets=5).where("g = 'hot'").orderBy("x").collect()
    assert rt[-1].running == 400 and all(a.running < b.running for a, b in zip(rt, rt[1:]))


def test_percentiles_are_those_of_the_built_in(spark):
    from ledgerloom.operators.quantiles import exact_percentiles
    rows = [("a", float(i % 17)) for i in range(200)] + [("b", 3.0), ("b", 8.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    built_in = df.groupBy("g").agg(F.count("x").alias("n"), *[F.percentile("x", p).alias(f"p{i}") for i, p in enumerate((0.1, 0.5, 0.99))])
    fast = {r.g: tuple(r) for r in built_in.collect()}
    ranked = {r.g: tuple(r) for r in exact_percentiles(df, "x", [0.1, 0.5, 0.99], ["g"]).collect()}
    assert fast.keys() == ranked.keys()
    for g in fast:
        assert fast[g][1] == ranked[g][1]
        assert all(abs(a - b) < 1e-9 for a, b in zip(fast[g][2:], ranked[g][2:]))


def test_bucketed_lag_is_the_plain_window(spark):
    rows = [("k%d" % (i % 3), i // 3, float(i)) for i in range(90)] + [(None, 5, 1.0), ("k0", None, 2.0)]
    df = spark.createDataFrame(rows, "k string, o long, v double")
    w = Window.partitionBy("k").orderBy("o")
    plain = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("_has_prev", F.row_number().over(w) > 1).orderBy("k", "o").collect()
    bucketed = previous_values(df, ["k"], ["o"], ["v"]).select("k", "o", "v", "prev_v", "_has_prev").orderBy("k", "o").collect()
    assert [tuple(r) for r in plain] == [tuple(r) for r in bucketed]
