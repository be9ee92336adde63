from pyspark.sql import functions as F

from ledgerloom.operators import maintenance, relational


def test_patterns_recode_and_finite(spark):
    df = spark.createDataFrame([("Fuelmax A",), ("FUELMAX B",), ("other",), (None,), ("fuelmax test",)], "n string")
    got = [r.n for r in relational.filter_patterns(df, "n", ["%fuelmax%"], ["%test%"], ["fuelmax b"]).collect()]
    assert got == ["Fuelmax A"]
    d = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),), (2.0,)], "x double")
    assert [r.x for r in relational.drop_non_finite(d, ["x"]).collect()] == [1.0, 2.0]
    r = d.select(relational.recode("x", [(F.col("x") > 1.5, "big"), (F.col("x") > 0, "small")], "none").alias("r"))
    # Spark orders NaN above every number, so NaN > 1.5 holds.
    assert [x.r for x in r.collect()] == ["small", "big", "none", "big", "big"]


def test_shares_crosstab_extremes(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("b", 1, 7.0), (None, 1, 1.0)], "k string, t int, v double")
    shares = {r.k: (r.rows, float(r.pct)) for r in relational.value_shares(df, "k").collect()}
    assert shares == {"a": (2, 50.0), "b": (1, 25.0), None: (1, 25.0)}
    ct = {r.k: (r["1"], r["2"]) for r in relational.crosstab(df, "k", "t", [1, 2]).collect()}
    assert ct["b"] == (1, None) and ct["a"] == (1, 1)
    ex = relational.arg_extremes(df, "k", "v").first()
    assert ex.k_of_max == "a" and ex.k_of_min is None or ex.k_of_min == "a"


def test_top_n_slice_align_alter(spark):
    df = spark.createDataFrame([("g", i, float(i % 3)) for i in range(10)], "g string, i int, v double")
    top = relational.top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("i")], 2).collect()
    assert [r.i for r in top] == [2, 5]
    assert [r.i for r in relational.slice_rows(df, [F.col("i")], 3, 6).collect()] == [3, 4, 5]
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y")], "k int, v string")
    al = sorted(tuple(r) for r in relational.align_columns({"a": a, "b": b}, "k").collect())
    assert al == [(1, "x", None), (2, None, "y")]
    al2 = relational.alter_columns(a, add={"n": "int"}, retype={"k": "bigint"}, rename={"v": "w"})
    assert [f.simpleString() for f in al2.schema.fields] == ["k:bigint", "w:string", "n:int"]


def test_create_and_insert_with_defaults(spark, workdir):
    maintenance.create_table(spark, "ll_test_flags", [("id", "string"), ("flags", "string"), ("n", "int")],
                             f"{workdir}/flags", {"flags": "'{}'", "n": "0"})
    maintenance.insert_rows(spark, "ll_test_flags", spark.createDataFrame([("a",)], "id string"))
    r = spark.table("ll_test_flags").first()
    assert (r.id, r.flags, r.n) == ("a", "{}", 0)
    spark.sql("DROP TABLE ll_test_flags")


def test_top_n_by_matches_full_sort(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    for desc in (False, True):
        got = [r.id for r in relational.top_n_by(df, F.col("k"), 37, descending=desc).collect()]
        ref = [r.id for r in df.orderBy(F.col("k").desc() if desc else F.col("k")).limit(37).collect()]
        assert got == ref
    assert relational.top_n_by(df, F.col("k"), 10 ** 6).count() == 5000


def test_spend_by_period_splits_by_ledger_columns(spark, small):
    from ledgerloom.plans.reports import spend_by_period
    from ledgerloom.plans.spine import card_spend
    from ledgerloom.sources.tables import Tables
    got = {(r.period, r.currency): (r.volume, r["count"])
           for r in spend_by_period(spark, small, grain="year", split="currency").collect()}
    s = card_spend(Tables(spark, small)).groupBy(F.date_format("created_at", "yyyy").alias("period"), "currency") \
        .agg(F.round(F.sum("spend"), 2).alias("v"), F.count("spend").alias("n")).collect()
    assert got == {(r.period, r.currency): (r.v, r.n) for r in s}
