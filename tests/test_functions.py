import uuid
from ledgerloom.functions.text import fold_key, recode_country
from ledgerloom.functions.timefn import months_between_boundaries, units_between_boundaries


# Made-up values, invalid and non-ASCII addresses among them, and their masks under the key 'test-key'.
MASKED = [
    ("ann@example.com", "926e066e11c86556865ce556dfe2e988595c38317fd3f982f2afc56dab6473d0@example.com"),
    ("ANN@Example.COM", "a861cbae3216d18d8985a81434695a4e10a35f742b3bda6c8ebe14d13031ca1b@Example.COM"),
    (" ann@example.com", "ed4f58c1e30d5d85aa47308cc4e1d343dd402c6e8f01e4d6d602f1c58bc14f14"),
    ("no-at-sign", "f89be4194ca1f6b6740d75561901828545de00e543e6f3691e89c7dad5c71320"),
    ("", "53a237970a951356e227d0385ef15f002fb4e658b742e5c799f48b799b08fadc"),
    (None, "53a237970a951356e227d0385ef15f002fb4e658b742e5c799f48b799b08fadc"),
    ("null", "53a237970a951356e227d0385ef15f002fb4e658b742e5c799f48b799b08fadc"),
    ("zoë@exämple.com", "a4097dc9ff48cf728fb8dbe29e9fa72459cd1bdf7a7c4a06ddaf353f0a6ffede"),
    ("a@b.c", "bdfea20d09277ee90e4d98634bdab78a374e2727e8b45a89eac43485a39398b0"),
    ("x@y.io\n", "eebee4db55f0afa9adfbb5ffe01a722717dbe34bb3115067d2a7ce2ea97df855"),
    ("first.last+tag@mail.example.org", "7d9d2387f81c633bd8d6834a05f7cef59fc9c6dd7bc38cf640beb4cafaee3495@mail.example.org"),
]


def test_recode_country_and_fold_key(spark):
    df = spark.createDataFrame([(" fr ",), ("France",), (None,), ("",), ("de",)], "c string")
    assert [r[0] for r in df.select(recode_country("c")).collect()] == ["FR", "FR", "Uncategorized", "Uncategorized", "DE"]
    df = spark.createDataFrame([("FUELMAX*5298",), ("Fuel-Max Ltd.",), ("Łódź 12",)], "n string")
    assert [r[0] for r in df.select(fold_key("n")).collect()] == ["fuelmax5298", "fuelmaxltd", "łódź12"]


def test_boundary_counts(spark):
    df = spark.sql("""SELECT TIMESTAMP_NTZ '2023-01-31 23:59:59' AS a, TIMESTAMP_NTZ '2023-02-01 00:00:00' AS b""")
    r = df.select(months_between_boundaries("a", "b").alias("m"),
                  units_between_boundaries("hour", "a", "b").alias("h"),
                  units_between_boundaries("minute", "a", "b").alias("mi")).first()
    assert (r.m, r.h, r.mi) == (1, 1, 1)


def test_secret_is_redacted_from_plans(spark, small):
    from ledgerloom.plans.ledger_quality import pseudonymize_users
    # A made-up secret for the test.
    df = pseudonymize_users(spark, small, secret="s3cr3t-for-tests")
    jvm = spark.sparkContext._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended")
    assert "s3cr3t-for-tests" not in plan
    assert df.count() > 0


def test_boundaries_do_not_depend_on_session_zone(spark):
    df = spark.sql("""SELECT TIMESTAMP_NTZ '2023-03-26 01:59:00' AS a, TIMESTAMP_NTZ '2023-03-26 03:01:00' AS b""")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        r = df.select(units_between_boundaries("hour", "a", "b").alias("h"),
                      units_between_boundaries("minute", "a", "b").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.h, r.m) == (2, 62)
