"""Options of reports and loads, on small tables made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from ledgerloom.plans import reports

TABLES = {
    "companies": ("id string", [("c1",), ("c2",), ("c3",)]),
    "addresses": ("addressable_type string, addressable_id string, country string, city string, postcode string", [
        ("Company", "c1", "FR", "Lyon ", "69001"), ("Company", "c2", "FR", "Paris", "75011"), ("Company", "c2", "BE", None, ""),
        ("User", "c3", "FR", "Lyon", "69002")]),
    "cards": ("id string, company_id string", [("k1", "c1"), ("k2", "c2")]),
    "merchants": ("id string, name string, country string, category_code int, pos int", [
        ("m1", "Petrova Web", "FR", 5541, 1), ("m2", "PETROVA", "FR", 5541, 0), ("m3", "Petrova", "FR", 5541, None), ("m4", "Other", "FR", 5541, 1)]),
    "card_expenses": ("id string, card_id string, merchant_id string, created_at timestamp_ntz", [
        (f"x{i}", k, f"m{i}", dt.datetime(2023, 3, 26)) for i, k in ((1, "k1"), (2, "k1"), (3, "k2"), (4, "k2"))]),
    "expenses": ("id string, company_id string, source_id string, source_type string, amount decimal(9,2), created_at timestamp_ntz", [
        (f"e{i}", c, f"x{i}", "CardExpense", Decimal(-10 * i), dt.datetime(2023, 3, 26, h, m, 59, 999999))
        for i, c, h, m in ((1, "c1", 2, 59), (2, "c1", 2, 0), (3, "c2", 3, 0), (4, "c2", 23, 30))]),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ledger")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_activity_by_hour(spark, ledger):
    got = [(r.hour_start, r.transactions, r.volume, r.busy_rank) for r in reports.activity_series(spark, ledger, "hour").orderBy("busy_rank").collect()]
    hour = [dt.datetime(2023, 3, 26, h) for h in (2, 3, 23)]
    assert got == [(hour[0], 2, Decimal(30), 1), (hour[1], 1, Decimal(30), 2), (hour[2], 1, Decimal(40), 3)]


@pytest.mark.parametrize("level,country,expected", [
    ("country", None, {("FR", 2, 100), ("BE", 1, 70), ("Uncategorized", 1, None)}),
    ("city", None, {("Lyon", 1, 30), ("Paris", 1, 70), ("Uncategorized", 2, 70)}),
    ("postcode", "FR", {("69", 1, 30), ("75", 1, 70)}),
])
def test_companies_by_place(spark, ledger, level, country, expected):
    got = reports.geo_breakdown(spark, ledger, level, country)
    assert {(r[level], r.companies, r.volume) for r in got.collect()} == expected


def test_channels_of_a_brand(spark, ledger):
    row, = reports.compare_channels(spark, ledger).collect()
    assert (row.internet_volume, row.internet_count, row.physical_volume, row.physical_count, row.physical_mean) == (10, 1, 50, 2, 25)
