"""Grids of hours, months and departments, and the monthly close, on made-up tables with expected rows written out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import accounts, census, closing, coverage
from ledgerloom.sources.store import TableStore
from tests.conftest import write_tables


def table(spark, rows, schema):
    """Rows with times and amounts given as text."""
    fields = [field.split(" ", 1) for field in schema.split(", ")]
    df = spark.createDataFrame(rows, ", ".join(f"{name} {'string' if kind[:4] in ('time', 'deci') else kind}" for name, kind in fields))
    return df.select(*(F.col(name).cast(kind) for name, kind in fields))


EXPENSES = "id string, company_id string, source_id string, source_type string, amount decimal(9,2), created_at timestamp_ntz"


@pytest.fixture(scope="module")
def spend(spark, tmp_path_factory):
    expenses = [("1", "a", "t1", "CardExpense", "-1.00", "2023-01-01 00:30:00"), ("2", "a", "t2", "CardExpense", "-2.00", "2023-01-01 00:59:59"),
                ("3", "b", "t1", "CardExpense", None, "2023-01-01 02:00:00"), ("4", "b", "t1", "CardExpense", "-5.00", "2023-01-01 03:00:00"),
                ("5", "b", "t2", "CardExpense", "5.00", "2023-01-01 03:10:00"), ("6", "b", "t1", "Load", "-9.00", "2023-01-01 02:00:00"),
                ("7", "c", "none", "CardExpense", "-7.00", "2023-01-01 02:00:00"), ("8", "c", "t1", "CardExpense", "-7.00", "2023-01-01 04:00:00")]
    return write_tables(spark, str(tmp_path_factory.mktemp("spend")), {
        "expenses": table(spark, expenses, EXPENSES),
        "card_expenses": table(spark, [("t1", "k1", "m1", "2023-01-15 00:00:00"), ("t2", "k1", "m2", "2023-04-01 00:00:00"),
                                       ("t3", "k1", "m2", "2023-04-02 00:00:00"), ("t4", "k2", None, "2023-01-31 23:59:59"), ("t5", "k3", None, "2023-03-01 00:00:00")],
                               "id string, card_id string, merchant_id string, created_at timestamp_ntz"),
        "merchants": spark.createDataFrame([("m1", None, None, 5541, 1), ("m2", None, None, 5812, None)], "id string, name string, country string, category_code int, pos int"),
        "companies": spark.createDataFrame([("a", '{"stage": "5_live"}'), ("b", '{"stage": "8"}'), ("c", '{"stage": "1"}'), ("d", None), ("e", '{"stage": "7"}')], "id string, flags string"),
        "addresses": spark.createDataFrame(
            [("a", "Company", " 75001", " fr", "Paris "), ("a", "Company", "75 002", "FRANCE", "paris"), ("a", "Company", "13001", "fr", None), ("b", "Company", "75009", "FR", "Issy"),
             ("b", "Company", " ", "FR", "x"), ("b", "User", "69001", "FR", "x"), ("c", "Company", "75001", "FR", "x"), ("d", "Company", "75001", "FR", "x"), ("e", "Company", "20000", "FR", "y"),
             ("e", "Company", "1000", "BE", "z")], "addressable_id string, addressable_type string, postcode string, country string, city string")})


def test_quiet_hours_have_rows(spark, spend, workdir):
    found = [tuple(r) for r in coverage.channel_activity_by_hour(spark, spend, "2023-01-01", "2023-01-01 04:00:00").orderBy("hour").collect()]
    zero, hour = Decimal("0.00"), dt.datetime(2023, 1, 1)
    assert found == [(hour, 1, Decimal("1.00"), 1, Decimal("2.00"), Decimal("33.33")), (hour.replace(hour=1), 0, zero, 0, zero, None),
                     (hour.replace(hour=2), 0, zero, 0, zero, None), (hour.replace(hour=3), 1, Decimal("5.00"), 1, Decimal("-5.00"), None)]
    root = write_tables(spark, workdir, {name: spark.read.parquet(f"{spend}/{name}.parquet").limit(0) for name in ("expenses", "card_expenses", "merchants")})
    assert coverage.channel_activity_by_hour(spark, root).count() == 365 * 24


def test_percentages_round_half_up_exactly(spark):
    rows = table(spark, [("1.00", "800.00"), ("-1.00", "800.00"), ("2.00", "3.00"), ("1.00", "0.00"), ("3.00", "-2.00")], "a decimal(38,2), b decimal(38,2)")
    assert [str(r[0]) for r in rows.select(coverage.percent(F.col("a"), F.col("b"))).collect()] == ["0.13", "-0.13", "66.67", "None", "-150.00"]


def test_departments_count_each_company_once(spark, spend):
    found = sorted(tuple(r) for r in coverage.department_coverage(spark, spend).collect())
    assert found == [("13", 1, 0, Decimal("3.00")), ("20", 1, 1, None), ("75", 2, 2, Decimal("3.00"))]


def test_retention_keeps_months_without_use(spark, spend):
    found = sorted((str(r.cohort), r.months_since, r.cards, r.active_cards, str(r.retention_pct)) for r in coverage.card_retention(spark, spend).collect())
    assert found == [("2023-01-01", 0, 2, 2, "100.00"), ("2023-01-01", 1, 2, 0, "0.00"), ("2023-01-01", 2, 2, 0, "0.00"), ("2023-01-01", 3, 2, 1, "50.00"),
                     ("2023-03-01", 0, 1, 1, "100.00"), ("2023-03-01", 1, 1, 0, "0.00")]


def test_live_cardholders_by_role_and_licence(spark, workdir):
    profiles = [("p1", "u1", 1, True, None), ("p2", "u1", 1, True, None), ("p3", "u2", None, True, None), ("p4", "u3", 1, False, None), ("p5", "u4", 1, True, "2023-01-01")]
    cards = [("c1", "p1", "l1", None), ("c2", "p1", "l2", None), ("c3", "p1", "l3", None), ("c4", "p2", "l4", None), ("c5", "p3", "l1", "2023-01-01"), ("c6", None, "l1", None), ("c7", "p4", "l1", None)]
    root = write_tables(spark, workdir, {
        "user_profiles": table(spark, [(*r, None) for r in profiles], "id string, user_id string, role int, active boolean, archived_at timestamp_ntz, deleted_at timestamp_ntz"),
        "cards": table(spark, [(*r, None, None) for r in cards], "id string, user_profile_id string, license_id string, deleted_at timestamp_ntz, deprecated_at timestamp_ntz, disable_at timestamp_ntz"),
        "licenses": table(spark, [("l1", 0, None), ("l2", 0, None), ("l3", 2, None), ("l4", 0, "2023-01-01")], "id string, type int, ended_at timestamp_ntz")})
    found = sorted(map(tuple, census.licence_role_census(spark, root).collect()), key=str)
    assert found == [(1, 0, 1, 1, 2), (1, 2, 1, 1, 1), (1, None, 1, 1, 0), (None, None, 1, 1, 0)]


def test_mart_takes_the_newest_version_and_sets_faults_aside(spark, workdir):
    rows = [  # id, source, type, amount, updated, deleted, currency, country
        ("kept", "t1", "CardExpense", "-1.00", "1", None, " eur", "france "), ("kept", "t1", "CardExpense", "-3.00", "2", None, " eur", "france "),
        ("kept", "t1", "CardExpense", "-2.00", "2", None, "usd", None), ("kept", "t1", "CardExpense", None, "2", None, "usd", None),
        ("deleted", "t1", "CardExpense", "-1.00", "2", "2", None, None), ("deleted", "t1", "CardExpense", "-1.00", "1", None, None, None),
        ("loaded", "t1", "Load", "-1.00", "1", None, None, None), ("no amount", "t1", "CardExpense", None, "1", None, None, None),
        ("no card", "t9", "CardExpense", "-1.00", "1", None, None, None), ("no source", None, "CardExpense", "-1.00", "1", None, None, None),
        ("no merchant", "t2", "CardExpense", "-1.00", "1", None, None, None), ("lost merchant", "t3", "CardExpense", "-1.00", "1", None, None, None)]
    rows = [(i, "co", s, k, a, "2023-05-06 07:08:09", f"2023-06-0{u}", d and f"2023-06-0{d}", cur, land) for i, s, k, a, u, d, cur, land in rows]
    root = write_tables(spark, workdir, {
        "expenses": table(spark, rows + rows[1:2], f"{EXPENSES}, updated_at timestamp_ntz, deleted_at timestamp_ntz, currency string, invoice_country string"),
        "card_expenses": spark.createDataFrame([("t1", "k", "m"), ("t2", "k", None), ("t3", "k", "gone")], "id string, card_id string, merchant_id string"),
        "merchants": spark.createDataFrame([("m", 5541, 1)], "id string, category_code int, pos int")})
    found = closing.spend_mart(spark, root, f"{workdir}/store").collect()
    assert [tuple(r) for r in found] == [("kept", "co", "k", "m", 5541, "internet", dt.date(2023, 5, 1), Decimal("3.00"), "EUR", "FR")]
    faulty = {r.id: r.reason for r in TableStore(spark, f"{workdir}/store").read("faulty_expenses").collect()}
    assert faulty == {"no amount": "no amount", "no card": "unknown card transaction", "no source": "unknown card transaction",
                      "no merchant": "unknown merchant", "lost merchant": "unknown merchant"}


def test_transactions_are_followed_to_the_ledger(spark, workdir):
    kinds = {"settled": ["S"], "complete": ["A", "S", "E", "E"], "booked": ["A", "E"], "open": ["A", "A"], "twice settled": ["S", "S"], "twice booked": ["S", "E", "F"], "old": ["S"]}
    times = {"old": "2022-06-30 23:59:59"}
    messages = [(i, 1 if k == "A" else 16, 1 if k == "A" else 19) for i, found in [*kinds.items(), ("unknown", ["S"]), (None, ["S", "A"])] for k in found if k in "AS"]
    expenses = [(f"{i}{k}", i, "CardExpense") for i, found in [*kinds.items(), ("unknown", ["E"])] for k in found if k in "EF"] + [("x", "open", "Load")]
    root = write_tables(spark, workdir, {
        "card_expenses": table(spark, [(i, "k", times.get(i, "2022-07-01 00:00:00")) for i in kinds], "id string, card_id string, created_at timestamp_ntz"),
        "network_messages": spark.createDataFrame([(n, *m) for n, m in enumerate(messages)], "id long, card_expense_id string, transaction_type int, transaction_status int"),
        "expenses": spark.createDataFrame(expenses, "id string, source_id string, source_type string")})
    found = {r.id: (r.authorisations, r.settlements, r.expenses, r.state) for r in closing.reconcile_transactions(spark, root, target=f"{workdir}/store").collect()}
    assert found == {"settled": (0, 1, 0, "not booked"), "complete": (1, 1, 1, "complete"), "booked": (1, 0, 1, "not settled"), "open": (2, 0, 0, "open"),
                     "twice settled": (0, 2, 0, "repeated"), "twice booked": (0, 1, 2, "repeated")}
    store = TableStore(spark, f"{workdir}/store")
    assert sorted(str(r.card_expense_id) for r in store.read("unknown_settlements").collect()) == ["None", "unknown"]
    assert [r.source_id for r in store.read("unknown_expenses").collect()] == ["unknown"]


def test_calls_and_deployments_of_account_managers(spark, workdir):
    # Made-up calls and roll-outs.
    fields = ("id", "object", "name", "profile", "caller_name", "direction", "duration", "called_at", "company_name", "owner_id", "stage", "created_at")
    records = [dict(id=1, object="User", name="Ada Moe", profile="AM"), dict(id=2, object="User", name="Bo Li", profile="Support"), dict(id=3, object="Call", caller_name="ADA moe", duration=5),
               dict(id=3, object="Call", caller_name="ADA moe", duration=5), dict(id=4, object="Call", caller_name="Bo Li"), dict(id=5, object="Call"),
               dict(id=6, object="Deployment", company_name="One", owner_id=1, stage="Live"), dict(id=7, object="Deployment", company_name="Two", owner_id=1, stage="Planned"),
               dict(id=8, object="Deployment", company_name="One", owner_id=1, stage="Churned"), dict(id=9, object="Deployment", company_name="One", owner_id=2, stage="Live")]
    calls = [("update_account", '{"mail": "A@x.example"}', "1"), ("update_account_v2", '{"mail": "a@x.example"}', "1"), ("update_account", '{"mail": "b@x.example"}', "2"),
             ("update_account", "{", "2"), ("ping", None, "3"), ("ping", '{"mail": "c@x.example"}', "9")]
    root = write_tables(spark, workdir, {
        "crm_records": table(spark, [tuple(r.get(f) for f in fields) for r in records], "id long, object string, name string, profile string, caller_name string, direction string, duration long, "
                             "called_at timestamp_ntz, company_name string, owner_id long, stage string, created_at timestamp_ntz"),
        "companies": spark.createDataFrame([("c1", "One"), ("c2", "Two"), ("c3", "Two")], "id string, name string"),
        "partner_calls": table(spark, [(m, t, f"2023-01-0{d}") for m, t, d in calls], "method string, message string, created_at timestamp_ntz")})
    found = sorted((r.id, r.kind, r.owner_name, r.company_id) for r in accounts.owner_activity(spark, root).collect())
    assert found == [(3, "call", "Ada Moe", None), (6, "deployment", "Ada Moe", "c1"), (7, "deployment", "Ada Moe", None)]
    assert sorted(map(tuple, accounts.partner_call_counts(spark, root, "2023-01-05").collect())) == [("ping", 1, 1, 0), ("update_account", 2, 4, 2)]
