"""Account extracts on small made-up tables with expected rows written out."""

from ledgerloom.plans import accounts
from tests.conftest import write_tables


def test_reviews_are_pending_only_for_payment_accounts_abroad(spark, workdir):
    stage = '{"stage": "%s"}'
    companies = [("home", "A", stage % "1_new"), ("new", "B", stage % "1_new"), ("done", "C", stage % "5_live"),
                 ("no account", "D", stage % "1_new"), ("unstaged", "E", None)]
    addresses = [("home", "Company", "fr"), ("new", "Company", "BE"), ("new", "Company", "BE"), ("done", "Company", "BE"),
                 ("no account", "Company", "BE"), ("unstaged", "Company", "BE"), ("home", "User", "BE")]
    payins = [("home", 1), ("new", 2), ("new", 2), ("done", 3), ("no account", None), ("unstaged", 4), (None, 5)]
    root = write_tables(spark, workdir, {
        "companies": spark.createDataFrame(companies, "id string, name string, flags string"),
        "addresses": spark.createDataFrame(addresses, "addressable_id string, addressable_type string, country string"),
        "payins": spark.createDataFrame(payins, "company_id string, provider_account_id long")})
    found = accounts.pending_reviews(spark, root).select("company_id", "has_account", "review_pending").collect()
    assert sorted(map(tuple, found)) == [
        ("done", True, False), ("new", True, True), ("no account", False, False), ("unstaged", True, True)]


def test_billed_quantity_counts_active_months_of_paying_companies(spark, workdir):
    companies = [("paying", '{"cycle": "monthly"}'), ("free", '{"cycle": "free"}'), ("unset", None)]
    licenses = [(1, "paying", 0, "2021-12-15", "2022-02-03"), (2, "paying", 0, "2022-02-01", None),
                (3, "paying", 1, "2022-01-01", None), (4, "free", 0, "2022-01-01", None), (5, "unset", 0, "2022-12-31", None)]
    rows = spark.createDataFrame(licenses, "id long, company_id string, type int, started_at string, ended_at string")
    root = write_tables(spark, workdir, {
        "companies": spark.createDataFrame(companies, "id string, billing string"),
        "licenses": rows.selectExpr("id", "company_id", "type", "cast(started_at as timestamp_ntz) started_at", "cast(ended_at as timestamp_ntz) ended_at")})
    found = accounts.billed_quantity(spark, root).first()
    # Licence 1: January and February; licence 2: February to December; licence 5: December.
    assert (found.units, found.invoices) == (14, 13)
