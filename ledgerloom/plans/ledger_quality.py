"""Quality, masking and maintenance jobs over the card-spend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import maintenance, masking, quality
from ledgerloom.sources.tables import CARD_SPEND_TABLES, Tables


# --------------------------------------------------------------------------
# Masking
# --------------------------------------------------------------------------

def pseudonymize_users(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Users with names, e-mails and sign-in addresses hashed and a fixed birthdate."""
    key = masking.session_secret(spark, secret)
    return masking.apply_mask_policy(Tables(spark, root).users, "users", key)


_HASH_SQL = """CASE WHEN regexp_full_match(coalesce(nullif({c}, ''), 'null'), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}')
  THEN sha256(split_part(coalesce(nullif({c}, ''), 'null'), '@', 1) || 'test-key') || '@'
       || substr(coalesce(nullif({c}, ''), 'null'), strpos(coalesce(nullif({c}, ''), 'null'), '@') + 1)
  ELSE sha256(coalesce(nullif({c}, ''), 'null') || 'test-key') END"""

PSEUDONYMIZE_USERS_SQL = f"""
SELECT id, {_HASH_SQL.format(c='email')} AS email, {_HASH_SQL.format(c='firstname')} AS firstname,
  {_HASH_SQL.format(c='lastname')} AS lastname, {_HASH_SQL.format(c='last_sign_in_ip')} AS last_sign_in_ip,
  DATE '1660-01-01' AS birthdate, created_at, updated_at, deleted_at
FROM users
"""


def mask_addresses(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Addresses with private street, city and postcode hashed and phones blanked."""
    key = masking.session_secret(spark, secret)
    return masking.apply_mask_policy(Tables(spark, root).addresses, "addresses", key)


_PRIVATE = "addressable_type IN ('User', 'BeneficialOwner', 'CardShipping')"
MASK_ADDRESSES_SQL = f"""
SELECT addressable_id, addressable_type,
  CASE WHEN {_PRIVATE} THEN {_HASH_SQL.format(c='street')} ELSE street END AS street,
  CASE WHEN {_PRIVATE} THEN {_HASH_SQL.format(c='city')} ELSE city END AS city,
  CASE WHEN {_PRIVATE} THEN {_HASH_SQL.format(c='postcode')} ELSE postcode END AS postcode,
  country, '+000000000000' AS phone, carrier_name
FROM addresses
"""


# --------------------------------------------------------------------------
# Keys and duplicates
# --------------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Expense ids held by more than one ledger row, with their row counts."""
    return quality.duplicate_keys(Tables(spark, root).expenses, ["id"])


DUPLICATE_KEYS_SQL = """
SELECT id, count(*) AS row_count FROM expenses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def purge_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Pay-ins whose id occurs once; every row of a repeated id is removed."""
    return quality.purge_duplicate_keys(Tables(spark, root).payins, "id")


PURGE_DUPLICATE_KEYS_SQL = """
SELECT * FROM payins WHERE id IS NULL OR id IN (SELECT id FROM payins GROUP BY id HAVING count(*) = 1)
"""


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address rows with how many copies each had."""
    return quality.dedupe_rows(Tables(spark, root).addresses)


DEDUPE_ROWS_SQL = """
SELECT addressable_id, addressable_type, street, city, postcode, country, phone, carrier_name,
  count(*) AS copies
FROM addresses GROUP BY ALL
"""


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no parent, per relationship."""
    t = Tables(spark, root)
    e = t.expenses
    rels = [
        ("expenses.source_id", e.where(F.col("source_type") == "CardExpense"), t.card_expenses, "source_id"),
        ("expenses.company_id", e, t.companies, "company_id"),
        ("card_expenses.card_id", t.card_expenses, t.cards, "card_id"),
        ("cards.company_id", t.cards, t.companies, "company_id"),
        ("user_profiles.user_id", t.user_profiles, t.users, "user_id"),
    ]
    out = None
    for name, child, parent, fk in rels:
        o = quality.orphans(child, parent, fk).select(F.lit(name).alias("relation"), "child_id", "fk_value")
        out = o if out is None else out.unionByName(o)
    return out


ORPHAN_ROWS_SQL = """
SELECT 'expenses.source_id' AS relation, id AS child_id, source_id AS fk_value FROM expenses
WHERE source_type = 'CardExpense' AND source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM card_expenses WHERE id IS NOT NULL)
UNION ALL
SELECT 'expenses.company_id', id, company_id FROM expenses
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies WHERE id IS NOT NULL)
UNION ALL
SELECT 'card_expenses.card_id', id, card_id FROM card_expenses
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL)
UNION ALL
SELECT 'cards.company_id', id, company_id FROM cards
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies WHERE id IS NOT NULL)
UNION ALL
SELECT 'user_profiles.user_id', id, user_id FROM user_profiles
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
"""


# --------------------------------------------------------------------------
# Profiles and sizes
# --------------------------------------------------------------------------

def ledger_rules() -> dict:
    """Business rules every ledger row should meet; each counts its breakers."""
    return {
        "positive_card_amount": (F.col("source_type") == "CardExpense") & (F.col("amount") > 0),
        "volume_without_vehicle": F.col("vehicle_fuel_volume").isNotNull() & F.col("vehicle_id").isNull(),
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
        "missing_source": F.col("source_id").isNull(),
    }


def null_and_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per ledger column and rows breaking the ledger rules, in one pass."""
    return quality.null_counts_and_rules(Tables(spark, root).expenses, ledger_rules())


_EXPENSE_COLUMNS = ("id", "company_id", "user_profile_id", "source_id", "source_type",
                    "expense_category_id", "vehicle_id", "currency", "invoice_country", "amount",
                    "vehicle_kilometers", "vehicle_fuel_volume", "created_at", "updated_at", "deleted_at")
NULL_AND_RULE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'null:{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM expenses"
     for c in _EXPENSE_COLUMNS]
    + ["SELECT 'rule:positive_card_amount', count(*) FILTER (WHERE source_type = 'CardExpense' AND amount > 0) FROM expenses",
       "SELECT 'rule:volume_without_vehicle', count(*) FILTER (WHERE vehicle_fuel_volume IS NOT NULL AND vehicle_id IS NULL) FROM expenses",
       "SELECT 'rule:updated_before_created', count(*) FILTER (WHERE updated_at < created_at) FROM expenses",
       "SELECT 'rule:missing_source', count(*) FILTER (WHERE source_id IS NULL) FROM expenses"])


def table_sizes(spark: SparkSession, root: str, tables=CARD_SPEND_TABLES) -> DataFrame:
    """Row count and stored megabytes of each table."""
    t = Tables(spark, root)
    out = None
    for name in tables:
        s = quality.table_size(t[name], name)
        out = s if out is None else out.unionByName(s)
    return out


# --------------------------------------------------------------------------
# Row maintenance
# --------------------------------------------------------------------------

def delete_rows_where(spark: SparkSession, root: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Ledger without rows soft-deleted before the cut-off."""
    e = Tables(spark, root).expenses
    return maintenance.delete_where(e, F.col("deleted_at") < F.lit(cutoff).cast("timestamp_ntz"))


DELETE_ROWS_WHERE_SQL = """
SELECT * FROM expenses WHERE NOT coalesce(deleted_at < TIMESTAMP '2023-01-01', false)
"""


def update_rows_where(spark: SparkSession, root: str, as_of: str = "2023-06-01 00:00:00",
                      disabled_status: int = 4) -> DataFrame:
    """Cards past their disable date marked disabled; other rows untouched."""
    c = Tables(spark, root).cards
    out = maintenance.update_where(c, F.col("disable_at") < F.lit(as_of).cast("timestamp_ntz"),
                                   {"status": F.lit(disabled_status)})
    return out.select("id", "company_id", "status", "disable_at", "deleted_at")


UPDATE_ROWS_WHERE_SQL = """
SELECT id, company_id, CASE WHEN disable_at < TIMESTAMP '2023-06-01 00:00:00' THEN 4 ELSE status END AS status,
  disable_at, deleted_at
FROM cards
"""


def pending_card_expenses(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Card transactions with no ledger row yet, optionally only those of one month ('yyyy-MM')."""
    t = Tables(spark, root)
    booked = (t.expenses.where(F.col("source_type") == "CardExpense")
              .select(F.col("source_id").alias("id")).where(F.col("id").isNotNull()))
    ce = t.card_expenses.select("id", "card_id", "merchant_id", "created_at")
    if month:
        start = F.lit(f"{month}-01").cast("date")
        ce = ce.where((F.col("created_at") >= start.cast("timestamp_ntz"))
                      & (F.col("created_at") < F.add_months(start, 1).cast("timestamp_ntz")))
    return ce.join(booked, "id", "left_anti")


PENDING_CARD_EXPENSES_SQL = """
SELECT id, card_id, merchant_id, created_at FROM card_expenses ce
WHERE NOT EXISTS (SELECT 1 FROM expenses e WHERE e.source_type = 'CardExpense' AND e.source_id = ce.id)
"""


def expense_reextractions(spark: SparkSession, root: str) -> DataFrame:
    """Ledger ids extracted more than once with different content.

    Per id held by two or more distinct rows: how many versions, the first
    and last update time, and whether the amount changed between versions.
    Exact repeats of one row count as one version.
    """
    e = Tables(spark, root).expenses.where(F.col("id").isNotNull()).distinct()
    per_id = e.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        (F.count_distinct(F.coalesce(F.col("amount").cast("string"), F.lit("null"))) > 1).alias("amount_changed"))
    return per_id.where(F.col("versions") > 1)


EXPENSE_REEXTRACTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM expenses WHERE id IS NOT NULL)
SELECT id, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
  count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'null')) > 1 AS amount_changed
FROM d GROUP BY id HAVING count(*) > 1
"""
