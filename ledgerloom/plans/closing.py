"""Tables for analysts and the monthly close, built from the ledger and the card network.

Each job writes its main table and the rows that need attention into a store
of versioned tables, checks that no row got lost on the way, and returns the
main table. A ``*_SQL`` constant states the main table in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import COUNTRY_ALIASES
from ledgerloom.functions.timefn import half_open, month_start
from ledgerloom.plans.network import is_authorisation, is_settlement
from ledgerloom.plans.spine import CARD_EXPENSE
from ledgerloom.session import reuse, shared_dir
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import Tables


def newest_versions(expenses: DataFrame) -> DataFrame:
    """The version of each expense that counts: the latest update, of equals the smaller amount, NULL last."""
    newest = F.struct("updated_at", F.col("amount").isNotNull(), (-F.col("amount")).alias("least"))
    rest = [c for c in expenses.columns if c != "id"]
    return expenses.groupBy("id").agg(F.max_by(F.struct(*rest), newest).alias("row")).select("id", "row.*")


def judged_purchases(t: Tables) -> DataFrame:
    """One row per expense with its card and merchant and a ``fault``: NULL for purchases, '' for ids left out."""
    columns = ("id", "company_id", "source_id", "source_type", "amount", "currency", "invoice_country", "created_at", "updated_at", "deleted_at")
    versions = newest_versions(t.expenses.select(*columns))
    # Ids that are left out need no card, and a NULL source would send them all to one task.
    out = F.col("deleted_at").isNotNull() | (F.col("source_type") != CARD_EXPENSE)
    versions = versions.withColumn("source_id", F.when(~out, F.col("source_id")))
    source = F.coalesce("source_id", F.col("id"))
    cards = t.card_expenses.select(F.col("id").alias("purchase_id"), "card_id", "merchant_id")
    merchants = t.merchants.select(F.col("id").alias("known_merchant"), "category_code", "pos")
    rows = versions.withColumn("purchase", source).join(cards, (F.col("purchase") == F.col("purchase_id")) & F.col("source_id").isNotNull(), "left")
    rows = rows.withColumn("merchant", F.coalesce("merchant_id", "id")).join(
        merchants, (F.col("merchant") == F.col("known_merchant")) & F.col("merchant_id").isNotNull(), "left")
    fault = (F.when(out, "").when(F.col("amount").isNull(), "no amount").when(F.col("purchase_id").isNull(), "unknown card transaction")
             .when(F.col("known_merchant").isNull(), "unknown merchant"))
    return rows.withColumn("fault", fault)


def spend_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean card purchases in table ``purchases``; expenses with a fault go to ``faulty_expenses`` with the reason.

    Raises an error if purchases, faulty expenses and ids left out don't add up
    to the ids of the ledger.
    """
    t = Tables(spark, root)
    store = TableStore(spark, target or shared_dir(spark, "spend-mart"))
    rows = reuse(judged_purchases(t))

    def code(column: str):
        text = F.upper(F.trim(column))
        return F.coalesce(*(F.when(text == name, short) for name, short in COUNTRY_ALIASES.items()), text) if column == "invoice_country" else text

    store.write("purchases", rows.where("fault is null").select(
        "id", "company_id", "card_id", "merchant_id", "category_code", F.when(F.col("pos") == 1, "internet").otherwise("physical").alias("channel"),
        month_start("created_at").alias("month"), (-F.col("amount")).cast("decimal(9,2)").alias("spend"), code("currency").alias("currency"), code("invoice_country").alias("country")))
    store.write("faulty_expenses", rows.where("fault <> ''").select("id", "company_id", "source_id", "amount", "created_at", "updated_at", F.col("fault").alias("reason")))
    written = store.read("purchases").count() + store.read("faulty_expenses").count() + rows.where("fault = ''").count()
    ids = t.expenses.agg(F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).first()[0] or 0
    if written != ids:
        raise ValueError(f"{written} expenses were written or left out, but the ledger has {ids}")
    return store.read("purchases")


SPEND_MART_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, amount ASC NULLS LAST) AS n FROM expenses
)
SELECT v.id, v.company_id, c.card_id, c.merchant_id, m.category_code, CASE WHEN m.pos = 1 THEN 'internet' ELSE 'physical' END AS channel,
  CAST(date_trunc('month', v.created_at) AS DATE) AS month, CAST(-v.amount AS DECIMAL(9,2)) AS spend, upper(trim(v.currency)) AS currency,
  CASE upper(trim(v.invoice_country)) WHEN 'FRANCE' THEN 'FR' ELSE upper(trim(v.invoice_country)) END AS country
FROM v JOIN card_expenses c ON v.source_id = c.id JOIN merchants m ON c.merchant_id = m.id
WHERE n = 1 AND deleted_at IS NULL AND source_type = 'CardExpense' AND amount IS NOT NULL
"""


def reconcile_transactions(spark: SparkSession, root: str, since: str = "2022-07-01", target: str | None = None) -> DataFrame:
    """Authorisations, settlements and expenses of every card transaction since a day, and what that makes it.

    Settlements and expenses that name no known card transaction are written
    to ``unknown_settlements`` and ``unknown_expenses``.
    """
    t = Tables(spark, root)
    store = TableStore(spark, target or shared_dir(spark, "reconciliation"))
    # Messages and expenses are counted by transaction before they meet it.
    messages = t.network_messages.where(is_authorisation() | is_settlement())
    counts = messages.where("card_expense_id is not null").groupBy(F.col("card_expense_id").alias("id")).agg(
        F.count_if(is_authorisation()).alias("authorisations"), F.count_if(is_settlement()).alias("settlements"))
    booked = t.expenses.where(F.col("source_type") == CARD_EXPENSE)
    expenses = booked.where("source_id is not null").groupBy(F.col("source_id").alias("id")).agg(F.count_distinct("id").alias("expenses"))
    rows = (t.card_expenses.where(half_open("created_at", since, None)).select("id", "card_id", "created_at")
            .join(counts, "id", "left").join(expenses, "id", "left"))
    numbers = ["authorisations", "settlements", "expenses"]
    rows = rows.select("id", "card_id", "created_at", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers))
    settled, recorded = F.col("settlements"), F.col("expenses")
    state = (F.when((settled > 1) | (recorded > 1), "repeated").when((settled == 1) & (recorded == 1), "complete")
             .when(settled == 1, "not booked").when(recorded == 1, "not settled").otherwise("open"))
    store.write("card_transactions", rows.withColumn("state", state))
    known = t.card_expenses.select(F.col("id").alias("known"))
    store.write("unknown_settlements", messages.where(is_settlement()).join(known, F.col("card_expense_id") == F.col("known"), "left_anti"))
    store.write("unknown_expenses", booked.join(known, F.col("source_id") == F.col("known"), "left_anti"))
    return store.read("card_transactions")


RECONCILE_TRANSACTIONS_SQL = """
WITH m AS (
  SELECT card_expense_id AS id, count(*) FILTER (WHERE transaction_type = 1 AND transaction_status = 1) AS a,
    count(*) FILTER (WHERE transaction_type = 16 AND transaction_status = 19) AS s FROM network_messages GROUP BY 1
),
e AS (SELECT source_id AS id, count(DISTINCT id) AS n FROM expenses WHERE source_type = 'CardExpense' GROUP BY 1)
SELECT c.id, card_id, created_at, coalesce(a, 0) AS authorisations, coalesce(s, 0) AS settlements, coalesce(n, 0) AS expenses,
  CASE WHEN s > 1 OR n > 1 THEN 'repeated' WHEN s = 1 AND n = 1 THEN 'complete' WHEN s = 1 THEN 'not booked' WHEN n = 1 THEN 'not settled' ELSE 'open' END AS state
FROM card_expenses c LEFT JOIN m USING (id) LEFT JOIN e USING (id) WHERE created_at >= TIMESTAMP '2022-07-01'
"""
