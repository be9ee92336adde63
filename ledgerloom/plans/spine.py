"""The card-spend spine: ledger rows joined to card transactions and merchants.

Most spend reports start here. Ledger rows of source type 'CardExpense'
point at a card transaction (``source_id``), which points at a merchant.
Rows are kept as stored (repeats and soft deletes included) and spend is
the negated amount, so reversals reduce it.

Scale notes: the three inputs are scanned with only the columns a report
uses (Catalyst prunes the rest) and report filters on ``created_at`` or on
merchant columns reach the Parquet scans. Join strategy is left to
Catalyst and adaptive execution: the merchant table is broadcast only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and a
hot merchant or company is split by the adaptive skew-join rule otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import contains_any
from ledgerloom.functions.timefn import half_open
from ledgerloom.sources.tables import Tables

CARD_EXPENSE = "CardExpense"

# Fuel merchant category codes: service stations, automated fuel
# dispensers, electric charging and fuel dealers.
FUEL_CATEGORIES = (5541, 5542, 5552, 5983)


def card_transactions(t: Tables) -> DataFrame:
    """Ledger card rows joined to their card transaction (no merchant)."""
    e = t.expenses.where(F.col("source_type") == CARD_EXPENSE)
    ce = t.card_expenses.select(
        F.col("id").alias("card_expense_id"), "card_id", "merchant_id",
        F.col("created_at").alias("authorised_at"))
    return e.join(ce, e.source_id == ce.card_expense_id, "inner")


def card_spend(t: Tables) -> DataFrame:
    """The spend spine with merchant attributes and ``spend = -amount``.

    Card transactions meet merchants first, so predicates on merchant
    columns (segments) shrink that side before it meets the ledger.
    """
    m = t.merchants.select(
        F.col("id").alias("m_id"), F.col("name").alias("merchant_name"),
        F.col("country").alias("merchant_country"), "category_code", "pos")
    ce = t.card_expenses.select(
        F.col("id").alias("card_expense_id"), "card_id", "merchant_id",
        F.col("created_at").alias("authorised_at"))
    cem = ce.join(m, ce.merchant_id == m.m_id, "inner")
    e = t.expenses.where(F.col("source_type") == CARD_EXPENSE)
    return e.join(cem, e.source_id == cem.card_expense_id, "inner").withColumn("spend", -F.col("amount"))


@dataclass(frozen=True)
class Segment:
    """A predicate over the spine: time range, categories and name patterns.

    ``start``/``end`` bound ``expenses.created_at`` half-open. Name patterns
    match the lower-cased merchant name by containment; a NULL name never
    matches a pattern.
    """

    start: str | None = None
    end: str | None = None
    categories: tuple[int, ...] | None = None
    name_patterns: tuple[str, ...] | None = None
    exclude_patterns: tuple[str, ...] = field(default_factory=tuple)

    def condition(self) -> Column:
        cond = half_open("created_at", self.start, self.end)
        if self.categories is not None:
            cond = cond & F.col("category_code").isin(list(self.categories))
        name = F.lower(F.col("merchant_name"))
        if self.name_patterns is not None:
            cond = cond & contains_any(name, self.name_patterns)
        if self.exclude_patterns:
            cond = cond & ~contains_any(name, self.exclude_patterns)
        return cond


# The spine in DuckDB, reused by the reference SQL of the spend reports.
SPINE_SQL = """
spine AS (
  SELECT e.*, ce.card_id, ce.merchant_id, m.name AS merchant_name,
         m.category_code, m.pos, -e.amount AS spend
  FROM expenses e
  JOIN card_expenses ce ON e.source_id = ce.id
  JOIN merchants m ON ce.merchant_id = m.id
  WHERE e.source_type = 'CardExpense'
)"""


def exact_mean(s: Column) -> Column:
    """sum / count with 15 decimals, so rounding to 2 afterwards is exact."""
    return F.try_divide(F.sum(s).cast("decimal(20,2)"),
                        F.count(s).cast("decimal(20,0)"))


def measures(spend: Column | str = "spend", prefix: str = "") -> list[Column]:
    """The standard measures: volume and mean rounded half up to 2 decimals, non-null count."""
    s = F.col(spend) if isinstance(spend, str) else spend
    return [
        F.round(F.sum(s), 2).cast("decimal(38,2)").alias(f"{prefix}volume"),
        F.count(s).alias(f"{prefix}count"),
        F.round(exact_mean(s), 2).cast("decimal(38,2)").alias(f"{prefix}mean"),
    ]


def merchant_partials(t: Tables, keys=(), start: str | None = None, end: str | None = None,
                      merchants: DataFrame | None = None) -> DataFrame:
    """Spend summed per (keys, merchant) right after the ledger-transaction join.

    Reports keyed by merchant attributes aggregate these partial sums
    instead of transaction rows, so the merchant table meets one row per
    (keys, merchant) rather than one per transaction. ``merchants`` (a
    filtered merchant table) restricts the transactions first. Columns:
    keys..., m_id, merchant_name, merchant_country, category_code, pos,
    ``_sum`` (sum of spend), ``_n`` (non-null amounts), ``_rows`` (rows).
    """
    m = (merchants if merchants is not None else t.merchants).select(
        F.col("id").alias("m_id"), F.col("name").alias("merchant_name"),
        F.col("country").alias("merchant_country"), "category_code", "pos")
    ce = t.card_expenses.select(F.col("id").alias("card_expense_id"), "card_id", "merchant_id")
    if merchants is not None:
        ce = ce.join(m.select(F.col("m_id").alias("merchant_id")), "merchant_id", "left_semi")
    e = t.expenses.where((F.col("source_type") == CARD_EXPENSE) & half_open("created_at", start, end))
    j = e.join(ce, e.source_id == ce.card_expense_id, "inner")
    spend = -F.col("amount")
    part = j.groupBy(*keys, "merchant_id").agg(F.sum(spend).alias("_sum"), F.count(spend).alias("_n"),
                                               F.count(F.lit(1)).alias("_rows"))
    return part.join(m, part.merchant_id == m.m_id, "inner").drop("merchant_id")


def partial_measures(prefix: str = "", where: Column | None = None) -> list[Column]:
    """The standard measures from partial sums: volume, count, exact half-up mean."""
    s = F.col("_sum") if where is None else F.when(where, F.col("_sum"))
    n = F.col("_n") if where is None else F.when(where, F.col("_n"))
    total = F.sum(s)
    count = F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    mean = F.try_divide(total.cast("decimal(20,2)"), F.when(count > 0, count).cast("decimal(20,0)"))
    return [F.round(total, 2).cast("decimal(38,2)").alias(f"{prefix}volume"),
            count.alias(f"{prefix}count"),
            F.round(mean, 2).cast("decimal(38,2)").alias(f"{prefix}mean")]
