"""Card-network message jobs: KPIs, settlement matching, unpaired and offline messages.

Message payloads are JSON text; each job parses a payload once into a
struct of text fields, so truncated or non-JSON payloads give NULL fields
rather than partial reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import jsonfn
from ledgerloom.functions.timefn import month_start
from ledgerloom.operators.relational import left_join_nonnull
from ledgerloom.plans.spine import CARD_EXPENSE, FUEL_CATEGORIES
from ledgerloom.sources.tables import Tables

# The 13 text fields of a network message payload.
MESSAGE_FIELDS = ("merchant_name", "merchant_city", "merchant_country", "merchant_postcode",
                  "merchant_id", "description", "category_code", "category_text", "link_id",
                  "acquirer_id", "terminal_id", "terminal_type", "entry_mode")


def is_authorisation():
    return (F.col("transaction_type") == 1) & (F.col("transaction_status") == 1)


def is_settlement():
    return (F.col("transaction_type") == 16) & (F.col("transaction_status") == 19)


def is_failure():
    return F.col("transaction_type") == 2


def message_label():
    """'AA' for an authorisation, 'PS' for a settlement, NULL otherwise."""
    return F.when(is_authorisation(), F.lit("AA")).when(is_settlement(), F.lit("PS"))


def payment_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of daily authorisation and failure counts and of the daily failure rate."""
    m = Tables(spark, root).network_messages.where(is_authorisation() | is_failure())
    daily = m.groupBy(F.col("at").cast("date").alias("day")).agg(
        F.count_if(is_authorisation()).alias("ok"), F.count_if(is_failure()).alias("failed"))
    rate = F.when((F.col("ok") > 0) & (F.col("failed") > 0),
                  F.round(F.lit(100) * F.col("failed").cast("decimal(20,0)")
                          / (F.col("failed") + F.col("ok")).cast("decimal(20,0)"), 0))
    daily = daily.withColumn("rate", rate)
    return daily.groupBy(month_start("day").alias("period")).agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.avg("ok"), 2).cast("double").alias("mean_ok"),
        F.round(F.avg("failed"), 2).cast("double").alias("mean_failed"),
        F.round(F.avg(F.col("rate").cast("double")), 2).cast("double").alias("mean_rate"))


PAYMENT_KPI_ROLLUP_SQL = """
WITH d AS (
  SELECT CAST("at" AS DATE) AS day,
    count(*) FILTER (WHERE transaction_type = 1 AND transaction_status = 1) AS ok,
    count(*) FILTER (WHERE transaction_type = 2) AS failed
  FROM network_messages WHERE (transaction_type = 1 AND transaction_status = 1) OR transaction_type = 2
  GROUP BY 1
),
r AS (SELECT *, CASE WHEN ok > 0 AND failed > 0 THEN round(CAST(100 * failed AS DECIMAL(38,10)) / (failed + ok), 0) END AS rate FROM d)
SELECT CAST(date_trunc('month', day) AS DATE) AS period, count(*) AS days, round(avg(ok), 2) AS mean_ok,
  round(avg(failed), 2) AS mean_failed, round(avg(CAST(rate AS DOUBLE)), 2) AS mean_rate
FROM r GROUP BY 1
"""


def settlement_match(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of settlements matched to a ledger card expense, and mean lag."""
    t = Tables(spark, root)
    first = (t.expenses.where(F.col("source_type") == CARD_EXPENSE)
             .groupBy("source_id").agg(F.min("created_at").alias("_first")))
    s = t.network_messages.where(is_settlement()).select("id", "card_expense_id", "at")
    j = left_join_nonnull(s, first, "card_expense_id", "source_id")
    matched = F.col("_first").isNotNull()
    lag = F.when(matched, F.datediff(F.col("at").cast("date"), F.col("_first").cast("date")))
    out = j.groupBy(month_start("at").alias("period")).agg(
        F.count(F.lit(1)).alias("settlements"), F.count_if(matched).alias("matched"),
        F.round(F.avg(lag), 2).cast("double").alias("mean_lag_days"))
    pct = F.round(F.try_divide(F.lit(100) * F.col("matched").cast("decimal(20,0)"),
                               F.col("settlements").cast("decimal(20,0)")), 2).cast("decimal(38,2)")
    return out.select("period", "settlements", "matched", pct.alias("pct_matched"), "mean_lag_days")


SETTLEMENT_MATCH_SQL = """
WITH f AS (SELECT source_id, min(created_at) AS first FROM expenses WHERE source_type = 'CardExpense' GROUP BY 1),
s AS (
  SELECT m.id, m.at, f.first FROM network_messages m LEFT JOIN f ON m.card_expense_id = f.source_id
  WHERE m.transaction_type = 16 AND m.transaction_status = 19
)
SELECT CAST(date_trunc('month', "at") AS DATE) AS period, count(*) AS settlements, count(first) AS matched,
  CAST(round(CAST(100 * count(first) AS DECIMAL(38,10)) / count(*), 2) AS DECIMAL(38,2)) AS pct_matched,
  round(avg(date_diff('day', CAST(first AS DATE), CAST("at" AS DATE))), 2) AS mean_lag_days
FROM s GROUP BY 1
"""


def unpaired_messages(spark: SparkSession, root: str) -> DataFrame:
    """Labelled messages of links whose authorisation and settlement do not pair up.

    Labels are counted per link with partial aggregation; only kept links
    (at most two messages each) are joined back to the messages.
    """
    m = (Tables(spark, root).network_messages.withColumn("label", message_label())
         .where(F.col("label").isNotNull() & F.col("link").isNotNull()))
    per_link = m.groupBy("link").agg(F.count(F.lit(1)).alias("_n"),
                                     F.count_if(F.col("label") == "AA").alias("_aa"))
    kept = per_link.where((F.col("_n") == 1) | ((F.col("_n") == 2) & ((F.col("_aa") == 2) | (F.col("_aa") == 0))))
    rows = m.join(kept.select("link"), "link", "left_semi")
    d = jsonfn.shred("data", list(MESSAGE_FIELDS)).alias("_d")
    return rows.select("id", "link", "label", "at", d).select(
        "id", "link", "label", "at", *[F.col(f"_d.{f}").alias(f) for f in MESSAGE_FIELDS])


_FIELDS_SQL = ",\n  ".join(
    f"json_extract_string(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END, '$.{f}') AS {f}"
    for f in MESSAGE_FIELDS)
UNPAIRED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN transaction_type = 1 AND transaction_status = 1 THEN 'AA'
                 WHEN transaction_type = 16 AND transaction_status = 19 THEN 'PS' END AS label
  FROM network_messages
),
l AS (
  SELECT link FROM m WHERE label IS NOT NULL AND link IS NOT NULL GROUP BY link
  HAVING count(*) = 1 OR (count(*) = 2 AND count(DISTINCT label) = 1)
)
SELECT id, link, label, "at",
  {_FIELDS_SQL}
FROM m WHERE label IS NOT NULL AND link IN (SELECT link FROM l)
"""


def offline_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settlements without an online authorisation link, with acquirer and terminal fields."""
    m = Tables(spark, root).network_messages
    m = m.where(is_settlement() & (F.length("link") == 19) & F.col("link").startswith("1"))
    fields = ["acquirer_id", "terminal_type", "entry_mode", "merchant_name"]
    d = jsonfn.shred("data", fields).alias("_d")
    return m.select("id", "link", "at", d).select("id", "link", "at", *[F.col(f"_d.{f}").alias(f) for f in fields])


OFFLINE_SETTLEMENTS_SQL = """
SELECT id, link, "at",
  json_extract_string(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END, '$.acquirer_id') AS acquirer_id,
  json_extract_string(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END, '$.terminal_type') AS terminal_type,
  json_extract_string(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END, '$.entry_mode') AS entry_mode,
  json_extract_string(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END, '$.merchant_name') AS merchant_name
FROM network_messages
WHERE transaction_type = 16 AND transaction_status = 19 AND length(link) = 19 AND link LIKE '1%'
"""


def failure_causes(spark: SparkSession, root: str, categories=FUEL_CATEGORIES) -> DataFrame:
    """Failed card payments per lower-cased cause, for the merchants of a segment.

    Errors are counted by merchant and cause before they meet the merchants.
    """
    t = Tables(spark, root)
    segment = t.merchants.where(F.col("category_code").isin(list(categories))).select(F.col("id").alias("merchant_id"))
    counts = t.payment_errors.groupBy("merchant_id", F.lower("cause").alias("cause")).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    return (counts.join(segment, "merchant_id", "left_semi").groupBy("cause")
            .agg(F.sum("n").alias("failures"), F.sum("amount").cast("decimal(38,2)").alias("amount")))


FAILURE_CAUSES_SQL = """
SELECT lower(cause) AS cause, count(*) AS failures, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM payment_errors
WHERE merchant_id IN (SELECT id FROM merchants WHERE category_code IN (5541, 5542, 5552, 5983)) GROUP BY 1
"""
