"""Card activity over a complete grid of hours, months or departments.

Sums are taken first, over the few rows that exist; the grid is generated by
Spark and joined to those sums, so that quiet hours and months have rows too.
A ``*_SQL`` constant beside a job states the same result in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import jsonfn
from ledgerloom.functions.text import norm_text, recode_country
from ledgerloom.functions.timefn import half_open, hour_start, month_start, months_between_boundaries
from ledgerloom.plans.spine import CARD_EXPENSE, SPINE_SQL, card_spend
from ledgerloom.sources.tables import Tables

# Lifecycle stages of companies that are customers.
LIVE_STAGES = ("5", "6", "7", "8")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole with two decimals, half up, from exact integers; NULL if whole is 0."""
    # Doubling before the division makes room for the half that rounding adds.
    a, b = (F.abs(c).cast("decimal(27,2)") * 100 for c in (part, whole))
    rounded = F.floor(F.try_divide((a * 20000 + b).cast("decimal(38,0)"), (b * 2).cast("decimal(38,0)")))
    return (F.signum(part.cast("double")) * F.signum(whole.cast("double"))).cast("decimal(1,0)") * (rounded.cast("decimal(30,0)") / 100).cast("decimal(36,2)")


def hours(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row ``hour`` for each clock hour of a half-open range."""
    first, last = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    first = first.replace(minute=0, second=0, microsecond=0)
    count = -((first - last) // dt.timedelta(hours=1))
    return spark.range(max(0, count)).select(
        (F.lit(first.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour"))


def channel_activity_by_hour(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2024-01-01") -> DataFrame:
    """Purchases and spend on the internet and elsewhere for every hour of a range, quiet hours included."""
    spend = card_spend(Tables(spark, root)).where(half_open("created_at", start, end))
    sums = [f(F.when(where, F.col("spend"))).alias(f"{channel}_{name}")
            for channel, where in (("internet", F.col("internet")), ("physical", ~F.col("internet")))
            for name, f in (("count", F.count), ("volume", F.sum))]
    active = spend.select(hour_start("created_at").alias("hour"), "spend", F.coalesce(F.col("pos") == 1, F.lit(False)).alias("internet"))
    rows = hours(spark, start, end).join(active.groupBy("hour").agg(*sums), "hour", "left")
    internet, physical = (F.coalesce(f"{c}_volume", F.lit(0)).cast("decimal(38,2)") for c in ("internet", "physical"))
    return rows.select(
        "hour", F.coalesce("internet_count", F.lit(0)).cast("bigint").alias("internet_count"), internet.alias("internet_volume"),
        F.coalesce("physical_count", F.lit(0)).cast("bigint").alias("physical_count"), physical.alias("physical_volume"),
        percent(internet, internet + physical).cast("decimal(38,2)").alias("internet_pct"))


CHANNEL_ACTIVITY_BY_HOUR_SQL = f"""
WITH {SPINE_SQL},
s AS (
  SELECT date_trunc('hour', created_at) AS hour, count(spend) FILTER (WHERE pos = 1) AS ic, coalesce(sum(spend) FILTER (WHERE pos = 1), 0) AS iv,
    count(spend) FILTER (WHERE pos IS DISTINCT FROM 1) AS pc, coalesce(sum(spend) FILTER (WHERE pos IS DISTINCT FROM 1), 0) AS pv
  FROM spine WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2024-01-01' GROUP BY 1
)
SELECT g.hour, coalesce(ic, 0) AS internet_count, CAST(coalesce(iv, 0) AS DECIMAL(38,2)) AS internet_volume,
  coalesce(pc, 0) AS physical_count, CAST(coalesce(pv, 0) AS DECIMAL(38,2)) AS physical_volume,
  CAST(sign(iv) * sign(iv + pv) * ((CAST(abs(iv) * 100 AS HUGEINT) * 20000 + CAST(abs(iv + pv) * 100 AS HUGEINT))
    // nullif(2 * CAST(abs(iv + pv) * 100 AS HUGEINT), 0)) * 0.01 AS DECIMAL(38,2)) AS internet_pct
FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour) g LEFT JOIN s USING (hour)
"""


def department_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Live customers, their cities and their card spend by French department.

    Spend is summed by company before it meets the addresses, and each company
    counts once in a department, however many addresses it has there.
    """
    t = Tables(spark, root)
    live = t.companies.where(jsonfn.stage_digit("flags").isin(list(LIVE_STAGES))).select(F.col("id").alias("company_id")).distinct()
    postcode = F.trim("postcode")
    places = (t.addresses.where((F.col("addressable_type") == "Company") & (recode_country("country") == "FR") & (postcode != ""))
              .select(F.col("addressable_id").alias("company_id"), F.substring(postcode, 1, 2).alias("department"), norm_text("city").alias("city"))
              .join(live, "company_id", "left_semi"))
    spend = (t.expenses.where(F.col("source_type") == CARD_EXPENSE).groupBy("company_id").agg(F.sum(-F.col("amount")).alias("spend")))
    seats = places.select("department", "company_id").distinct().join(spend, "company_id", "left")
    sums = seats.groupBy("department").agg(F.count("*").alias("companies"), F.sum("spend").cast("decimal(38,2)").alias("volume"))
    cities = places.groupBy("department").agg(F.count_distinct("city").alias("cities"))
    return sums.join(cities, "department").select("department", "companies", "cities", "volume")


DEPARTMENT_COVERAGE_SQL = """
WITH live AS (
  SELECT id FROM companies
  WHERE substr(json_extract_string(CASE WHEN json_valid(flags) THEN flags END, '$.stage'), 1, 1) IN ('5', '6', '7', '8')
),
a AS (
  SELECT DISTINCT substr(trim(postcode), 1, 2) AS department, addressable_id AS id, lower(trim(city)) AS city FROM addresses
  WHERE addressable_type = 'Company' AND upper(trim(country)) IN ('FR', 'FRANCE') AND trim(postcode) <> '' AND addressable_id IN (SELECT id FROM live)
),
s AS (SELECT company_id AS id, sum(-amount) AS spend FROM expenses WHERE source_type = 'CardExpense' GROUP BY 1)
SELECT department, count(DISTINCT id) AS companies, count(DISTINCT city) AS cities,
  (SELECT CAST(sum(spend) AS DECIMAL(38,2)) FROM s WHERE id IN (SELECT b.id FROM a b WHERE b.department = a.department)) AS volume
FROM a GROUP BY 1
"""


def card_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cards still in use each month after their first purchase, by the month of that purchase."""
    used = Tables(spark, root).card_expenses.select("card_id", month_start("created_at").alias("month")).distinct()
    # A card has one row a month here, so its window is short.
    used = used.withColumn("cohort", F.min("month").over(Window.partitionBy("card_id")))
    active = used.groupBy("cohort", "month").agg(F.count("*").alias("active_cards"))
    sizes = active.where("month = cohort").select("cohort", F.col("active_cards").alias("cards"))
    last = active.agg(F.max("month")).scalar()
    grid = sizes.select("cohort", "cards", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rows = grid.join(active, ["cohort", "month"], "left").withColumn("active_cards", F.coalesce("active_cards", F.lit(0)).cast("bigint"))
    return rows.select("cohort", months_between_boundaries("cohort", "month").alias("months_since"), "cards", "active_cards",
                       F.coalesce(percent(F.col("active_cards"), F.col("cards")), F.lit(0)).cast("decimal(38,2)").alias("retention_pct"))


CARD_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT card_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM card_expenses),
c AS (SELECT card_id, min(month) AS cohort FROM u GROUP BY 1),
n AS (SELECT cohort, count(*) AS cards FROM c GROUP BY 1),
g AS (SELECT cohort, cards, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM u), INTERVAL 1 MONTH)) AS DATE) AS month FROM n),
r AS (SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since, cards,
  (SELECT count(*) FROM u JOIN c USING (card_id) WHERE c.cohort = g.cohort AND u.month = g.month) AS active_cards FROM g)
SELECT *, CAST((20000 * active_cards + cards) // (2 * cards) * 0.01 AS DECIMAL(38,2)) AS retention_pct FROM r
"""
