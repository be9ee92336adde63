"""Spend reports over the card-spend spine.

Each job takes the session and the folder holding the tables, plus
keyword parameters with the defaults the finance team uses, and returns a
DataFrame. All work is declarative: one scan of each input, filters that
reach the Parquet readers, partial (map-side) aggregation before any
shuffle, and top-k reports through ``orderBy().limit()`` so only k rows per
task travel. A ``*_SQL`` constant beside a job states the same result in
DuckDB SQL over the tables registered as views; the tests compare them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sqltext import cnt, mean2, vol2
from ledgerloom.functions.text import contains_any, fold_key, recode_country
from ledgerloom.functions.timefn import hour_start, month_start, period_label, week_start
from ledgerloom.operators.relational import left_join_nonnull
from ledgerloom.plans.spine import (FUEL_CATEGORIES, SPINE_SQL, card_spend,
                                   card_transactions, exact_mean, measures, merchant_partials,
                                   partial_measures)
from ledgerloom.sources.tables import Tables

# Brand spellings of the fuel brand tracked by the market-share report.
MARKET_SHARE_BRAND = ("fuelmax", "fuel max")
# Brand compared with its rivals in the segment comparison.
COMPARE_BRAND = ("petrova",)
# Parking and toll merchant categories.
PARKING_AND_TOLLS = (7523, 4784)
# Toll-road merchant category.
TOLL_CATEGORY = 4784
# Car-wash merchant category.
CAR_WASH = (7542,)
# Monthly spend band edges and labels, half-open.
SPEND_BAND_EDGES = (10000, 50000, 100000, 500000)
SPEND_BAND_LABELS = ("<10k", "10k-50k", "50k-100k", "100k-500k", ">=500k")
# Absolute-spend bucket edges for profile cohorts, half-open; 500000 and up is unbucketed.
COHORT_BUCKETS = (("S1", 0, 10000), ("S2", 10000, 50000),
                  ("S3", 50000, 100000), ("S4", 100000, 500000))
# Default merchant aliases: (pattern on the fold key, canonical name), first match wins.
DEFAULT_MERCHANT_ALIASES = (
    ("fuelmax", "FUELMAX"), ("petrova", "PETROVA"), ("autogaz", "AUTOGAZ"),
    ("novafuel", "NOVAFUEL"), ("biogazole", "BIOGAZOLE"), ("routeline", "ROUTELINE"),
    ("cargostop", "CARGOSTOP"), ("stationsvertes", "STATIONS VERTES"),
    ("echargeplus", "E-CHARGE PLUS"), ("tollway", "TOLLWAY"), ("parkeasy", "PARKEASY"),
    ("quickwash", "QUICKWASH"), ("lavage2000", "LAVAGE 2000"),
    ("rapidpneu", "RAPIDPNEU"), ("garagemoderne", "GARAGE MODERNE"),
    ("relaisbistro", "RELAIS BISTRO"), ("hotelluna", "HOTEL LUNA"),
    ("dinerofoods", "DINERO FOODS"), ("maximarket", "MAXIMARKET"),
    ("alphaoffice", "ALPHA OFFICE"), ("trainexpress", "TRAINEXPRESS"),
    ("cloudsoft", "CLOUDSOFT"), ("paygateonline", "PAYGATE ONLINE"),
    ("shopnet", "SHOPNET"), ("skyjet", "SKYJET"),
)


# Merchant attributes available to merchant-keyed reports.
MERCHANT_COLUMNS = ("merchant_name", "merchant_country", "category_code", "pos")


def _in(col: str, values) -> F.Column:
    """Membership as a flag: NULL values are not members."""
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def _isin(col: str, values) -> F.Column:
    """Membership as a filter; a plain IN list is pushed down to the Parquet scan."""
    return F.col(col).isin(list(values))


# --------------------------------------------------------------------------
# Market share and segment comparison
# --------------------------------------------------------------------------

def market_share(partials: DataFrame, brand=MARKET_SHARE_BRAND, market=FUEL_CATEGORIES) -> DataFrame:
    """Brand and market measures per period, with the brand's volume share.

    ``partials`` are spend partial sums per (period, merchant). One pass of
    conditional aggregates; the brand need not lie inside the market. Only
    periods holding a brand row are returned.
    """
    p = (partials.withColumn("is_brand", contains_any(F.lower("merchant_name"), brand))
         .withColumn("is_market", _in("category_code", market)))
    out = (p.groupBy("period")
           .agg(F.max("is_brand").alias("_has_brand"),
                *partial_measures("brand_", F.col("is_brand")), *partial_measures("market_", F.col("is_market")))
           .where("_has_brand"))
    # Narrow operands leave the quotient enough decimals to be rounded only once.
    brand_volume, market_volume = (F.col(c).cast("decimal(20,2)") for c in ("brand_volume", "market_volume"))
    share = F.try_divide(F.lit(100) * brand_volume, F.when(market_volume != 0, market_volume))
    return out.select(
        "period", "brand_volume", "brand_count", "brand_mean", "market_volume",
        "market_count", "market_mean",
        F.round(share, 2).cast("decimal(38,2)").alias("share_pct"))


def _brand_or_market(t: Tables, brand, market) -> DataFrame:
    """Merchants of the brand or of the market: the only ones the share report reads."""
    return t.merchants.where(contains_any(F.lower("name"), brand) | F.col("category_code").isin(list(market)))


def market_share_report(spark: SparkSession, root: str, brand=MARKET_SHARE_BRAND, market=FUEL_CATEGORIES,
                        start: str | None = "2022-01-01", end: str | None = "2023-01-01",
                        grain: str = "month") -> DataFrame:
    """Monthly fuel-brand spend beside the fuel market, with its share."""
    t = Tables(spark, root)
    partials = merchant_partials(t, [period_label("created_at", grain).alias("period")], start, end,
                                 _brand_or_market(t, brand, market))
    return market_share(partials, brand, market)


_BRAND = "coalesce(lower(merchant_name) LIKE '%fuelmax%' OR lower(merchant_name) LIKE '%fuel max%', false)"
_MARKET = "coalesce(category_code IN (5541, 5542, 5552, 5983), false)"
MARKET_SHARE_REPORT_SQL = f"""
WITH {SPINE_SQL},
s AS (
  SELECT *, {_BRAND} AS is_brand, {_MARKET} AS is_market FROM spine
  WHERE created_at >= TIMESTAMP '2022-01-01' AND created_at < TIMESTAMP '2023-01-01'
)
SELECT strftime(date_trunc('month', created_at), '%Y-%m-%d') AS period,
  {vol2('spend', 'is_brand')} AS brand_volume, {cnt('spend', 'is_brand')} AS brand_count,
  {mean2('spend', 'is_brand')} AS brand_mean,
  {vol2('spend', 'is_market')} AS market_volume, {cnt('spend', 'is_market')} AS market_count,
  {mean2('spend', 'is_market')} AS market_mean,
  CAST(round(100 * sum(spend) FILTER (WHERE is_brand)
       / NULLIF(sum(spend) FILTER (WHERE is_market), 0), 2) AS DECIMAL(38,2)) AS share_pct
FROM s
GROUP BY 1
HAVING bool_or(is_brand)
"""


def compare_segments(spark: SparkSession, root: str, brand=COMPARE_BRAND,
                     market=FUEL_CATEGORIES, start: str | None = "2022-01-01",
                     end: str | None = "2024-01-01") -> DataFrame:
    """Monthly brand measures beside its market rivals, for months the brand trades."""
    t = Tables(spark, root)
    p = merchant_partials(t, [period_label("created_at").alias("period")], start, end,
                          _brand_or_market(t, brand, market))
    p = (p.withColumn("is_brand", contains_any(F.lower("merchant_name"), brand))
         .withColumn("is_rival", _in("category_code", market) & ~F.col("is_brand")))
    return (p.groupBy("period")
            .agg(F.max("is_brand").alias("_has_brand"),
                 *partial_measures("brand_", F.col("is_brand")), *partial_measures("rival_", F.col("is_rival")))
            .where("_has_brand").drop("_has_brand"))


COMPARE_SEGMENTS_SQL = f"""
WITH {SPINE_SQL},
s AS (
  SELECT *, coalesce(lower(merchant_name) LIKE '%petrova%', false) AS is_brand,
         {_MARKET} AND NOT coalesce(lower(merchant_name) LIKE '%petrova%', false) AS is_rival
  FROM spine
  WHERE created_at >= TIMESTAMP '2022-01-01' AND created_at < TIMESTAMP '2024-01-01'
)
SELECT strftime(date_trunc('month', created_at), '%Y-%m-%d') AS period,
  {vol2('spend', 'is_brand')} AS brand_volume, {cnt('spend', 'is_brand')} AS brand_count,
  {mean2('spend', 'is_brand')} AS brand_mean,
  {vol2('spend', 'is_rival')} AS rival_volume, {cnt('spend', 'is_rival')} AS rival_count,
  {mean2('spend', 'is_rival')} AS rival_mean
FROM s WHERE is_brand OR is_rival
GROUP BY 1 HAVING bool_or(is_brand)
"""


def compare_channels(spark: SparkSession, root: str, brand=COMPARE_BRAND,
                     start: str | None = "2022-01-01", end: str | None = "2024-01-01") -> DataFrame:
    """Monthly measures of a brand's internet purchases beside those in its shops."""
    t = Tables(spark, root)
    p = merchant_partials(t, [period_label("created_at").alias("period")], start, end,
                          t.merchants.where(contains_any(F.lower("name"), brand)))
    internet = F.col("pos").eqNullSafe(1)
    return p.groupBy("period").agg(*partial_measures("internet_", internet), *partial_measures("physical_", ~internet))


COMPARE_CHANNELS_SQL = f"""
WITH {SPINE_SQL},
s AS (
  SELECT *, pos IS NOT DISTINCT FROM 1 AS internet, pos IS DISTINCT FROM 1 AS physical FROM spine
  WHERE created_at >= TIMESTAMP '2022-01-01' AND created_at < TIMESTAMP '2024-01-01' AND lower(merchant_name) LIKE '%petrova%'
)
SELECT strftime(date_trunc('month', created_at), '%Y-%m-%d') AS period,
  {vol2('spend', 'internet')} AS internet_volume, {cnt('spend', 'internet')} AS internet_count,
  {mean2('spend', 'internet')} AS internet_mean,
  {vol2('spend', 'physical')} AS physical_volume, {cnt('spend', 'physical')} AS physical_count,
  {mean2('spend', 'physical')} AS physical_mean
FROM s GROUP BY 1
"""


# --------------------------------------------------------------------------
# Measures by period or attribute
# --------------------------------------------------------------------------

def spend_by_period(spark: SparkSession, root: str, grain: str = "month",
                    start: str | None = None, end: str | None = None,
                    categories: tuple[int, ...] | None = None,
                    split: str | None = "category_code") -> DataFrame:
    """Standard measures per month or year, optionally split by one merchant column."""
    t = Tables(spark, root)
    seg = t.merchants.where(F.col("category_code").isin(list(categories))) if categories is not None else None
    keys = [period_label("created_at", grain).alias("period")]
    if split and split not in MERCHANT_COLUMNS:
        keys.append(F.col(split))
    p = merchant_partials(t, keys, start, end, seg)
    return p.groupBy("period", *([split] if split else [])).agg(*partial_measures())


SPEND_BY_PERIOD_SQL = f"""
WITH {SPINE_SQL}
SELECT strftime(date_trunc('month', created_at), '%Y-%m-%d') AS period, category_code,
  {vol2('spend')} AS volume, {cnt('spend')} AS count, {mean2('spend')} AS mean
FROM spine GROUP BY 1, 2
"""

_COUNTRY_SQL = """CASE WHEN upper(trim({c})) IS NULL OR upper(trim({c})) = '' THEN 'Uncategorized'
  WHEN upper(trim({c})) = 'FRANCE' THEN 'FR' ELSE upper(trim({c})) END"""


def spend_by_attribute(spark: SparkSession, root: str,
                       attribute: str = "invoice_country") -> DataFrame:
    """Card spend measures by recoded invoice country (grouped after recoding)."""
    s = card_spend(Tables(spark, root))
    key = recode_country(attribute) if attribute == "invoice_country" else F.col(attribute)
    name = "country" if attribute == "invoice_country" else attribute
    return s.groupBy(key.alias(name)).agg(*measures("spend"))


SPEND_BY_ATTRIBUTE_SQL = f"""
WITH {SPINE_SQL}
SELECT {_COUNTRY_SQL.format(c='invoice_country')} AS country,
  {vol2('spend')} AS volume, {cnt('spend')} AS count, {mean2('spend')} AS mean
FROM spine GROUP BY 1
"""


def segment_reach(spark: SparkSession, root: str,
                  categories=PARKING_AND_TOLLS) -> DataFrame:
    """Distinct companies, cards and cardholders buying in a segment, per month."""
    s = card_spend(Tables(spark, root)).where(_isin("category_code", categories))
    return (s.groupBy(period_label("created_at").alias("period"))
            .agg(F.count_distinct("company_id").alias("companies"),
                 F.count_distinct("card_id").alias("cards"),
                 F.count_distinct("user_profile_id").alias("cardholders")))


SEGMENT_REACH_SQL = f"""
WITH {SPINE_SQL}
SELECT strftime(date_trunc('month', created_at), '%Y-%m-%d') AS period,
  count(DISTINCT company_id) AS companies, count(DISTINCT card_id) AS cards,
  count(DISTINCT user_profile_id) AS cardholders
FROM spine WHERE category_code IN (7523, 4784) GROUP BY 1
"""


def fold_merchant(name_col: str, aliases) -> F.Column:
    """Canonical merchant: first alias whose pattern the fold key contains,
    else the trimmed upper-cased name."""
    key = fold_key(name_col)
    out = F.upper(F.trim(F.col(name_col)))
    for pattern, canonical in reversed(tuple(aliases)):
        out = F.when(key.contains(pattern), F.lit(canonical)).otherwise(out)
    return out


def top_merchants(spark: SparkSession, root: str, aliases=DEFAULT_MERCHANT_ALIASES,
                  k: int = 10, categories: tuple[int, ...] | None = None) -> DataFrame:
    """Rank folded merchant names by card-spend volume; top k.

    Spend is summed per merchant first, so the name folding runs once per
    merchant rather than once per transaction.
    """
    t = Tables(spark, root)
    named = t.merchants.where(F.col("name").isNotNull())
    if categories is not None:
        named = named.where(F.col("category_code").isin(list(categories)))
    p = merchant_partials(t, [], merchants=named)
    agg = (p.groupBy(fold_merchant("merchant_name", aliases).alias("merchant"))
           .agg(F.round(F.sum("_sum"), 2).cast("decimal(38,2)").alias("volume"),
                F.sum("_n").cast("bigint").alias("count")))
    top = agg.orderBy(F.col("volume").desc_nulls_last(), F.col("count").desc(),
                      F.col("merchant").asc()).limit(k)
    w = Window.orderBy(F.col("volume").desc_nulls_last(), F.col("count").desc(),
                       F.col("merchant").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "merchant", "volume", "count")


def _alias_case_sql(aliases=DEFAULT_MERCHANT_ALIASES) -> str:
    key = "regexp_replace(lower(merchant_name), '[^\\p{L}\\p{Nd}]', '', 'g')"
    whens = " ".join(f"WHEN contains({key}, '{p}') THEN '{c}'" for p, c in aliases)
    return f"CASE {whens} ELSE upper(trim(merchant_name)) END"


TOP_MERCHANTS_SQL = f"""
WITH {SPINE_SQL},
a AS (
  SELECT {_alias_case_sql()} AS merchant, {vol2('spend')} AS volume, count(spend) AS count
  FROM spine WHERE merchant_name IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, count DESC, merchant) AS INTEGER) AS rank,
  merchant, volume, count
FROM a ORDER BY volume DESC NULLS LAST, count DESC, merchant LIMIT 10
"""


def trailing_merchant_summary(spark: SparkSession, root: str, as_of: str = "2023-07-15",
                              months: int = 12,
                              categories=(5541, 5542, 5812)) -> DataFrame:
    """Measures per merchant, category and channel over the last n full months."""
    day = dt.date.fromisoformat(as_of)
    first = day.replace(day=1)
    idx = first.year * 12 + first.month - 1 - months
    start = dt.date(idx // 12, idx % 12 + 1, 1)
    t = Tables(spark, root)
    seg = t.merchants.where(F.col("category_code").isin(list(categories))
                            & F.col("name").isNotNull() & (F.trim("name") != ""))
    p = merchant_partials(t, [], start.isoformat(), first.isoformat(), seg)
    channel = F.when(F.col("pos") == 1, "Internet").otherwise("Physical")
    return (p.groupBy("merchant_name", "category_code", channel.alias("channel"))
            .agg(*partial_measures()))


TRAILING_MERCHANT_SUMMARY_SQL = f"""
WITH {SPINE_SQL}
SELECT merchant_name, category_code,
  CASE WHEN pos = 1 THEN 'Internet' ELSE 'Physical' END AS channel,
  {vol2('spend')} AS volume, {cnt('spend')} AS count, {mean2('spend')} AS mean
FROM spine
WHERE created_at >= TIMESTAMP '2022-07-01' AND created_at < TIMESTAMP '2023-07-01'
  AND category_code IN (5541, 5542, 5812)
  AND merchant_name IS NOT NULL AND trim(merchant_name) <> ''
GROUP BY 1, 2, 3
"""


def activity_series(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    """Card transactions, volume and mean ticket per ``week`` or ``hour``, ranked by activity.

    The ranking window runs over one row per period, so its single partition
    holds only as many rows as there are weeks or hours in the data.
    """
    s = card_spend(Tables(spark, root))
    start = {"week": week_start, "hour": hour_start}[grain]
    active = (s.groupBy(start("created_at").alias(f"{grain}_start"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.round(F.sum("spend"), 2).cast("decimal(38,2)").alias("volume"),
                   F.round(exact_mean(F.col("spend")), 2).cast("decimal(38,2)").alias("mean")))
    w = Window.orderBy(F.col("transactions").desc(), F.col(f"{grain}_start").asc())
    return active.withColumn("busy_rank", F.row_number().over(w).cast("int"))


ACTIVITY_SERIES_SQL = f"""
WITH {SPINE_SQL},
w AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS transactions,
    {vol2('spend')} AS volume, {mean2('spend')} AS mean
  FROM spine GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY transactions DESC, week_start) AS INTEGER) AS busy_rank FROM w
"""


def spend_per_active_card(spark: SparkSession, root: str) -> DataFrame:
    """Monthly card spend per active card by recoded invoice country."""
    s = card_spend(Tables(spark, root))
    out = (s.groupBy(month_start("created_at").alias("period"),
                     recode_country("invoice_country").alias("country"))
           .agg(F.count_distinct("card_id").alias("active_cards"),
                F.sum("spend").alias("_sum")))
    per_card = F.try_divide(F.col("_sum").cast("decimal(20,2)"),
                            F.col("active_cards").cast("decimal(20,0)"))
    return out.select("period", "country", "active_cards",
                      F.round("_sum", 2).cast("decimal(38,2)").alias("volume"),
                      F.round(per_card, 2).cast("decimal(38,2)").alias("spend_per_card"))


SPEND_PER_ACTIVE_CARD_SQL = f"""
WITH {SPINE_SQL},
a AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS period,
    {_COUNTRY_SQL.format(c='invoice_country')} AS country,
    count(DISTINCT card_id) AS active_cards, CAST(round(sum(spend) * 100) AS HUGEINT) AS cents
  FROM spine GROUP BY 1, 2
)
SELECT period, country, active_cards, CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS volume,
  CAST(CAST(sign(cents) * ((2 * abs(cents) + active_cards) // (2 * active_cards)) AS DECIMAL(38,0)) * 0.01
       AS DECIMAL(38,2)) AS spend_per_card
FROM a
"""


def fuel_and_toll_share(spark: SparkSession, root: str, fuel=FUEL_CATEGORIES,
                        toll=(TOLL_CATEGORY,)) -> DataFrame:
    """Monthly percent of spending companies buying both fuel and tolls.

    First reduced to one row per (month, company) with two flags, so the
    second aggregation sees at most one row per active company.
    """
    s = card_spend(Tables(spark, root))
    per_company = (s.groupBy(month_start("created_at").alias("period"), "company_id")
                   .agg(F.max(_in("category_code", fuel)).alias("fuel"),
                        F.max(_in("category_code", toll)).alias("toll")))
    out = (per_company.groupBy("period")
           .agg(F.count_distinct("company_id").alias("active"),
                F.count_if(F.col("fuel") & F.col("toll")).alias("both")))
    pct = F.try_divide(F.lit(100) * F.col("both").cast("decimal(20,0)"),
                       F.col("active").cast("decimal(20,0)"))
    return out.withColumn("share_pct", F.round(pct, 2).cast("decimal(38,2)"))


FUEL_AND_TOLL_SHARE_SQL = f"""
WITH {SPINE_SQL},
c AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS period, company_id,
    bool_or(coalesce(category_code IN (5541, 5542, 5552, 5983), false)) AS fuel,
    bool_or(coalesce(category_code = 4784, false)) AS toll
  FROM spine GROUP BY 1, 2
)
SELECT period, count(DISTINCT company_id) AS active, count(*) FILTER (WHERE fuel AND toll) AS both,
  CAST(round(CAST(100 * count(*) FILTER (WHERE fuel AND toll) AS DECIMAL(38,10))
       / count(DISTINCT company_id), 2) AS DECIMAL(38,2)) AS share_pct
FROM c GROUP BY 1
"""


def repeat_buyers(spark: SparkSession, root: str, categories=CAR_WASH) -> DataFrame:
    """Cards with more than one purchase in a segment, with the company name."""
    t = Tables(spark, root)
    s = card_spend(t).where(_isin("category_code", categories))
    per_card = (s.groupBy("card_id")
                .agg(F.count(F.lit(1)).alias("purchases"),
                     F.round(F.sum("spend"), 2).cast("decimal(38,2)").alias("volume"),
                     F.min("company_id").alias("_company_id"))
                .where(F.col("purchases") > 1))
    comp = t.companies.select(F.col("id").alias("_company_id"), F.col("name").alias("company_name"))
    return (per_card.join(comp, "_company_id", "left")
            .select("card_id", "company_name", "purchases", "volume"))


REPEAT_BUYERS_SQL = f"""
WITH {SPINE_SQL},
c AS (
  SELECT card_id, count(*) AS purchases, {vol2('spend')} AS volume, min(company_id) AS cid
  FROM spine WHERE category_code = 7542 GROUP BY 1 HAVING count(*) > 1
)
SELECT c.card_id, co.name AS company_name, c.purchases, c.volume
FROM c LEFT JOIN companies co ON co.id = c.cid
"""


def currency_usage(spark: SparkSession, root: str, home: str = "EUR") -> DataFrame:
    """Per card: card expenses in the home currency and in other currencies."""
    s = card_transactions(Tables(spark, root))
    cur = F.upper(F.trim("currency"))
    out = (s.groupBy("card_id")
           .agg(F.count_if(F.coalesce(cur == home, F.lit(False))).alias("home_count"),
                F.count_if(F.coalesce(cur != home, F.lit(False))).alias("other_count")))
    return out.withColumn("uses_other", F.col("other_count") > 0)


CURRENCY_USAGE_SQL = """
SELECT ce.card_id,
  count(*) FILTER (WHERE upper(trim(e.currency)) = 'EUR') AS home_count,
  count(*) FILTER (WHERE upper(trim(e.currency)) <> 'EUR') AS other_count,
  count(*) FILTER (WHERE upper(trim(e.currency)) <> 'EUR') > 0 AS uses_other
FROM expenses e JOIN card_expenses ce ON e.source_id = ce.id
WHERE e.source_type = 'CardExpense'
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Company-level spend
# --------------------------------------------------------------------------

def spend_bands(spark: SparkSession, root: str, month: str = "2022-05",
                edges=SPEND_BAND_EDGES, labels=SPEND_BAND_LABELS) -> DataFrame:
    """Companies per band of their total spend in one month; every band listed."""
    e = Tables(spark, root).expenses
    start = F.lit(f"{month}-01").cast("date")
    e = e.where((F.col("created_at") >= start.cast("timestamp_ntz"))
                & (F.col("created_at") < F.add_months(start, 1).cast("timestamp_ntz")))
    totals = (e.groupBy("company_id")
              .agg(F.round(F.sum(-F.col("amount")), 2).alias("total"))
              .where(F.col("total").isNotNull()))
    band = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        band = F.when(F.col("total") < edge, F.lit(label)).otherwise(band)
    counts = totals.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("companies"))
    all_bands = spark.createDataFrame([(b,) for b in labels], "band string")
    return (all_bands.join(F.broadcast(counts), "band", "left")
            .select("band", F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies")))


SPEND_BANDS_SQL = """
WITH t AS (
  SELECT company_id, round(sum(-amount), 2) AS total FROM expenses
  WHERE created_at >= TIMESTAMP '2022-05-01' AND created_at < TIMESTAMP '2022-06-01'
  GROUP BY 1 HAVING sum(amount) IS NOT NULL
),
b AS (
  SELECT CASE WHEN total < 10000 THEN '<10k' WHEN total < 50000 THEN '10k-50k'
    WHEN total < 100000 THEN '50k-100k' WHEN total < 500000 THEN '100k-500k' ELSE '>=500k' END AS band
  FROM t
),
l AS (SELECT * FROM (VALUES ('<10k'), ('10k-50k'), ('50k-100k'), ('100k-500k'), ('>=500k')) v(band))
SELECT l.band, count(b.band) AS companies FROM l LEFT JOIN b ON l.band = b.band GROUP BY 1
"""


def cohort_spend_buckets(spark: SparkSession, root: str,
                         buckets=COHORT_BUCKETS) -> DataFrame:
    """Companies per profile-creation month and absolute-spend bucket."""
    t = Tables(spark, root)
    up = t.user_profiles.select(F.col("id").alias("_pid"), F.col("company_id").alias("_cid"),
                                F.col("created_at").alias("_pcreated"))
    e = t.expenses.select("user_profile_id", "amount")
    j = left_join_nonnull(e, up, "user_profile_id", "_pid")
    groups = (j.groupBy(F.col("_cid"), month_start("_pcreated").alias("cohort_month"))
              .agg(F.sum(F.abs("amount")).alias("total")))
    bucket = F.lit(None).cast("string")
    for name, lo, hi in reversed(buckets):
        bucket = F.when((F.col("total") >= lo) & (F.col("total") < hi), F.lit(name)).otherwise(bucket)
    return (groups.withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
            .groupBy("cohort_month", "bucket").agg(F.count(F.lit(1)).alias("companies")))


COHORT_SPEND_BUCKETS_SQL = """
WITH g AS (
  SELECT up.company_id, CAST(date_trunc('month', up.created_at) AS DATE) AS cohort_month,
    sum(abs(e.amount)) AS total
  FROM expenses e LEFT JOIN user_profiles up ON e.user_profile_id = up.id
  GROUP BY 1, 2
),
b AS (
  SELECT cohort_month, CASE WHEN total >= 0 AND total < 10000 THEN 'S1'
    WHEN total >= 10000 AND total < 50000 THEN 'S2' WHEN total >= 50000 AND total < 100000 THEN 'S3'
    WHEN total >= 100000 AND total < 500000 THEN 'S4' END AS bucket
  FROM g
)
SELECT cohort_month, bucket, count(*) AS companies FROM b WHERE bucket IS NOT NULL GROUP BY 1, 2
"""


def top_expense_categories(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each company's n largest expense categories by spend, labelled 'Top i'.

    The ranking window is partitioned by company over already aggregated
    (company, category) rows, so a large company adds one row per category.
    """
    e = Tables(spark, root).expenses.where(F.col("expense_category_id").isNotNull())
    vol = (e.groupBy("company_id", "expense_category_id")
           .agg(F.round(F.sum(-F.col("amount")), 2).cast("decimal(38,2)").alias("volume"))
           .where(F.col("volume").isNotNull()))
    w = Window.partitionBy("company_id").orderBy(F.col("volume").desc(),
                                                 F.col("expense_category_id").asc())
    ranked = vol.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.select("company_id",
                         F.concat(F.lit("Top "), F.col("_rn").cast("string")).alias("rank_label"),
                         "expense_category_id", "volume")


TOP_EXPENSE_CATEGORIES_SQL = """
WITH v AS (
  SELECT company_id, expense_category_id, CAST(round(sum(-amount), 2) AS DECIMAL(38,2)) AS volume
  FROM expenses WHERE expense_category_id IS NOT NULL GROUP BY 1, 2 HAVING count(amount) > 0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY volume DESC, expense_category_id) AS rn FROM v
)
SELECT company_id, 'Top ' || rn AS rank_label, expense_category_id, volume FROM r WHERE rn <= 3
"""


def high_spenders(spark: SparkSession, root: str, threshold: float = 5000) -> DataFrame:
    """Cardholders with a month above the threshold, and their best month."""
    e = Tables(spark, root).expenses.where(F.col("user_profile_id").isNotNull())
    monthly = (e.groupBy("user_profile_id", month_start("created_at").alias("m"))
               .agg(F.round(F.sum(-F.col("amount")), 2).cast("decimal(38,2)").alias("total")))
    return (monthly.groupBy("user_profile_id")
            .agg(F.count_if(F.col("total") > threshold).alias("months_over"),
                 F.max("total").alias("max_month_total"))
            .where(F.col("months_over") > 0))


HIGH_SPENDERS_SQL = """
WITH m AS (
  SELECT user_profile_id, date_trunc('month', created_at) AS m,
    CAST(round(sum(-amount), 2) AS DECIMAL(38,2)) AS total
  FROM expenses WHERE user_profile_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_profile_id, count(*) FILTER (WHERE total > 5000) AS months_over, max(total) AS max_month_total
FROM m GROUP BY 1 HAVING count(*) FILTER (WHERE total > 5000) > 0
"""


def group_activity(spark: SparkSession, root: str) -> DataFrame:
    """Spend of every corporate-group member, members without spend included.

    Expenses are aggregated per company before the join, so the hot company
    contributes one pre-aggregated row rather than its raw rows.
    """
    t = Tables(spark, root)
    members = t.companies.where(F.col("group_id").isNotNull()).select("group_id", F.col("id").alias("company_id"))
    per_company = (t.expenses.groupBy("company_id")
                   .agg(F.sum(-F.col("amount")).alias("_sum"),
                        F.count("amount").alias("count")))
    j = members.join(per_company, "company_id", "left")
    mean = F.try_divide(F.col("_sum").cast("decimal(20,2)"), F.col("count").cast("decimal(20,0)"))
    cnt_ = F.coalesce(F.col("count"), F.lit(0))
    return j.select("group_id", "company_id",
                    F.round("_sum", 2).cast("decimal(38,2)").alias("volume"),
                    cnt_.alias("count"),
                    F.round(mean, 2).cast("decimal(38,2)").alias("mean"),
                    (cnt_ > 0).alias("has_spend"))


GROUP_ACTIVITY_SQL = f"""
SELECT c.group_id, c.id AS company_id, {vol2('-e.amount')} AS volume, count(e.amount) AS count,
  {mean2('-e.amount')} AS mean, count(e.amount) > 0 AS has_spend
FROM companies c LEFT JOIN expenses e ON e.company_id = c.id
WHERE c.group_id IS NOT NULL
GROUP BY c.group_id, c.id
"""


def audience_size(spark: SparkSession, root: str, spend_over: float = 100000,
                  categories=(5812, 7011)) -> DataFrame:
    """Sizes of two marketing audiences, as distinct user counts."""
    t = Tables(spark, root)
    big = (t.expenses.groupBy("company_id").agg(F.sum(-F.col("amount")).alias("s"))
           .where(F.col("s") > spend_over).select("company_id"))
    up = t.user_profiles
    a = (up.where(F.col("deleted_at").isNull()).join(big, "company_id", "left_semi")
         .agg(F.count_distinct("user_id").alias("users"))
         .select(F.lit("company_spend_over").alias("rule"), "users"))
    buyers = (card_spend(t).where(_isin("category_code", categories))
              .select(F.col("user_profile_id").alias("id")).where(F.col("id").isNotNull()))
    b = (up.join(buyers, "id", "left_semi").agg(F.count_distinct("user_id").alias("users"))
         .select(F.lit("bought_in_categories").alias("rule"), "users"))
    return a.unionByName(b)


AUDIENCE_SIZE_SQL = f"""
WITH {SPINE_SQL},
big AS (SELECT company_id FROM expenses GROUP BY 1 HAVING sum(-amount) > 100000)
SELECT 'company_spend_over' AS rule, count(DISTINCT user_id) AS users FROM user_profiles
WHERE deleted_at IS NULL AND company_id IN (SELECT company_id FROM big)
UNION ALL
SELECT 'bought_in_categories', count(DISTINCT user_id) FROM user_profiles
WHERE id IN (SELECT user_profile_id FROM spine WHERE category_code IN (5812, 7011) AND user_profile_id IS NOT NULL)
"""


def customers_as_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose name equals a merchant's: spend by them and with them.

    Names are matched after trimming and lower-casing. Spend received is
    summed per merchant name first, so each spine row counts once however
    many merchants share the name.
    """
    t = Tables(spark, root)
    comp = (t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
            .withColumn("key", F.lower(F.trim("company_name"))).where(F.col("key").isNotNull()))
    spine = card_spend(t)
    spent = spine.groupBy("company_id").agg(F.sum("spend").alias("_spent"))
    received = (spine.withColumn("key", F.lower(F.trim("merchant_name")))
                .where(F.col("key").isNotNull())
                .groupBy("key").agg(F.sum("spend").alias("_received")))
    merchant_keys = (t.merchants.select(F.lower(F.trim("name")).alias("key"))
                     .where(F.col("key").isNotNull()).distinct())
    matched = comp.join(merchant_keys, "key", "left_semi")
    return (matched.join(spent, "company_id", "left").join(received, "key", "left")
            .select("company_id", "company_name",
                    F.round("_spent", 2).cast("decimal(38,2)").alias("spent_as_customer"),
                    F.round("_received", 2).cast("decimal(38,2)").alias("received_as_merchant")))


CUSTOMERS_AS_MERCHANTS_SQL = f"""
WITH {SPINE_SQL},
c AS (
  SELECT id, name, lower(trim(name)) AS k FROM companies
  WHERE lower(trim(name)) IN (SELECT lower(trim(name)) FROM merchants WHERE name IS NOT NULL)
)
SELECT c.id AS company_id, c.name AS company_name,
  (SELECT {vol2('spend')} FROM spine s WHERE s.company_id = c.id) AS spent_as_customer,
  (SELECT {vol2('spend')} FROM spine s WHERE lower(trim(s.merchant_name)) = c.k) AS received_as_merchant
FROM c
"""


def geo_breakdown(spark: SparkSession, root: str, level: str = "country", country: str | None = None) -> DataFrame:
    """Companies and their card spend by the place of their registered address.

    ``level`` is ``country``, ``city`` or ``postcode`` (its first two
    characters). With a ``country`` code, only addresses there count.
    Card spend is summed per company before meeting the (small) list of a
    company's places, so the hot company is one row on the join.
    """
    place = {"country": recode_country("country"), "city": F.nullif(F.trim("city"), F.lit("")),
             "postcode": F.nullif(F.substring(F.trim("postcode"), 1, 2), F.lit(""))}[level]
    t = Tables(spark, root)
    there = F.lit(True) if country is None else recode_country("country") == country
    addr = (t.addresses.where((F.col("addressable_type") == "Company") & there)
            .select(F.col("addressable_id").alias("company_id"), place.alias(level)).distinct())
    comp = t.companies.select(F.col("id").alias("company_id"))
    places = (comp.join(addr, "company_id", "left" if country is None else "inner")
              .select("company_id", F.coalesce(level, F.lit("Uncategorized")).alias(level))
              .distinct())
    spend = card_spend(t).groupBy("company_id").agg(F.sum("spend").alias("_sum"))
    return (places.join(spend, "company_id", "left").groupBy(level)
            .agg(F.count_distinct("company_id").alias("companies"),
                 F.round(F.sum("_sum"), 2).cast("decimal(38,2)").alias("volume")))


GEO_BREAKDOWN_SQL = f"""
WITH {SPINE_SQL},
a AS (
  SELECT DISTINCT addressable_id AS company_id, {_COUNTRY_SQL.format(c='country')} AS country
  FROM addresses WHERE addressable_type = 'Company'
),
cc AS (
  SELECT DISTINCT c.id AS company_id, coalesce(a.country, 'Uncategorized') AS country
  FROM companies c LEFT JOIN a ON a.company_id = c.id
),
s AS (SELECT company_id, sum(spend) AS total FROM spine GROUP BY 1)
SELECT cc.country, count(DISTINCT cc.company_id) AS companies,
  CAST(round(sum(s.total), 2) AS DECIMAL(38,2)) AS volume
FROM cc LEFT JOIN s ON s.company_id = cc.company_id GROUP BY 1
"""


def largest_fleets(spark: SparkSession, root: str, license_type: int = 2,
                   categories=(5541, 5542), buys: bool = False, k: int = 20) -> DataFrame:
    """Companies with the most live cards of one licence type, by segment use.

    ``buys=False`` follows NOT IN semantics: a NULL company id among the
    segment buyers empties the result.
    """
    t = Tables(spark, root)
    lic = t.licenses.where(F.col("type") == license_type).select(F.col("id").alias("license_id")).distinct()
    fleet = (t.cards.where(F.col("deleted_at").isNull())
             .join(lic, "license_id", "left_semi").select("id", "company_id"))
    seg = (card_spend(t).where(_isin("category_code", categories))
           .join(fleet.select(F.col("id").alias("card_id")), "card_id", "left_semi")
           .select("company_id").distinct())
    per_company = fleet.groupBy("company_id").agg(F.count_distinct("id").alias("fleet_cards"))
    if buys:
        q = per_company.join(seg, "company_id", "left_semi")
    else:
        null_buyers = seg.agg(F.count_if(F.col("company_id").isNull())).scalar()
        q = (per_company.join(seg.where(F.col("company_id").isNotNull()), "company_id", "left_anti")
             .where(null_buyers == 0))
    top = q.orderBy(F.col("fleet_cards").desc(), F.col("company_id").asc()).limit(k)
    w = Window.orderBy(F.col("fleet_cards").desc(), F.col("company_id").asc())
    comp = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .join(comp, "company_id", "left")
            .select("rank", "company_id", "company_name", "fleet_cards"))


LARGEST_FLEETS_SQL = f"""
WITH {SPINE_SQL},
fleet AS (
  SELECT c.id, c.company_id FROM cards c
  WHERE c.deleted_at IS NULL AND c.license_id IN (SELECT id FROM licenses WHERE type = 2)
),
seg AS (
  SELECT company_id FROM spine WHERE category_code IN (5541, 5542) AND card_id IN (SELECT id FROM fleet)
),
q AS (
  SELECT company_id, count(DISTINCT id) AS fleet_cards FROM fleet
  WHERE company_id NOT IN (SELECT company_id FROM seg) GROUP BY 1
),
top AS (SELECT * FROM q ORDER BY fleet_cards DESC, company_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY fleet_cards DESC, company_id) AS INTEGER) AS rank,
  top.company_id, co.name AS company_name, fleet_cards
FROM top LEFT JOIN companies co ON co.id = top.company_id
"""


def brand_spellings(spark: SparkSession, root: str, aliases=DEFAULT_MERCHANT_ALIASES) -> DataFrame:
    """Per canonical merchant name: how many merchants and raw spellings fold into it.

    Keeps the alias list honest: a canonical name with many spellings is
    working; a raw name that stays on its own may need an alias.
    """
    m = Tables(spark, root).merchants.where(F.col("name").isNotNull())
    return (m.groupBy(fold_merchant("name", aliases).alias("merchant"))
            .agg(F.count_distinct("id").alias("merchants"), F.count_distinct("name").alias("spellings")))


BRAND_SPELLINGS_SQL = f"""
SELECT merchant, count(DISTINCT id) AS merchants, count(DISTINCT name) AS spellings
FROM (SELECT id, name, {_alias_case_sql()} AS merchant FROM (SELECT id, name, name AS merchant_name FROM merchants
      WHERE name IS NOT NULL))
GROUP BY 1
"""
