"""Fraud-risk features per company and a weighted score for review ordering.

The population is private-contract companies in lifecycle stages 6-8.
Watch lists are parameters; they are tiny literal lists, so testing
membership with ``isin`` keeps them inside the generated code without any
join. Every feature is one aggregation per company, and features are
assembled with left joins on company id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import jsonfn
from ledgerloom.functions.timefn import month_index
from ledgerloom.plans.census import activation_date
from ledgerloom.operators.relational import left_join_nonnull
from ledgerloom.plans.spine import CARD_EXPENSE
from ledgerloom.sources.tables import Tables

# Payer and invoice countries under watch.
WATCHED_COUNTRIES = ("UA", "IQ", "IR", "RU", "KP", "AF", "PK", "GG")
# Payer bank codes under watch.
WATCHED_BANKS = ("10007", "10042", "10123", "10250")
# Merchant categories under watch: miscellaneous retail, gambling, quasi-cash.
WATCHED_CATEGORIES = (5999, 7995, 6051)
# Free-mail domains of owner e-mail addresses.
FREE_MAIL_DOMAINS = ("freemail.example", "postbox.example", "webpost.example")
# Phone carriers that are expected for owners; others count as odd.
ALLOWED_CARRIERS = ("nordtel", "celtis", "onda")
# Stage digits of the risk population.
RISK_STAGES = ("6", "7", "8")
# Feature weights of the risk score, in feature order.
RISK_WEIGHTS = (("diff_iban_countries", "2"), ("diff_countries", "3"), ("watch_ibans", "2"),
                ("watch_banks", "2"), ("express_loads", "1"), ("tenure_months", "1"),
                ("loads_per_month", "1"), ("odd_carriers", "1"), ("free_mail", "1"),
                ("watch_exp_countries", "2"), ("watch_categories", "0.5"))


def risk_population(companies: DataFrame) -> DataFrame:
    """Private-contract companies whose stage starts with 6, 7 or 8."""
    return companies.where((F.col("contract") == 0)
                           & F.coalesce(jsonfn.stage_digit("flags").isin(list(RISK_STAGES)), F.lit(False)))


def _population_ids(t: Tables) -> DataFrame:
    return risk_population(t.companies).select(F.col("id").alias("company_id"))


def _payin_aggregates(t: Tables, countries=WATCHED_COUNTRIES, banks=WATCHED_BANKS) -> DataFrame:
    """One pass over pay-ins of the population: payer countries, watched countries
    and banks, and express loads per company."""
    v = jsonfn.parse("payload")
    p = (t.payins.join(_population_ids(t), "company_id", "left_semi")
         .select("company_id",
                 F.upper(F.substring(jsonfn.text_field(v, "$.payer.iban"), 1, 2)).alias("_country"),
                 jsonfn.text_field(v, "$.payer.bank_code").alias("_bank"),
                 jsonfn.is_json_true(v, "$.express").alias("_express")))
    return p.groupBy("company_id").agg(
        F.count_distinct("_country").alias("payer_countries"),
        F.count_distinct(F.when(F.col("_country").isin(list(countries)), F.col("_country"))).alias("watch_countries"),
        F.count_distinct(F.when(F.col("_bank").isin(list(banks)), F.col("_bank"))).alias("watch_banks"),
        F.count_if(F.col("_express")).alias("express_loads"))


def payin_risk_features(spark: SparkSession, root: str, countries=WATCHED_COUNTRIES,
                        banks=WATCHED_BANKS) -> DataFrame:
    """Distinct payer countries, watched countries and watched banks per company."""
    agg = _payin_aggregates(Tables(spark, root), countries, banks)
    return agg.select("company_id", "payer_countries", "watch_countries", "watch_banks")


_POPULATION_SQL = """
pop AS (SELECT id, flags FROM companies WHERE contract = 0
        AND left(json_extract_string(CASE WHEN json_valid(flags) THEN flags END, '$.stage'), 1) IN ('6', '7', '8'))"""
PAYIN_RISK_FEATURES_SQL = f"""
WITH {_POPULATION_SQL},
p AS (
  SELECT company_id,
    upper(left(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.payer.iban'), 2)) AS c,
    json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.payer.bank_code') AS b
  FROM payins WHERE company_id IN (SELECT id FROM pop)
)
SELECT company_id, count(DISTINCT c) AS payer_countries,
  count(DISTINCT c) FILTER (WHERE c IN ('UA', 'IQ', 'IR', 'RU', 'KP', 'AF', 'PK', 'GG')) AS watch_countries,
  count(DISTINCT b) FILTER (WHERE b IN ('10007', '10042', '10123', '10250')) AS watch_banks
FROM p GROUP BY 1
"""


def _velocity(t: Tables, loads: DataFrame, as_of: str) -> DataFrame:
    pop = risk_population(t.companies).select(F.col("id").alias("company_id"), activation_date().alias("_act"))
    j = pop.join(loads.select("company_id", "express_loads"), "company_id", "inner")
    tenure = F.coalesce(month_index(F.lit(as_of).cast("date")) - month_index("_act"), F.lit(0)).cast("bigint")
    j = j.withColumn("tenure_months", tenure)
    per_month = F.when(F.col("tenure_months") > 0,
                       F.round(F.col("express_loads").cast("decimal(20,0)")
                               / F.col("tenure_months").cast("decimal(20,0)"), 1)).otherwise(F.lit(0))
    return j.select("company_id", "express_loads", "tenure_months",
                    per_month.cast("decimal(38,1)").alias("loads_per_month"))


def load_velocity(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Express loads, months since activation and express loads per month."""
    t = Tables(spark, root)
    return _velocity(t, _payin_aggregates(t), as_of)


LOAD_VELOCITY_SQL = f"""
WITH {_POPULATION_SQL},
l AS (
  SELECT company_id, count(*) FILTER (WHERE json_valid(payload) AND json_extract(payload, '$.express') = 'true'::JSON) AS express_loads
  FROM payins GROUP BY 1
),
j AS (
  SELECT l.company_id, l.express_loads,
    coalesce((2024 * 12 + 1) - (year(a) * 12 + month(a)), 0) AS tenure_months
  FROM l JOIN (SELECT id, CAST(try_strptime(json_extract_string(CASE WHEN json_valid(flags) THEN flags END, '$.activated_at'), '%Y-%m-%d') AS DATE) AS a FROM pop) p
    ON p.id = l.company_id
)
SELECT company_id, express_loads, CAST(tenure_months AS BIGINT) AS tenure_months,
  CAST(CASE WHEN tenure_months > 0 THEN round(CAST(express_loads AS DECIMAL(38,10)) / tenure_months, 1) ELSE 0 END AS DECIMAL(38,1)) AS loads_per_month
FROM j
"""


def contact_risk(spark: SparkSession, root: str, domains=FREE_MAIL_DOMAINS,
                 carriers=ALLOWED_CARRIERS) -> DataFrame:
    """Owner on a free-mail domain, and owner phone lines with unexpected carriers."""
    t = Tables(spark, root)
    pop = risk_population(t.companies).select(F.col("id").alias("company_id"), "owner_id")
    email = F.lower(F.trim("email"))
    owners = t.users.select(F.col("id").alias("owner_id"),
                            F.coalesce(email.contains("@") & F.substring_index(email, "@", -1).isin(list(domains)), F.lit(False))
                            .cast("bigint").alias("free_mail"))
    carrier = F.lower(F.col("carrier_name"))
    odd = (t.addresses.where((F.col("addressable_type") == "User") & F.col("carrier_name").isNotNull())
           .where(~F.coalesce(F.exists(F.array(*[F.lit(c) for c in carriers]),
                                       lambda p: carrier.contains(p)), F.lit(False)))
           .groupBy(F.col("addressable_id").alias("owner_id")).agg(F.count(F.lit(1)).alias("odd_carriers")))
    owner_mail = owners.groupBy("owner_id").agg(F.max("free_mail").alias("free_mail"))
    j = pop.join(owner_mail, "owner_id", "left").join(odd, "owner_id", "left")
    j = j.select("company_id", F.coalesce("free_mail", F.lit(0)).cast("bigint").alias("free_mail"),
                 F.coalesce("odd_carriers", F.lit(0)).cast("bigint").alias("odd_carriers"))
    return j.where(F.col("free_mail") + F.col("odd_carriers") > 0)


CONTACT_RISK_SQL = f"""
WITH {_POPULATION_SQL},
o AS (SELECT c.id AS company_id, c.owner_id FROM companies c WHERE c.id IN (SELECT id FROM pop)),
f AS (
  SELECT o.company_id,
    coalesce(max(CASE WHEN string_split(lower(trim(u.email)), '@')[-1] IN ('freemail.example', 'postbox.example', 'webpost.example') THEN 1 ELSE 0 END), 0) AS free_mail
  FROM o LEFT JOIN users u ON u.id = o.owner_id GROUP BY 1
),
k AS (
  SELECT o.company_id, count(a.addressable_id) AS odd_carriers
  FROM o LEFT JOIN addresses a ON a.addressable_type = 'User' AND a.addressable_id = o.owner_id AND a.carrier_name IS NOT NULL
    AND NOT (contains(lower(a.carrier_name), 'nordtel') OR contains(lower(a.carrier_name), 'celtis') OR contains(lower(a.carrier_name), 'onda'))
  GROUP BY 1
)
SELECT f.company_id, CAST(f.free_mail AS BIGINT) AS free_mail, k.odd_carriers
FROM f JOIN k ON f.company_id = k.company_id WHERE f.free_mail + k.odd_carriers > 0
"""


def spend_risk(spark: SparkSession, root: str, countries=WATCHED_COUNTRIES,
               categories=WATCHED_CATEGORIES) -> DataFrame:
    """Distinct watched invoice countries and merchant categories in a company's spend.

    One pass over the population's ledger rows: card rows are left-joined to
    the card transactions of watched-category merchants only, so the card
    side of the join is small, and both counts come from one aggregation.
    """
    t = Tables(spark, root)
    pop = _population_ids(t)
    watched = (t.merchants.where(F.col("category_code").isin(list(categories)))
               .select(F.col("id").alias("merchant_id"), "category_code"))
    card = t.card_expenses.select(F.col("id").alias("_ce_id"), "merchant_id").join(watched, "merchant_id")
    e = (t.expenses.join(pop, "company_id", "left_semi")
         .select("company_id", F.upper(F.trim("invoice_country")).alias("_country"),
                 F.when(F.col("source_type") == CARD_EXPENSE, F.col("source_id")).alias("_src")))
    j = left_join_nonnull(e, card.select("_ce_id", "category_code"), "_src", "_ce_id")
    agg = j.groupBy("company_id").agg(
        F.count_distinct(F.when(F.col("_country").isin(list(countries)), F.col("_country"))).alias("watch_countries"),
        F.count_distinct("category_code").alias("watch_categories"))
    return agg.where((F.col("watch_countries") > 0) | (F.col("watch_categories") > 0))


SPEND_RISK_SQL = f"""
WITH {_POPULATION_SQL},
c AS (
  SELECT company_id, count(DISTINCT upper(trim(invoice_country))) FILTER (WHERE upper(trim(invoice_country)) IN ('UA', 'IQ', 'IR', 'RU', 'KP', 'AF', 'PK', 'GG')) AS n
  FROM expenses GROUP BY 1
),
k AS (
  SELECT e.company_id, count(DISTINCT m.category_code) FILTER (WHERE m.category_code IN (5999, 7995, 6051)) AS n
  FROM expenses e JOIN card_expenses ce ON e.source_id = ce.id JOIN merchants m ON ce.merchant_id = m.id
  WHERE e.source_type = 'CardExpense' GROUP BY 1
)
SELECT pop.id AS company_id, coalesce(c.n, 0) AS watch_countries, coalesce(k.n, 0) AS watch_categories
FROM pop LEFT JOIN c ON c.company_id = pop.id LEFT JOIN k ON k.company_id = pop.id
WHERE coalesce(c.n, 0) > 0 OR coalesce(k.n, 0) > 0
"""


def company_risk_score(spark: SparkSession, root: str, weights=RISK_WEIGHTS,
                       as_of: str = "2024-01-01") -> DataFrame:
    """The eleven risk features per population company and their weighted sum."""
    t = Tables(spark, root)
    pop = _population_ids(t)
    payins = _payin_aggregates(t)
    pay = payins.select(
        "company_id", F.col("payer_countries").alias("diff_iban_countries"),
        F.col("payer_countries").alias("diff_countries"), F.col("watch_countries").alias("watch_ibans"),
        "watch_banks")
    vel = _velocity(t, payins, as_of)
    con = contact_risk(spark, root)
    spe = spend_risk(spark, root).select("company_id", F.col("watch_countries").alias("watch_exp_countries"),
                                         "watch_categories")
    j = (pop.join(pay, "company_id", "left").join(vel, "company_id", "left")
         .join(con, "company_id", "left").join(spe, "company_id", "left"))
    score = None
    for name, w in weights:
        term = F.coalesce(F.col(name).cast("decimal(20,1)"), F.lit(0)) * F.lit(w).cast("decimal(4,1)")
        score = term if score is None else score + term
    return j.select("company_id", *[name for name, _ in weights],
                    score.cast("decimal(38,2)").alias("score"))


COMPANY_RISK_SCORE_SQL = f"""
WITH {_POPULATION_SQL},
j AS (
  SELECT pop.id AS company_id, p.payer_countries AS diff_iban_countries, p.payer_countries AS diff_countries,
    p.watch_countries AS watch_ibans, p.watch_banks, v.express_loads, v.tenure_months, v.loads_per_month,
    c.odd_carriers, c.free_mail, s.watch_countries AS watch_exp_countries, s.watch_categories
  FROM pop
  LEFT JOIN ({PAYIN_RISK_FEATURES_SQL}) p ON p.company_id = pop.id
  LEFT JOIN ({LOAD_VELOCITY_SQL}) v ON v.company_id = pop.id
  LEFT JOIN ({CONTACT_RISK_SQL}) c ON c.company_id = pop.id
  LEFT JOIN ({SPEND_RISK_SQL}) s ON s.company_id = pop.id
)
SELECT *, CAST({" + ".join(f"coalesce(CAST({n} AS DECIMAL(20,1)), 0) * {w}" for n, w in RISK_WEIGHTS)} AS DECIMAL(38,2)) AS score
FROM j
"""
