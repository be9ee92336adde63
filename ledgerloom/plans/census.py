"""Company, cardholder, licence and card census jobs.

Child tables are aggregated per company before they meet the company
table, so joins never fan out and the largest company adds one
pre-aggregated row per child table, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import jsonfn
from ledgerloom.functions.timefn import month_index, month_start, months_between_boundaries
from ledgerloom.sources.tables import Tables

# Default monthly licence prices by licence type, used when a company's
# billing carries no price of its own.
DEFAULT_LICENCE_PRICES = {0: "19.90", 1: "49.90", 2: "7.50"}
# Lifetime bands, checked in order: (label, lowest month count).
LIFETIME_BANDS = (("over 12 months", 13), ("6-12 months", 6), ("1-5 months", 1))
# Account settings counted by the adoption report: (setting, JSON column, path).
ACCOUNT_SETTINGS = (
    ("flags.temporary_limit", "flags", "$.temporary_limit"),
    ("flags.express_load", "flags", "$.express_load"),
    ("preferences.fuel_only", "preferences", "$.fuel_only"),
    ("preferences.notifications.weekly_report", "preferences", "$.notifications.weekly_report"),
)


def activation_date(flags_col: str = "flags"):
    """The company's activation date from flags.activated_at, or NULL."""
    return jsonfn.date_field(jsonfn.parse(flags_col), "$.activated_at")


def _count_per_company(df: DataFrame, id_col: str, name: str) -> DataFrame:
    return df.groupBy("company_id").agg(F.count_distinct(id_col).alias(name))


def active_census(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Per company: live profiles, managers, licences, cards, holders with/without a card."""
    t = Tables(spark, root)
    ts = F.lit(as_of).cast("timestamp_ntz")
    profiles = t.user_profiles.where(F.col("deleted_at").isNull() & F.col("archived_at").isNull()
                                     & F.coalesce(F.col("active"), F.lit(False)))
    licences = t.licenses.where((F.col("started_at") < ts)
                                & (F.col("ended_at").isNull() | (F.col("ended_at") >= ts)))
    cards = t.cards.where(F.col("deleted_at").isNull()
                          & (F.col("disable_at").isNull() | (F.col("disable_at") >= ts)))
    holders = (cards.select("company_id", F.col("user_profile_id").alias("id"))
               .where(F.col("id").isNotNull()).distinct().withColumn("_card", F.lit(True)))
    flagged = profiles.select("company_id", "id", "role").join(holders, ["company_id", "id"], "left")
    people = flagged.groupBy("company_id").agg(
        F.count_distinct("id").alias("live_profiles"),
        F.count_distinct(F.when(F.col("role") == 1, F.col("id"))).alias("managers"),
        F.count_distinct(F.when(F.col("_card"), F.col("id"))).alias("with_card"))
    parts = [
        people,
        _count_per_company(licences, "id", "live_licences"),
        _count_per_company(cards, "id", "live_cards"),
    ]
    out = t.companies.select(F.col("id").alias("company_id"))
    for p in parts:
        out = out.join(p, "company_id", "left")
    counts = ["live_profiles", "managers", "live_licences", "live_cards", "with_card"]
    out = out.select("company_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("without_card", F.col("live_profiles") - F.col("with_card"))


ACTIVE_CENSUS_SQL = """
WITH p AS (SELECT * FROM user_profiles WHERE deleted_at IS NULL AND archived_at IS NULL AND coalesce(active, false)),
l AS (SELECT * FROM licenses WHERE started_at < TIMESTAMP '2024-01-01' AND (ended_at IS NULL OR ended_at >= TIMESTAMP '2024-01-01')),
c AS (SELECT * FROM cards WHERE deleted_at IS NULL AND (disable_at IS NULL OR disable_at >= TIMESTAMP '2024-01-01'))
SELECT co.id AS company_id,
  (SELECT count(DISTINCT id) FROM p WHERE p.company_id = co.id) AS live_profiles,
  (SELECT count(DISTINCT id) FROM p WHERE p.company_id = co.id AND role = 1) AS managers,
  (SELECT count(DISTINCT id) FROM l WHERE l.company_id = co.id) AS live_licences,
  (SELECT count(DISTINCT id) FROM c WHERE c.company_id = co.id) AS live_cards,
  (SELECT count(DISTINCT p.id) FROM p WHERE p.company_id = co.id
     AND EXISTS (SELECT 1 FROM c WHERE c.company_id = p.company_id AND c.user_profile_id = p.id)) AS with_card,
  (SELECT count(DISTINCT id) FROM p WHERE p.company_id = co.id)
  - (SELECT count(DISTINCT p.id) FROM p WHERE p.company_id = co.id
     AND EXISTS (SELECT 1 FROM c WHERE c.company_id = p.company_id AND c.user_profile_id = p.id)) AS without_card
FROM companies co
"""


def issuance_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Cards issued and new cardholders per month, by the company's contract."""
    t = Tables(spark, root)
    comp = t.companies.select(F.col("id").alias("company_id"), "contract")
    cards = (t.cards.select("id", "company_id", "user_profile_id", "created_at")
             .join(comp, "company_id", "left")
             .withColumn("period", month_start("created_at")))
    issued = cards.groupBy("period", "contract").agg(F.count_distinct("id").alias("cards_issued"))
    first = (cards.where(F.col("user_profile_id").isNotNull())
             .groupBy("user_profile_id").agg(F.min("created_at").alias("_first")))
    first_cards = (cards.join(first, "user_profile_id")
                   .where(F.col("created_at") == F.col("_first")))
    new = first_cards.groupBy("period", "contract").agg(
        F.count_distinct("user_profile_id").alias("new_cardholders"))
    new = new.withColumnRenamed("period", "_p").withColumnRenamed("contract", "_c")
    cond = (issued.period == new._p) & issued.contract.eqNullSafe(new._c)
    return (issued.join(new, cond, "left")
            .select("period", "contract", "cards_issued",
                    F.coalesce("new_cardholders", F.lit(0)).cast("bigint").alias("new_cardholders")))


ISSUANCE_BY_PERIOD_SQL = """
WITH c AS (
  SELECT cd.id, cd.user_profile_id, cd.created_at, CAST(date_trunc('month', cd.created_at) AS DATE) AS period, co.contract
  FROM cards cd LEFT JOIN companies co ON cd.company_id = co.id
),
f AS (SELECT user_profile_id, min(created_at) AS first FROM c WHERE user_profile_id IS NOT NULL GROUP BY 1),
n AS (
  SELECT c.period, c.contract, count(DISTINCT c.user_profile_id) AS new_cardholders
  FROM c JOIN f ON c.user_profile_id = f.user_profile_id AND c.created_at = f.first GROUP BY 1, 2
)
SELECT c.period, c.contract, count(DISTINCT c.id) AS cards_issued, coalesce(max(n.new_cardholders), 0) AS new_cardholders
FROM c LEFT JOIN n ON c.period = n.period AND c.contract IS NOT DISTINCT FROM n.contract
GROUP BY 1, 2
"""


def license_flows(spark: SparkSession, root: str, types: tuple[int, int] = (0, 1)) -> DataFrame:
    """Monthly licence sign-ups (positive) and cancellations (negative) for two types."""
    lic = Tables(spark, root).licenses.where(F.col("type").isin(list(types)))
    events = (lic.select(month_start("started_at").alias("period"), "type",
                         F.lit("start").alias("kind"), "id")
              .unionByName(lic.select(month_start("ended_at").alias("period"), "type",
                                      F.lit("end").alias("kind"), "id"))
              .where(F.col("period").isNotNull()))
    aggs = []
    for ty in types:
        for kind, name, sign in (("start", "started", 1), ("end", "ended", -1)):
            hit = (F.col("type") == ty) & (F.col("kind") == kind)
            aggs.append((F.count_distinct(F.when(hit, F.col("id"))) * sign).cast("bigint")
                        .alias(f"{name}_{ty}"))
    a, b = types
    return events.groupBy("period").agg(*aggs).select(
        "period", f"started_{a}", f"ended_{a}", f"started_{b}", f"ended_{b}")


LICENSE_FLOWS_SQL = """
WITH e AS (
  SELECT CAST(date_trunc('month', started_at) AS DATE) AS period, type, 'start' AS kind, id FROM licenses WHERE type IN (0, 1)
  UNION ALL
  SELECT CAST(date_trunc('month', ended_at) AS DATE), type, 'end', id FROM licenses WHERE type IN (0, 1)
)
SELECT period,
  count(DISTINCT id) FILTER (WHERE type = 0 AND kind = 'start') AS started_0,
  -count(DISTINCT id) FILTER (WHERE type = 0 AND kind = 'end') AS ended_0,
  count(DISTINCT id) FILTER (WHERE type = 1 AND kind = 'start') AS started_1,
  -count(DISTINCT id) FILTER (WHERE type = 1 AND kind = 'end') AS ended_1
FROM e WHERE period IS NOT NULL GROUP BY 1
"""


def card_order_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Orders per month by how many cards they held."""
    cards = Tables(spark, root).cards.where(F.col("card_order_id").isNotNull())
    orders = cards.groupBy("card_order_id").agg(F.count_distinct("id").alias("size"),
                                                F.min("created_at").alias("_first"))
    return (orders.groupBy(month_start("_first").alias("period"), "size")
            .agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("cards", F.col("orders") * F.col("size")))


CARD_ORDER_SIZES_SQL = """
WITH o AS (SELECT card_order_id, count(DISTINCT id) AS size, min(created_at) AS first FROM cards
           WHERE card_order_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first) AS DATE) AS period, size, count(*) AS orders, count(*) * size AS cards
FROM o GROUP BY 1, 2
"""


def churn_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Closed companies with months from activation to closure, in bands."""
    c = Tables(spark, root).companies.where(F.col("closed_at").isNotNull())
    c = c.withColumn("activated_on", activation_date())
    months = months_between_boundaries("activated_on", "closed_at").cast("int")
    band = F.lit("under 1 month")
    for label, low in reversed(LIFETIME_BANDS):
        band = F.when(F.col("months") >= low, F.lit(label)).otherwise(band)
    return (c.select(F.col("id").alias("company_id"), "manager_id", "contract", "activated_on",
                     "closed_at", months.alias("months"))
            .withColumn("band", F.when(F.col("months").isNull(), F.lit("under 1 month")).otherwise(band)))


_ACTIVATION_SQL = "CAST(try_strptime(json_extract_string(CASE WHEN json_valid(flags) THEN flags END, '$.activated_at'), '%Y-%m-%d') AS DATE)"
CHURN_LIFETIMES_SQL = f"""
WITH c AS (SELECT id, manager_id, contract, {_ACTIVATION_SQL} AS activated_on, closed_at FROM companies WHERE closed_at IS NOT NULL),
m AS (SELECT *, CAST((year(closed_at) * 12 + month(closed_at)) - (year(activated_on) * 12 + month(activated_on)) AS INTEGER) AS months FROM c)
SELECT id AS company_id, manager_id, contract, activated_on, closed_at, months,
  CASE WHEN months > 12 THEN 'over 12 months' WHEN months >= 6 THEN '6-12 months'
       WHEN months >= 1 THEN '1-5 months' ELSE 'under 1 month' END AS band
FROM m
"""


def licence_price(billing_col: str = "billing", type_col: str = "type",
                  defaults=DEFAULT_LICENCE_PRICES):
    """Monthly price: 0 on a free cycle, else the company's own price, else the default."""
    v = jsonfn.parse(billing_col)
    own = F.lit(None).cast("decimal(38,2)")
    for ty in range(4):
        own = F.when(F.col(type_col) == ty,
                     F.try_variant_get(v, f"$.prices['{ty}']", "decimal(38,2)")).otherwise(own)
    default = F.lit(None).cast("decimal(38,2)")
    for ty, price in defaults.items():
        default = F.when(F.col(type_col) == ty, F.lit(price).cast("decimal(38,2)")).otherwise(default)
    free = F.coalesce(jsonfn.text_field(v, "$.cycle") == F.lit("free"), F.lit(False))
    return F.when(free, F.lit(0).cast("decimal(38,2)")).otherwise(F.coalesce(own, default))


def upsell_mrr(spark: SparkSession, root: str, min_months: int = 6) -> DataFrame:
    """Licences sold six or more months after activation: count and MRR per month and manager."""
    t = Tables(spark, root)
    comp = t.companies.select(F.col("id").alias("company_id"), "manager_id", "billing",
                              activation_date().alias("_act"))
    lic = t.licenses.join(comp, "company_id", "left").where(F.col("_act").isNotNull())
    lic = lic.where(month_index("started_at") - month_index("_act") >= min_months)
    lic = lic.withColumn("_price", licence_price())
    return (lic.groupBy(month_start("started_at").alias("period"), "manager_id")
            .agg(F.count_distinct("id").alias("licences"),
                 F.round(F.sum("_price"), 2).cast("decimal(38,2)").alias("mrr")))


UPSELL_MRR_SQL = f"""
WITH l AS (
  SELECT l.id, l.type, l.started_at, c.manager_id, c.billing,
    CAST(try_strptime(json_extract_string(CASE WHEN json_valid(c.flags) THEN c.flags END, '$.activated_at'), '%Y-%m-%d') AS DATE) AS act
  FROM licenses l LEFT JOIN companies c ON l.company_id = c.id
),
p AS (
  SELECT *, CASE WHEN json_extract_string(CASE WHEN json_valid(billing) THEN billing END, '$.cycle') = 'free' THEN 0.00
    ELSE coalesce(TRY_CAST(json_extract(CASE WHEN json_valid(billing) THEN billing END, '$.prices."' || CAST(type AS VARCHAR) || '"') AS DECIMAL(38,2)),
      CASE type WHEN 0 THEN 19.90 WHEN 1 THEN 49.90 WHEN 2 THEN 7.50 END) END AS price
  FROM l WHERE act IS NOT NULL AND (year(started_at) * 12 + month(started_at)) - (year(act) * 12 + month(act)) >= 6
)
SELECT CAST(date_trunc('month', started_at) AS DATE) AS period, manager_id, count(DISTINCT id) AS licences,
  CAST(round(sum(price), 2) AS DECIMAL(38,2)) AS mrr
FROM p GROUP BY 1, 2
"""


def onboarding_cohort(spark: SparkSession, root: str, start: str = "2022-01-01",
                      end: str = "2022-07-01") -> DataFrame:
    """Companies activated in a window by billing cycle, and those that loaded money after."""
    t = Tables(spark, root)
    v = jsonfn.parse("billing")
    cohort = (t.companies.select("id", activation_date().alias("act"),
                                 F.coalesce(F.lower(jsonfn.text_field(v, "$.cycle")), F.lit("unknown")).alias("cycle"))
              .where((F.col("act") >= F.lit(start).cast("date")) & (F.col("act") < F.lit(end).cast("date"))))
    pay = t.payins.select(F.col("company_id").alias("_cid"), F.col("created_at").cast("date").alias("_day"))
    loaded = cohort.join(pay, (cohort.id == pay._cid) & (pay._day >= cohort.act), "left_semi")
    return (cohort.groupBy("cycle").agg(F.count_distinct("id").alias("companies"))
            .join(loaded.groupBy("cycle").agg(F.count_distinct("id").alias("loaded")), "cycle", "left")
            .select("cycle", "companies", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded")))


ONBOARDING_COHORT_SQL = f"""
WITH c AS (
  SELECT id, {_ACTIVATION_SQL} AS act,
    coalesce(lower(json_extract_string(CASE WHEN json_valid(billing) THEN billing END, '$.cycle')), 'unknown') AS cycle
  FROM companies
)
SELECT cycle, count(DISTINCT id) AS companies,
  count(DISTINCT id) FILTER (WHERE EXISTS (SELECT 1 FROM payins p WHERE p.company_id = c.id AND CAST(p.created_at AS DATE) >= c.act)) AS loaded
FROM c WHERE act >= DATE '2022-01-01' AND act < DATE '2022-07-01' GROUP BY 1
"""


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per company: owner e-mail, billing contacts, card count, first expense."""
    t = Tables(spark, root)
    owners = t.users.select(F.col("id").alias("owner_id"), F.col("email").alias("owner_email"))
    cards = t.cards.groupBy("company_id").agg(F.count_distinct("id").alias("cards"))
    first = t.expenses.groupBy("company_id").agg(F.min("created_at").alias("first_expense_at"))
    v = jsonfn.parse("billing_emails")
    is_array = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    emails = F.when(is_array, F.array_join(F.try_variant_get(v, "$", "array<string>"), ", "))
    c = t.companies.select(F.col("id").alias("company_id"), "name", "owner_id", emails.alias("billing_emails"))
    return (c.join(owners, "owner_id", "left").join(cards, "company_id", "left")
            .join(first, "company_id", "left")
            .select("company_id", "name", "owner_email", "billing_emails",
                    F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"), "first_expense_at"))


COMPANY_SUMMARY_SQL = """
SELECT c.id AS company_id, c.name, u.email AS owner_email,
  CASE WHEN json_valid(c.billing_emails) AND json_type(c.billing_emails) = 'ARRAY'
       THEN array_to_string(CAST(json_extract_string(c.billing_emails, '$[*]') AS VARCHAR[]), ', ') END AS billing_emails,
  (SELECT count(DISTINCT id) FROM cards WHERE company_id = c.id) AS cards,
  (SELECT min(created_at) FROM expenses WHERE company_id = c.id) AS first_expense_at
FROM companies c LEFT JOIN users u ON u.id = c.owner_id
"""


def age_profile(spark: SparkSession, root: str, as_of_year: int = 2023) -> DataFrame:
    """Each user's age as a difference of calendar years."""
    u = Tables(spark, root).users.where(F.col("birthdate").isNotNull())
    return u.select("id", "birthdate", (F.lit(as_of_year) - F.year("birthdate")).cast("int").alias("age"))


AGE_PROFILE_SQL = """
SELECT id, birthdate, CAST(2023 - year(birthdate) AS INTEGER) AS age FROM users WHERE birthdate IS NOT NULL
"""


def setting_adoption(spark: SparkSession, root: str, settings=ACCOUNT_SETTINGS) -> DataFrame:
    """Companies with each account setting switched on (JSON boolean true)."""
    c = Tables(spark, root).companies
    parsed = {col: jsonfn.parse(col) for col in {s[1] for s in settings}}
    aggs = [F.count_distinct(F.when(jsonfn.is_json_true(parsed[col], path), F.col("id"))).alias(name)
            for name, col, path in settings]
    wide = c.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("setting"), F.col(f"`{name}`").alias("companies"))
                     for name, _, _ in settings])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


SETTING_ADOPTION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS setting, count(DISTINCT id) FILTER (WHERE json_valid({col}) AND "
    f"json_extract({col}, '{path}') = 'true'::JSON) AS companies FROM companies"
    for name, col, path in ACCOUNT_SETTINGS)


def merchant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant category: merchants, distinct names, purchases by channel.

    Card transactions are counted per merchant first, so the busiest
    merchant is one row when it meets the merchant table.
    """
    t = Tables(spark, root)
    per_merchant = t.card_expenses.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_n"))
    merchants = t.merchants
    m = merchants.join(per_merchant, merchants.id == per_merchant.merchant_id, "left")
    internet = F.when(F.col("pos") == 1, F.col("_n"))
    physical = F.when(F.coalesce(F.col("pos") != 1, F.lit(True)), F.col("_n"))
    return m.groupBy("category_code").agg(
        F.count_distinct("id").alias("merchants"),
        F.count_distinct(F.lower(F.trim("name"))).alias("names"),
        F.coalesce(F.sum(internet), F.lit(0)).cast("bigint").alias("internet"),
        F.coalesce(F.sum(physical), F.lit(0)).cast("bigint").alias("physical"))


MERCHANT_PROFILE_SQL = """
WITH n AS (SELECT merchant_id, count(*) AS n FROM card_expenses GROUP BY 1)
SELECT m.category_code, count(DISTINCT m.id) AS merchants, count(DISTINCT lower(trim(m.name))) AS names,
  coalesce(sum(n.n) FILTER (WHERE m.pos = 1), 0) AS internet,
  coalesce(sum(n.n) FILTER (WHERE m.pos IS NULL OR m.pos <> 1), 0) AS physical
FROM merchants m LEFT JOIN n ON n.merchant_id = m.id GROUP BY 1
"""


def churn_rate_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Share of closed companies per contract, and each contract's share of all companies."""
    c = Tables(spark, root).companies
    total = c.agg(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    g = c.groupBy("contract").agg(F.count(F.lit(1)).alias("companies"),
                                  F.count_if(F.col("closed_at").isNotNull()).alias("closed"))
    pct = lambda a, b: F.round(F.try_divide(F.lit(100) * a.cast("decimal(20,0)"), b), 2).cast("decimal(38,2)")
    return g.select("contract", "companies", "closed",
                    pct(F.col("closed"), F.col("companies").cast("decimal(20,0)")).alias("churn_pct"),
                    pct(F.col("companies"), total).alias("share_pct"))


CHURN_RATE_BY_CONTRACT_SQL = """
SELECT contract, count(*) AS companies, count(closed_at) AS closed,
  CAST(round(CAST(100 * count(closed_at) AS DECIMAL(38,10)) / count(*), 2) AS DECIMAL(38,2)) AS churn_pct,
  CAST(round(CAST(100 * count(*) AS DECIMAL(38,10)) / (SELECT count(*) FROM companies), 2) AS DECIMAL(38,2)) AS share_pct
FROM companies GROUP BY 1
"""


def card_status_crosstab(spark: SparkSession, root: str, types=(0, 1, 2, 3)) -> DataFrame:
    """Cards by status (rows) and licence type (columns); absent pairs are NULL."""
    t = Tables(spark, root)
    lic = t.licenses.select(F.col("id").alias("license_id"), "type")
    j = t.cards.select("id", "status", "license_id").join(lic, "license_id")
    p = j.groupBy("status").pivot("type", list(types)).count()
    return p.select("status", *[F.col(str(ty)).cast("bigint").alias(f"type_{ty}") for ty in types])


CARD_STATUS_CROSSTAB_SQL = """
SELECT c.status,
  nullif(count(*) FILTER (WHERE l.type = 0), 0) AS type_0, nullif(count(*) FILTER (WHERE l.type = 1), 0) AS type_1,
  nullif(count(*) FILTER (WHERE l.type = 2), 0) AS type_2, nullif(count(*) FILTER (WHERE l.type = 3), 0) AS type_3
FROM cards c JOIN licenses l ON c.license_id = l.id GROUP BY 1
"""


def licence_role_census(spark: SparkSession, root: str) -> DataFrame:
    """Live cardholders by role and the type of licence behind their live cards; NULL for those without one."""
    t = Tables(spark, root)
    people = t.user_profiles.where(F.col("active") & F.col("archived_at").isNull() & F.col("deleted_at").isNull())
    cards = t.cards.where(F.col("deleted_at").isNull() & F.col("deprecated_at").isNull() & F.col("disable_at").isNull()
                          & F.col("user_profile_id").isNotNull())
    licences = t.licenses.where(F.col("ended_at").isNull()).select(F.col("id").alias("license_id"), F.col("type").alias("license_type"))
    held = (cards.select("license_id", F.col("user_profile_id").alias("id"), F.col("id").alias("card_id"))
            .join(licences, "license_id").select("id", "license_type", "card_id"))
    return (people.select("id", "user_id", "role").join(held, "id", "left").groupBy("role", "license_type")
            .agg(F.count_distinct("id").alias("profiles"), F.count_distinct("user_id").alias("users"), F.count_distinct("card_id").alias("cards")))


LICENCE_ROLE_CENSUS_SQL = """
WITH p AS (SELECT * FROM user_profiles WHERE active AND archived_at IS NULL AND deleted_at IS NULL),
h AS (SELECT c.user_profile_id, c.id AS card_id, l.type FROM cards c JOIN licenses l ON c.license_id = l.id
      WHERE c.deleted_at IS NULL AND c.deprecated_at IS NULL AND c.disable_at IS NULL AND l.ended_at IS NULL)
SELECT p.role, h.type AS license_type, count(DISTINCT p.id) AS profiles, count(DISTINCT p.user_id) AS users, count(DISTINCT h.card_id) AS cards
FROM p LEFT JOIN h ON h.user_profile_id = p.id GROUP BY 1, 2
"""
