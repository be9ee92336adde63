"""Account administration extracts: billed units, ownership and pending reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import jsonfn
from ledgerloom.functions.text import recode_country
from ledgerloom.functions.timefn import month_start
from ledgerloom.sources.tables import Tables

# Labels of contract codes.
CONTRACT_LABELS = {0: "private", 1: "public", 2: "public", 3: "partner", 4: "partner"}
HOME_COUNTRY = "FR"


def monthly_invoice_lines(licenses: DataFrame, companies: DataFrame, until: str) -> DataFrame:
    """One invoice line per licence and month it is active: one unit of its type.

    Each licence expands to its own months only (a bounded fan-out by
    time); companies on a free billing cycle are not invoiced.
    """
    free = F.coalesce(jsonfn.text_field(jsonfn.parse("billing"), "$.cycle") == "free", F.lit(False))
    paying = companies.where(~free).select(F.col("id").alias("company_id"))
    lic = licenses.join(paying, "company_id", "left_semi")
    last = F.least(month_start(F.coalesce("ended_at", F.lit(until).cast("timestamp_ntz"))),
                   F.add_months(month_start(F.lit(until)), -1))
    months = F.sequence(month_start("started_at"), last, F.expr("INTERVAL 1 MONTH"))
    return lic.where(month_start("started_at") <= last).select(
        F.col("id").alias("license_id"), "company_id", F.col("type").alias("product_type"),
        F.explode(months).alias("invoice_month"), F.lit(1).alias("units"))


def billed_quantity(spark: SparkSession, root: str, product_type: int = 0, start: str = "2022-01-01",
                    end: str = "2023-01-01") -> DataFrame:
    """Units billed for one product over a period, with the number of invoices."""
    t = Tables(spark, root)
    lines = monthly_invoice_lines(t.licenses, t.companies, end)
    sel = lines.where((F.col("product_type") == product_type)
                      & (F.col("invoice_month") >= F.lit(start).cast("date"))
                      & (F.col("invoice_month") < F.lit(end).cast("date")))
    return sel.agg(F.lit(product_type).alias("product_type"), F.lit(start).cast("date").alias("period_start"),
                   F.lit(end).cast("date").alias("period_end"),
                   F.count_distinct("company_id", "invoice_month").alias("invoices"),
                   F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))


def ownership_extract(spark: SparkSession, root: str, owners: DataFrame | None = None) -> DataFrame:
    """Company registration details with decoded codes, left-joined to beneficial owners
    and the owners' addresses; companies without owners are kept.

    ``owners`` holds (owner_id, company_id, owner_name); the address table
    supplies each owner's address under type 'BeneficialOwner'.
    """
    t = Tables(spark, root)
    contract = F.lit(None).cast("string")
    for code, label in CONTRACT_LABELS.items():
        contract = F.when(F.col("contract") == code, F.lit(label)).otherwise(contract)
    stage = jsonfn.text_field(jsonfn.parse("flags"), "$.stage")
    comp = t.companies.select(
        F.col("id").alias("company_id"), "name", "contract", contract.alias("contract_label"),
        "business_type", F.substring(stage, 1, 1).alias("stage"),
        F.substring_index(stage, "_", -1).alias("stage_label"), "created_at", "closed_at")
    caddr = (t.addresses.where(F.col("addressable_type") == "Company")
             .groupBy(F.col("addressable_id").alias("company_id"))
             .agg(F.min(recode_country("country")).alias("registered_country")))
    if owners is None:
        owners = spark.createDataFrame([], "owner_id string, company_id string, owner_name string")
    oaddr = (t.addresses.where(F.col("addressable_type") == "BeneficialOwner")
             .select(F.col("addressable_id").alias("owner_id"), F.col("street").alias("owner_street"),
                     F.col("postcode").alias("owner_postcode"), F.col("city").alias("owner_city"),
                     recode_country("country").alias("owner_country")))
    own = owners.join(oaddr, "owner_id", "left")
    return comp.join(caddr, "company_id", "left").join(own, "company_id", "left")


def pending_reviews(spark: SparkSession, root: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Companies registered abroad, flagged when their payment account awaits its identity review.

    Abroad means a registered (Company) address outside the home country. A
    company has a payment-provider account if a pay-in names one. Without a
    review table, validation is read from the lifecycle stage: stages below 5
    have not passed the identity review.
    """
    t = Tables(spark, root)
    addr = (t.addresses.where(F.col("addressable_type") == "Company")
            .select(F.col("addressable_id").alias("company_id"), recode_country("country").alias("country"))
            .where((F.col("country") != home) & (F.col("country") != "Uncategorized")).distinct())
    stage = jsonfn.stage_digit("flags").try_cast("int")
    comp = t.companies.select(F.col("id").alias("company_id"), "name", stage.alias("stage"))
    accounts = (t.payins.where(F.col("provider_account_id").isNotNull())
                .groupBy("company_id").agg(F.lit(True).alias("has_account")))
    j = comp.join(addr, "company_id").join(accounts, "company_id", "left")
    has_account = F.coalesce("has_account", F.lit(False))
    return j.select("company_id", "name", "country", "stage", has_account.alias("has_account"),
                    (has_account & F.coalesce(F.col("stage") < 5, F.lit(True))).alias("review_pending"))


# CRM profiles of account managers, and stages of roll-outs that are no longer followed.
MANAGER_PROFILES = ("AM", "AM Leader")
LOST_STAGES = ("Churned",)


def owner_activity(spark: SparkSession, root: str, profiles=MANAGER_PROFILES, without_stages=LOST_STAGES) -> DataFrame:
    """Logged calls and deployments with the CRM user behind them, for users of chosen profiles.

    A call belongs to the users whose name is the caller's, in any case; a
    deployment to its owner. Deployments in a left-out stage or without a stage
    are dropped, and so are repeated records. ``company_id`` is the customer that
    bears the deployment's company name, NULL if there is none or several.
    """
    t = Tables(spark, root)
    records = t.crm_records
    people = (records.where((F.col("object") == "User") & F.col("profile").isin(list(profiles)))
              .select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"), "profile").distinct())
    calls = (records.where(F.col("object") == "Call").select("id", "object", F.col("called_at").alias("at"), F.lower("caller_name").alias("caller"), "direction", "duration")
             .distinct().join(people, F.col("caller") == F.lower("owner_name")).drop("caller"))
    names = t.companies.groupBy("name").agg(F.min("id").alias("company_id"), F.max("id").alias("_last")).where("company_id = _last").drop("_last")
    rollouts = (records.where((F.col("object") == "Deployment") & ~F.col("stage").isin(list(without_stages)))
                .select("id", "object", F.col("created_at").alias("at"), "company_name", "stage", "owner_id").distinct()
                .join(people, "owner_id").join(names, F.col("company_name") == F.col("name"), "left").drop("name"))
    both = calls.unionByName(rollouts, allowMissingColumns=True)
    return both.select("id", F.lower("object").alias("kind"), "at", "owner_id", "owner_name", "profile", "direction", "duration",
                       "company_name", "company_id", "stage")


OWNER_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT id AS owner_id, name AS owner_name, profile FROM crm_records WHERE object = 'User' AND profile IN ('AM', 'AM Leader')),
c AS (SELECT DISTINCT id, called_at, caller_name, direction, duration FROM crm_records WHERE object = 'Call'),
d AS (SELECT DISTINCT id, created_at, company_name, stage, owner_id FROM crm_records WHERE object = 'Deployment' AND stage <> 'Churned'),
n AS (SELECT name, min(id) AS company_id FROM companies GROUP BY 1 HAVING count(DISTINCT id) = 1)
SELECT c.id, 'call' AS kind, called_at AS "at", owner_id, owner_name, profile, direction, duration,
  CAST(NULL AS VARCHAR) AS company_name, CAST(NULL AS VARCHAR) AS company_id, CAST(NULL AS VARCHAR) AS stage
FROM c JOIN u ON lower(caller_name) = lower(owner_name)
UNION ALL
SELECT d.id, 'deployment', created_at, owner_id, owner_name, profile, NULL, NULL, company_name, n.company_id, stage
FROM d JOIN u USING (owner_id) LEFT JOIN n ON n.name = company_name
"""

# Longer method names are the same method with a suffix.
METHOD_LENGTH = 14


def partner_call_counts(spark: SparkSession, root: str, until: str = "2024-01-01") -> DataFrame:
    """E-mail addresses in the partner's API calls: distinct ones per method and time of a batch, summed per method.

    Methods are cut to ``METHOD_LENGTH`` characters. Addresses are compared in
    lower case. Calls after ``until`` are left out; those whose message can't be
    read count as a call without an address.
    """
    mail = F.lower(jsonfn.text_field(jsonfn.parse("message"), "$.mail"))
    calls = (Tables(spark, root).partner_calls.where(F.col("created_at") <= F.lit(until).cast("timestamp_ntz"))
             .select(F.left("method", F.lit(METHOD_LENGTH)).alias("method"), "created_at", mail.alias("mail")))
    batches = calls.groupBy("method", "created_at").agg(F.count("*").alias("calls"), F.count_distinct("mail").alias("mails"))
    return batches.groupBy("method").agg(F.count("*").alias("batches"), F.sum("calls").alias("calls"), F.sum("mails").alias("mails"))


PARTNER_CALL_COUNTS_SQL = """
WITH c AS (
  SELECT left(method, 14) AS method, created_at, lower(json_extract_string(CASE WHEN json_valid(message) THEN message END, '$.mail')) AS mail
  FROM partner_calls WHERE created_at <= TIMESTAMP '2024-01-01'
),
b AS (SELECT method, created_at, count(*) AS calls, count(DISTINCT mail) AS mails FROM c GROUP BY 1, 2)
SELECT method, count(*) AS batches, CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(mails) AS BIGINT) AS mails FROM b GROUP BY 1
"""
