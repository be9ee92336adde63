"""Ordered-row jobs: gaps between transactions, amount deltas, odometer distances.

All use ``previous_values``/``lag_difference``, which range-partition the
rows instead of sorting one group (or the whole table) in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timefn import month_start, units_between_boundaries
from ledgerloom.operators.windows import lag_difference, previous_values
from ledgerloom.sources.tables import Tables

REFUEL_KEY = ["vehicle_id", "created_at", "vehicle_kilometers", "vehicle_fuel_volume", "amount"]


def transaction_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minute boundaries between consecutive card transactions platform-wide."""
    ce = Tables(spark, root).card_expenses.select("id", "created_at")
    p = previous_values(ce, [], ["created_at", "id"], ["created_at"])
    gaps = p.select("id", "created_at",
                    units_between_boundaries("minute", "prev_created_at", "created_at").alias("gap_minutes"))
    largest = gaps.agg(F.max("gap_minutes")).first()[0]
    return gaps.withColumn("is_largest", F.coalesce(F.col("gap_minutes") == F.lit(largest), F.lit(False)))


TRANSACTION_GAPS_SQL = """
WITH g AS (
  SELECT id, created_at,
    CAST(epoch(date_trunc('minute', created_at)) - epoch(date_trunc('minute', lag(created_at) OVER (ORDER BY created_at, id))) AS BIGINT) // 60 AS gap_minutes
  FROM card_expenses
)
SELECT id, created_at, gap_minutes, coalesce(gap_minutes = (SELECT max(gap_minutes) FROM g), false) AS is_largest FROM g
"""


def previous_amount_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each expense's amount minus the previous one of its company in the same month."""
    e = (Tables(spark, root).expenses.select("id", "company_id", "created_at", "updated_at", "amount")
         .withColumn("_month", month_start("created_at")))
    out = lag_difference(e, ["company_id", "_month"], ["created_at", "id", "updated_at", "amount"],
                         "amount", default=F.lit(0).cast("decimal(9,2)"))
    return out.select("id", "company_id", "created_at", "amount", F.col("delta").cast("decimal(10,2)"))


PREVIOUS_AMOUNT_DELTA_SQL = """
SELECT id, company_id, created_at, amount,
  CAST(amount - lag(amount, 1, 0) OVER (PARTITION BY company_id, date_trunc('month', created_at)
       ORDER BY created_at NULLS FIRST, id NULLS FIRST, updated_at NULLS FIRST, amount NULLS FIRST) AS DECIMAL(10,2)) AS delta
FROM expenses
"""


def refuels(expenses: DataFrame) -> DataFrame:
    """Distinct refuels carrying vehicle, odometer and volume."""
    return (expenses.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_kilometers").isNotNull()
                           & F.col("vehicle_fuel_volume").isNotNull())
            .select(*REFUEL_KEY).distinct())


def fuel_log(expenses: DataFrame) -> DataFrame:
    """Refuels with the distance driven since the vehicle's previous refuel."""
    r = refuels(expenses)
    out = lag_difference(r, ["vehicle_id"], ["created_at", "vehicle_kilometers", "vehicle_fuel_volume", "amount"],
                         "vehicle_kilometers", default=F.lit(0).cast("decimal(38,0)"), name="distance_km")
    return out.select(*REFUEL_KEY, F.col("distance_km").cast("decimal(38,0)"))


def vehicle_fuel_log(spark: SparkSession, root: str) -> DataFrame:
    """Distinct refuels per vehicle with distance since the previous one."""
    return fuel_log(Tables(spark, root).expenses)


VEHICLE_FUEL_LOG_SQL = """
WITH r AS (
  SELECT DISTINCT vehicle_id, created_at, vehicle_kilometers, vehicle_fuel_volume, amount FROM expenses
  WHERE vehicle_id IS NOT NULL AND vehicle_kilometers IS NOT NULL AND vehicle_fuel_volume IS NOT NULL
)
SELECT *, CAST(vehicle_kilometers - lag(vehicle_kilometers, 1, 0) OVER (PARTITION BY vehicle_id
  ORDER BY created_at, vehicle_kilometers, vehicle_fuel_volume, amount NULLS FIRST) AS DECIMAL(38,0)) AS distance_km
FROM r
"""
