"""Load the card-spend tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_SPEND_TABLES = (
    "companies", "users", "user_profiles", "licenses", "cards", "merchants",
    "card_expenses", "expenses", "network_messages", "payins", "addresses",
    "change_events",
)
# Logs and exports of the systems around the platform.
LOG_TABLES = ("payment_errors", "load_log", "partner_calls", "crm_records")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).expenses`` reads expenses.parquet.

    Each table is opened once per accessor, so its files are listed once
    per job however many times the job reads it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]
