"""A folder of versioned Parquet tables, usable on any Hadoop file system.

Each write creates a new version folder ``<root>/<table>/v<timestamp>``;
Spark's ``_SUCCESS`` marker tells complete versions from partial ones, and
readers always take the newest complete version. Older versions stay as
the archive, so a reload never overwrites the data a plan is reading.

Small changes don't rewrite a table. They are written as parts of its newest
version, ``<root>/<table>/_parts/<version>/p<timestamp>.<key>``, and readers put
them in place: a part's rows stand for all earlier rows with their keys.
"""

from __future__ import annotations

import datetime as dt
import uuid

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts that a version may have before a change writes a new version instead.
MOST_PARTS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def tables(self) -> list[str]:
        return [t for t in list_dirs(self.spark, self.root) if not t.startswith("_") and self.latest(t)]

    def versions(self, table: str) -> list[str]:
        base = f"{self.root}/{table}"
        return [v for v in list_dirs(self.spark, base)
                if v.startswith("v") and exists(self.spark, f"{base}/{v}/_SUCCESS")]

    def latest(self, table: str) -> str | None:
        v = self.versions(table)
        return f"{self.root}/{table}/{v[-1]}" if v else None

    def has(self, table: str) -> bool:
        return self.latest(table) is not None

    def parts(self, table: str) -> list[str]:
        """Folders of the complete parts of the newest version, oldest first."""
        version = (self.latest(table) or "").rpartition("/")[2]
        base = f"{self.root}/{table}/_parts/{version}"
        return [f"{base}/{p}" for p in list_dirs(self.spark, base) if exists(self.spark, f"{base}/{p}/_SUCCESS")] if version else []

    def read(self, table: str) -> DataFrame:
        """The table's current rows: those of its newest version, with the changes of its parts."""
        path = self.latest(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no complete version under {self.root}")
        rows = self.spark.read.parquet(path)
        parts = self.parts(table)
        if not parts:
            return rows
        every = [rows.withColumn("_part", F.lit(0))]
        replaced = []
        for number, part in enumerate(parts, 1):
            changed = self.spark.read.schema(rows.schema).parquet(part).withColumn("_part", F.lit(number))
            every.append(changed)
            if key := part.rpartition(".")[2]:
                replaced.append((key, changed.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col("_part").alias("_newest"))))
        current = reduce(DataFrame.unionByName, every)
        for key in dict.fromkeys(k for k, _ in replaced):
            newest = reduce(DataFrame.unionByName, (r for k, r in replaced if k == key)).groupBy("_key").agg(F.max("_newest").alias("_newest"))
            # As small as the parts, so Spark sends it to the table's rows instead of shuffling them.
            current = current.join(newest, (F.col(key) == F.col("_key")) & (F.col("_part") < F.col("_newest")), "left_anti")
        return current.drop("_part")

    def change(self, table: str, rows: DataFrame, key: str = "") -> str:
        """Replace the rows whose ``key`` occurs in ``rows`` by these, or only append them; returns the folder written.

        Rows with a NULL key replace nothing. What is written is ``rows``, except
        that every ``MOST_PARTS`` changes the table is written anew.
        """
        rows = rows.select(*self.read(table).columns)
        version, name = self.latest(table).rpartition("/")[2], self._stamp()
        path = f"{self.root}/{table}/_parts/{version}/p{name}.{key}"
        rows.write.mode("errorifexists").parquet(path)
        return self.write(table, self.read(table)) if len(self.parts(table)) > MOST_PARTS else path

    @staticmethod
    def _stamp() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{stamp}_{uuid.uuid4().hex[:6]}"

    def write(self, table: str, df: DataFrame) -> str:
        """Write a new complete version and return its folder."""
        path = f"{self.root}/{table}/v{self._stamp()}"
        df.write.mode("errorifexists").parquet(path)
        return path
