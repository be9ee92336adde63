"""Exact duplicate texts through an extendible-hash index on shared files.

Texts are compared without their blanks. Each distinct 64-bit text key
belongs to one bucket of a directory that doubles until no bucket holds more
keys than its capacity; copies never count, so a text that fills a third of
the corpus can't force a split. The owner of a bucket compares the texts that
share a key byte by byte, and texts that only collide are chained apart.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import BLANKS, one_row_per_key, saved, with_row_key


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANKS}+", "")


def with_buckets(keys: DataFrame, capacity: int = 200_000, bits: int = 8) -> DataFrame:
    """Add ``bucket`` to distinct long ``key`` values.

    The directory has 2^bits slots, one for each key prefix. It doubles while
    a slot holds more than ``capacity`` keys; neighbouring slots share a
    bucket as long as their keys fit it. Its size is about twice the number
    of keys over the capacity, never that of the data.
    """
    while True:
        slot = F.shiftrightunsigned("key", 64 - bits)
        slots = saved(keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")), "slots")
        if (slots.agg(F.max("n")).first()[0] or 0) <= capacity:
            break
        bits += 1
    depths = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    fitting = depths.groupBy("depth", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") <= capacity)
    directory = depths.drop("n").join(fitting, ["depth", "prefix"]).groupBy("slot").agg(
        F.min(F.struct("depth", "prefix")).alias("at"))
    # Depth and prefix in one number: 1, then the prefix bits.
    bucket = F.expr("shiftleft(1L, at.depth) + at.prefix")
    return keys.withColumn("slot", slot).join(directory.select("slot", bucket.alias("bucket")), "slot").drop("slot")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 key: Callable[[Column], Column] = F.xxhash64, capacity: int = 200_000) -> DataFrame:
    """For every row: ``id``, ``n_chars``, ``text_sha256``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when identical after removing blanks. The row with the
    most code points in its original text stays, then the one with the
    smallest id. NULL counts as an empty text. A row that repeats the id of
    the row that stays is marked kept as well; ``drop_copies`` keeps one of
    them. An empty table gives no rows; other columns are never read.
    """
    plain = without_blanks(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
                        plain.alias("plain")).withColumn("key", key(F.col("plain")))
    rows = saved(texts.select("id", "n_chars", "key", F.sha2("plain", 256).alias("text_sha256")), "entries")
    keys = rows.groupBy("key").agg(F.count("*").alias("rows"))
    index = with_buckets(keys, capacity)
    index = saved(index.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index")

    # Only keys with several rows need their texts; equal texts combine before the shuffle.
    shared_keys = index.where("rows > 1").select("bucket", "key")
    compared = texts.join(shared_keys, "key").groupBy("bucket", "key", "plain").agg(F.count("*").alias("rows"))
    clashing = saved(compared.groupBy("bucket", "key").agg(F.count("*").alias("texts")).where("texts > 1").select("key"), "chains")

    chained = texts.join(clashing, "key", "left_semi").select(
        "id", "n_chars", "key", F.sha2("plain", 256).alias("text_sha256"), F.col("plain").alias("chain"))
    members = rows.join(clashing, "key", "left_anti").withColumn("chain", F.lit("")).unionByName(chained)
    best = members.groupBy("key", "chain").agg(
        F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("id"))).alias("best"), F.count("*").alias("group_size"))
    return members.join(best, ["key", "chain"]).select(
        "id", "n_chars", "text_sha256", F.col("best.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns: one for each text, whatever the ids."""
    keyed = with_row_key(docs, id_col, text_col)
    keep = exact_groups(keyed, "key", "text").where("kept").select(F.col("id").alias("kept")).distinct()
    return one_row_per_key(keyed, keep)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each document's text, and how many share it."""
    groups = exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
