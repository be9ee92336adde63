"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir

# Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows once as Parquet in the shared checkpoint folder and read them back.

    Later jobs, and retries after a lost executor, start from that copy.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters outside ``BLANKS``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as long columns ``a``, ``b``.

    Returns ``node`` and ``root`` (the smallest node of its component) for
    every node that has a link. Alternates the large-star and small-star
    steps until the links no longer change; each step only needs the minimum
    per node, which Spark combines before the shuffle, so a node with very
    many links stays one small row per task.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if state == seen or state[0] == 0:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(links.select("v", "v").distinct()))
        seen = state
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``text`` and ``doc`` (all columns of the row, whatever their names) of every row.

    Only rows with the same id and the same text share a key: ids may be
    missing or repeated, so they don't tell rows apart on their own. Keys are
    ordered by id, missing ones last.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("digest"))
    return docs.select(key.alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("doc"))


def one_row_per_key(keyed: DataFrame, keep: DataFrame) -> DataFrame:
    """The original rows of ``with_row_key`` whose key is in ``keep`` (distinct ``kept``), one for each key.

    Only keys that occur on several rows are shuffled with their texts.
    """
    twice = keyed.groupBy("key").count().where("count > 1").select(F.col("key").alias("again"))
    kept = keyed.select("key", "doc").join(keep, F.col("key").eqNullSafe(F.col("kept")), "left_semi")
    same = F.col("key").eqNullSafe(F.col("again"))
    return kept.join(twice, same, "left_anti").unionByName(kept.join(twice, same, "left_semi").dropDuplicates(["key"])).select("doc.*")
