"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same number of times, often not a
whole one: 0.7 copies, or 1.3. The whole part is taken; the rest is a
probability. Pairs of documents of a source then trade words: one gains what
the other loses, at random but fairly, until one of them has a whole number.
So the words taken stay as they were, up to one document in the end. Cells of
a source trade on their own first; what each leaves open meets in larger cells,
and at last in one for each source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved, with_row_key, word_count

WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the input, and the most copies of a source.
TOTAL, MOST = 1.5, 2.0
# Cells of a source at each level of the reduction tree.
LEVELS = (4096, 64, 1)
SURE = 1e-9


def source_targets(rows: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words from columns ``source`` and ``size``.

    Sources take the weights in turn, by code point with NULL last. None gets
    more than ``most`` times its own words; the others share what that frees.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Ranks over all tasks: the rank in a range of sources plus the sources in earlier ranges.
    ranged = saved(sizes.repartitionByRange(F.col("source").isNull(), "source").withColumn("part", F.spark_partition_id()), "sources")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").isNull(), "source")) - 1 + F.col("before")
    turn = F.pmod(rank, F.lit(len(weights))).cast("int")
    weighed = saved(ranged.join(parts, "part").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight")), "sources")
    wanted = total * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # a higher level can only fill more sources
        capped = F.col("source_size") * most <= F.col("weight") * level
        taken, free, count = weighed.agg(
            F.sum(F.when(capped, F.col("source_size") * most)), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))).first()
        if count == full or not free:
            break
        full, level = count, (wanted - (taken or 0)) / free
    target = F.when(F.lit(not free), F.col("source_size") * most).otherwise(F.least(F.col("source_size") * most, F.col("weight") * level))
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def trade(size: int, p: float, other_size: int, other: float, luck: float) -> tuple[float, float]:
    """New probabilities of two documents, one of them 0 or 1; their expected words together stay."""
    up = min(size * (1 - p), other_size * other)
    down = min(size * p, other_size * (1 - other))
    words = up if luck * (up + down) < down else -down
    p, other = p + words / size, other - words / other_size
    return tuple(0.0 if x < SURE else 1.0 if x > 1 - SURE else x for x in (p, other))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the rows of each (source, cell) trade one after another; rows come sorted by cell."""
    held, cell, schema = None, None, None
    for batch in batches:
        schema, done = batch.schema, []
        for row in batch.to_pylist():
            if held and (row["source"], row["cell"]) != cell:
                done.append(held)
                held = None
            cell = row["source"], row["cell"]
            if not 0 < row["p"] < 1:
                done.append(row)
            elif held is None:
                held = row
            else:
                held["p"], row["p"] = trade(held["size"], held["p"], row["size"], row["p"], row["luck"])
                first, second = (held, row) if held["p"] in (0, 1) else (row, held)
                done.append(first)
                held = second
                if held["p"] in (0, 1):
                    done.append(held)
                    held = None
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if held:
        yield pa.RecordBatch.from_pylist([held], schema=schema)


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST, seed: int = 11,
           drawn_by: Sequence[str] = ("id",)) -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every row.

    A size is a number of words; a NULL text has none, and rows without words
    get no copies. Rows that repeat an id count on their own. The same rows
    give the same copies on every run; ``drawn_by`` are the expressions of
    ``id`` that their luck depends on.
    """
    names = [F.expr(e) for e in drawn_by]
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    targets = source_targets(rows, weights, total, most).withColumnRenamed("source", "_source")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("share", share)
    state = open_rows.withColumn("whole", F.floor(F.col("share") + SURE).cast("long")).withColumn(
        "p", F.greatest(F.lit(0.0), F.col("share") - F.col("whole"))).drop("share")
    settled = None
    for level, cells in enumerate(LEVELS):
        luck = F.pmod(F.xxhash64(*names, F.lit(seed + level)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        cell = F.pmod(F.pmod(F.xxhash64(*names, F.lit(seed)), F.lit(LEVELS[0])), F.lit(cells))
        dealt = state.drop("cell", "luck").withColumns({"cell": cell.cast("long"), "luck": luck})
        dealt = dealt.repartition("source", "cell").sortWithinPartitions("source", "cell", F.desc("size"), "id")
        after = saved(dealt.mapInArrow(_settle, dealt.schema), "mixing")
        closed = after.where("p in (0, 1)")
        settled = closed if settled is None else settled.unionByName(closed)
        state = after.where("p not in (0, 1)")
    last = state.withColumn("p", (F.col("luck") < F.col("p")).cast("double"))  # one row of each source at most
    return settled.unionByName(last).select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p")).cast("long").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """Each row as often as the mix takes it, with all its columns; rows with the same id and text share one decision."""
    keyed = with_row_key(docs, id_col, text_col).withColumn("source", F.col(f"doc.`{source_col}`"))
    # Where the id is missing, the text decides; hashes pass over NULL.
    drawn_by = ("id.id", "if(id.unnamed, id.digest, NULL)")
    found = copies(keyed, "key", "text", "source", drawn_by=drawn_by, **options).where("copies > 0")
    taken = found.groupBy(F.col("id").alias("taken")).agg(F.max("copies").cast("int").alias("copies"))
    repeated = keyed.join(taken, F.col("key").eqNullSafe(F.col("taken")))
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    found = copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
