"""Document fingerprints that tell how many paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph, cut at the
ends of its sentences, is hashed into one cell of each of three rows. A cell
holds a count, the combined digests and the combined check digests. Cells of
two versions are subtracted, which cancels what they share. A cell left with
one digest gives it away; taking it out of its other cells opens further ones.

The fingerprint that is written has a few cells. To compare two versions, both
get tables sized by their numbers of pieces, and pairs whose difference stays
hidden are tried again with larger tables. Everything runs in Spark's own
functions; the cells of a pair stay in the task that holds its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved

# Cells in each of the three rows of a written fingerprint.
CELLS = 4
# Pieces with more characters are cut: after one word in PICKED, and after MOST_WORDS at the latest.
LONG, PICKED, MOST_WORDS = 100, 12, 6
# Ranges of ids for each shuffle partition: the tables of a range's texts should fit a task's memory.
RANGES = 6
# Steps of taking single digests out of a table, one row of cells after another.
STEPS = 9


def shorter(piece: Column) -> Column:
    """Parts of a piece that ends nowhere for long: cut after words that their hash picks, or else after some words.

    So a text without sentences has several pieces too, and an edit changes few of them.
    """
    def ended(word: Column, i: Column) -> Column:
        last = (F.pmod(F.xxhash64(F.trim(word)), F.lit(PICKED)) == 0) | (i % MOST_WORDS == MOST_WORDS - 1)
        return F.concat(word, F.when(last, "\n").otherwise(""))

    words = F.regexp_extract_all(piece, F.lit(r"\S{1,16}\s*|\s+"), F.lit(0))
    return F.regexp_extract_all(F.array_join(F.transform(words, ended), ""), F.lit(r"[^\n]+"), F.lit(0))


def digests(text: Column) -> Column:
    """Distinct digests of a text's pieces: lines, cut at the ends of sentences, and parts of long ones."""
    pieces = F.regexp_extract_all(text, F.lit(r"[^\n.!?]+[.!?]*"), F.lit(0))
    pieces = F.flatten(F.transform(pieces, lambda p: F.when(F.length(p) <= LONG, F.array(p)).otherwise(shorter(p))))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(F.trim(p))))


def cell(digest: Column, row: int, cells: Column) -> Column:
    """The place of a digest in a row of a table whose rows have ``cells`` cells."""
    return F.pmod(F.xxhash64(digest, F.lit(row)), cells) + cells * row


def fingerprint(found: Column) -> Column:
    """The fixed small table of an array of digests as text: count and combined digest of each cell."""
    def fill(row: int, at: int) -> Column:
        inside = F.filter(found, lambda d: F.shiftrightunsigned(d, 2 * row).bitwiseAND(F.lit(CELLS - 1)) == at)
        return F.concat(F.hex(F.size(inside)), F.lit("."), F.hex(F.aggregate(inside, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d))))
    return F.lower(F.concat_ws(",", *(fill(row, at) for row in range(3) for at in range(CELLS))))


def differences(rows: DataFrame, scale: int) -> DataFrame:
    """``info``, and how many digests ``a`` doesn't share with ``e`` and with ``b``: ``edited``, ``next``.

    ``hidden`` counts the cells that stay undecided; if it isn't 0, the numbers
    are too low. Rows with the same ``at`` have to be in one task already.
    """
    def signed(pair: int, n: int, found: str, other: str) -> Column:
        cells = (F.size("a") + F.size(other)).cast("long") * scale + 16
        return F.transform(found, lambda d: F.struct(
            F.lit(pair).alias("pair"), cells.alias("cells"), F.lit(n).cast("long").alias("n"), d.alias("key")))

    own = F.array(F.struct(F.lit(-1).alias("pair"), F.lit(1).cast("long").alias("cells"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("key")))
    each = rows.select("at", "rank", "info", F.explode(F.concat(
        signed(0, 1, "a", "e"), signed(0, -1, "e", "e"), signed(1, 1, "a", "b"), signed(1, -1, "b", "b"), own)).alias("x"))
    each = each.select("at", "rank", F.when(F.col("x.pair") == -1, F.col("info")).alias("info"), "x.*")
    places = F.array(*(cell(F.col("key"), row, F.col("cells")) for row in range(3)))
    table = each.withColumn("cell", F.explode(F.when(F.col("pair") == -1, F.array(F.lit(-1).cast("long"))).otherwise(places)))
    table = table.withColumn("check", F.xxhash64("key"))
    group = ["at", "rank", "info", "pair", "cells", "cell"]
    sums = [F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check")]
    table = table.groupBy(*group).agg(*sums)
    for step in range(STEPS):
        row = step % 3
        # A single digest leaves its cell: it is taken from its two other cells and counted in cell -1.
        single = (F.abs("n") == 1) & (F.col("check") == F.xxhash64("key")) & (F.col("cell") >= 0) & (F.floor(F.col("cell") / F.col("cells")) == row)
        others = [F.struct(cell(F.col("key"), r, F.col("cells")).alias("cell"), (-F.col("n")).alias("n"), "key", "check") for r in range(3) if r != row]
        zero = F.lit(0).cast("long")
        counted = F.struct(F.lit(-1).cast("long").alias("cell"), F.lit(1).cast("long").alias("n"), zero.alias("key"), zero.alias("check"))
        left = F.explode(F.when(single, F.array(*others, counted)).otherwise(F.array(F.struct("cell", "n", "key", "check"))))
        table = table.where("n <> 0 or key <> 0").select(*group[:-1], left.alias("x")).select(*group[:-1], "x.*").groupBy(*group).agg(*sums)

    def total(pair: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("pair") == pair) & (F.col("cell") == -1), F.col("n"))), F.lit(0))

    hidden = F.count(F.when((F.col("cell") >= 0) & ((F.col("n") != 0) | (F.col("key") != 0)), 1))
    return table.groupBy("at", "rank").agg(
        F.first("info", ignorenulls=True).alias("info"), total(0).alias("edited"), total(1).alias("next"), hidden.alias("hidden"))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, ``next_id`` and ``next`` (the following row's text), by ascending id.

    ``at`` and ``rank`` number the rows; those with the same ``at`` are in one task.

    The last row's next is the first. Ids are dealt into ranges, and the first
    row of each range is also sent to the range before, so texts are shuffled
    once and no task sorts them all.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges + 100)).first()[0] or []
    bounds = F.array(*(F.lit(c) for c in sorted(set(cuts)))) if cuts else F.array(F.lit(0))
    ranged = rows.withColumn("range", F.size(F.filter(bounds, lambda c: c <= F.col("id"))))
    least = F.min(F.struct(F.col("id").isNotNull(), "id"))
    starts = ranged.groupBy("range").agg(least["id"].alias("first"))
    order = Window.orderBy("range")  # as many rows as ranges
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    starts = starts.select(F.col("range").alias("_range"), "first", before.alias("before"))
    sent = ranged.join(F.broadcast(starts), (F.col("range") == F.col("_range")) & F.col("id").eqNullSafe(F.col("first")), "left")
    places = F.array_compact(F.array(F.struct(F.lit(0).alias("copy"), F.col("range").alias("at")), F.when(
        F.col("before").isNotNull(), F.struct(F.lit(1).alias("copy"), F.col("before").alias("at")))))
    # By number, so that each task gets one range; hashed numbers would leave some tasks several.
    dealt = sent.select("id", "text", F.explode(places).alias("place")).select("id", "text", "place.*").repartitionById(ranges, F.col("at"))
    order = Window.partitionBy("at").orderBy("copy", "id", "text")
    follower = F.lead(F.struct("id", "text")).over(order)
    found = dealt.withColumns({"follower": follower, "rank": F.row_number().over(order)}).where("copy = 0")
    return found.select("at", "rank", "id", "text", F.col("follower.id").alias("next_id"), F.col("follower.text").alias("next"))


def _attempt(rows: DataFrame, scale: int) -> DataFrame:
    """Results for rows of ``with_next``, with ``hidden`` above 0 where the tables were too small."""
    half = "int(floor(length(text) / 2))"
    edited = F.expr(f"concat(substring(text, 1, length(text) - {half}), substring(next, 1, {half}))")
    found = rows.withColumn("edited", edited).select(
        "at", "rank", "id", "next_id", F.xxhash64("text").alias("mark"), F.xxhash64("next").alias("next_mark"), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), digests(F.col("text")).alias("a"), digests(F.col("edited")).alias("e"), digests(F.col("next")).alias("b"))
    info = F.struct("id", "next_id", "mark", "next_mark", "n_chars", "edited_sha256", fingerprint(F.col("a")).alias("fingerprint"),
                    fingerprint(F.col("e")).alias("edited_fingerprint"), *(F.size(c).alias(f"n_{c}") for c in "aeb"))
    compared = differences(found.select("at", "rank", info.alias("info"), "a", "e", "b"), scale)

    def likeness(other: str, differing: str) -> Column:
        pieces = F.col("n_a") + F.col(other)
        return F.when(pieces == 0, 1.0).otherwise((pieces - F.col(differing)) / (pieces + F.col(differing)))

    return compared.select("info.*", "edited", "next", "hidden").withColumns(
        {"near_edited": likeness("n_e", "edited"), "near_next": likeness("n_b", "next")}).drop("n_a", "n_e", "n_b", "edited", "next")


def compared(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scale: int = 2) -> DataFrame:
    """Each text's fingerprint beside those of an edited version and of the next text.

    In the edited version the last half of the code points is replaced by the
    first as many of the next text. Likeness is the share of the two texts'
    pieces that both have, 1 for two texts without any. NULL counts as an
    empty text; rows that repeat an id follow one another. An empty table
    gives no rows.
    """
    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    found = saved(_attempt(with_next(docs, id_col, text_col), scale), "sketches")
    done = found.where("hidden = 0").select(*columns)
    # Written on its own, so that Spark knows how few rows it has and need not shuffle the texts to find theirs.
    hidden = saved(found.where("hidden > 0").select("id", "next_id", "mark", "next_mark"), "hidden")
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("_mark", F.xxhash64("text"))
    while not hidden.isEmpty():
        scale *= 4
        pairs = hidden.withColumn("rank", F.monotonically_increasing_id())
        for name, key, mark in (("text", "id", "mark"), ("next", "next_id", "next_mark")):
            one = texts.join(hidden, F.col("_id").eqNullSafe(F.col(key)) & (F.col("_mark") == F.col(mark)), "left_semi").dropDuplicates(["_id", "_mark"])
            one = one.select("_id", "_mark", F.col("text").alias(name))
            pairs = pairs.join(one, F.col("_id").eqNullSafe(F.col(key)) & (F.col("_mark") == F.col(mark))).drop("_id", "_mark")
        found = saved(_attempt(pairs.withColumn("at", F.xxhash64("rank")), scale), "sketches")
        done = done.unionByName(found.where("hidden = 0").select(*columns))
        hidden = saved(found.where("hidden > 0").select("id", "next_id", "mark", "next_mark"), "hidden")
    return done


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited version and to the next document."""
    return compared(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
