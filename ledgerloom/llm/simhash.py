"""Near-duplicate texts by SimHash, found through Golay-code keys.

Two 64-bit fingerprints are linked when they differ in at most three bits.
To find such pairs, a fingerprint is cut into four 16-bit segments: with three
wrong bits, one segment is free of errors. The other 48 bits form two halves,
one of which has at most one wrong bit. That half is decoded with the binary
Golay code, whose 2^12 codewords lie within three bits of every 23-bit word.
A word at distance three also gets the five codewords at distance four; then
any two words that differ in one bit share a codeword. The error-free segment
and the codeword make the key. Texts with equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import components, one_row_per_key, saved, with_row_key

SEED = 42
MAX_BITS = 3
# Shingles whose bits are counted at once.
BLOCK = 1 << 16
# Generator polynomial of the cyclic (23, 12) Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of all word shingles; a text without words has fingerprint 0.

    Only A-Z are lower-cased, and words are split at ASCII blanks.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


@cache
def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """(remainders, errors): the remainder of each 12-bit head, and for each
    11-bit syndrome the error patterns of the codewords a word is filed under,
    -1 where there is none."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    errors = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    weight = np.zeros(2048, np.int64)
    units = [remainder(1 << i) for i in range(23)]
    for size in range(5):
        for bits in combinations(range(23), size):
            s = 0
            for b in bits:
                s ^= units[b]
            if size < 4 or weight[s] == 3:
                errors[s, used[s]] = sum(1 << b for b in bits)
                used[s] += 1
                weight[s] = max(weight[s], size) if size < 4 else weight[s]
    return np.array([remainder(head << 11) for head in range(4096)], np.int64), errors


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, positions): the keys of uint64 fingerprints and which one each belongs to."""
    remainders, errors = golay_errors()
    quarters = [(prints >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    keys, positions = [], []
    for exact in range(4):
        a, b, c = (quarters[i] for i in range(4) if i != exact)
        rest = a | b << 16 | c << 32
        for half in range(2):
            word = rest >> (24 * half) & 0x7FFFFF
            patterns = errors[remainders[word >> 11] ^ word & 0x7FF]
            index = (word[:, None] ^ patterns) >> 11
            key = (exact * 2 + half) << 28 | quarters[exact][:, None] << 12 | index
            row, _ = np.nonzero(patterns >= 0)
            keys.append(key[patterns >= 0])
            positions.append(row)
    return np.concatenate(keys), np.concatenate(positions)


def forest(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[np.ndarray, np.uint64]]:
    """Components of more than one fingerprint among distinct ones, as (members, smallest).

    Each fingerprint that is reached is compared with those not yet reached,
    so a dense group takes few comparisons and never yields all its pairs.
    """
    left, found = np.sort(prints), []
    while len(left):
        root, left = left[0], left[1:]
        members, queue = [], [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                members.append(left[near])
                queue.extend(left[near])
                left = left[~near]
        if members:
            found.append((np.concatenate(members), root))
    return found


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        keys, at = golay_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at])], ["key", "print"])


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (key, cell); runs may span batches."""
    def links(columns: np.ndarray) -> pa.RecordBatch:
        cut = np.flatnonzero((columns[:2, 1:] != columns[:2, :-1]).any(axis=0)) + 1
        start, stop = np.r_[0, cut], np.r_[cut, columns.shape[1]]
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        pairs = start[stop - start == 2]
        x, y = columns[2, pairs], columns[2, pairs + 1]
        near = np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits
        a.append(x[near])
        b.append(y[near])
        large = stop - start > 2
        for i, j in zip(start[large], stop[large]):
            for members, root in forest(columns[2, i:j].view(np.uint64), max_bits):
                a.append(members.view(np.int64))
                b.append(np.full(len(members), root).view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        change = np.flatnonzero((new[:2] != new[:2, -1:]).any(axis=0))
        if len(change):
            whole = np.concatenate([*held, new[:, :change[-1] + 1]], axis=1)
            held = [new[:, change[-1] + 1:]]
            yield links(whole)
        elif held and (held[-1][:2, -1] != new[:2, 0]).any():
            yield links(np.concatenate(held, axis=1))
            held = [new]
        else:
            held.append(new)
    if held:
        yield links(np.concatenate(held, axis=1))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type.simpleString()}, print long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, cell: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct ``print`` values just as all pairs
    within ``max_bits`` (3 at most) would.

    A key with more than ``cell`` fingerprints is dealt into blocks, and each
    pair of blocks is a task's work of its own, so no task holds a whole key.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("keys find fingerprints that differ in at most 3 bits")
    keyed = prints.select("print").mapInArrow(_emit_keys, "key long, print long")
    large = saved(keyed.groupBy("key").count().where(F.col("count") > cell), "large-keys")
    blocks = F.coalesce(F.ceil(F.col("count") / cell), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    cells = keyed.join(large, "key", "left").withColumn("blocks", blocks).withColumn("own", own).select(
        "key", F.explode(F.expr("transform(sequence(0L, blocks - 1), x -> least(x, own) * blocks + greatest(x, own))")).alias("cell"), "print")
    return cells.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(
        lambda batches: _link(batches, max_bits), "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``print`` and ``component_id`` (the smallest id reachable over links) of every row.

    A NULL or blank text has fingerprint 0 and links like any other. Rows
    that repeat an id or a text are all returned. An empty table gives no
    rows; other columns are never read.
    """
    rows = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    first = saved(rows.groupBy("print").agg(F.min("id").alias("first")), "prints")
    roots = components(near_links(first, max_bits))
    member = first.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    lowest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "root").select("print", "component_id")
    return rows.join(named, "print").select("id", "print", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, with all columns."""
    keyed = with_row_key(docs, id_col, text_col)
    keep = near_groups(keyed, "key", "text").select(F.col("component_id").alias("kept")).distinct()
    return one_row_per_key(keyed, keep)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    groups = near_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
