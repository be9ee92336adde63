"""Packing documents into training sequences by bin completion.

How many sequences are needed depends only on how many pieces there are of
each length, and there are no more lengths than a sequence has tokens. So the
search for good fillings works on that short table, and one filling serves
as many sequences as the pieces allow. It starts from the best-fit solution,
which only a better one replaces. Spark then ranks the pieces of each
length and places them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved
from ledgerloom.llm.tokens import default_tokenizer, encode

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Fillings tried after the first descent, if no solution is proven best; None for all.
EFFORT: int | None = 3000
# Steps in the search for one sequence's fillings; None for all.
STEPS: int | None = 3000

Filling = tuple[int, ...]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences have each, if every piece, longest first, goes where it leaves the least room.

    Pieces of one length fill sequences alike, so whole groups of them are placed at once.
    """
    groups: dict[int, list[tuple[Filling, int]]] = {}  # by the room left

    def place(filling: Filling, room: int, times: int, n: int, left: int) -> int:
        """Fill ``times`` sequences with as many pieces of length ``n`` as fit; returns the pieces left."""
        each = room // n
        full, rest = divmod(min(left, times * each), each)
        for k, number in ((each, full), (rest, int(rest > 0)), (0, times - full - int(rest > 0))):
            if number:
                groups.setdefault(room - k * n, []).append((filling + (n,) * k, number))
        return left - full * each - rest

    for n, left in sorted(counts.items(), reverse=True):
        for room in sorted(r for r in groups if r >= n):
            if not left:
                break
            for filling, times in groups.pop(room):
                if left:
                    left = place(filling, room, times, n, left)
                else:
                    groups.setdefault(room, []).append((filling, times))
        if left:
            place((), capacity, -(-left // (capacity // n)), n, left)
    return [found for group in groups.values() for found in group]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can do with less than.

    For each limit: pieces over half a sequence need one each; those that
    leave room for pieces from the limit on can take them in, and what doesn't fit needs more.
    """
    number = np.zeros(capacity + 1, np.int64)
    for n, c in counts.items():
        number[n] = c
    pieces, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (number, number * np.arange(capacity + 1)))
    half, limit = capacity // 2, np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[half + 1]
    between = slice(half + 1, None)
    room = capacity * (pieces[capacity - limit + 1] - pieces[between][0]) - (tokens[capacity - limit + 1] - tokens[between][0])
    small = tokens[half + 1] - tokens[limit]
    return int(large + np.maximum(0, -(-(small - room) // capacity)).max())


def fillings(gap: int, counts: dict[int, int], most_steps: int | None = STEPS) -> Iterator[Filling]:
    """Undominated sets of pieces for a gap, full ones as soon as they are found, the others by waste.

    With a limit on the steps, at least 32 of the others are kept, and the search may end early.

    A set is dominated if another piece still fits beside it, or if one piece
    fills the gap alone. A branch is cut when all that is left can't bring
    the waste down to that of the worst set worth keeping.
    """
    if counts.get(gap):
        yield (gap,)
        return
    lengths = sorted((n for n, c in counts.items() if c and n <= gap), reverse=True)
    if not lengths:
        yield ()
        return
    tail = [0] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        tail[i] = tail[i + 1] + lengths[i] * min(counts[lengths[i]], gap // lengths[i])
    partial: list[tuple[int, Filling]] = []
    allowed, steps = gap, 0
    stack: list[tuple[int, int, Filling]] = [(0, gap, ())]
    while stack and (most_steps is None or steps < most_steps):
        steps += 1
        i, left, chosen = stack.pop()
        while i < len(lengths) and lengths[i] > left:
            i += 1
        if left == 0:
            yield chosen
        elif i == len(lengths):
            if left <= allowed and not any(n <= left and counts[n] > chosen.count(n) for n in lengths[::-1][:1] + lengths):
                partial.append((left, chosen))
                if most_steps is not None and len(partial) >= 64:
                    partial = sorted(partial, key=lambda p: (p[0], len(p[1])))[:32]
                    allowed = partial[-1][0]
        elif left - tail[i] <= allowed:
            n = lengths[i]
            for k in range(min(counts[n], left // n) + 1):  # most copies of the longest first
                stack.append((i + 1, left - k * n, chosen + (n,) * k))
    yield from (c for _, c in sorted(partial, key=lambda p: (p[0], len(p[1]))))
    if stack and not partial:
        best, left = [], gap
        for n in lengths:
            k = min(counts[n], left // n)
            best += [n] * k
            left -= k * n
        yield tuple(best)


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, effort: int | None = EFFORT,
                  steps: int | None = STEPS) -> tuple[list[tuple[Filling, int]], int]:
    """Fillings and how many sequences have each, for pieces given as {length: number}, and the least number possible.

    The best-fit solution is the first incumbent. Then, depth first, the longest
    piece left gets company; branches that can't beat the incumbent by
    their lower bound are cut. The search ends with a proven best solution or
    after ``effort`` more fillings.
    """
    counts = {n: c for n, c in counts.items() if c}
    bound = least_sequences(counts, capacity)
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    path: list[tuple[Filling, int]] = []
    used, left, extra, down = 0, sum(n * c for n, c in counts.items()), 0, True

    def options() -> Iterator[tuple[Filling, int]]:
        longest = max(n for n, c in counts.items() if c)
        counts[longest] -= 1
        available = dict(counts)
        counts[longest] += 1
        single = []
        for rest in fillings(capacity - longest, available, steps):
            filling = (longest, *rest)
            times = min(counts[n] // filling.count(n) for n in set(filling))
            yield filling, times
            if times > 1:
                single.append((filling, 1))
        yield from single

    stack = [options()] if fewest > bound else []
    while stack:
        step = next(stack[-1], None)
        extra += not down
        if step is None or effort is not None and extra > effort:
            stack.pop()
            if path:
                filling, times = path.pop()
                used, left = used - times, left + sum(filling) * times
                for n in filling:
                    counts[n] += times
            continue
        filling, times = step
        if used + times + max(0, -(-(left - sum(filling) * times) // capacity)) >= fewest:
            down = False
            continue
        path.append(step)
        used, left = used + times, left - sum(filling) * times
        for n in filling:
            counts[n] -= times
        if left == 0:
            best, fewest, down = list(path), used, False
            if used == bound:
                break
            stack.append(iter(()))
        else:
            stack.append(options())
    return best, bound


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that the token ids of only a few documents are held at once."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def document_ids(texts: Iterable[str | None], tokenizer: str) -> Iterator[np.ndarray]:
    """Token ids and the end-of-document id of each text; a text that follows itself, as copies in a mix do, is encoded once."""
    last, ids = None, np.array([END_OF_DOCUMENT], "<u4")
    for text in texts:
        if text != last:
            last, ids = text, np.append(encode(text, tokenizer, added=True), END_OF_DOCUMENT).astype("<u4")
        yield ids


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's pieces, and ``ids`` if asked for.

    A document is its token ids and the end-of-document id. A longer one than
    ``capacity`` is cut so that only its first piece may be shorter. ``ids``
    are little-endian numbers of four bytes each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, found = [], []
            for i, ids in enumerate(document_ids(batch.column(1).to_pylist(), tokenizer)):
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    raw = ids[start:end].tobytes()
                    row.append(i)
                    found.append((piece, start, end - start, zlib.crc32(raw), *[raw] * with_ids))
            columns = [pa.array(c, k) for c, k in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *columns], names)

    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
         effort: int | None = EFFORT, steps: int | None = STEPS, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` beside the columns of ``pieces``.

    ``copy`` numbers the pieces that are alike in id, place and tokens, from 0.
    ``least_sequences`` is a number of sequences that no packing can do with
    less than. ``effort`` and ``steps`` limit the search for a better packing than
    best-fit; with None for both it ends only with the best.

    A NULL or empty text is just the end-of-document id. Rows that repeat an
    id are packed each on their own. An empty table gives no rows.
    """
    cut = saved(pieces(docs, id_col, text_col, tokenizer or default_tokenizer(), capacity, with_ids), "pieces")
    counts = {r.length: r["count"] for r in cut.groupBy("length").count().collect()}  # capacity rows at most
    slots: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = dict.fromkeys(counts, 0)
    sequence = 0
    fillings_found, bound = complete_bins(counts, capacity, effort, steps)
    for filling, times in fillings_found:
        offset = 0
        for length in filling:
            slots.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    places = cut.sparkSession.sparkContext.broadcast({n: np.array(s, np.int64).T for n, s in slots.items()})

    # The rank of a piece among those of its length: its rank in a shard plus the pieces in earlier shards.
    # That sum comes as a row of its own ahead of the shard's pieces, so they are shuffled and sorted once, and none is held back.
    shards = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = cut.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    before = sharded.groupBy("length", "shard").count().select("length", "shard", F.coalesce(earlier, F.lit(0)).alias("before"))
    ordered = sharded.unionByName(before, allowMissingColumns=True).repartition("length", "shard").sortWithinPartitions(
        "length", "shard", F.col("before").isNull(), "id", "piece", "ids_crc32", "start")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, copy, last = 0, 0, None
        for batch in slices(batches):
            found = []
            for others, *piece in zip(*(batch.column(c).to_pylist() for c in ("before", "id", "piece", "ids_crc32"))):
                if others is not None:
                    rank, last = others, None
                    continue
                copy = copy + 1 if piece == last else 0
                found.append((rank, copy))
                rank, last = rank + 1, piece
            if not found:
                continue
            batch = batch.filter(batch.column("before").is_null())
            ranks, copies = np.array(found, np.int64).T
            lengths = batch.column("length").to_numpy()
            at = np.empty((2, len(ranks)), np.int64)
            for n in np.unique(lengths):
                here = lengths == n
                first, base, offset = places.value[int(n)]
                slot = np.searchsorted(first, ranks[here], side="right") - 1
                at[:, here] = base[slot] + ranks[here] - first[slot], offset[slot]
            columns = [batch.column(c) for c in names[:5]]
            if with_ids:
                ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<i4")
                columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(ids)))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(copies, pa.int32()), *map(pa.array, at)], names)

    names = [*cut.columns, "copy", "sequence_id", "offset"]
    fields = ", ".join(f"{f.name} {'array<int>' if f.name == 'ids' else f.dataType.simpleString()}" for f in cut.schema)
    return ordered.mapInArrow(place, f"{fields}, copy int, sequence_id long, offset long").withColumn("least_sequences", F.lit(bound).cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of all documents, one row for each piece."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
