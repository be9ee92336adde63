"""Exact search for the nearest vectors through vector-approximation files.

All vectors are written in blocks. Beside its exact vectors a block holds an
approximation: for each component the number of the cell that it falls in.
Queries are written in blocks as well and sent to every vector block. The
search scans the cells, which give an upper and a lower bound for each inner
product. Then it reads exact vectors, those with the greatest upper bound
first, until no vector left can be among the best. The best of all blocks
are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved

# Components in a block of vectors and in one of queries; a task holds one block of each.
BLOCK_VALUES, QUERY_VALUES = 1 << 23, 1 << 18
# Cells for each component; their numbers take one byte.
CELLS = 256
# Bounds computed at once.
BOUNDS = 1 << 22
# Steps to one unit of a component, and the largest number of steps: longer components count as that long.
SCALE, LONGEST = 256, 1 << 27
# Stands for a NULL id, which comes last.
NO_ID = 2 ** 63 - 1
_BLOCK = "block long, is_query boolean, size int, ids binary, rows binary, exact binary, cells binary, low binary, width binary"


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of the rows ``id``, ``vector``, ``is_query``: numbers of the rows, exact vectors and cells."""
    def packed(block: int, is_query: bool, ids: np.ndarray, rows: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
        low = exact.min(axis=0, initial=LONGEST)
        width = np.maximum(1, -(-(exact.max(axis=0, initial=-LONGEST) - low + 1) // CELLS))
        cells = b"" if is_query else ((exact - low) // width).astype(np.uint8).tobytes()
        values = [block, is_query, len(ids), ids.tobytes(), rows.tobytes(), exact.astype(np.int32).tobytes(), cells, low.tobytes(), width.tobytes()]
        return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema=schema)

    names = [field.split()[0] for field in _BLOCK.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.bool_(), pa.int32(), *[pa.binary()] * 6])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40  # rows are told apart by number, since ids may be repeated
        waiting: dict[bool, list[tuple[np.ndarray, ...]]] = {False: [], True: []}

        def block(is_query: bool) -> pa.RecordBatch:
            parts, waiting[is_query] = waiting[is_query], []
            dims = max(part[2].shape[1] for part in parts)
            exact = np.concatenate([np.pad(part[2], ((0, 0), (0, dims - part[2].shape[1]))) for part in parts])
            ids, rows = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
            return packed(int(rows[0]), is_query, ids, rows, exact)

        for batch in batches:
            vectors = batch.column(1)
            sizes = vectors.value_lengths().to_numpy()
            values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale).clip(-LONGEST, LONGEST).astype(np.int64)
            exact = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
            exact[np.arange(exact.shape[1]) < sizes[:, None]] = values
            ids, rows = batch.column(0).to_numpy(), first + np.arange(len(sizes))
            first += len(sizes)
            asked = batch.column(2).to_numpy(zero_copy_only=False)
            for is_query, among, values in ((False, np.arange(len(sizes)), BLOCK_VALUES), (True, np.flatnonzero(asked), QUERY_VALUES)):
                most = max(1, values // exact.shape[1])
                for at in range(0, len(among), most):
                    part = among[at:at + most]
                    if waiting[is_query] and sum(len(p[0]) for p in waiting[is_query]) + len(part) > most:
                        yield block(is_query)
                    waiting[is_query].append((ids[part], rows[part], exact[part]))
        for is_query in (False, True):
            if waiting[is_query]:
                yield block(is_query)

    return vectors.mapInArrow(run, _BLOCK)


class _Vectors:
    """A block of vectors with its approximation."""

    def __init__(self, block: dict):
        n = block["size"]
        self.ids, self.rows = (np.frombuffer(block[k], np.int64) for k in ("ids", "rows"))
        self.exact = np.frombuffer(block["exact"], np.int32).reshape(n, -1)
        low, self.width = (np.frombuffer(block[k], np.int64) for k in ("low", "width"))
        cells = np.frombuffer(block["cells"], np.uint8).reshape(n, -1)
        self.middle = (low + cells * self.width + (self.width - 1) / 2).astype(np.float32)
        self.longest = float(np.sqrt((self.middle.astype(np.float64) ** 2).sum(axis=1)).max(initial=0))

    def nearest(self, queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the best ``k`` rows other than its own."""
        dims = min(queries.shape[1], self.exact.shape[1])
        queries = queries[:, :dims].astype(np.int64)
        middle, exact = self.middle[:, :dims], self.exact[:, :dims]
        # Half a cell in every component, and what single precision may lose.
        slack = np.abs(queries) @ ((self.width[:dims] - 1) / 2)
        slack += np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * self.longest * (dims + 2) * 2.0 ** -23 + 1
        step = max(1, BOUNDS // max(1, len(exact)))
        for at in range(0, len(queries), step):
            scores = queries[at:at + step].astype(np.float32) @ middle.T
            for query, row, guess, off in zip(queries[at:at + step], rows[at:at + step], scores, slack[at:at + step]):
                # One more than k, since the query's own row may be among them.
                known = np.partition(guess, -k - 1)[-k - 1] if len(guess) > k else -np.inf
                likely = np.flatnonzero(guess >= known - 2 * off)
                likely = likely[self.rows[likely] != row]
                likely = likely[np.argsort(-guess[likely], kind="stable")]
                ids, found = np.empty(0, np.int64), np.empty(0, np.int64)
                for start in range(0, len(likely), 16 * k):
                    if len(found) == k and guess[likely[start]] + off < found[-1]:
                        break
                    read = likely[start:start + 16 * k]
                    ids, found = np.append(ids, self.ids[read]), np.append(found, exact[read] @ query)
                    best = np.lexsort((ids, -found))[:k]
                    ids, found = ids[best], found[best]
                yield ids, found


def nearest(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best rows for each query.

    ``is_query`` is a condition on the rows that are queries; each is compared
    with all rows but itself. The score is the inner product of the vectors in
    whole steps, ``scale`` to a unit, rounded down; of equal scores the smaller
    id comes first. Vectors that are NULL or hold NULL, infinite or undefined
    components take no part. Shorter vectors count as filled up with zeros.
    Repeated rows are rows of their own, a NULL id comes last. An empty table gives no
    rows; other columns are never read.
    """
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    asked = F.coalesce(F.expr(is_query), F.lit(False))
    rows = vectors.where(usable).select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), values.alias("vector"), asked.alias("asked"))
    blocks = saved(_blocks(rows, scale), "vector-blocks")
    numbers = [r.block for r in blocks.where("not is_query").select("block").collect()]  # one for each block of vectors
    every = F.array(*map(F.lit, range(len(numbers)))).cast("array<int>")
    own = F.array((F.array_position(F.array(*map(F.lit, sorted(numbers))), F.col("block")) - 1).cast("int"))
    dealt = blocks.withColumn("at", F.explode(F.when(F.col("is_query"), every).otherwise(own)))
    dealt = dealt.repartitionById(max(1, len(numbers)), F.col("at")).sortWithinPartitions("at", "is_query")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                if not block["is_query"]:
                    held = _Vectors(block)
                    continue
                ids, own = (np.frombuffer(block[c], np.int64) for c in ("ids", "rows"))
                found = list(held.nearest(np.frombuffer(block["exact"], np.int32).reshape(len(ids), -1), own, k))
                sizes = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, sizes)), pa.array(np.repeat(ids, sizes)), *(pa.array(np.concatenate([f[c] for f in found])) for c in (0, 1))],
                    ["row", "query_id", "id", "score"])

    best = dealt.mapInArrow(run, "row long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    ids = [F.nullif(c, F.lit(NO_ID)).alias(c) for c in ("query_id", "id")]
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(ids[0], "rank", ids[1], "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    found = nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0")
    return found.withColumnRenamed("id", "vec_id")
