"""k-means in several dimensions on rows that stay in Spark.

Seeds come from a summary: the rows are counted by the cells of a grid that is
as fine as a bounded number of cells allows. Many random starts on these
cells cost little, and the best one is settled on the rows themselves,
with one aggregation for each step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells that the seeds are chosen from, and random starts on them.
CELLS, STARTS = 20_000, 200


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    return reduce(lambda a, b: a + b, ((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)))


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest centre; of equally near ones the first."""
    distances = F.array(*(squared_distance(columns, centre) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _cells(points: DataFrame, columns: Sequence[str], least: int) -> np.ndarray:
    """Number of rows (first column) and mean of the cells of the finest grid with at most ``CELLS`` of them."""
    def counted(size: float) -> np.ndarray:
        cells = points.groupBy(*(F.floor(F.col(c) / size).alias(f"_{c}") for c in columns)).agg(
            F.count("*").cast("double").alias("n"), *(F.avg(c).alias(c) for c in columns)).select("n", *columns)
        return np.array([tuple(r) for r in cells.limit(CELLS + 1).collect()]).reshape(-1, len(columns) + 1)

    size = 1 / 256
    while len(rows := counted(size)) > CELLS:
        size *= 2
    while len(rows) < least:  # distinct rows share a cell
        size /= 1024
        rows = counted(size)
    return rows[np.lexsort(rows.T)]


def _seeds(cells: np.ndarray, k: int) -> np.ndarray:
    """Centres of the best of many starts on the cells; each start draws its centres far from one another."""
    n, x = cells[:, 0], cells[:, 1:]
    rng = np.random.default_rng(0)
    best, least = x[:k], np.inf
    for _ in range(STARTS):
        centres = x[[rng.choice(len(x), p=n / n.sum())]]
        while len(centres) < k:
            far = n * ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=far / far.sum())]])
        cost = np.inf
        while True:
            distances = ((x[:, None] - centres) ** 2).sum(axis=2)
            own = distances.argmin(axis=1)
            now = float((n * distances.min(axis=1)).sum())
            if not now < cost * (1 - 1e-9):
                break
            cost = now
            weight = np.bincount(own, n, k)
            sums = np.stack([np.bincount(own, n * column, k) for column in x.T], axis=1)
            centres = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1)[:, None], centres)
        if cost < least:
            best, least = centres, cost
    return best


def kmeans(points: DataFrame, columns: Sequence[str], k: int) -> list[list[float]]:
    """Centres of k clusters, or of as many as there are distinct rows if that is fewer.

    Ends when no row changes its cluster, so each centre is the mean of the rows
    nearest to it. ``points`` is read once for each step: write it first. Columns
    hold numbers of about the same spread, without NULLs.
    """
    k = points.select(*columns).distinct().limit(k).count()
    if not k:
        return []
    centres = _seeds(_cells(points, columns, k), k).tolist()
    before, cost = centres, float("inf")
    while True:
        own = nearest_centre(columns, centres)
        rows = points.withColumns({"_own": own, "_moved": own != nearest_centre(columns, before)})
        far = F.array_min(F.array(*(squared_distance(columns, centre) for centre in centres)))
        found = rows.groupBy("_own").agg(
            *(F.avg(c).alias(c) for c in columns), F.count_if("_moved").alias("_moves"), F.sum(far).alias("_cost"), F.max_by(F.array(*columns), far).alias("_far"), F.max(far).alias("_off")).collect()
        now = sum(r["_cost"] for r in found)
        means = {r["_own"]: [r[c] for c in columns] for r in found}
        # A cluster that lost all its rows starts again at the row farthest from its centre.
        outlier = max(found, key=lambda r: r["_off"])["_far"]
        if len(means) == k and before is not centres and (not sum(r["_moves"] for r in found) or now >= cost):
            return [means[i] for i in range(k)]
        before, cost = centres, now
        centres = [means.get(i, outlier) for i in range(k)]
