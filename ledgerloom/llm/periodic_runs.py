"""Stretches of texts that repeat the same words over and over, and the texts without the repeats.

Each task sorts all suffixes of a group of texts (by words) and takes the
length that neighbours in this order have in common. Two boundaries of equal
or lower depth close an interval of suffixes that share that many words. If
two of them lie exactly as many words apart as they share, the shared words
stand there twice in a row and the run ends with them. Only the suffixes on the
smaller side of a boundary are tried, by looking up the places of those that
many words before and after them. Rotating such a square to the left as long
as the words agree gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Words whose suffixes are sorted at once; a longer text is sorted on its own.
GROUP_WORDS = 1 << 18
# Suffixes tried at once.
TRIED = 1 << 21
# A run repeats its period at least so often and has at least so many words.
REPEATS, SHORTEST = 4, 6


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions by the symbols that follow them, and group numbers for each power of two.

    Two positions have the same number at level k only if the next 2^k symbols agree.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.diff(symbols[order], prepend=-1) != 0
    which = np.cumsum(new) - 1
    rank = np.full(n + 1, -1)
    rank[order] = np.flatnonzero(new)[which]
    levels = [rank.astype(np.int32)]
    tied = np.flatnonzero(np.bincount(which)[which] > 1) if n else which
    step = 1
    while len(tied):
        at = order[tied]
        key = rank[at] * (n + 1) + rank[at + step] + 1
        by = np.argsort(key, kind="stable")
        at = order[tied] = at[by]
        new = np.diff(key[by], prepend=-1) != 0
        which = np.cumsum(new) - 1
        rank[at] = tied[np.flatnonzero(new)][which]
        levels.append(rank.astype(np.int32))
        tied = tied[np.bincount(which)[which] > 1]
        step *= 2
    return order, levels


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols agree from positions ``a`` < ``b`` or ``b`` < ``a`` on, or before both."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        if backwards:
            x, y = a - total - (1 << k), b - total - (1 << k)
            same = (np.minimum(x, y) >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)])
        else:
            same = levels[k][a + total] == levels[k][b + total]
        total[same] += 1 << k
    return total


def intervals(boundaries: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary the last lower one before it and the next one after it that isn't higher.

    ``boundaries`` are those with a depth, ascending; all others have none.
    """
    left, right = [0] * len(depth), [0] * len(depth)
    at, values = boundaries.tolist(), depth.tolist()
    stack: list[int] = []
    base = after = 0
    for k, (r, d) in enumerate(zip(at, values)):
        if r != after:
            for j in stack:
                right[j] = after
            stack, base = [], r - 1
        while stack and values[stack[-1]] >= d:
            right[stack.pop()] = r
        left[k] = at[stack[-1]] if stack else base
        stack.append(k)
        after = r + 1
    for j in stack:
        right[j] = after
    return np.array(left, np.int64), np.array(right, np.int64)


def runs(symbols: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and smallest period (columns) of all runs, by start, then period."""
    order, levels = suffix_order(symbols)
    n, place = len(order), levels[-1]
    near = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    depth = common(levels, order[near - 1], order[near])
    left, right = intervals(near, depth)
    smaller = near - left <= right - near
    first, size = np.where(smaller, left, near), np.where(smaller, near - left, right - near)
    other, until = np.where(smaller, near, left), np.where(smaller, right, near)
    ends = np.cumsum(size)
    squares, at = [np.empty((2, 0), np.int64)], 0
    while at < len(near):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TRIED, side="right")))
        size_, before = size[at:stop], np.cumsum(size[at:stop]) - size[at:stop]
        boundary = np.repeat(np.arange(at, stop), size_)
        suffix = order[first[boundary] + np.arange(len(boundary)) - np.repeat(before, size_)]
        period = depth[boundary]
        for shift in (period, -period):
            to = suffix + shift
            found = np.where((to >= 0) & (to < n), place[np.clip(to, 0, n - 1)], -1)
            twice = (found >= other[boundary]) & (found < until[boundary])
            squares.append(np.stack([np.minimum(suffix, to)[twice], period[twice]]))
        at = stop
    start, period = np.concatenate(squares, axis=1)
    end = start + 2 * period
    start = start - common(levels, start, start + period, backwards=True)
    kept = end - start >= np.maximum(shortest, repeats * period)
    start, end, period = start[kept], end[kept], period[kept]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # Multiples of a period give the same stretch again.
    single = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    found = np.stack([start, end - start, period], axis=1)[single]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``runs`` (start, length and period in words) and ``collapsed`` of every row.

    A run is a stretch of words with a smallest period that occurs four times
    or more, of six words or more, as long as it can be. ``collapsed`` joins by
    one blank the words that no run repeats: of each run its first period
    stays. Words are separated by ASCII white space. NULL counts as an empty
    text, which has no runs; rows are judged one by one, repeated ones too. An
    empty table gives no rows; other columns are never read.
    """
    def solved(ids: list[pa.Array], texts: list[list[bytes]]) -> pa.RecordBatch:
        first = np.cumsum([0] + [len(words) for words in texts])
        words = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode()
        symbols = words.indices.to_numpy().astype(np.int64)
        symbols += np.repeat(np.arange(len(texts)), np.diff(first)) * len(words.dictionary)  # no two texts share a symbol
        found = runs(symbols)
        of = np.searchsorted(first, found[:, 0], side="right") - 1
        change = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        repeated = np.cumsum(change) > 0
        collapsed = list(texts)
        for k in np.unique(of):
            gone = repeated[first[k]:first[k + 1]].tolist()
            collapsed[k] = [w for w, dropped in zip(texts[k], gone) if not dropped]
        offsets = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
        columns = [pa.array(found[:, 0] - first[of]), pa.array(found[:, 1]), pa.array(found[:, 2])]
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays(ids), pa.array(np.diff(first)),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
            pa.array([b" ".join(words) for words in collapsed], pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").split()
                if texts and size + len(words) > GROUP_WORDS:
                    yield solved(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(batch.column(0).slice(i, 1))
                texts.append(words)
                size += len(words)
            if texts:
                yield solved(ids, texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
