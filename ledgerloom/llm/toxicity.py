"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each term;
the dot product of two vectors is the weight of the pair. So it can learn that
an insult and a mention of a group together count for more than their sum.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled rows to fit on; more labels are thinned by a hash of their id.
FIT_ROWS = 12_000
WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct lower-case words."""
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in set(WORDS.findall((text or "").lower()))), np.uint32))


@dataclass
class FactorizationMachine:
    known: np.ndarray      # sorted hashes of the terms with weights
    bias: float
    weights: np.ndarray
    vectors: np.ndarray    # one row for each known term

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the known ones among the given hashes."""
        at = np.searchsorted(self.known, hashes)
        at[at == len(self.known)] = 0
        return at[self.known[at] == hashes] if len(self.known) else at[:0]

    def score(self, hashes: np.ndarray) -> float:
        at = self.rows(hashes)
        v = self.vectors[at]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def telling_terms(samples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms worth a weight.

    These are terms whose rows have other labels than chance explains, given
    how many terms are tried, and common terms, which may matter in pairs.
    """
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return np.empty(0, np.uint32)
    known, seen = np.unique(np.concatenate(samples), return_counts=True)
    hit = np.zeros(len(known))
    positive, count = np.unique(np.concatenate([s for s, y in zip(samples, labels) if y]), return_counts=True)
    hit[np.searchsorted(known, positive)] = count
    miss = seen - hit
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 2 * (np.where(hit > 0, hit * np.log(hit / (seen * share)), 0) + np.where(miss > 0, miss * np.log(miss / (seen * (1 - share))), 0))
    return known[(gain > 2 * np.log(len(known))) | (seen >= max(50, 0.05 * len(samples)))]


def fit(samples: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 30,
        rate: float = 0.2, decay: float = 1e-3, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches with per-weight step sizes.

    Without rows of both labels, the model returns the share of label 1 for every text.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    known = telling_terms(samples, labels)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(known, float(np.log(share / (1 - share))), np.zeros(len(known)), rng.normal(0, 0.01, (len(known), factors)))
    if not len(known):
        return model
    rows = [model.rows(s) for s in samples]
    w, v = model.weights, model.vectors
    sum_w, sum_v, sum_b = np.full(len(w), 1e-2), np.full(v.shape, 1e-2), 1e-2
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            at = np.concatenate([rows[i] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            own = v[at]
            total = np.stack([np.bincount(doc, own[:, f], len(batch)) for f in range(factors)], axis=1)
            square = np.bincount(doc, (own ** 2).sum(axis=1), len(batch))
            z = model.bias + np.bincount(doc, w[at], len(batch)) + 0.5 * ((total ** 2).sum(axis=1) - square)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
            used, back = np.unique(at, return_inverse=True)
            g = np.bincount(back, error[doc], len(used)) + decay * w[used] / len(batch)
            pair = error[doc][:, None] * (total[doc] - own)
            gv = np.stack([np.bincount(back, pair[:, f], len(used)) for f in range(factors)], axis=1) + decay * v[used]
            sum_w[used] += g ** 2
            sum_v[used] += gv ** 2
            sum_b += error.sum() ** 2
            w[used] -= rate * g / np.sqrt(sum_w[used])
            v[used] -= rate * gv / np.sqrt(sum_v[used]) / 4
            model.bias -= rate * error.sum() / np.sqrt(sum_b)
    return model


def fit_labelled(rows: DataFrame, most: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on columns ``id``, ``text`` and ``label`` (0 or 1), on about ``most`` rows at most."""
    count = rows.count()
    part = min(1.0, most / max(count, 1))
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(part * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([terms(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary()), batch.column(2)], ["id", "terms", "label"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = picked.select("id", "text", F.col("label").cast("int").alias("label")).mapInArrow(
        run, f"id {id_type}, terms binary, label int").collect()
    found.sort(key=lambda r: (str(r.id), r.terms))  # the same model whatever the order of tasks
    return fit([np.frombuffer(r.terms, np.uint32) for r in found], np.array([r.label for r in found], float))


def scores(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row, repeated ones too.

    A NULL text scores as an empty one. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as many terms as FIT_ROWS documents hold at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([machine.score(terms(t)) for t in batch.column(1).to_pylist()], pa.float64())], ["id", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double")


def _fold(id_col: Column, folds: int) -> Column:
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def learned(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model from all labels but those of the held-out fifth of the ids."""
    given = labels.where(F.col("toxic").isNotNull() & (_fold(F.col("doc_id"), 5) != 0)).select("doc_id", F.col("toxic").alias("label"))
    return fit_labelled(docs.select("doc_id", "text").join(given, "doc_id").select(F.col("doc_id").alias("id"), "text", "label"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from part of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = scores(docs, learned(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return found.select(F.col("id").alias("doc_id"), (_fold(F.col("id"), 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows that score under the threshold, with all their columns.

    Each row is judged by its own text, repeated ones too; NULL counts as an
    empty text. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            yield batch.filter(pa.array([machine.score(terms(t)) < threshold for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
