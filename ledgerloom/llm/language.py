"""Languages of mixed texts: proportions by expectation-maximisation.

A text is taken as a mixture of the languages' character n-gram models.
Expectation-maximisation estimates how much of the text each language wrote.
Then languages are dropped one by one, the smallest first, as long as the
penalised likelihood (that of the text less a price for each language kept)
gets better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hash buckets for trigrams of letters.
BUCKETS = 1 << 16
# Labelled texts to learn from, for each language.
FIT_ROWS = 3_000
# Code points taken at once.
BLOCK = 1 << 20
UNKNOWN = "und"


def grams(text: str | None) -> np.ndarray:
    """Counts by bucket of the trigrams of a text's letters; other characters count as one blank."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK].lower().encode("utf-32-le", "replace"), "<u4")
        kinds = _letters()
        letter = kinds[np.minimum(codes, len(kinds) - 1)]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        keep = np.ones(len(codes), bool)
        keep[1:] = letter[1:] | letter[:-1]  # runs of others shrink to one
        codes = np.concatenate([[np.uint64(32)], codes[keep], [np.uint64(32)]])
        hashed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA6B) + codes[2:] * np.uint64(0xC2B2AE35)) & np.uint64(0xFFFFFFFF)
        inner = codes[1:-1] != 32
        counts += np.bincount((hashed[inner] >> np.uint64(16)).astype(np.int64), minlength=BUCKETS)
    return counts


_KINDS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _KINDS:
        _KINDS.append(np.array([chr(c).isalpha() for c in range(0x32000)] + [False]))
    return _KINDS[0]


@dataclass
class Languages:
    names: list[str]
    likelihood: np.ndarray  # of each bucket (row) under each language (column)

    def proportions(self, text: str | None) -> dict[str, float]:
        """Share of the text's trigrams that each language wrote, only for the languages kept."""
        counts = grams(text)
        used = np.flatnonzero(counts)
        if not len(used) or not self.names:
            return {}
        n, p = counts[used], self.likelihood[used]

        def mixture(kept: list[int], shares: np.ndarray) -> tuple[np.ndarray, float]:
            own = p[:, kept]
            while True:
                total = own @ shares
                new = shares * (own.T @ (n / total)) / n.sum()
                moved = np.abs(new - shares).max()
                shares = new
                if moved < 1e-3:
                    break
            return shares, float(n @ np.log(own @ shares))

        kept = list(range(len(self.names)))
        shares, fit = mixture(kept, np.full(len(kept), 1 / len(kept)))
        price = 0.5 * np.log(n.sum() + 1)
        while len(kept) > 1:
            least = int(shares.argmin())
            fewer = kept[:least] + kept[least + 1:]
            rest = np.delete(shares, least)
            trial, trial_fit = mixture(fewer, (rest + 1e-6) / (rest + 1e-6).sum())
            if trial_fit + price < fit:
                break
            kept, shares, fit = fewer, trial, trial_fit
        return {self.names[k]: float(s) for k, s in zip(kept, shares)}


def learn(texts: DataFrame, most: int = FIT_ROWS) -> Languages:
    """Trigram models from columns ``id``, ``text`` and ``lang``.

    About ``most`` texts of each language are read, chosen by a hash of
    their id. Rows with a NULL language are left out.
    """
    known = texts.where(F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count().withColumn("part", F.least(F.lit(1_000_000), F.lit(most * 1_000_000) / F.col("count")))
    picked = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                counts = grams(text)
                total[lang] = total.get(lang, 0) + counts / max(counts.sum(), 1)  # a long text counts like any other
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    rows = picked.select("text", "lang").mapInArrow(run, "lang string, bucket long, n double")
    found = rows.groupBy("lang", "bucket").agg(F.round(F.sum("n"), 9).alias("n")).collect()  # BUCKETS rows a language at most
    names = sorted({r.lang for r in found})
    weights = np.full((BUCKETS, len(names)), 1e-4)
    place = {name: i for i, name in enumerate(names)}
    for r in found:
        weights[r.bucket, place[r.lang]] += r.n
    return Languages(names, weights / weights.sum(axis=0) if names else weights)


def languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` (its share) and ``shares`` (of all languages kept) of every row.

    A text that is NULL or has no letter gets ``und`` and score 0. Repeated
    rows are judged one by one. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.proportions(t) for t in batch.column(1).to_pylist()]
            best = [max(f.items(), key=lambda x: x[1]) if f else (UNKNOWN, 0.0) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([b[0] for b in best], pa.string()), pa.array([min(1.0, b[1]) for b in best], pa.float64()),
                pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))], ["id", "lang_pred", "score", "shares"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, shares map<string,double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    model = learn(docs.where(~held).select(F.col("doc_id").alias("id"), "text", "lang"))
    return languages(docs, model).withColumnRenamed("id", "doc_id").withColumn("held_out", held).select(
        "doc_id", "held_out", "lang_pred", "score", "shares")
