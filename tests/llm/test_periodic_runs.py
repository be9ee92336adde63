"""Runs of repeated words against a search of all periods; all texts are made up."""

import random
import re

import numpy as np

from ledgerloom.llm.periodic_runs import runs, text_runs


def searched(words):
    """Every stretch of six words or more with at least four periods, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 50))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 8)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "x"
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(7)
    for _ in range(1500):
        words = made_up(rng)
        found = runs(np.array([ord(w) for w in words], np.int64))
        assert [tuple(r) for r in found.tolist()] == searched(words)


def test_texts_lose_only_repeats(spark):
    rng = random.Random(8)
    texts = [" \n".join(made_up(rng)) for _ in range(300)]
    texts += [None, "", " \t ", "a\x1fb " * 9, "ha " * 30_000 + "end", "one two three " * 5, *["la la la la la la"] * 3]
    rows = [(i % 290 or None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((str(r.id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in text_runs(docs).collect())
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = [(0, 30_000, 1)] if len(words) > 10_000 else searched(words)
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        expected.append((str(i), len(words), found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(expected)
    assert text_runs(docs.limit(0)).collect() == []
