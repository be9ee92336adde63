"""Exact and near copies, checked against brute force on small made-up rows."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import exact_dedup, mixing, simhash, toxicity
from ledgerloom.llm.shared import components

SCHEMA = "doc_id long, text string, id string"


def _exact_expected(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(plain.encode()).hexdigest())
                  for plain, g in groups.items() for _, i in g)


ROWS = [(1, "a b c", "x"), (2, "ab c", "x"), (3, "a\tb\u000bc  ", "y"), (4, None, None), (5, "", "z"), (6, " \n", "z"),
        (7, "café", "q"), (8, "café", "q"), (9, " ", "q"), (10, "w " * 50_000, "q"), (11, "w" * 50_000, "q")]


def test_exact_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for key in (F.xxhash64, lambda c: F.length(c).cast("long")):  # the second makes different texts collide
        got = exact_dedup.exact_groups(docs, key=key).select("id", "keep_id", "group_size", "kept", "text_sha256")
        assert sorted(map(tuple, got.collect())) == _exact_expected(ROWS)


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    sizes = [r["count"] for r in exact_dedup.with_buckets(keys, capacity=100, bits=2).groupBy("bucket").count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 100 and len(sizes) < 130


def test_drop_copies_keeps_one_row_with_its_columns(spark):
    docs = spark.createDataFrame([*ROWS, ROWS[2], ROWS[6]], SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 8, 9, 10]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for flips in range(4):
        other = base.copy()
        for _ in range(flips):
            other ^= np.uint64(1) << rng.integers(0, 64, len(base), dtype=np.uint64)
        ka, pa_ = simhash.golay_keys(base)
        kb, pb = simhash.golay_keys(other)
        shared = set(zip(ka.tolist(), pa_.tolist())) & set(zip(kb.tolist(), pb.tolist()))
        assert len({p for _, p in shared}) == len(base)


def test_fingerprint_is_the_majority_of_shingle_bits():
    import xxhash
    text = "The  quick brown\tfox Jumps ÉtÉ over the quick brown fox"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("one two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def _brute_components(prints):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p in prints:
            low = min(label[q] for q in prints if (p ^ q).bit_count() <= 3)
            changed |= low < label[p]
            label[p] = low
    return label


def test_near_links_connect_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = set()
    for centre in rng.integers(0, 2**63, 6, dtype=np.uint64).tolist():
        at = centre
        for _ in range(40):  # chains of small steps, some too far apart to link
            for b in rng.integers(0, 64, rng.integers(1, 6)).tolist():
                at ^= 1 << b
            prints.add(at)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    expected = _brute_components(prints)
    for cell in (20_000, 5):
        rows = components(simhash.near_links(frame, cell=cell)).collect()
        root = {r.node % 2**64: r.root for r in rows}
        groups, wanted = {}, {}
        for p in prints:
            groups.setdefault(root.get(p, p), set()).add(p)
            wanted.setdefault(expected[p], set()).add(p)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_near_groups_handle_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, long, "a"), (3, long + " end", "b"), (9, None, None), (8, "", "c"), (7, "other text here now", "d"), (7, "other text here now", "d")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.id, r.component_id) for r in simhash.near_groups(docs).select("id", "component_id").collect())
    assert got == [(3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [3, 7, 8]
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in components(edges).collect()} == {0}


def test_missing_and_repeated_ids_lose_no_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 10**6, 30)) for _ in range(60)]
    rows = [((None, 7, i)[i % 3], t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:6], (None, " " + texts[3], "x")], SCHEMA)
    longest = sorted([" " + t if i == 3 else t for i, t in enumerate(texts)])
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == longest
    near = simhash.drop_near_copies(docs)
    assert near.columns == docs.columns and sorted(r.text.strip() for r in near.collect()) == sorted(texts)

    insults = docs.withColumn("text", F.when(F.col("text") == texts[0], "idiot").when(F.col("text") == texts[1], "idiot").otherwise(F.col("text")))
    term = toxicity.terms("idiot")
    model = toxicity.FactorizationMachine(term, -5.0, np.array([10.0]), np.zeros((1, 2)))
    assert sorted(r.text for r in toxicity.drop_toxic(insults, model).collect()) == sorted(r.text for r in insults.where("text <> 'idiot'").collect())

    sourced = spark.createDataFrame([(None, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    taken = mixing.copies(sourced).agg(F.sum("copies")).first()[0]
    assert abs(mixing.mix(sourced).count() - taken) <= 2
