"""Changes written as parts of a table's newest version."""

import os
import random
from ledgerloom.sources import store as stores
from ledgerloom.sources.store import TableStore


def bytes_under(path):
    return sum(os.path.getsize(f"{folder}/{name}") for folder, _, names in os.walk(path) for name in names)


def test_changes_replace_keys_like_a_rewritten_table(spark, workdir, monkeypatch):
    monkeypatch.setattr(stores, "MOST_PARTS", 3)
    rng = random.Random(1)
    store = TableStore(spark, workdir)
    rows = [(i % 40, f"base {i}") for i in range(60)] + [(None, "unnamed")]
    store.write("t", spark.createDataFrame(rows, "id int, v string"))
    for step in range(8):
        batch = [(rng.choice([None, *range(50)]), f"{step} {i}") for i in range(rng.randrange(6))]
        key = "" if step % 3 == 2 else "id"
        if key:
            rows = [r for r in rows if r[0] is None or r[0] not in {b[0] for b in batch}]
        rows += batch
        store.change("t", spark.createDataFrame(batch, "id int, v string"), key)
        assert sorted(map(tuple, store.read("t").collect()), key=str) == sorted(rows, key=str)
    assert len(store.versions("t")) > 1 and len(store.parts("t")) <= 3
