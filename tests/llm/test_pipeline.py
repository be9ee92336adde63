"""The stages on small made-up documents, and what the models may learn from."""

import random
import zlib

from pyspark.sql import functions as F
from ledgerloom.llm import language, toxicity
from tests.conftest import write_tables


def documents(rng):
    """Clean texts with two insults, exact copies and near copies among them; the texts are made up."""
    texts = [" ".join(f"word{rng.randrange(3000)}" for _ in range(700 if i == 2 else 80)) for i in range(60)]
    toxic = [f"you idiot {' '.join(f'word{rng.randrange(3000)}' for _ in range(6))}" for _ in range(12)]
    copies = [texts[0].replace(" ", "  "), texts[1], texts[1]]
    near = [texts[2] + " end"]
    return texts, toxic, copies, near


def test_held_out_labels_teach_nothing(spark, workdir):
    texts, toxic, *_ = documents(random.Random(4))
    every = [*texts, *toxic * 3]
    held = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(every))]
    docs = spark.createDataFrame([(i, t, "fr" if i % 3 else "de", "x") for i, t in enumerate(every)], "doc_id long, text string, lang string, source string")
    found = []
    for flipped in (False, True):
        labels = [(i, int(t in toxic) ^ (flipped and out)) for i, (t, out) in enumerate(zip(every, held))]
        root = write_tables(spark, f"{workdir}/{flipped}", {"documents": docs, "labels": spark.createDataFrame(labels, "doc_id long, toxic int")})
        found.append(sorted(map(tuple, toxicity.toxic_documents(spark, root).collect())))
    assert found[0] == found[1] and [r[1] for r in found[0]] == held
    assert all(predicted == (score >= 0.5) == (every[i] in toxic) for i, _, score, predicted in found[0])

    held = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(every))]
    languages = []
    for other in ("lang", "'it'"):
        out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
        root = write_tables(spark, f"{workdir}/{len(other)}", {"documents": docs.withColumn("lang", F.when(out, F.expr(other)).otherwise(F.col("lang")))})
        languages.append(sorted((r.doc_id, r.held_out, r.lang_pred, r.score) for r in language.document_languages(spark, root).collect()))
    assert languages[0] == languages[1] and [r[1] for r in languages[0]] == held
