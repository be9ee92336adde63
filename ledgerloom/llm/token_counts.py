"""Token counts of documents in flat token files, by scanning for separators.

A flat file is token ids one after another, with an end-of-document id behind
each document and no index. Blocks of files are searched on their own; a
running count over the blocks of a file then numbers the documents and tells
where the one that a block starts in the middle of began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved

# Bytes searched at once.
BLOCK = 8 << 20


def document_tokens(files: DataFrame, separator: int, id_type: str = "<u2", block: int = BLOCK) -> DataFrame:
    """``path``, ``number`` (from 0), ``start`` and ``tokens`` of each document in files given as ``path`` and ``length``.

    ``start`` counts ids from the beginning of the file; the separator isn't
    counted as a token. Ids after the last separator form a document too. An
    empty file has none.
    """
    width = np.dtype(id_type).itemsize
    block -= block % width
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block).cast("long"))).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block, length - at), at), id_type)
                ends = np.flatnonzero(ids == separator) + at // width
                if at + block >= length and ids[-1] != separator:
                    ends = np.append(ends, length // width)
                # A block without a separator still needs its row, to be passed over.
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([at]), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["path", "at", "ends"])

    found = saved(blocks.repartition("path", "at").mapInArrow(run, "path string, at long, ends array<long>"), "separators")
    # Only one short row for each block takes part in the running count, however many documents a file has.
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.select("path", "at", F.size("ends").alias("documents"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    stitched = blocks.select(
        "path", "at", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("last"))

    def document(end: Column, i: Column) -> Column:
        start = F.when(i == 0, F.col("last")).otherwise(F.get("ends", i - 1)) + 1
        return F.struct((F.col("before") + i).cast("long").alias("number"), start.alias("start"), (end - start).alias("tokens"))

    return found.join(stitched, ["path", "at"]).select("path", F.explode(F.transform("ends", document)).alias("x")).select("path", "x.*")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of all files in a folder, without reading them."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
