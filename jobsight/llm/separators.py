"""Documents in flat token files that have no index.

A token file is a long run of token ids in which one id ends each document. It
is read in blocks. Each block is searched for that id in one go; then running
sums over the blocks of a file, of their lengths and their documents, say where
each document begins and which it is, also where it spans blocks. A block comes
down to one small row for this, however long the file is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_ends(blocks: DataFrame, separator: int, token_type: str) -> DataFrame:
    """(file, block, n_tokens, ends): the length of each block and where the
    separators stand in it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b or b"", dtype=token_type) for b in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array([len(t) for t in found], pa.int64()),
                 pa.array([np.flatnonzero(t == separator) for t in found], pa.list_(pa.int64()))],
                ["file", "block", "n_tokens", "ends"])

    return blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "tokens").mapInArrow(
        search, "file string, block long, n_tokens long, ends array<long>")


def scan_documents(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """(file, document, start, n_tokens, closed, block, nth) for every document
    in ``blocks`` (file, block, tokens).

    ``document`` counts from 0 in each file, ``start`` is the first token's
    place in the file, and ``n_tokens`` leaves the separator out. ``block`` and
    ``nth`` say which separator ends it. Tokens after a file's last separator
    are a document that isn't ``closed``. Separators in a row enclose empty
    documents. Null and empty blocks hold no tokens. Blocks of a file are taken
    in the order of ``block``, which must not repeat.
    """
    # The blocks themselves are read once; these rows are small.
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (block_ends(blocks, separator, token_type)
              .withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
              .withColumn("earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
              .withColumn("last", F.col("offset") + F.element_at("ends", -1) + 1)
              .withColumn("open_from", F.coalesce(F.max(F.when(F.size("ends") > 0, F.col("last"))).over(before), F.lit(0)))
              .withColumn("final", F.lead("block").over(order).isNull()))
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda e: e + F.col("offset") + 1))
    stops = F.concat(F.transform("ends", lambda e: e + F.col("offset")),
                     F.when(F.col("final"), F.array(F.col("offset") + F.col("n_tokens"))).otherwise(F.array()))
    found = placed.select("file", "block", "earlier", F.size("ends").alias("closed_here"),
                          F.posexplode_outer(F.arrays_zip(starts.alias("start"), stops.alias("stop"))).alias("nth", "d"))
    closed = F.col("nth") < F.col("closed_here")
    return (found.where(F.col("d.stop").isNotNull() & (closed | (F.col("d.stop") > F.col("d.start"))))
            .select("file", (F.col("earlier") + F.col("nth")).alias("document"), F.col("d.start").alias("start"),
                    (F.col("d.stop") - F.col("d.start")).alias("n_tokens"), closed.alias("closed"), "block", "nth"))
