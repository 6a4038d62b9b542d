"""Consecutive row numbers in a global order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the order keys; each partition
numbers its rows locally, and a table with one row per partition (its row
count) gives every partition its starting offset. That table is bounded by
the number of partitions, so joining it back is a small broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str], start: Column | int = 1, name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start + 1, ... following ``order`` (which should be
    unique, so that the numbering is deterministic)."""
    checkpoint_root(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * (1 << 33))
             # Stored once: range boundaries are sampled anew each time the rows are dealt out.
             .checkpoint())
    sizes = local.groupBy(F.col("_pid").alias("_p")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = local.join(F.broadcast(offsets.select("_p", "_offset")), F.col("_pid") == F.col("_p"))
    return joined.withColumn(name, start_col.cast("long") + F.col("_offset") + F.col("_local")) \
        .drop("_pid", "_local", "_p", "_offset")
