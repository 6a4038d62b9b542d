"""Numbering rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def number_within(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each ``group``, in ``order``.

    Rows are sorted over all tasks, so a group may fill many of them, and so may
    rows that are equal in ``order``. Each task counts its rows of a group, and
    the counts of the tasks before it tell where its numbers begin. Null is a
    group like any other. The numbered rows are stored once in the checkpoint
    folder, since a second sort could deal them out differently.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    keys = [*group, *order, "_tie"]
    dealt = (rows.withColumn("_tie", F.monotonically_increasing_id())
             .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
             .sortWithinPartitions(*keys)
             .withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
             .drop("_tie").checkpoint())
    counts = dealt.groupBy("_task", *group).agg(F.min("_row").alias("_first"), F.count("_row").alias("_count"))
    before = F.sum("_count").over(Window.partitionBy(*group).orderBy("_task")) - F.col("_count")
    starts = counts.select(F.col("_task").alias("_t"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           (before - F.col("_first")).alias("_shift"))
    same = F.col("_task") == F.col("_t")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return dealt.join(starts, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(name))
