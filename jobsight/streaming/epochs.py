"""Per-epoch outputs for ``foreachBatch`` jobs.

Every micro-batch writes its results into folders keyed by its epoch id,
replacing only that epoch. Structured Streaming replays an unfinished epoch
with the same id after a restart, so a replay overwrites its own earlier
attempt instead of adding to it, and progress itself lives in the query's
checkpoint. Readers of "earlier batches" exclude the current epoch, so a
replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists


class EpochStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, epoch: int, df: DataFrame) -> None:
        """Replace epoch ``epoch`` of output ``name`` with ``df``."""
        (df.withColumn("epoch", F.lit(epoch).cast("long"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("epoch").parquet(self.path(name)))

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """All epochs of ``name`` (only those below ``before`` if given), or
        None when no rows were written yet."""
        # Dynamic overwrite leaves a folder without any epoch for an empty result.
        if not path_exists(self.spark, f"{self.path(name)}/epoch=*"):
            return None
        df = self.spark.read.parquet(self.path(name))
        if before is not None:
            df = df.where(F.col("epoch") < before)
        return df


def run_persisted(handler, batch: DataFrame, epoch: int, *args) -> None:
    """Call ``handler(*args, batch, epoch)`` with the micro-batch persisted,
    since handlers read it more than once; release it afterwards."""
    batch.persist()
    try:
        handler(*args, batch, epoch)
    finally:
        batch.unpersist()
