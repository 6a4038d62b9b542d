"""Incremental refresh: fold each new batch of raw sightings into the curated
jobs and skills tables, giving the same tables as a full rebuild.

A link's first sighting wins for ever, so batches must arrive in id order; one
that doesn't stops the stream. Each batch adds the first row of every link that no
earlier batch holds, with its skills, and commits both tables with a note of the
batch. A batch that is replayed after a restart finds its note and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.refresh import JOBS, SKILLS, fold_in
from ..schemas import RAW_COLUMNS, RAW_JOBS
from ..sources.warehouse import Change, Warehouse
from .epochs import run_persisted


def fold_batch(warehouse: Warehouse, terms: DataFrame, batch: DataFrame, epoch: int) -> None:
    if warehouse.is_done(f"batch {epoch}"):
        return
    change = Change(warehouse)
    ids = batch.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    if ids["low"] is not None:
        before = change.read("highest_id")
        done = before.first()["id"] if before is not None else None
        if done is not None and ids["low"] <= done:
            raise ValueError(f"batch {epoch} holds id {ids['low']}, not above {done} already processed")
        fold_in(change, batch, terms)
        change.replace("highest_id", batch.sparkSession.createDataFrame([(ids["high"],)], "id long"))
    change.commit(f"batch {epoch}")


def start(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str, terms: DataFrame,
          files_per_batch: int = 1):
    """Start the refresh over Parquet files landing in ``source_dir``; each
    trigger takes ``files_per_batch`` new files. ``terms`` is the skill
    dictionary. Returns the running query."""
    warehouse = Warehouse(spark, store_root)
    stream = (spark.readStream.schema(RAW_JOBS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, epoch: run_persisted(fold_batch, df, epoch, warehouse, terms))
            .trigger(availableNow=True).start())


def curated_tables(spark: SparkSession, store_root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """transformed_jobs and job_skills as last committed."""
    warehouse = Warehouse(spark, store_root)
    jobs = warehouse.read(JOBS)
    return jobs.select(*RAW_COLUMNS) if jobs is not None else None, warehouse.read(SKILLS)
