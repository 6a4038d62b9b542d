"""Streaming flatten of landed response pages.

Pages land in a folder as they are fetched, possibly more than once and in
different batches. Each micro-batch keeps pages not seen in earlier epochs
(by page_id), flattens the good ones into postings and routes the rest to a
quarantine output with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RESPONSE_PAGES
from ..sources import pages as P
from .epochs import EpochStore, run_persisted

POSTINGS, QUARANTINE, SEEN = "postings", "quarantine", "seen_pages"


def flatten_batch(store: EpochStore, requests: DataFrame, batch: DataFrame, epoch: int) -> None:
    pages = P.distinct_pages(batch)
    seen = store.read(SEEN, before=epoch)
    if seen is not None:
        pages = pages.join(seen.select("page_id").distinct(), "page_id", "left_anti")
    classified = P.classify_pages(pages, requests)
    store.write(POSTINGS, epoch, P.flatten_postings(classified))
    store.write(QUARANTINE, epoch, P.quarantine(classified))
    store.write(SEEN, epoch, pages.select("page_id"))


def start(spark: SparkSession, landing_dir: str, requests: DataFrame, store_root: str, checkpoint: str,
          files_per_batch: int = 1):
    store = EpochStore(spark, store_root)
    stream = (spark.readStream.schema(RESPONSE_PAGES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, epoch: run_persisted(flatten_batch, df, epoch, store, requests))
            .trigger(availableNow=True).start())


def postings(spark: SparkSession, store_root: str) -> DataFrame | None:
    out = EpochStore(spark, store_root).read(POSTINGS)
    return None if out is None else out.drop("epoch")


def quarantined(spark: SparkSession, store_root: str) -> DataFrame | None:
    out = EpochStore(spark, store_root).read(QUARANTINE)
    return None if out is None else out.drop("epoch")

