"""Sightings per posting week from the raw stream, with late rows dropped
behind a watermark and counted.

Event time is the parsed posting time. A batch's watermark is the largest
event time of all earlier batches minus ``delay``; rows before it are late.
On-time rows count into their week; late rows are counted and also written
to a side output for inspection.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_instant, week_start
from ..schemas import RAW_JOBS
from .epochs import EpochStore, run_persisted

WEEKS, LATE_ROWS = "weekly_counts", "late_rows"

DEFAULT_DELAY = timedelta(days=14)


def count_batch(store: EpochStore, delay: timedelta, batch: DataFrame, epoch: int) -> None:
    events = batch.select("*", parse_instant("posted_date").alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    # Each epoch's weekly rows also carry their largest event time, so the
    # watermark (the largest over all earlier epochs) needs no separate state.
    earlier = store.read(WEEKS, before=epoch)
    mark = None
    if earlier is not None:
        top = earlier.agg(F.max("batch_max_event")).first()[0]
        if top is not None:
            mark = top - delay
    late = F.lit(False) if mark is None else F.col("event_time") < F.lit(mark)
    flagged = events.withColumn("late", late).cache()
    weeks = flagged.groupBy(week_start("event_time").alias("week_start")).agg(
        F.count_if(~F.col("late")).alias("sightings"), F.count_if(F.col("late")).alias("late_rows"),
        F.max("event_time").alias("batch_max_event"))
    store.write(WEEKS, epoch, weeks)
    store.write(LATE_ROWS, epoch, flagged.where(F.col("late")).drop("late"))
    flagged.unpersist()


def start(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
          delay: timedelta = DEFAULT_DELAY):
    store = EpochStore(spark, store_root)
    stream = spark.readStream.schema(RAW_JOBS).option("maxFilesPerTrigger", 1).parquet(source_dir)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, epoch: run_persisted(count_batch, df, epoch, store, delay))
            .trigger(availableNow=True).start())


def weekly(spark: SparkSession, store_root: str) -> DataFrame | None:
    weeks = EpochStore(spark, store_root).read(WEEKS)
    if weeks is None:
        return None
    return weeks.groupBy("week_start").agg(F.sum("sightings").cast("long").alias("sightings"),
                                           F.sum("late_rows").cast("long").alias("late_rows"))


STREAM_WEEKLY_POSTINGS_SQL = """
WITH ev AS (
    SELECT CAST(created_at AS DATE) AS load_date,
           try_strptime(posted_date, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) AS t
    FROM raw_jobs
), loads AS (
    SELECT load_date, max(t) AS top FROM ev GROUP BY load_date
), marks AS (
    SELECT load_date, max(top) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 14 DAY AS mark FROM loads
)
SELECT CAST(date_trunc('week', ev.t) AS DATE) AS week_start,
       count(*) FILTER (WHERE m.mark IS NULL OR ev.t >= m.mark) AS sightings,
       count(*) FILTER (WHERE m.mark IS NOT NULL AND ev.t < m.mark) AS late_rows
FROM ev JOIN marks m USING (load_date) WHERE ev.t IS NOT NULL GROUP BY 1
"""
