"""Which apply links the curated jobs already hold, looked up by bucket.

The index has one row per curated job and is stored in a folder for each bucket of
its links' hashes. A batch reads only the buckets that its own links fall into,
and a row there is a link, not a whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 64


def link_index(jobs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(link, bucket) of each row; a NULL link is a link like any other."""
    return jobs.select(F.col("job_apply_link").alias("link"),
                       F.pmod(F.xxhash64("job_apply_link"), F.lit(buckets)).cast("int").alias("bucket"))


def unseen(firsts: DataFrame, index: DataFrame | None, buckets: int = BUCKETS) -> DataFrame:
    """Rows of ``firsts`` whose link the index lacks. At most ``buckets``
    numbers pass through the driver, to pick the folders to read."""
    if index is None:
        return firsts
    touched = [r["bucket"] for r in link_index(firsts, buckets).select("bucket").distinct().collect()]
    held = index.where(F.col("bucket").isin(touched)).select("link")
    return firsts.join(held, F.col("job_apply_link").eqNullSafe(F.col("link")), "left_anti")
