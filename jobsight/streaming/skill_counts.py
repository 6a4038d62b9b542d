"""Running skill-demand counts over a stream of raw sightings.

Only a link's first sighting counts: each micro-batch keeps the first row of every
link that no earlier batch holds, tags it, and commits its counts by skill
together with the links. The running totals are the sum over batches. A replayed
batch finds itself committed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import FULL_RULES, keep_first, normalise
from ..operators.links import link_index, unseen
from ..operators.skills import extract_skills, unnest
from ..plans.curated import CURATED_SQL
from ..schemas import RAW_COLUMNS, RAW_JOBS
from ..sources.warehouse import Change, Warehouse
from .epochs import run_persisted

LINKS, COUNTS = "links", "skill_counts"


def count_batch(warehouse: Warehouse, terms: DataFrame, batch: DataFrame, epoch: int) -> None:
    if warehouse.is_done(f"batch {epoch}"):
        return
    change = Change(warehouse)
    firsts = keep_first(batch.select(*RAW_COLUMNS), ["job_apply_link"])
    new = unseen(firsts, change.read(LINKS))
    tagged = extract_skills(normalise(new, FULL_RULES), terms)
    change.append(COUNTS, unnest(tagged, "skills_found", "skill").groupBy("skill").agg(F.count(F.lit(1)).alias("job_count")))
    change.append(LINKS, link_index(new), ["bucket"])
    change.commit(f"batch {epoch}")


def start(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str, terms: DataFrame,
          files_per_batch: int = 1):
    warehouse = Warehouse(spark, store_root)
    stream = (spark.readStream.schema(RAW_JOBS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, epoch: run_persisted(count_batch, df, epoch, warehouse, terms))
            .trigger(availableNow=True).start())


def totals(spark: SparkSession, store_root: str) -> DataFrame | None:
    counts = Warehouse(spark, store_root).read(COUNTS)
    if counts is None:
        return None
    return counts.groupBy("skill").agg(F.sum("job_count").cast("long").alias("job_count"))


STREAM_SKILL_COUNTS_SQL = CURATED_SQL + """
SELECT skill, count(*) AS job_count FROM skills GROUP BY skill
"""
