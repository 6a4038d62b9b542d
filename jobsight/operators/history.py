"""The posting history: batch statistics, first/last sightings per link and
change versions per link, each kept current by merging new batches.

Links are heavily skewed (a generic portal link carries a tenth of all rows,
the NULL link more), so nothing here gathers all rows of a link into one
task: aggregations combine map-side, and the ordered scan that numbers
versions works inside fixed-width id buckets of a link and stitches the
buckets together through a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tracked columns of a posting: a change in any of them starts a new version.
TRACKED = ["job_title", "company_name", "job_description", "job_employment_type",
           "job_city", "job_country", "posted_date"]

# Width of the id buckets in which rows of one link are ordered locally. A
# (link, bucket) group never holds more than this many rows.
BUCKET_WIDTH = 1 << 20


def run_date(col: str = "created_at") -> Column:
    return F.to_date(F.col(col))


def new_links_per_batch(raw: DataFrame) -> DataFrame:
    """Per load date: sightings, distinct links and links first seen then.

    One scan: rows are first counted per (load date, link), a table with at
    most one row per link and load, so the window that finds each link's
    first load is bounded by the number of loads even for a hot link."""
    per_day_link = (raw.groupBy(run_date().alias("run_date"), "job_apply_link")
                    .agg(F.count(F.lit(1)).alias("n")))
    first = F.min("run_date").over(Window.partitionBy("job_apply_link"))
    marked = per_day_link.withColumn("_first", F.when(F.col("job_apply_link").isNotNull(), first))
    return (marked.groupBy("run_date")
            .agg(F.sum("n").cast("long").alias("sightings"),
                 F.count("job_apply_link").alias("distinct_links"),
                 F.count_if(F.col("run_date") == F.col("_first")).alias("new_links"))
            .orderBy("run_date"))


# ---- lifetime ------------------------------------------------------------------

def lifetime_of(rows: DataFrame) -> DataFrame:
    """Per non-NULL link: first and last load time, sightings and the load
    dates, of which there is one a week at most."""
    return (rows.where(F.col("job_apply_link").isNotNull())
            .groupBy("job_apply_link")
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("sightings"), F.collect_set(run_date()).alias("dates")))


def merge_lifetime(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch of raw rows to the lifetime table. Batches may come in any
    order, each once."""
    new = lifetime_of(batch)
    if state is None:
        return new
    return (state.unionByName(new).groupBy("job_apply_link")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("sightings").alias("sightings"),
                 F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates")))


# ---- versions ------------------------------------------------------------------

VERSION_COLUMNS = ["job_apply_link", "version", "first_id", "sightings", "valid_from", "valid_to"]


def _tracked(cols: Sequence[str]) -> Column:
    """SHA-256 digest of the columns' values. Each value follows its length and
    NULL has a sign of its own, so rows agree only if all their values do."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def number_versions(rows: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Split each link's rows, in id order, into runs of unchanged tracked
    values (NULL equal to NULL).

    ``rows`` has job_apply_link, id, created_at, ``_t`` (the digest of the
    tracked values, which is all that is compared or moved), a ``_weight`` (sightings the row stands for) and ``_base`` (the version
    number the link's first row carries, or NULL for 1). Returns one row per
    version: link, version, first_id, last_id, sightings, valid_from, the
    digest, and valid_to (NULL for the link's latest version).
    """
    rows = rows.select("job_apply_link", "id", "created_at", "_weight", "_base", "_last",
                       "_t", F.floor(F.col("id") / bucket_width).cast("long").alias("_b"))
    local = Window.partitionBy("job_apply_link", "_b").orderBy("id")
    rows = (rows.withColumn("_prev", F.lag("_t").over(local))
                .withColumn("_rn", F.row_number().over(local)))
    # Per (link, bucket): first and last tracked values, and changes after
    # the bucket's first row.
    summary = rows.groupBy("job_apply_link", "_b").agg(
        F.min_by("_t", "id").alias("_first_t"), F.max_by("_t", "id").alias("_last_t"),
        F.count_if((F.col("_rn") > 1) & ~F.col("_t").eqNullSafe(F.col("_prev"))).alias("_inner"),
        F.min_by("_base", "id").alias("_base0"))
    across = Window.partitionBy("job_apply_link").orderBy("_b")
    summary = (summary
               .withColumn("_pred", F.lag("_last_t").over(across))
               .withColumn("_is_first_bucket", F.row_number().over(across) == 1)
               .withColumn("_first_change",
                           F.when(F.col("_is_first_bucket"), F.lit(1))
                            .when(~F.col("_first_t").eqNullSafe(F.col("_pred")), F.lit(1)).otherwise(F.lit(0)))
               .withColumn("_link_base", F.first("_base0").over(across.rowsBetween(Window.unboundedPreceding,
                                                                                    Window.unboundedFollowing)))
               .withColumn("_offset", F.coalesce(F.sum(F.col("_first_change") + F.col("_inner"))
                                                 .over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0))))
    joined = rows.join(summary.select("job_apply_link", "_b", "_pred", "_first_change", "_offset", "_link_base"),
                       ["job_apply_link", "_b"])
    change = F.when(F.col("_rn") == 1, F.col("_first_change")) \
        .otherwise(F.when(F.col("_t").eqNullSafe(F.col("_prev")), 0).otherwise(1))
    within = Window.partitionBy("job_apply_link", "_b").orderBy("id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = joined.withColumn("version", (F.coalesce(F.col("_link_base"), F.lit(1)) - 1 + F.col("_offset")
                                             + F.sum(change).over(within)).cast("int"))
    versions = numbered.groupBy("job_apply_link", "version").agg(
        F.min("id").alias("first_id"), F.max("_last").alias("last_id"),
        F.sum("_weight").cast("long").alias("sightings"),
        F.min_by("created_at", "id").alias("valid_from"), F.min_by("_t", "id").alias("_t"))
    nxt = versions.select("job_apply_link", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    return versions.join(nxt, ["job_apply_link", "version"], "left")


def merge_versions(state: DataFrame | None, batch: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Fold a batch of raw rows into the version history.

    The state keeps, per version, the digest of its tracked values and its last
    id; the values are those of the raw row ``first_id``. Closed
    versions stay as they are; each link's open version re-enters the
    numbering as one row standing for its sightings, so a batch either
    extends it or closes it with the next version's start. Batches come in the
    order of their ids, each once; one that doesn't is refused, since its rows
    could split versions that are closed.
    """
    rows = batch.where(F.col("job_apply_link").isNotNull())
    fresh = rows.select("job_apply_link", "id", "created_at", _tracked(tracked).alias("_t"),
                        F.lit(1).cast("long").alias("_weight"), F.lit(None).cast("int").alias("_base"),
                        F.col("id").alias("_last"))
    if state is None:
        return number_versions(fresh)
    done, low = state.agg(F.max("last_id")).first()[0], fresh.agg(F.min("id")).first()[0]
    if done is not None and low is not None and low <= done:
        raise ValueError(f"the batch holds id {low}, not above {done} already folded in")
    closed = state.where(F.col("valid_to").isNotNull())
    open_rows = state.where(F.col("valid_to").isNull()).select(
        "job_apply_link", F.col("first_id").alias("id"), F.col("valid_from").alias("created_at"),
        "_t", F.col("sightings").alias("_weight"), F.col("version").alias("_base"), F.col("last_id").alias("_last"))
    renumbered = number_versions(open_rows.unionByName(fresh))
    return closed.unionByName(renumbered.select(*closed.columns))


def versions_view(state: DataFrame) -> DataFrame:
    return state.select(*VERSION_COLUMNS)


def multi_role_postings(raw: DataFrame) -> DataFrame:
    """Links found under at least two distinct (cleaned) roles, with the role
    of their first row. Both aggregates merge partially, so a hot link is
    combined map-side."""
    from ..functions.text import strip_title
    rows = raw.where(F.col("job_apply_link").isNotNull()) \
        .select("job_apply_link", "id", strip_title("role_searched").alias("role"))
    per_link = rows.groupBy("job_apply_link").agg(F.array_sort(F.collect_set("role")).alias("roles"),
                                                  F.min_by("role", "id").alias("first_role"))
    return per_link.where(F.size("roles") >= 2)
