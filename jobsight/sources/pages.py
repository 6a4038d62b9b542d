"""Landed search-response pages: parse, classify and flatten into postings.

A page yields postings only when it was fetched (HTTP 200 with a body), the
body is a JSON object, its request is known and its ``data`` array holds at
least one element. Everything else is quarantined with the first reason
that applies, so a bad page never stops a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from ..schemas import RESPONSE_BODY

FAILED_FETCH = "failed_fetch"
UNPARSABLE = "unparsable"
UNKNOWN_REQUEST = "unknown_request"
NO_DATA = "no_data"

# Posting fields taken from each element, under their raw_jobs names.
FIELD_MAP = [
    ("job_title", "job_title"),
    ("employer_name", "company_name"),
    ("job_description", "job_description"),
    ("job_employment_type", "job_employment_type"),
    ("job_city", "job_city"),
    ("job_country", "job_country"),
    ("job_apply_link", "job_apply_link"),
    ("job_posted_at_datetime_utc", "posted_date"),
]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id (rows sharing a page_id are copies of one landing)."""
    return pages.dropDuplicates(["page_id"])


def classify_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Each distinct page with its parsed body, the request's role, the
    number of postings it yields and ``reason`` (NULL for a good page).

    The request lookup is a left join on request_id; AQE broadcasts the
    requests side only when its measured size allows.
    """
    pages = distinct_pages(pages)
    roles = requests.select(F.col("request_id").alias("_rid"), F.col("role_searched").alias("_role"),
                            F.lit(True).alias("_known"))
    joined = pages.join(roles, pages["request_id"] == roles["_rid"], "left")
    # As the only element of an array, the body must be valid to its last character.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")
    is_object = F.json_object_keys("body").isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))
    parsed = F.when(is_object, F.from_json("body", "data array<string>"))
    staged = joined.select("page_id", "request_id", "fetched_at", "http_status", "body",
                           F.col("_role").alias("role_searched"),
                           F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
                           is_object.alias("_object"), parsed.getField("data").alias("data"))
    fetched = (F.col("http_status") == 200) & F.col("body").isNotNull()
    reason = (F.when(~fetched, F.lit(FAILED_FETCH))
               .when(~F.col("_object"), F.lit(UNPARSABLE))
               .when(~F.col("_known"), F.lit(UNKNOWN_REQUEST))
               .when(F.coalesce(F.size("data"), F.lit(0)) <= 0, F.lit(NO_DATA)))
    return staged.withColumn("reason", reason).drop("_known", "_object")


def flatten_postings(classified: DataFrame) -> DataFrame:
    """One row per element of each good page's ``data``, with its zero-based
    position. Each element is parsed by itself: one that is no object gives a
    posting without fields, and the others are kept. ``posexplode_outer`` plus a filter keeps Catalyst from pushing
    an inferred ``size(data) > 0`` below the JSON parse (which would parse
    every body twice)."""
    good = classified.where(F.col("reason").isNull())
    rows = (good.select("page_id", "role_searched", F.posexplode_outer("data").alias("position", "p"))
                .where(F.col("position").isNotNull()))
    rows = rows.withColumn("p", F.from_json("p", RESPONSE_BODY["data"].dataType.elementType))
    return rows.select("page_id", F.col("position").cast("int").alias("position"), "role_searched",
                       *[F.col("p").getField(src).alias(dst) for src, dst in FIELD_MAP])


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()) \
        .select("page_id", "request_id", "http_status", "reason")


def assign_ids(postings: DataFrame, after: Column, load_time: Column,
               order: Sequence[str] = ("page_id", "position")) -> DataFrame:
    """Give postings consecutive ids after ``after``, in ``order``, and stamp
    the load time. The numbering is distributed (see ``operators.numbering``):
    no global sort in one task."""
    start = F.coalesce(after, F.lit(-1)).cast("long") + 1
    numbered = number_rows(postings, order, start=start, name="id")
    return numbered.withColumn("created_at", load_time)


def india_load_time() -> Column:
    """Current time on the loader's India wall clock (one value per query)."""
    return F.from_utc_timestamp(F.current_timestamp(), "Asia/Kolkata").cast("timestamp_ntz")


def land_pages(pages: DataFrame, folder: str) -> None:
    """Record landed pages as JSON lines (any file-system URI), so runs can be
    replayed from the landing folder instead of the service."""
    pages.write.mode("append").json(folder)


def read_landed_pages(spark, folder: str) -> DataFrame:
    """Landed pages read back with their declared schema."""
    from ..schemas import RESPONSE_PAGES
    return spark.read.schema(RESPONSE_PAGES).json(folder)


def read_response_files(spark, folder: str) -> DataFrame:
    """Raw response bodies saved one per file (possibly indented over many
    lines), parsed with the declared response schema."""
    return spark.read.schema(RESPONSE_BODY).option("multiLine", "true").json(folder)
