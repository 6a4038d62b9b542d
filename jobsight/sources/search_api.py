"""Fetching search pages from the job-search service, in parallel.

Requests are a DataFrame. They are dealt out to tasks, and each task issues its
share and returns every answer with its HTTP status and raw body, so a failed
request is recorded, not fatal. The transport is injectable: ``HttpTransport``
calls the service with a timeout, ``replay`` gives the answers recorded earlier.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import format_query

LANDED_SCHEMA = "page_id long, request_id long, fetched_at timestamp, http_status int, body string"

# An answer: its page_id (None for a new page), HTTP status and body.
Answer = tuple[int | None, int, str | None]
Transport = Callable[[dict], list[Answer]]

# The roles searched by default, in search order.
DEFAULT_ROLES = ["Data Engineer", "Data Analyst", "Data Scientist"]


def request_grid(spark: SparkSession, roles: Sequence[str] = DEFAULT_ROLES, pages: int = 3,
                 place: str = "india", date_posted: str = "week", first_id: int = 1) -> DataFrame:
    """One request per (role, page), numbered by role then page."""
    role_rows = spark.createDataFrame([(i, r) for i, r in enumerate(roles)], "role_no int, role_searched string")
    grid = role_rows.select("role_no", "role_searched", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))
    return grid.select(
        (F.lit(first_id) + F.col("role_no") * pages + F.col("page") - 1).cast("long").alias("request_id"),
        "role_searched", format_query("role_searched", place).alias("query"),
        F.col("page").cast("int").alias("page"), F.lit("1").alias("num_pages"),
        F.lit(date_posted).alias("date_posted"))


class HttpTransport:
    """GET the search endpoint with the request's parameters."""

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 30.0):
        self.url, self.headers, self.timeout = url, dict(headers or {}), timeout

    def __call__(self, request: dict) -> list[Answer]:
        params = {k: request[k] for k in ("query", "page", "num_pages", "date_posted")}
        req = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}", headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return [(None, resp.status, resp.read().decode("utf-8"))]
        except urllib.error.HTTPError as err:
            return [(None, err.code, None)]
        except (urllib.error.URLError, TimeoutError, OSError):
            return [(None, 599, None)]


def with_recorded(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """``requests`` with the answers that ``pages`` holds for each, for
    ``replay``. Pages that repeat a page_id count once."""
    answers = (pages.dropDuplicates(["page_id"]).groupBy(F.col("request_id").alias("_rid"))
               .agg(F.collect_list(F.struct("page_id", "http_status", "body")).alias("recorded")))
    return requests.join(answers, F.col("request_id") == F.col("_rid"), "left").drop("_rid")


def replay(request: dict) -> list[Answer]:
    """The recorded answers of a request: none, one, or several with retries."""
    return [(a["page_id"], a["http_status"], a["body"]) for a in request["recorded"] or []]


def _new_page_id(request_id: int) -> int:
    """Ids of new pages ascend with time; requests answered in the same
    microsecond differ in the last bits."""
    return (time.time_ns() // 1000 << 11) + request_id % (1 << 11)


def fetch_pages(requests: DataFrame, transport: Transport, tasks: int | None = None) -> DataFrame:
    """Every answer to ``requests`` as a landed page: page_id, request_id,
    fetched_at, http_status and body.

    Each evaluation issues the requests again, so write the result before using
    it (``plans.refresh`` does).
    """
    schema = pa.schema([("page_id", pa.int64()), ("request_id", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC")),
                        ("http_status", pa.int32()), ("body", pa.string())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                request = batch.slice(row, 1).to_pylist()[0]
                name = request["request_id"]
                pages = [{"page_id": _new_page_id(name) if page is None else page, "request_id": name,
                          "fetched_at": datetime.now(timezone.utc), "http_status": status, "body": body}
                         for page, status, body in transport(request)]
                yield pa.RecordBatch.from_pylist(pages, schema=schema)

    # Dealt out by position and not by key: a task waits for each of its answers in turn.
    tasks = tasks or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(tasks).mapInArrow(fetch, LANDED_SCHEMA)
