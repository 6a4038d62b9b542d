"""Keeping the curated tables: one-off builds, the weekly refresh, and the
schedule from search requests to tables.

All jobs write to a ``Warehouse`` and commit once, so readers see raw_jobs,
transformed_jobs and job_skills from the same load, and a run that stops halfway
leaves the tables as they were and is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.matching import work_type
from ..operators.clean import FULL_RULES, clean_full, clean_light, keep_first, normalise
from ..operators.links import link_index, unseen
from ..operators.skills import build_job_skills, default_terms, extract_skills
from ..session import scratch_path
from ..sources import pages as P
from ..sources.search_api import fetch_pages, replay, with_recorded
from ..sources.tables import raw_jobs, response_pages, search_requests, skill_terms, table_path
from ..sources.warehouse import Change, Warehouse
from . import reports

RAW, JOBS, SKILLS, LINKS, PAGES, RUNS = "raw_jobs", "transformed_jobs", "job_skills", "links", "pages", "runs"
REPORTS = {reports.report_top_skills: "skills", reports.report_known_cities: "jobs", reports.report_role_share: "jobs",
           reports.report_top_skills_by_role: "tagged", reports.report_work_type_share: "jobs", reports.report_overview: "tagged",
           reports.report_listings: "jobs", reports.report_role_skills: "skills", reports.report_city_counts: "jobs",
           reports.report_role_counts: "jobs", reports.report_work_type_summary: "jobs"}
RUN = ("run_id long, requests long, pages long, postings long, new_jobs long, new_skills long, total_jobs long")


def store_jobs(warehouse: Warehouse, jobs: DataFrame, csv: bool = False) -> int:
    """Make ``jobs`` the transformed_jobs table, and its CSV copy if asked for;
    returns the number of rows written."""
    change = Change(warehouse)
    rows = change.replace(JOBS, jobs)
    if csv:
        change.replace(f"{JOBS}_csv", change.added(JOBS), csv=True)
    change.commit()
    return rows


def _filled(rows: int, name: str) -> None:
    if not rows:
        raise RuntimeError(f"{name} would be empty")


def rebuild(change: Change, terms: DataFrame) -> None:
    """Build the curated tables anew from all of raw_jobs."""
    _filled(change.replace(JOBS, clean_full(change.read(RAW, schemas.RAW_JOBS))), JOBS)
    jobs = change.added(JOBS)
    _filled(change.replace(SKILLS, build_job_skills(extract_skills(jobs, default_terms(terms)))), SKILLS)
    change.replace(LINKS, link_index(jobs), ["bucket"])


def fold_in(change: Change, postings: DataFrame, terms: DataFrame) -> None:
    """Add postings, whose ids are above all earlier ones, to the curated
    tables: the first of each link that no job has yet, with its skills."""
    firsts = keep_first(postings.select(*schemas.RAW_COLUMNS), ["job_apply_link"])
    change.append(JOBS, normalise(unseen(firsts, change.read(LINKS)), FULL_RULES))
    jobs = change.added(JOBS)
    change.append(SKILLS, build_job_skills(extract_skills(jobs, default_terms(terms))))
    change.append(LINKS, link_index(jobs), ["bucket"])


def append_postings(change: Change, pages: DataFrame, requests: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Append the postings of all pages not ingested before to raw_jobs, with
    ids above all present ones, and return them as written.

    The rows keep their page_id, position and run_id, which readers of raw_jobs
    never load. Pages and postings are committed together, so a page is taken
    once whatever stops in between.
    """
    done = change.read("ingested_pages")
    new = P.distinct_pages(pages)
    if done is not None:
        new = new.join(done, "page_id", "left_anti")
    runs = requests.select(F.col("request_id").alias("_rid"), "run_id")
    postings = P.flatten_postings(P.classify_pages(new, requests))
    page_runs = new.join(runs, F.col("request_id") == F.col("_rid")).select("page_id", "run_id")
    after = change.read(RAW, schemas.RAW_JOBS).agg(F.max("id")).scalar()
    numbered = P.assign_ids(postings.join(page_runs, "page_id"), after, P.india_load_time(), [*order, "page_id", "position"])
    change.append(RAW, numbered.select("run_id", "page_id", "position", *schemas.RAW_COLUMNS))
    change.append("ingested_pages", new.select("page_id"))
    return change.added(RAW)


def batch_refresh(warehouse: Warehouse, pages: DataFrame, requests: DataFrame, terms: DataFrame) -> DataFrame:
    """The weekly refresh: append the postings of landed pages, build both
    curated tables anew, and return the rows each table holds (``table_name``,
    ``rows``). Tables are counted while they are written and again when read."""
    change = Change(warehouse)
    append_postings(change, pages, requests)
    rebuild(change, terms)
    change.commit()
    return warehouse.spark.createDataFrame([(t, change.rows[t]) for t in (RAW, JOBS, SKILLS)], "table_name string, rows long")


def adopt_raw(warehouse: Warehouse, raw: DataFrame | str) -> None:
    """Begin a warehouse with an existing history: a Parquet folder, which is
    used where it lies, or rows such as those of a database table. Later calls
    add the rows whose ids are above all present ones."""
    change = Change(warehouse)
    held = change.read(RAW, schemas.RAW_JOBS)
    if isinstance(raw, str):
        if held is None:
            change.adopt(RAW, raw)
    else:
        newer = raw.select(*schemas.RAW_COLUMNS)
        if held is not None:
            newer = newer.where(F.col("id") > F.lit(held.agg(F.max("id")).first()[0]))
        change.append(RAW, newer)
    change.commit()


def run_due(warehouse: Warehouse, requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], terms: DataFrame,
            most: int = 30) -> int:
    """Do the next ``most`` runs of ``requests`` that were not done, in one
    commit, and return how many that were.

    Their requests are issued and every answer is landed with its status. The
    postings join raw_jobs, run after run, and a CSV snapshot by run; the curated
    tables take in what is new. ``runs`` logs what each run added.
    """
    spark, change = warehouse.spark, Change(warehouse)
    log = change.read(RUNS)
    runs = requests.select("run_id").distinct()
    due = (runs if log is None else runs.join(log.select("run_id"), "run_id", "left_anti")).orderBy("run_id").limit(most)
    numbers = [r["run_id"] for r in due.collect()]
    if not numbers:
        return 0
    if change.read(LINKS) is None:
        rebuild(change, terms)
    before = change.rows[JOBS]
    asked = requests.where(F.col("run_id").isin(numbers))
    change.append(PAGES, fetch(asked))
    landed = change.added(PAGES)
    postings = append_postings(change, landed, asked, ["run_id"])
    change.replace(f"postings_csv_{numbers[0]}_{numbers[-1]}", postings, ["run_id"], csv=True)
    fold_in(change, postings, terms)
    of_run = postings.select(F.col("id").alias("job_id"), "run_id")
    counts = {
        "requests": asked.select("run_id"),
        "pages": P.distinct_pages(landed).join(asked, "request_id").select("run_id"),
        "postings": of_run.select("run_id"),
        "new_jobs": change.added(JOBS).select(F.col("id").alias("job_id")).join(of_run, "job_id").select("run_id"),
        "new_skills": change.added(SKILLS).select("job_id").join(of_run, "job_id").select("run_id"),
    }
    marked = None
    for name, rows in counts.items():
        rows = rows.select("run_id", F.lit(name).alias("what"))
        marked = rows if marked is None else marked.unionByName(rows)
    total = F.sum("new_jobs").over(Window.orderBy("run_id")) + before
    added = (marked.groupBy("run_id").pivot("what", list(counts)).count().fillna(0).withColumn("total_jobs", total))
    change.append(RUNS, added.select(spark.createDataFrame([], RUN).columns).coalesce(1))
    reached = change.added(RUNS).agg(F.max("total_jobs")).first()[0]
    if reached != change.rows[JOBS]:
        raise RuntimeError(f"{JOBS} holds {change.rows[JOBS]} rows, the runs add up to {reached}")
    change.commit(*[f"run {n}" for n in numbers])
    return len(numbers)


def refetch_gaps(warehouse: Warehouse, requests: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Issue all requests again that have no usable answer among the landed
    pages, ingest what comes back, and return the list of them: ``request_id``,
    ``run_id``, ``attempts`` and ``last_status``. An answer without postings is
    usable: the search found nothing."""
    change = Change(warehouse)
    judged = P.classify_pages(change.read(PAGES), requests)
    usable = F.coalesce(~F.col("reason").isin(P.FAILED_FETCH, P.UNPARSABLE), F.lit(True))
    tried = judged.groupBy(F.col("request_id").alias("_rid")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("http_status", "page_id").alias("last_status"), F.bool_or(usable).alias("answered"))
    listed = (requests.join(tried, F.col("request_id") == F.col("_rid"), "left").where(~F.coalesce("answered", F.lit(False)))
              .select("request_id", "run_id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"))
    change.replace("gaps", listed)
    gaps = change.added("gaps")
    change.append(PAGES, fetch(requests.join(gaps, "request_id", "left_semi")))
    append_postings(change, change.added(PAGES), requests)
    change.commit()
    return gaps


def publish_reports(warehouse: Warehouse, terms: DataFrame) -> DataFrame:
    """Write every report dataset as a CSV folder, all from the same jobs and in
    one commit, and return what the last load changed: per ``dimension`` and
    ``label`` the jobs now, without that load, and the difference.

    A load's ids are above all earlier ones, so without it the tables lack just
    the jobs it brought.
    """
    change = Change(warehouse)
    change.replace("tagged_jobs", extract_skills(clean_full(change.read(RAW, schemas.RAW_JOBS)), default_terms(terms)))
    tagged = change.added("tagged_jobs")
    jobs, skills = tagged.drop("skills_found"), build_job_skills(tagged)
    for report, source in REPORTS.items():
        change.replace(report.__name__, report({"jobs": jobs, "skills": skills, "tagged": tagged}[source]).coalesce(1), csv=True)
    last = change.read(RAW, schemas.RAW_JOBS).agg(F.max(F.to_date("created_at"))).scalar()
    before = F.to_date("created_at") < last
    labels = F.concat(F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("label")) for d, c in (
        ("city", F.col("job_city")), ("role", F.col("role_searched")), ("work_type", work_type("job_title", "job_city")))]),
        F.transform("skills_found", lambda s: F.struct(F.lit("skill").alias("dimension"), s.alias("label"))))
    counts = (tagged.select(before.alias("before"), F.explode(labels).alias("of")).groupBy("of.dimension", "of.label")
              .agg(F.count(F.lit(1)).alias("job_count"), F.count_if("before").alias("previous_count")))
    change.replace("report_changes", counts.withColumn("change", F.col("job_count") - F.col("previous_count")))
    change.commit()
    return change.added("report_changes")


# ---- runners -----------------------------------------------------------------

def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


def run_clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "clean_full")
    store_jobs(warehouse, clean_full(raw_jobs(spark, data_dir)), csv=True)
    return warehouse.read(JOBS)


def run_clean_light(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "clean_light")
    rows = store_jobs(warehouse, clean_light(raw_jobs(spark, data_dir)))
    print(f"{JOBS}: {rows} rows written")
    return warehouse.read(JOBS)


def run_build_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "build_job_skills")
    adopt_raw(warehouse, table_path(data_dir, RAW))
    change = Change(warehouse)
    rebuild(change, skill_terms(spark, data_dir))
    change.commit()
    return warehouse.read(SKILLS)


def run_ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the postings of the landed pages to the raw history, with a CSV
    snapshot of them."""
    warehouse = new_warehouse(spark, "ingest_postings")
    adopt_raw(warehouse, table_path(data_dir, RAW))
    change = Change(warehouse)
    postings = append_postings(change, response_pages(spark, data_dir), search_requests(spark, data_dir)).drop("run_id")
    change.replace("postings_csv", postings, csv=True)
    change.commit()
    return postings


def run_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "batch_refresh")
    adopt_raw(warehouse, table_path(data_dir, RAW))
    return batch_refresh(warehouse, response_pages(spark, data_dir), search_requests(spark, data_dir),
                         skill_terms(spark, data_dir))


def run_fetch_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue all requests against the recorded answers and land the pages."""
    change = Change(new_warehouse(spark, "fetch_search_pages"))
    change.append(PAGES, fetch_pages(with_recorded(search_requests(spark, data_dir), response_pages(spark, data_dir)), replay))
    change.commit()
    return change.added(PAGES)


def run_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do all runs against the recorded answers, as several starts would, and
    return their log."""
    warehouse = new_warehouse(spark, "scheduled_runs")
    adopt_raw(warehouse, table_path(data_dir, RAW))
    requests, pages, terms = search_requests(spark, data_dir), response_pages(spark, data_dir), skill_terms(spark, data_dir)
    while run_due(warehouse, requests, lambda asked: fetch_pages(with_recorded(asked, pages), replay), terms):
        pass
    return warehouse.read(RUNS)


def run_refetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue the requests without a usable answer again, against the recorded answers."""
    warehouse = new_warehouse(spark, "refetch_gaps")
    adopt_raw(warehouse, table_path(data_dir, RAW))
    requests, pages = search_requests(spark, data_dir), response_pages(spark, data_dir)
    change = Change(warehouse)
    change.append(PAGES, pages)
    append_postings(change, change.added(PAGES), requests)
    change.commit()
    return refetch_gaps(warehouse, requests, lambda asked: fetch_pages(with_recorded(asked, pages), replay))


def run_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "publish_reports")
    adopt_raw(warehouse, table_path(data_dir, RAW))
    return publish_reports(warehouse, skill_terms(spark, data_dir))
