"""From search requests to curated tables: stops between writes, repeated and
half-written batches, several starts, and a database as the source. All rows are
made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsight import schemas
from jobsight.operators.clean import clean_full
from jobsight.operators.skills import build_job_skills, default_terms, extract_skills
from jobsight.plans import refresh as R
from jobsight.sources import jdbc
from jobsight.sources.search_api import fetch_pages, replay, with_recorded
from jobsight.sources.warehouse import Change, Warehouse

TIME = dt.datetime(2025, 1, 5, 9, 0)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, "data engineer", " lead ", "Co", text, "Full-time", "pune", "IN", link, "2025-01-04T10:00:00.000Z", TIME)
            for i, link, text in [(3, "a", "python"), (5, "a", "sql"), (9, None, None), (11, "b", "sql and python")]]
    return spark.createDataFrame(rows, schemas.RAW_JOBS)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([(r, run, "Data Analyst", "q", 1, "1", "week", TIME) for r, run in
                                  [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]], schemas.SEARCH_REQUESTS)


@pytest.fixture(scope="module")
def pages(spark):
    def body(*links):
        return json.dumps({"data": [{"job_apply_link": link, "job_description": "Excel, SQL"} for link in links]})

    rows = [(90, 1, 200, body("c", "a")), (91, 2, 500, None), (80, 3, 200, body("c", "d", None)), (80, 3, 200, body("c", "d", None)),
            (95, 2, 200, body("d")), (96, 4, 200, body("e") + " cut off")]
    return spark.createDataFrame([(p, r, TIME, s, b) for p, r, s, b in rows], schemas.RESPONSE_PAGES)


@pytest.fixture(scope="module")
def all_terms(terms):
    return terms.withColumn("in_default", F.lit(True))


@pytest.fixture
def warehouse(spark, tmp_path, raw):
    raw.write.parquet(str(tmp_path / "history"))
    found = Warehouse(spark, str(tmp_path / "warehouse"))
    R.adopt_raw(found, str(tmp_path / "history"))
    return found


def rows(df):
    return sorted(map(str, df.collect()))


def assert_as_rebuilt(warehouse, terms):
    jobs = clean_full(warehouse.read(R.RAW, schemas.RAW_JOBS))
    assert rows(warehouse.read(R.JOBS).select(*schemas.RAW_COLUMNS)) == rows(jobs)
    skills = build_job_skills(extract_skills(jobs, default_terms(terms)))
    assert rows(warehouse.read(R.SKILLS).select(skills.columns)) == rows(skills)


def test_tables_switch_together(spark, tmp_path):
    warehouse, df = Warehouse(spark, str(tmp_path)), spark.range(3)
    assert warehouse.read("a") is None and warehouse.latest() is None
    change = Change(warehouse)
    change.replace("a", df)
    change.append("b", df.withColumn("part_of", F.col("id") % 2), ["part_of"])
    assert warehouse.read("a") is None
    change.commit("first")
    stopped = Change(warehouse)
    stopped.replace("a", df.limit(1))
    stopped.append("b", df.withColumn("part_of", F.col("id") % 2), ["part_of"])
    assert warehouse.read("a").count() == 3 and warehouse.read("b").count() == 3
    assert warehouse.is_done("first") and not warehouse.is_done("second")


def test_appended_parts_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("jobsight.sources.warehouse.MOST_PARTS", 3)
    change = Change(Warehouse(spark, str(tmp_path)))
    for n in range(6):
        assert change.append("t", spark.range(n, n + 1)) == 1
    assert len(change.tables["t"]) <= 3 and [r["id"] for r in change.read("t").orderBy("id").collect()] == list(range(6))
    assert change.added("t").first()["id"] == 5


def test_runs_resume_and_repeat_nothing(spark, warehouse, requests, pages, all_terms, monkeypatch):
    def fetch(asked):
        return fetch_pages(with_recorded(asked, pages), replay, tasks=2)

    assert R.run_due(warehouse, requests, fetch, all_terms, most=1) == 1
    commit = Change.commit

    def stop(self, *done):
        raise KeyboardInterrupt

    monkeypatch.setattr(Change, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        R.run_due(warehouse, requests, fetch, all_terms)
    monkeypatch.setattr(Change, "commit", commit)
    assert len(warehouse.read(R.RUNS).collect()) == 1
    assert R.run_due(warehouse, requests, fetch, all_terms) == 3
    assert R.run_due(warehouse, requests, fetch, all_terms) == 0
    log = [tuple(r) for r in warehouse.read(R.RUNS).orderBy("run_id").collect()]
    assert log == [(1, 2, 3, 3, 2, 4, 5), (2, 1, 1, 3, 0, 0, 5), (3, 1, 1, 0, 0, 0, 5), (4, 1, 0, 0, 0, 0, 5)]
    ids = warehouse.read(R.RAW).where("page_id is not null").orderBy("id").select("id", "run_id", "page_id", "position").collect()
    assert [tuple(r) for r in ids] == [(12, 1, 90, 0), (13, 1, 90, 1), (14, 1, 95, 0), (15, 2, 80, 0), (16, 2, 80, 1), (17, 2, 80, 2)]
    assert_as_rebuilt(warehouse, all_terms)


def test_batch_refresh_from_a_database(spark, tmp_path, warehouse, raw, requests, pages, all_terms):
    url, driver = "jdbc:derby:memory:refresh_test;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.replace_table(raw.where("id < 10").withColumn("created_at", F.col("created_at").cast("timestamp")), url, "raw_jobs", driver)
    other = Warehouse(spark, str(tmp_path / "other"))

    def load():
        table = jdbc.table_scan(spark, url, "raw_jobs", "id", 2, driver)
        R.adopt_raw(other, table.withColumn("created_at", F.col("created_at").cast("timestamp_ntz")))

    load()
    jdbc.append_rows(raw.where("id > 10").withColumn("created_at", F.col("created_at").cast("timestamp")), url, "raw_jobs", driver)
    load()
    assert len(other.latest()["tables"][R.RAW]) == 2
    counts = [{r["table_name"]: r["rows"] for r in R.batch_refresh(w, pages, requests, all_terms).collect()} for w in (warehouse, other)]
    assert counts[0] == counts[1] == {"raw_jobs": 10, "transformed_jobs": 5, "job_skills": 7}
    assert rows(warehouse.read(R.JOBS).drop("created_at")) == rows(other.read(R.JOBS).drop("created_at"))
    again = {r["table_name"]: r["rows"] for r in R.batch_refresh(warehouse, pages, requests, all_terms).collect()}
    assert again == counts[0]
    assert_as_rebuilt(warehouse, all_terms)


def test_small_batches_read_few_buckets(spark, warehouse, all_terms, capsys):
    change = Change(warehouse)
    R.rebuild(change, all_terms)
    firsts = spark.createDataFrame([("a",), ("new",)], "job_apply_link string")
    left = R.unseen(firsts, change.read(R.LINKS))
    assert [r[0] for r in left.collect()] == ["new"]
    left.explain()
    assert "PartitionFilters: [bucket" in capsys.readouterr().out
