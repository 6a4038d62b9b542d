"""Sources and sinks: JDBC, CSV, landed pages, the parallel fetch, and the
upsert and streaming steps that must survive replays. All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsight import schemas
from jobsight.operators.history import merge_lifetime, merge_versions
from jobsight.operators.relational import (distinct_values, element_counts, exclude_value, filter_in, join_skills_jobs,
                                           rename_columns, skill_pairs_with_job)
from jobsight.plans.history import fold_batches
from jobsight.sources import jdbc, pages as P
from jobsight.sources.csv_io import read_csv, write_csv
from jobsight.sources.search_api import fetch_pages, replay, request_grid, with_recorded
from jobsight.sources.warehouse import Warehouse
from jobsight.streaming import incremental


def raw(i, link, desc="python and sql", when=dt.datetime(2025, 1, 5, 9, 0)):
    return (i, "Data Engineer", "Engineer", "Co", desc, "Full-time", "Pune", "IN", link,
            "2025-01-04T10:00:00.000Z", when)


def test_jdbc_round_trip_on_embedded_derby(spark):
    url = "jdbc:derby:memory:jobsight_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1, 101)], "id long, title string")
    jdbc.replace_table(df, url, "jobs_t", props)
    jdbc.append_rows(spark.createDataFrame([(101, None)], "id long, title string"), url, "jobs_t", props)
    back = jdbc.table_scan(spark, url, "jobs_t", "id", 4, props)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 101 and back.where(F.col("title").isNull()).count() == 1


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [(1, 'a, "quoted"\nline  ', "NA", dt.datetime(2025, 1, 5, 9, 0, 0, 4534)), (2, "", None, None)]
    df = spark.createDataFrame(rows, "id long, text string, other string, at timestamp_ntz")
    write_csv(df, str(tmp_path / "out"))
    back = {r["id"]: r for r in read_csv(spark, str(tmp_path / "out"), df.schema).collect()}
    assert back[1]["text"] == 'a, "quoted"\nline  ' and back[1]["other"] == "NA"
    assert back[1]["at"] == dt.datetime(2025, 1, 5, 9, 0, 0, 4534)
    assert back[2]["text"] is None


def test_page_edge_cases(spark):
    requests = spark.createDataFrame([(1, 1, "Data Engineer", "q", 1, "1", "week", dt.datetime(2025, 1, 5))],
                                     schemas.SEARCH_REQUESTS)
    bodies = [(1, 1, 200, "{}"), (2, 1, 200, '{"data": null}'), (3, 1, 500, None), (4, 1, 200, '{"data": [{}]}'),
              (5, 1, 200, '{"data": [{"job_title": "x"'), (6, 9, 200, '{"data": [{}]}'), (7, 1, 200, '{"data": []}'),
              (8, 1, 200, '{"data": [{}]} and more'), (9, 1, 200, '{"data": [{}]}, {}'), (10, 1, 200, '[1]'), (4, 1, 200, '{"data": [{}]}')]
    pages = spark.createDataFrame([(p, r, dt.datetime(2025, 1, 5), s, b) for p, r, s, b in bodies],
                                  schemas.RESPONSE_PAGES)
    classified = P.classify_pages(pages, requests)
    reasons = {r["page_id"]: r["reason"] for r in P.quarantine(classified).collect()}
    assert reasons == {1: "no_data", 2: "no_data", 3: "failed_fetch", 5: "unparsable", 6: "unknown_request",
                       7: "no_data", 8: "unparsable", 9: "unparsable", 10: "unparsable"}
    posts = P.flatten_postings(classified).collect()
    assert len(posts) == 1 and posts[0]["role_searched"] == "Data Engineer" and posts[0]["job_title"] is None


def test_landed_pages_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 5), 200, '{\n  "data": []\n}')],
                                  schemas.RESPONSE_PAGES)
    P.land_pages(pages, str(tmp_path / "landing"))
    assert P.read_landed_pages(spark, str(tmp_path / "landing")).collect() == pages.collect()
    (tmp_path / "bodies").mkdir()
    (tmp_path / "bodies" / "r1.json").write_text('{\n  "status": "OK",\n  "data": [\n    {"job_title": "a"}\n  ]\n}')
    body = P.read_response_files(spark, str(tmp_path / "bodies")).first()
    assert body["data"][0]["job_title"] == "a"


def test_fetch_lands_every_answer(spark):
    grid = request_grid(spark)
    assert grid.count() == 9
    assert [r["request_id"] for r in grid.orderBy("request_id").collect()] == list(range(1, 10))
    assert grid.where("request_id = 4").first()["query"] == "Data Analyst india"
    recorded = [(10, 1, 200, '{"data": []}'), (10, 1, 200, '{"data": []}'), (11, 1, 200, "{}"), (12, 2, 500, None), (13, 77, 200, "{}")]
    pages = spark.createDataFrame(recorded, "page_id long, request_id long, http_status int, body string")
    landed = fetch_pages(with_recorded(grid, pages), replay, tasks=3)
    assert landed.rdd.getNumPartitions() == 3
    assert sorted((r["page_id"], r["request_id"], r["http_status"], r["body"]) for r in landed.collect()) == [
        (10, 1, 200, '{"data": []}'), (11, 1, 200, "{}"), (12, 2, 500, None)]
    new = fetch_pages(grid, lambda request: [(None, 404, None)]).collect()
    assert len({r["page_id"] for r in new}) == 9 and all(r["fetched_at"] for r in new)


def test_relational_rules(spark):
    df = spark.createDataFrame([("Unknown",), (None,), ("Pune",)], "city string")
    assert sorted(r[0] or "" for r in exclude_value(df, "city", "Unknown").collect()) == ["", "Pune"]
    assert rename_columns(df, {"city": "job_city", "absent": "x"}).columns == ["job_city"]


def test_stored_tables_join(spark):
    jobs = spark.createDataFrame([(1, "Pune"), (2, None), (3, "Agra")], "id long, job_city string")
    skills = spark.createDataFrame([(1, "sql"), (1, "python"), (1, "aws"), (2, "sql"), (9, "sql")], "job_id long, skill string")
    rows = join_skills_jobs(skills, jobs, ["job_city"]).select("job_id", "skill", "job_city").collect()
    assert set(map(tuple, rows)) == {(1, "sql", "Pune"), (1, "python", "Pune"), (1, "aws", "Pune"), (2, "sql", None)} and len(rows) == 4
    pairs = skill_pairs_with_job(skills, jobs, ["job_city"]).collect()
    assert sorted(map(tuple, pairs)) == [(1, "aws", "python", "Pune"), (1, "aws", "sql", "Pune"), (1, "python", "sql", "Pune")]
    lists = spark.createDataFrame([(["a", "b"],), (["a"],), ([],)], "items array<string>")
    assert {tuple(r) for r in element_counts(lists, "items").collect()} == {("a", 2), ("b", 1)}
    assert {r[0] for r in distinct_values(jobs, "job_city").collect()} == {"Pune", "Agra"}
    assert filter_in(jobs, "job_city", ["Pune"]).count() == 1


def test_batches_fold_once_and_late_rows_count(spark, tmp_path):
    def week(n):
        return dt.datetime(2025, 1, 5, 9, 0) + dt.timedelta(weeks=n)

    first = spark.createDataFrame([raw(5, "a", when=week(1)), raw(6, "b", when=week(1))], schemas.RAW_JOBS)
    late = spark.createDataFrame([raw(1, "a", when=week(0)), raw(7, "a", when=week(1)), raw(8, None)], schemas.RAW_JOBS)
    warehouse = Warehouse(spark, str(tmp_path / "life"))
    for _ in range(2):
        found = fold_batches(warehouse, "life", [first, late], merge_lifetime)
    assert {r["job_apply_link"]: (r["first_seen"], r["last_seen"], r["sightings"], len(r["dates"])) for r in found.collect()} == {
        "a": (week(0), week(1), 3, 2), "b": (week(1), week(1), 1, 1)}
    with pytest.raises(ValueError):
        fold_batches(warehouse, "versions", [first, late], merge_versions)
    assert fold_batches(warehouse, "versions", [first], merge_versions).count() == 2


def test_incremental_fold_replay_and_order(spark, tmp_path, terms):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    terms = terms.withColumn("in_default", F.lit(True))
    first = spark.createDataFrame([raw(1, "a"), raw(2, None), raw(3, "a")], schemas.RAW_JOBS)
    second = spark.createDataFrame([raw(4, "a"), raw(5, None), raw(6, "c")], schemas.RAW_JOBS)
    incremental.fold_batch(warehouse, terms, first.limit(0), 0)
    for epoch, batch in ((1, first), (2, second), (2, second)):
        incremental.fold_batch(warehouse, terms, batch, epoch)
    jobs, skills = incremental.curated_tables(spark, warehouse.root)
    assert sorted(r["id"] for r in jobs.collect()) == [1, 2, 6]
    assert skills.count() == 6
    with pytest.raises(ValueError):
        incremental.fold_batch(warehouse, terms, spark.createDataFrame([raw(5, "z")], schemas.RAW_JOBS), 3)
