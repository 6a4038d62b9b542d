"""Market analyses over a few postings made up for these tests, with results
worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from jobsight import schemas
from jobsight.operators.clean import clean_full
from jobsight.plans import market as M
from jobsight.plans import refresh as R
from jobsight.sources.search_api import fetch_pages
from jobsight.sources.warehouse import Change, Warehouse

START = dt.datetime(2025, 1, 5, 9, 0)


@pytest.fixture(scope="module")
def make(spark):
    def rows(*given):
        """(id, week, link) with other columns by name."""
        usual = {"role_searched": "Data Engineer", "job_title": "T", "company_name": "C", "job_city": "Pune"}
        names = [f.name for f in schemas.RAW_JOBS]
        return spark.createDataFrame(
            [tuple({**usual, **more, "id": i, "job_apply_link": link, "created_at": START + dt.timedelta(weeks=week)}.get(n)
                   for n in names) for i, week, link, more in given], schemas.RAW_JOBS)
    return rows


@pytest.fixture(scope="module")
def history(make):
    seen = {"a": [0, 1, 2, 3, 4], "b": [0, 2], "c": [1, 5], "d": [4, 5], None: [0, 5], "e": [3]}
    return make(*[(10 * week + i, week, link, {"company_name": None if link == "b" else f"C{link == 'd'}"})
                  for i, (link, weeks) in enumerate(seen.items()) for week in weeks])


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_hiring_velocity(history):
    day = [(START + dt.timedelta(weeks=w)).date() for w in range(6)]
    assert found(M.company_hiring_velocity(history)) == sorted(
        [("CFalse", day[0], 1, 1, 1.0), (None, day[0], 1, 0, 0.0), ("CFalse", day[1], 1, 1, 1.0), ("CFalse", day[3], 1, None, None),
         ("CTrue", day[4], 1, None, None)], key=str)


def test_survival(history):
    rows = found(M.posting_survival(history))
    # Lengths: a 5 closed, b 3 closed, c 5 open, d 2 open, e 1 closed.
    want = [(1, 5, 1, 0.8), (2, 4, 0, 0.8), (3, 3, 1, 0.8 * 2 / 3), (4, 2, 0, 0.8 * 2 / 3), (5, 2, 1, 0.8 / 3)]
    assert [r[:4] for r in rows] == [("Data Engineer", *w[:3]) for w in want]
    assert [r[4] for r in rows] == pytest.approx([w[3] for w in want])


def test_skill_shift(spark):
    jobs = [(1, 0, ["x", "y"]), (2, 0, ["x"]), (3, 1, ["z"]), (4, 2, []), (5, 4, ["y"]), (6, 4, ["w"])]
    tagged = spark.createDataFrame([(i, START + dt.timedelta(weeks=w), s) for i, w, s in jobs],
                                   "id long, created_at timestamp_ntz, skills_found array<string>")
    assert found(M.skill_trend_shift(tagged)) == [("w", 0.0, 0.5, 0.5, 2), ("x", 1.0, 0.0, -1.0, 1), ("y", 0.5, 0.5, 0.0, 3)]


def test_company_spellings(make):
    names = ["Acme Labs Pvt. Ltd.", " ACME  Labs ", "Acme-Labs Private Limited", "Acme-Labs Private Limited", "Ltd", "Inc. Ltd", "-", None, "É Co"]
    merged = M.merge_company_names(make(*[(i, 0, str(i), {"company_name": n}) for i, n in enumerate(names)]))
    assert found(merged.select("company_key", "company_name", "names", "job_count")) == [
        ("acme labs", "Acme-Labs Private Limited", ["ACME  Labs", "Acme Labs Pvt. Ltd.", "Acme-Labs Private Limited"], 4),
        ("inc", "Inc. Ltd", ["Inc. Ltd"], 1), ("ltd", "Ltd", ["Ltd"], 1), ("é co", "É Co", ["É Co"], 1)]


def test_lost_postings(make):
    raw = make((1, 0, "p", {}), (2, 0, "p", {"job_title": "other"}), (3, 0, "p", {"job_title": " OTHER", "company_name": "c "}),
               (4, 0, "p", {"job_city": None}), (5, 0, None, {"job_title": "U", "job_city": None}), (6, 0, None, {"job_title": "u"}),
               (7, 0, None, {"job_title": None}), (8, 0, "p", {"job_city": "Agra"}))
    assert found(M.lost_postings(raw, clean_full(raw))) == [("Other", "c", "Pune", 2, 2, 1), ("T", "c", "Agra", 8, 1, 1), (None, "c", "Pune", 7, 1, 5)]


def test_missing_terms(spark, make):
    terms = spark.createDataFrame([(1, " SQL", "l", False), (2, "c++", "l", True)], "term_id long, term string, term_group string, in_default boolean")
    jobs = make((1, 0, "a", {"job_description": "PySpark and SQL, dbt"}), (2, 0, "b", {"job_description": "dbt, dbt Dbt"}),
                (3, 0, "c", {"role_searched": "Cook"}), (4, 0, "d", {"role_searched": "Cook", "job_description": "and"}))
    role = "Data Engineer"
    assert found(M.missing_skill_terms(jobs, terms)) == [
        ("and", "Cook", 1, 2, 1.0), ("and", role, 1, 2, 1.0), ("dbt dbt", role, 1, 1, 2.0), ("dbt", role, 2, 2, 2.0),
        ("pyspark and", role, 1, 1, 2.0), ("pyspark", role, 1, 1, 2.0)]
    assert M.missing_skill_terms(jobs, terms.limit(0)).where("candidate = 'and sql'").count() == 1


def test_double_counted(make):
    links = ["HTTPS://A.b/X?q=1", "https://a.b/X?q=1&UTM_source=z", "https://a.b/x?q=1", "https://a.b/X?utm_a=1#f?utm_b=2", "https://a.b/X#f?utm_b=2",
             "https://a.b/X?", "https://a.b/X", None, "no address?utm_x", "no address"]
    jobs = make(*[(i, 0, link, {}) for i, link in enumerate(links)])
    assert found(M.double_counted_jobs(jobs)) == [(1, 0, "https://a.b/X?q=1"), (4, 3, "https://a.b/X#f?utm_b=2"), (9, 8, "no address")]


def test_experience(make):
    texts = ["3-5 years, then 10 to 12 YRS", "3+yrs", "2 +  year", "1.5 years", "123 years", "5 yearsold", "x7 years", "7 – 9+ years", None]
    jobs = make(*[(i, 0, str(i), {"job_description": t}) for i, t in enumerate(texts)], (9, 0, "9", {"job_title": "Lead, 4 years"}))
    role = "Data Engineer"
    assert found(M.required_experience(jobs)) == sorted(
        [(role, None, 5, 5), (role, 2, 1, 6), (role, 3, 1, 7), (role, 4, 1, 8), (role, 7, 1, 9), (role, 10, 1, 10)], key=str)


def test_gaps_are_fetched_again(spark, tmp_path, make):
    warehouse = Warehouse(spark, str(tmp_path))
    R.adopt_raw(warehouse, make((1, 0, "a", {})))
    requests = spark.createDataFrame([(r, 1, "Cook", "q", 1, "1", "week", START) for r in range(1, 6)], schemas.SEARCH_REQUESTS)
    landed = [(10, 1, 500, None), (11, 1, 429, None), (12, 2, 200, "{}"), (13, 3, 200, "{"), (15, 4, 500, None), (14, 4, 200, '{"data": [{}]}')]
    change = Change(warehouse)
    change.append(R.PAGES, spark.createDataFrame([(p, r, START, s, b) for p, r, s, b in landed], schemas.RESPONSE_PAGES))
    change.commit()
    answers = {1: [(None, 200, '{"data": [{}, {}]}')], 3: [(None, 503, None)], 5: []}

    def fetch(asked):
        return fetch_pages(asked, lambda request: answers[request["request_id"]], tasks=2)

    assert found(R.refetch_gaps(warehouse, requests, fetch)) == [(1, 1, 2, 429), (3, 1, 1, 200), (5, 1, 0, None)]
    assert warehouse.latest()["rows"]["raw_jobs"] == 3
    assert [r[:3] for r in found(R.refetch_gaps(warehouse, requests, fetch))] == [(3, 1, 2), (5, 1, 0)]


def test_reports_are_published_together(spark, tmp_path, make, terms):
    warehouse = Warehouse(spark, str(tmp_path))
    R.adopt_raw(warehouse, make((1, 0, "a", {"job_description": "sql"}), (2, 1, "a", {}), (3, 1, "b", {"job_description": "SQL", "job_city": "Remote"})))
    changes = R.publish_reports(warehouse, terms.selectExpr("*", "true AS in_default"))
    assert found(changes) == [("city", "Pune", 1, 1, 0), ("city", "Remote", 1, 0, 1), ("role", "Data Engineer", 2, 1, 1), ("skill", "sql", 2, 1, 1),
                              ("work_type", "Onsite", 1, 1, 0), ("work_type", "Remote", 1, 0, 1)]
    tables = warehouse.latest()["tables"]
    assert all(tables[report.__name__][0].endswith(".csv") for report in R.REPORTS)
