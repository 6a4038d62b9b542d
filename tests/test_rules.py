"""Hand-built rows for the cleaning, tagging and counting rules. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobsight.functions.text import parse_instant, strip_text, title_case
from jobsight.operators.classifier import fit, predict
from jobsight.operators.clean import clean_full, clean_light, keep_first
from jobsight.operators.counting import rounded_ratio
from jobsight.operators.pairs import skill_pairs
from jobsight.operators.profile import describe_columns, duplicate_keys
from jobsight.operators.skills import build_job_skills, extract_skills, normalised_terms, tag_terms
from jobsight.schemas import RAW_JOBS
from jobsight.sources.pages import classify_pages, flatten_postings


def raw_row(i, link=None, role="Data Engineer", title="t", city="c", country="IN", desc="", posted=None,
            company="Co"):
    return (i, role, title, company, desc, "Full-time", city, country, link, posted,
            dt.datetime(2025, 1, 5, 9, 0))


def one(spark, col, value):
    return spark.createDataFrame([(value,)], "x string").select(col(F.col("x")).alias("y")).first()["y"]


def test_title_case_starts_words_after_any_non_letter(spark):
    assert one(spark, title_case, "lead (qa/ETL) 7+years") == "Lead (Qa/Etl) 7+Years"
    assert one(spark, title_case, "o'neil b2b") == "O'Neil B2B"
    assert one(spark, title_case, "éCOLE über-ALL") == "École Über-All"
    assert one(spark, title_case, "a  b") == "A  B"


def test_strip_removes_unicode_whitespace(spark):
    assert one(spark, strip_text, "\t pune\n ") == "pune"
    assert one(spark, strip_text, " 　 ") == ""


def test_parse_instant(spark):
    assert one(spark, parse_instant, "2025-02-03T10:00:00.000Z") == dt.datetime(2025, 2, 3, 10, 0)
    for junk in ["junk", "", "2025-13-45T00:00:00.000Z", "yesterday"]:
        assert one(spark, parse_instant, junk) is None


def test_keep_first_lowest_id_and_null_links(spark):
    rows = [raw_row(7, "x", role="Data Analyst"), raw_row(3, "x", role="Data Scientist"),
            raw_row(1, None), raw_row(2, None), raw_row(4, None),
            raw_row(5, "HTTP://a"), raw_row(6, "http://a?utm=1")]
    df = spark.createDataFrame(rows, RAW_JOBS)
    kept = {r["id"]: r["role_searched"] for r in keep_first(df, ["job_apply_link"]).collect()}
    assert kept == {3: "Data Scientist", 1: "Data Engineer", 5: "Data Engineer", 6: "Data Engineer"}
    assert duplicate_keys(df, [["job_apply_link"]]).first()["duplicate_rows"] == 3


def test_country_and_city_rules(spark):
    df = spark.createDataFrame([raw_row(1, "a", country="IN", city="\t pune  "),
                                raw_row(2, "b", country=None, city=None),
                                raw_row(3, "c", city=" \t")], RAW_JOBS)
    full = {r["id"]: (r["job_country"], r["job_city"]) for r in clean_full(df).collect()}
    light = {r["id"]: (r["job_country"], r["job_city"]) for r in clean_light(df).collect()}
    assert full == {1: ("In", "Pune"), 2: ("India", "Unknown"), 3: ("In", "")}
    assert light == {1: ("IN", "Pune"), 2: ("India", "Unknown"), 3: ("IN", "")}


def tags(spark, terms, *texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, job_description string")
    return [r["skills_found"] for r in extract_skills(df, terms).orderBy("id").collect()]


def test_skill_matching_boundaries(spark, terms):
    assert tags(spark, terms, "SQL, Python and more python") == [["python", "sql"]]
    assert tags(spark, terms, "MySQL", "PL/SQL", "no-sql", "Python’s") == [["mysql"], ["sql"], ["sql"], ["python"]]
    assert tags(spark, terms, "pyspark github excellent powerbi sql_x sql2 ésql", "", None) == [[], [], []]
    assert tags(spark, terms, "power  bi and data pipelines", "Power BI; data pipeline") == [[], ["power bi", "data pipeline"]]


def test_custom_terms_normalised(spark):
    terms = spark.createDataFrame([(1, " C++", "l", False), (2, "R", "l", False), (3, "Go", "l", False),
                                   (4, "looker", "a", False), (5, "Looker", "a", False), (6, "", "t", False)],
                                  "term_id long, term string, term_group string, in_default boolean")
    norm = normalised_terms(terms)
    assert [(t.term_id, t.term) for t in norm.orderBy("term_id").collect()] == [(1, "c++"), (3, "go"), (4, "looker")]
    jobs = spark.createDataFrame([(1, "We use C++, Go and Looker"), (2, "good looking")],
                                 "id long, job_description string")
    got = sorted(tuple(r) for r in tag_terms(jobs, norm).collect())
    assert got == [(1, 1, "c++"), (1, 3, "go"), (1, 4, "looker")]


def test_pairs_count(spark):
    df = spark.createDataFrame([(1, []), (2, ["sql"]), (3, ["sql", "databricks", "data pipeline"])],
                               "id long, skills_found array<string>")
    got = sorted(tuple(r) for r in skill_pairs(df).collect())
    assert got == [(3, "data pipeline", "databricks"), (3, "data pipeline", "sql"), (3, "databricks", "sql")]


def test_half_even_share_and_median(spark):
    df = spark.createDataFrame([(1, 16), (5, 40), (3, 80)], "part long, whole long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("part"), F.col("whole"), scale=100)).collect()]
    assert got == [6.2, 12.5, 3.8]
    vals = spark.createDataFrame([(i, dt.datetime(2025, 1, 1)) for i in (1, 2, 3, 4)], "id long, created_at timestamp_ntz")
    row = describe_columns(vals, ["id"]).first()
    assert (row["p50"], row["p25"], row["p75"]) == (2.5, 1.75, 3.25)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], RAW_JOBS)
    assert clean_full(empty).count() == 0
    assert describe_columns(empty, ["id"]).first()["count"] == 0


def test_large_dictionary_with_odd_terms(spark):
    """2,500 terms, some repeated or made of signs, over made-up descriptions."""
    texts = ["SQL and c++ or .net", "term7 term2499, MYSQL", r"a\Eb (x", "", None]
    jobs = spark.createDataFrame([(i, "t", "c", "r", t) for i, t in enumerate(texts)],
                                 "id long, job_title string, company_name string, role_searched string, job_description string")
    words = ["sql", "c++", ".net", r"a\Eb", "(x", "SQL", "sql", None, "", "x"] + [f"term{i}" for i in range(2500)]
    terms = spark.createDataFrame(list(enumerate(words)), "term_id long, term string")
    rows = build_job_skills(extract_skills(jobs, terms)).select("job_id", "skill").collect()
    assert sorted(map(tuple, rows)) == [(0, ".net"), (0, "c++"), (0, "sql"), (1, "term2499"), (1, "term7"),
                                        (2, "(x"), (2, r"a\Eb")]
    assert extract_skills(jobs, terms.limit(0)).where("size(skills_found) = 0").count() == len(texts)


def test_page_elements_parse_one_by_one(spark):
    """A made-up page with an element that is no object keeps the others."""
    pages = spark.createDataFrame([(1, 1, None, 200, '{"data": [{"job_title": "a"}, 5, {"job_title": "b"}]}')],
                                  "page_id long, request_id long, fetched_at timestamp, http_status int, body string")
    requests = spark.createDataFrame([(1, "r")], "request_id long, role_searched string")
    rows = flatten_postings(classify_pages(pages, requests)).select("position", "job_title").collect()
    assert sorted(map(tuple, rows)) == [(0, "a"), (1, None), (2, "b")]


def test_classifier_scores_roles_it_never_saw(spark):
    seen = Observation("rows")  # as other jobs of a session do
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == 3 and seen.get["n"] == 3
    jobs = spark.createDataFrame([(i, "engineer" if i % 2 else "analyst", "a b", "E" if i % 2 else "A") for i in range(20)]
                                 + [(99, "engineer", None, "new")],
                                 "id long, job_title string, job_description string, role_searched string")
    scored = predict(fit(jobs.where("id < 99"), max_iter=5), jobs)
    assert scored.count() == 21
    assert scored.where("id = 99").first()["predicted_role"] == "E"
