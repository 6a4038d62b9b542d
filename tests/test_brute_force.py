"""Queries without DuckDB SQL, checked against brute-force Python over
small tables, and the approximate queries against their error bounds."""

from __future__ import annotations

import itertools

import pytest
import regex
from jobsight.operators.components import components_of_links
from jobsight.operators.numbering import number_rows
from jobsight.operators.quantiles import exact_quantiles
from jobsight.plans import history
from jobsight.plans.curated import jobs as curated_jobs
from jobsight.sources.tables import raw_jobs

from .conftest import data_root, duck_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _shingles(text):
    tokens = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return {" ".join(tokens[i:i + 3]) for i in range(len(tokens) - 2)}


def test_approx_distinct_links_within_five_percent(spark, folder):
    con = duck_for(folder)
    exact = dict(con.execute("SELECT CAST(created_at AS DATE), count(DISTINCT job_apply_link) FROM raw_jobs "
                             "GROUP BY 1").fetchall())
    for r in history.run_approx_distinct_links_by_week(spark, folder).collect():
        assert abs(r["approx_links"] - exact[r["run_date"]]) <= 0.05 * exact[r["run_date"]]


def test_approx_age_quantiles_rank_error(spark, folder):
    from jobsight.plans.history import age_hours
    ages = {}
    for r in age_hours(curated_jobs(spark, folder)).collect():
        ages.setdefault(r["role_searched"], []).append(r["age_hours"])
    for r in history.run_approx_posting_age_quantiles(spark, folder).collect():
        values = sorted(ages[r["role_searched"]])
        n = len(values)
        assert r["jobs_dated"] == n
        for q, v in ((0.5, r["approx_median_age_hours"]), (0.9, r["approx_p90_age_hours"])):
            ranks = [i for i, x in enumerate(values) if x == v]
            # Within n / 100 of (n - 1) q, or the nearest rank when no rank is
            # that close (small groups).
            nearest = abs(round(q * (n - 1)) - q * (n - 1))
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= max(0.01 * n, nearest) + 1e-9


def test_numbering_is_unique_without_exchange_reuse(spark):
    """Each dealing out of the rows samples its own range boundaries."""
    rows = spark.range(60_000).selectExpr("id * 7919 % 60013 AS k", "repeat('x', 50) AS pad")
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = number_rows(rows, ["k"], start=5).select("k", "row_no").orderBy("k").collect()
        median = exact_quantiles(rows, "k", {"q50": 0.5}).first()["q50"]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert [r["row_no"] for r in got] == list(range(5, 60_005))
    assert median == (got[29_999]["k"] + got[30_000]["k"]) / 2


def test_long_chains_are_one_component(spark):
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    apart = spark.createDataFrame([(5000, 5001), (5001, 5001), (7000, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in components_of_links(chain.union(apart)).collect()}
    assert got == {**dict.fromkeys(range(1001), 0), 5000: 5000, 5001: 5000}
