"""Forecasts and learning paths over a few jobs made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from jobsight.plans.outlook import learning_path, skill_demand_forecast

START = dt.datetime(2025, 1, 5, 9, 0)


@pytest.fixture(scope="module")
def tagged(spark):
    def rows(jobs):
        """(week, role, skills)"""
        return spark.createDataFrame([(i, START + dt.timedelta(weeks=w), role, skills) for i, (w, role, skills) in enumerate(jobs)],
                                     "id long, created_at timestamp_ntz, role_searched string, skills_found array<string>")
    return rows


def forecast(rows):
    return {(r["skill"], (r["run_date"] - START.date()).days // 7): (r["forecast_share"], r["actual_share"])
            for r in skill_demand_forecast(rows).collect()}


def test_few_loads_repeat_the_last_share(tagged):
    jobs = [(0, "r", ["x"]), (1, "r", ["x"]), (1, "r", [])]
    assert forecast(tagged(jobs)) == {("x", w): (0.5, None) for w in range(2, 6)}
    assert forecast(tagged([])) == {}
    more = jobs + [(w, "r", ["y"]) for w in range(2, 5)]
    assert forecast(tagged(more)) == (
        {("x", 1): (1.0, 0.5), ("y", 1): (0.0, 0.0)} | {("x", w): (1.0, 0.0) for w in range(2, 5)}
        | {("y", w): (0.0, 1.0) for w in range(2, 5)}
        | {("x", w): (0.0, None) for w in range(5, 9)} | {("y", w): (1.0, None) for w in range(5, 9)})


def test_forecast_beats_the_last_share(tagged):
    draw = random.Random(5)
    jobs = [(w, "r", [s for s, p in (("x", 0.3), ("y", 0.6), ("z", 0.1)) if draw.random() < p]) for w in range(30) for _ in range(20)]
    found = forecast(tagged(jobs))
    assert len(found) == 3 * 8 and all(0 <= f <= 1 for f, _ in found.values())

    def share(skill, week):
        asked = [skill in skills for w, _, skills in jobs if w == week]
        return sum(asked) / len(asked)

    proof = {key: value for key, value in found.items() if key[1] < 30}
    assert all(actual == pytest.approx(share(*key)) for key, (_, actual) in proof.items())
    error = sum((f - a) ** 2 for f, a in proof.values())
    assert error < sum((share(skill, 25) - a) ** 2 for (skill, _), (_, a) in proof.items())
    # What the last four loads hold has no influence on their forecast.
    other = forecast(tagged([job if job[0] < 26 else (job[0], "r", ["x", "y", "z"]) for job in jobs]))
    assert all(other[key][0] == pytest.approx(f) for key, (f, _) in proof.items())


def plain_path(jobs):
    """The same path, by trying every skill at each step."""
    learned, steps = set(), []
    while left := [set(s) - learned for s in jobs if set(s) - learned]:
        new, _, skill = min((-sum(s == {k} for s in left), -sum(k in s for s in left), k) for k in set().union(*left))
        learned.add(skill)
        in_reach = sum(set(s) <= learned for s in jobs)
        steps.append((len(steps) + 1, skill, -new, in_reach, in_reach / len(jobs)))
    return steps


def test_learning_path(tagged):
    draw = random.Random(3)
    jobs = {role: [draw.sample("abcdefg", draw.randint(1, 4)) for _ in range(n)] for role, n in (("Data Engineer", 40), ("Data Analyst", 7))}
    rows = [(0, role, skills) for role, sets in jobs.items() for skills in sets]
    found = learning_path(tagged([*rows, (0, "Cook", ["a"]), (0, "Data Engineer", []), (0, None, ["a"])])).collect()
    for role, sets in jobs.items():
        assert [tuple(r)[1:] for r in found if r["role_searched"] == role] == plain_path(sets)
    assert {r["role_searched"] for r in found} == set(jobs)
    # No single skill opens a job here: the first is the one that most ask for.
    first = learning_path(tagged([(0, "Data Analyst", ["b", "c"]), (0, "Data Analyst", ["a", "c"])])).collect()
    assert [tuple(r)[1:5] for r in first] == [(1, "c", 0, 0), (2, "a", 1, 1), (3, "b", 1, 2)]
    assert learning_path(tagged([])).count() == 0
