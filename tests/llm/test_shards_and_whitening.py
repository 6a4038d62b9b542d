"""Shards from a weighted tree, numbering in large groups, and whitened
embeddings against NumPy. The rows are made up for these tests."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsight.llm.hash_tree import Shard, deal_documents, even_layout
from jobsight.llm.order import number_within
from jobsight.llm.whitening import centre, column_sums, whiten, whole_vectors

DOCS = "doc_id long, text string, shard string, size string, `a.b` string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i}", "s", "z", "dot", "r") for i in range(6000)]
    rows += [(None, f"nameless {i}", None, None, None, None) for i in range(300)] + [(5, None, "s", "z", "dot", "r"), (None, None, "s", "z", "dot", "r")]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def shards(docs, before, after=None):
    rows = deal_documents(docs, before, after).select("row.doc_id", "row.text", "size", "shard", "later_shard").collect()
    return {(r["doc_id"], r["text"]): r for r in rows}


def test_shards_follow_their_weights(docs):
    layout = [Shard("a", "a1", 0, 1.0), Shard("a", "a1", 1, 3.0), Shard("a", "a2", 2, 2.0), Shard("b", "b1", 3, 4.0), Shard("b", "b1", 4, 0.0)]
    found = shards(docs, layout)
    assert len(found) == 6302 and found[(5, None)]["size"] == 1 and found[(5, "text 5")]["size"] == 7
    assert found[(5, None)]["shard"] == found[(5, "text 5")]["shard"]
    counts = collections.Counter(r["shard"] for r in found.values())
    assert set(counts) == {0, 1, 2, 3}
    for shard in layout[:4]:
        assert abs(counts[shard.number] / len(found) - shard.weight / 10) < 0.025
    nameless = {r["shard"] for (doc, _), r in found.items() if doc is None}
    assert nameless == {0, 1, 2, 3}


@pytest.mark.parametrize("change", ["new region", "heavier", "lighter", "new in rack"])
def test_only_changed_subtrees_move_documents(docs, change):
    before = even_layout(16)
    after = {"new region": even_layout(17), "heavier": [s._replace(weight=2.0) if s.number == 5 else s for s in before],
             "lighter": [s._replace(weight=0.5) if s.number == 5 else s for s in before],
             "new in rack": [*before, Shard("region0", "rack1", 16)]}[change]
    moved = [(r["shard"], r["later_shard"]) for r in shards(docs, before, after).values() if r["shard"] != r["later_shard"]]
    assert 0 < len(moved) < 6302 * 0.12
    region0, rack1 = set(range(8)) | {16}, {4, 5, 6, 7, 16}
    for old, new in moved:
        if change == "new region":
            assert new == 16
        elif change == "lighter":
            assert old == 5 if new in rack1 else old in rack1 if new in region0 else old in region0
        else:
            assert new in rack1 if old in region0 - rack1 else new in region0
            if old in rack1:
                assert new == (5 if change == "heavier" else 16)


def test_layouts_without_weight_are_refused(docs):
    for layout in ([], [Shard("a", "b", 0, 0.0)], [Shard("a", "b", 0, -1.0)]):
        with pytest.raises(ValueError):
            deal_documents(docs, layout)


def test_numbers_have_no_gaps_in_hot_groups(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["hot", "hot", "hot", None, "b"]), draw.randint(0, 3), i) for i in range(3000)]
    found = number_within(spark.createDataFrame(rows, "g string, o int, i int").repartition(6), ["g"], ["o"], "nth").collect()
    groups = collections.defaultdict(list)
    for r in found:
        groups[r["g"]].append((r["nth"], r["o"]))
    for group, pairs in groups.items():
        assert [n for n, _ in sorted(pairs)] == list(range(sum(r[0] == group for r in rows)))
        assert [o for _, o in sorted(pairs)] == sorted(o for _, o in pairs)
    assert number_within(spark.createDataFrame([], "g string, o int"), ["g"], ["o"], "nth").count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, v array<float>, index string, whitened string, `a.b` int").repartition(3)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(2500, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    data[:200] = data[0]
    data[:, 5] = data[:, 4]
    rows = [(i, [float(c) for c in v], "x", "y", 1) for i, v in enumerate(data)]
    odd = [(-1, None, "x", "y", 1), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x", "y", 1), (-3, [float("nan")] * 6, "x", "y", 1),
           (-4, [float("-inf")] + [0.0] * 5, "x", "y", 1), (-5, [1.0], "x", "y", 1), (-6, [], "x", "y", 1)]
    found, shares, error, count = whiten(vectors(spark, rows + odd), "v", 32)
    x = np.floor(data.astype(float) * 64) + 1_000_000
    spread, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    spread, directions = spread[::-1][:5], directions[:, ::-1][:, :5]
    want = (x - x.mean(0)) @ directions / np.sqrt(spread)
    got = {r["vec_id"]: r for r in found.select("row.vec_id", "row.`a.b`", "deviation", "whitened").collect()}
    assert count == len(got) == 2500 and error < 1e-9 and np.allclose(shares, spread / spread.sum())
    answer = np.array([got[i]["whitened"] for i in range(2500)])
    assert np.allclose(answer * np.sign((answer * want).sum(0)), want, atol=1e-7)
    whole = x.astype(int)
    assert [got[i]["deviation"] for i in range(2500)] == ((2500 * whole - whole.sum(0)) ** 2).sum(1).tolist()


def test_vectors_without_spread_or_rows(spark):
    same, shares, _, count = whiten(vectors(spark, [(i, [1.0, 2.0], "x", "y", 1) for i in range(3)]), "v")
    assert count == 3 and len(shares) == 0 and [r["whitened"] for r in same.collect()] == [[]] * 3
    for rows in ([], [(1, None, "x", "y", 1)]):
        assert whiten(vectors(spark, rows), "v")[0].count() == 0


def test_deviations_too_long_are_null(spark):
    numbered = whole_vectors(vectors(spark, [(1, [1e16, 0.0], "x", "y", 1), (2, [0.5, 0.0], "x", "y", 1)]), "v")
    rows = centre(numbered, *column_sums(numbered)).select("deviation").collect()
    assert [r[0] for r in rows] == [None, None]
