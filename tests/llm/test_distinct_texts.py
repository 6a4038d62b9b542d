"""Corpora in which nothing repeats, and pipeline stages on odd columns. All rows
are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobsight.llm.repeats import remove_repeats
from jobsight.llm.set_join import group_alike

TEXTS = [[None], ["one two"], [" ".join(f"{c}{i}" for i in range(80)) for c in "abc"]]


@pytest.mark.parametrize("texts", TEXTS, ids=["null", "short", "distinct"])
def test_nothing_repeats(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("a.b", F.lit(1))
    assert {(r["doc_id"], r["component_id"]) for r in group_alike(docs).collect()} == {(i, i) for i in range(len(texts))}
    assert [r["n_removed"] for r in remove_repeats(docs).collect()] == [0] * len(texts)


def test_stages_keep_odd_columns(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(50))
    rows = [(1, long, "en", "s", 1, "k1", 5), (2, long, "en", "s", 1, "k2", 5), (None, long, "en", "s", 1, "k3", 5),
            (None, None, None, None, 0, None, None), (3, long.replace("word", "term"), "en", "s", 1, "k4", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, `a.b` int")
    folder = str(tmp_path)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, long.replace("word", "term"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {"quality rules": ["k1", "k2", "k3", "k4"], "near duplicates": ["k1", "k4", None], "repeated passages": ["k1", "k2", "k3", "k4", None],
            "benchmark leaks": ["k1", "k2", "k3", None]}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert set(found.columns) == set(docs.columns)
        if name in kept:
            assert sorted((r["key"] for r in found.collect()), key=str) == sorted(kept[name], key=str), name
        else:
            assert {r["key"] for r in found.collect()} <= {"k1", "k2", "k3", "k4", None}
        assert stage(spark, docs.limit(0), folder).count() == 0
