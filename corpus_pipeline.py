"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it wrote, as Parquet in the shared folder,
so a run that stops loses one stage at most. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.leaks import without_leaks
from jobsight.llm.mixing import mix_sources
from jobsight.llm.quality import judge_quality
from jobsight.llm.repeats import remove_repeats
from jobsight.llm.set_join import group_alike
from jobsight.session import scratch_path
from jobsight.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return judge_quality(docs, read_table(spark, sf_dir, "labels")).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike, the one with the smallest id. One without
    an id stays only if none of them has one. Of rows that repeat, one stays;
    different texts under one id are different documents."""
    key = F.xxhash64("doc_id", "text")
    groups = (group_alike(docs.select(key.alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("key"), "component_id").distinct())
    kept = (docs.select(key.alias("key"), "doc_id").distinct().join(groups, "key").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"].alias("key")))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
            .join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that stand anywhere else as well."""
    cut = remove_repeats(docs).select("row.*", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select([f"`{c}`" for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
