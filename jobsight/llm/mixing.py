"""Mix the sources of a corpus to target weights.

Each source has a weight and gets that share of the words to take, but never
more than ``most`` times its own size; what it can't use is shared again, by
weight, among the others. The rate of a source is its target over its size. A
document is taken floor(rate) times, and once more if a number drawn from the
hash of its id lies below the rest of the rate. So the choice needs no state,
is the same in each run, and is made where the document lies.

Only one row per source is shuffled and sorted. A source that holds most of the
corpus is summed up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import WORD

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code point order, null last, get ``weights`` in turn, over and
    over. Targets add up to ``share`` times all sizes, or to ``most`` times
    them if that is less.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight)
              .withColumn("full_at", most * F.col("source_size") / F.col("weight")))
    # Sources fill up in the order of full_at. The level (words per unit of
    # weight) is set by the first source that is not full.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    return (totals.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least(most * F.col("source_size"),
                            F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size")))
                    .cast("double").alias("target")))


def hash_draw(seed: int, *columns: str) -> Column:
    """A number from 0 up to 1, the same for the same values."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / float(1 << 53)


def plan_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``size`` in words,
    ``source_size``, its source's ``target`` and ``copies``, how often the mix
    takes it.

    A null or empty text has size 0. A null source is a source like any other.
    Repeated ids share one draw. An empty table gives an empty result.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    targets = source_targets(sized.select("source", "size"), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return joined.select("row", "size", "source_size", "target",
                         (F.floor(rate) + (hash_draw(seed, "id") < rate - F.floor(rate)).cast("long"))
                         .alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    planned = plan_copies(docs, **options).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return plan_copies(docs).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
