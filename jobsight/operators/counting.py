"""Grouped counts, top-k, ranks within groups and exact percentage shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count",
             drop_nulls: bool = False) -> DataFrame:
    """Rows per key combination. NULL is a group of its own (as in SQL)
    unless ``drop_nulls`` is set (as pandas' value_counts does)."""
    if drop_nulls:
        df = df.dropna(subset=list(keys))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def by_count_then_keys(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Count descending, then keys ascending in code-point order with NULLs
    last: a total order, so that top-k and ranks repeat from run to run."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(counts: DataFrame, k: int, count_col: str, keys: Sequence[str]) -> DataFrame:
    """The k largest groups; planned as TakeOrderedAndProject (a bounded
    per-partition heap, then a merge of k rows per partition)."""
    return counts.orderBy(*by_count_then_keys(count_col, keys)).limit(k)


def sort_by_count(counts: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    return counts.orderBy(*by_count_then_keys(count_col, keys))


def rank_in_group(counts: DataFrame, partition: Sequence[str], count_col: str,
                  item: str, name: str = "rank") -> DataFrame:
    """Number items within each partition from 1 by count descending, ties by
    item ascending; no gaps and no shared ranks."""
    w = Window.partitionBy(*partition).orderBy(F.col(count_col).desc(), F.col(item).asc_nulls_last())
    return counts.withColumn(name, F.row_number().over(w))


def top_k_per_group(counts: DataFrame, partition: Sequence[str], count_col: str,
                    item: str, k: int, name: str = "rank") -> DataFrame:
    """Rank filter; Spark turns ``rank <= k`` into a WindowGroupLimit that
    trims every partition before the shuffle."""
    return rank_in_group(counts, partition, count_col, item, name).where(F.col(name) <= k)


def rounded_ratio(part: Column, whole: Column, scale: int = 1, decimals: int = 1) -> Column:
    """``scale * part / whole`` rounded to ``decimals`` places with exact ties
    to even (1 of 16 as a percentage gives 6.2), computed in integers so that
    no binary fraction can tip a tie. NULL when ``whole`` is 0 or NULL;
    ``part`` must not be negative.
    """
    unit = 10 ** decimals
    num = part.cast("long") * F.lit(scale * unit)
    den = whole.cast("long")
    q = F.call_function("div", num, den)
    twice_rem = (num - q * den) * 2
    bump = (F.when(twice_rem > den, F.lit(1))
            .when(twice_rem == den, q % 2)
            .otherwise(F.lit(0)))
    return F.when(den > 0, ((q + bump) / F.lit(unit)).cast("double"))


def share_of_total(counts: DataFrame, count_col: str = "count", name: str = "pct") -> DataFrame:
    """Add each group's percentage of the total, to one decimal.

    The total is a scalar subquery over the same grouped counts: Spark runs it
    once and inlines the value, so no cross join and no single-task window.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(name, rounded_ratio(F.col(count_col), total, scale=100))
