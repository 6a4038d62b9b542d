"""Exact quantiles with linear interpolation, computed without gathering any
group into one task.

Spark's ``percentile`` keeps every value of a group in one aggregation
buffer, so a hot group (one role holding a third of all rows) would land in a
single task. Here the rows are range-partitioned and sorted on
(group keys, value); a group can then span many partitions. Per-partition
counts (one small row per partition and group) give each partition's offset
inside its group, hence every row's exact rank, and only the rows at the
needed ranks are kept.

The quantile at probability q of n sorted values is the linear interpolation
at zero-based position (n - 1) q, as in pandas and NumPy's default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    by: Sequence[str] = (), partitions: int | None = None,
                    interpolate: bool = True, counts: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per group (one row overall when ``by`` is empty and there are
    values) with ``n`` and a column per entry of ``probs``. NULL values are
    ignored; groups with no value are absent. Without ``interpolate`` each
    quantile is the actual value at the rank nearest to (n - 1) q.
    ``counts`` adds, per group, the number of values meeting a condition on
    the value column ``_v``, counted in the same pass."""
    counts = dict(counts or {})
    by = list(by)
    base = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    checkpoint_root(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (base.repartitionByRange(n_parts, *by, "_v")
                   .sortWithinPartitions(*by, "_v")
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * (1 << 33)))
                   # Stored once: range boundaries are sampled anew each time the rows are dealt out.
                   .checkpoint())
    # Rows of one group are contiguous inside a partition.
    pieces = ordered.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_row").alias("_first"),
                                              *[F.count_if(cond).alias(f"_c_{name}") for name, cond in counts.items()])
    w = Window.partitionBy(*[F.col(b) for b in by] or [F.lit(0)]).orderBy("_pid")
    w_all = Window.partitionBy(*[F.col(b) for b in by] or [F.lit(0)])
    offsets = (pieces.withColumn("_offset", F.sum("_cnt").over(w) - F.col("_cnt"))
                     .withColumn("_n", F.sum("_cnt").over(w_all)))
    keys = ["_pid", *by]
    # Both sides derive from ``ordered``, so the offsets' keys are renamed to
    # keep the join condition unambiguous.
    offsets = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
                             "_offset", "_first", "_n")
    ranked = ordered.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]) \
        .select(*by, "_v", "_n", (F.col("_offset") + F.col("_row") - F.col("_first")).alias("_rank"))
    def position(q):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        return pos if interpolate else F.floor(pos + F.lit(0.5))

    wanted = []
    for q in probs.values():
        pos = position(q)
        wanted += [F.floor(pos), F.ceil(pos)]
    kept = ranked.where(F.exists(F.array(*wanted), lambda r: r == F.col("_rank")))
    aggs = [F.first("_n").alias("n")]
    for name, q in probs.items():
        pos = position(q)
        aggs.append(F.max(F.when(F.col("_rank") == F.floor(pos), F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(F.col("_rank") == F.ceil(pos), F.col("_v"))).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_frac_{name}"))
    grouped = kept.groupBy(*by).agg(*aggs)
    out = [*by, F.col("n").cast("long").alias("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_frac_{name}")
        out.append((lo + (hi - lo) * frac).alias(name))
    result = grouped.select(*out)
    if not counts:
        return result
    totals = pieces.groupBy(*[F.col(b).alias(f"_t{i}") for i, b in enumerate(by)]).agg(
        *[F.sum(f"_c_{name}").cast("long").alias(name) for name in counts])
    if not by:
        return result.select("*", *[totals.select(name).scalar().alias(name) for name in counts])
    cond = [F.col(b).eqNullSafe(F.col(f"_t{i}")) for i, b in enumerate(by)]
    return result.join(totals, cond).drop(*[f"_t{i}" for i in range(len(by))])
