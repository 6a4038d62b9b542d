"""Table profiles: missing values, shape and types, summary statistics and
duplicate counts. Every profile is one or two aggregations over the table,
never a collect of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import exact_quantiles


def _per_column(row: DataFrame, names: Sequence[str], value_of, value_type: str, label: str,
                value_name: str) -> DataFrame:
    """Turn a one-row frame of per-column values into one row per column."""
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias(label),
                        value_of(i, n).cast(value_type).alias(value_name))
               for i, n in enumerate(names)]
    return row.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, one row per column in schema order."""
    names = df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    out = _per_column(row, names, lambda i, n: F.coalesce(F.col(f"_n{i}"), F.lit(0)), "long",
                      "column_name", "null_count")
    return out.orderBy("position").select("column_name", "null_count")


def null_mask(df: DataFrame, key: str = "id") -> DataFrame:
    """The key and a Boolean ``<column>_null`` for every other column."""
    return df.select(key, *[F.col(c).isNull().alias(f"{c}_null") for c in df.columns if c != key])


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, type, non-NULL count and row count of each column."""
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(names)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
                        F.lit(types[i]).alias("data_type"),
                        F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long").alias("non_null_count"),
                        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("row_count"))
               for i, n in enumerate(names)]
    return row.select(F.inline(F.array(*entries))).orderBy("position")


def _as_number(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # Seconds since 1970-01-01 00:00:00 of the wall-clock value.
        return F.unix_micros(F.col(c).cast("timestamp")) / F.lit(1_000_000.0), True
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(c)).cast("double") * F.lit(86400.0), True
    return F.col(c).cast("double"), False


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (sample; NULL for time columns and when n < 2), min,
    quartiles (exact, linear interpolation) and max of each column."""
    parts = []
    for c in columns:
        value, is_time = _as_number(df, c)
        v = df.select(value.alias("v"))
        moments = v.agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                        (F.lit(None).cast("double") if is_time else F.stddev_samp("v")).alias("std"),
                        F.min("v").alias("min"), F.max("v").alias("max"))
        # The quartiles come back as one struct from a scalar subquery (NULL
        # when there are no values), so the two one-row results combine
        # without a join.
        quarts = exact_quantiles(v, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}) \
            .select(F.struct("p25", "p50", "p75")).scalar()
        row = moments.select(F.lit(c).alias("column_name"), F.col("count").cast("long"), "mean",
                             F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                             quarts.getField("p25").alias("p25"), quarts.getField("p50").alias("p50"),
                             quarts.getField("p75").alias("p75"), "max")
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def surplus_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows minus distinct key combinations (NULL equal to NULL), as one row
    ``duplicate_rows``. A grouped count with map-side combine, so no group is
    ever gathered."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def duplicate_rows(df: DataFrame, ignore: Sequence[str] = ("id", "created_at")) -> DataFrame:
    return surplus_rows(df, [c for c in df.columns if c not in set(ignore)])


def duplicate_keys(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    parts = [surplus_rows(df, list(keys)).select(F.lit(",".join(keys)).alias("key_columns"), "duplicate_rows")
             for keys in key_sets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
