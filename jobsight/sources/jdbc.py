"""Database tables over JDBC: partitioned scans, whole-table replacement and
appends.

A plain ``read.jdbc(url, table)`` pulls the whole table through one
connection in one task. ``table_scan`` first asks the database for the id
range (one aggregate row), then splits it into ``num_partitions`` ranges that
executors read in parallel. Writes go through Spark's JDBC writer in batches,
one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_scan(spark: SparkSession, url: str, table: str, partition_column: str = "id",
               num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in parallel ranges of ``partition_column``."""
    props = dict(properties or {})
    quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(partition_column)
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions, properties=props)


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  batch_size: int = 10_000) -> None:
    """Drop and refill ``table`` with ``df`` (types chosen by the dialect)."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
       .jdbc(url, table, properties=dict(properties or {})))


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; errors raise instead of being swallowed."""
    (df.write.mode("append").option("batchsize", batch_size)
       .jdbc(url, table, properties=dict(properties or {})))
