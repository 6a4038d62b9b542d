"""CSV sinks and scans that round-trip free text.

Descriptions hold commas, quotes, newlines and padding. Quoting with
``escape='"'`` both ways, multi-line reads and keeping leading and trailing
spaces on write make every value come back unchanged, except that an empty
string reads back as NULL. Timestamps keep microseconds. The output is a
folder of part files, written in parallel, under any Hadoop file-system URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIME = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **_TIME}

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "mode": "FAILFAST", **_TIME}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
