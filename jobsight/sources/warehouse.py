"""Lasting tables that change together.

Data is only ever written to new folders. A commit then adds one row to a log: the
folders that each table consists of from now on. Readers take the newest row, so
they see all changes of a commit or none, and a run that stops before it leaves
every table as it was. Folders that no commit names are never read.

The row is a single file, which appears as a whole. One process may write at a
time; any number may read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import path_exists
from .csv_io import READ_OPTIONS, WRITE_OPTIONS

COMMIT = "commit long, tables map<string,array<string>>, rows map<string,long>, done array<string>, committed_at timestamp"

# Beyond this many appended folders, a table's are merged into one.
MOST_PARTS = 100


def _read(spark: SparkSession, base: str, folders: Sequence[str], schema: StructType | None) -> DataFrame:
    """The rows of ``folders``, those below ``base`` in one scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    if folders[0].endswith(".csv"):
        return reader.options(**READ_OPTIONS).csv(list(folders))
    own = [f for f in folders if f.startswith(f"{base}/part=")]
    found = [reader.parquet(f) for f in folders if f not in own]
    if own:
        found.append(reader.option("basePath", base).parquet(*own).drop("part"))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1], allowMissingColumns=True)


class Warehouse:
    """The tables under ``root``, a folder that the driver and executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> DataFrame:
        """The log: one row per commit."""
        log = f"{self.root}/commits"
        return self.spark.read.schema(COMMIT).json(log) if path_exists(self.spark, log) else self.spark.createDataFrame([], COMMIT)

    def latest(self) -> Row | None:
        return self.commits().orderBy(F.desc("commit")).first()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """Table ``name`` as last committed, or None if it was never written."""
        return Change(self).read(name, schema)

    def is_done(self, work: str) -> bool:
        """Whether a commit names ``work`` as done."""
        return not self.commits().where(F.array_contains("done", work)).isEmpty()


class Change:
    """Writes that become visible together, with ``commit``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        last = warehouse.latest()
        self.number = last["commit"] + 1 if last else 1
        self.tables = {k: list(v) for k, v in last["tables"].items()} if last else {}
        self.rows = dict(last["rows"]) if last else {}
        self._added: dict[str, str] = {}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """Table ``name`` with what this change wrote so far."""
        folders = self.tables.get(name)
        return _read(self.spark, f"{self.warehouse.root}/{name}", folders, schema) if folders else None

    def added(self, name: str) -> DataFrame:
        """The rows that this change last wrote to ``name``, read back."""
        return _read(self.spark, f"{self.warehouse.root}/{name}", [self._added[name]], None)

    def _write(self, name: str, df: DataFrame, by: Sequence[str], csv: bool) -> tuple[str, int]:
        folder = f"{self.warehouse.root}/{name}/part={self.number:08d}-{os.urandom(4).hex()}{'.csv' if csv else ''}"
        if by:
            df = df.hint("rebalance", *by)  # one file a folder, and more for a large one
        written = Observation(f"{name} {os.urandom(4).hex()}")
        writer = df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("error").partitionBy(*by)
        if csv:
            writer.options(**WRITE_OPTIONS).csv(folder)
        else:
            writer.parquet(folder)
        self._added[name] = folder
        return folder, written.get["n"]

    def adopt(self, name: str, path: str) -> None:
        """Make an existing Parquet folder the table's contents, without a copy."""
        self.tables[name] = [path]
        self.rows[name] = self.spark.read.parquet(path).count()

    def replace(self, name: str, df: DataFrame, by: Sequence[str] = (), csv: bool = False) -> int:
        """Make ``df`` the table's contents; returns its rows, counted while
        they are written. Fails if a Parquet folder then holds another number."""
        folder, rows = self._write(name, df, by, csv)
        self.tables[name], self.rows[name] = [folder], rows
        if not csv:
            self._check(name)
        return rows

    def append(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> int:
        """Add ``df`` to the table; returns the rows added."""
        folder, rows = self._write(name, df, by, csv=False)
        if not rows and by:
            return 0  # a table in folders has none without rows, and no schema
        self.tables.setdefault(name, []).append(folder)
        self.rows[name] = self.rows.get(name, 0) + rows
        base = f"{self.warehouse.root}/{name}"
        own = [f for f in self.tables[name] if f.startswith(f"{base}/part=")]
        if len(own) > MOST_PARTS:
            merged, _ = self._write(name, _read(self.spark, base, own, None), by, csv=False)
            self.tables[name] = [f for f in self.tables[name] if f not in own] + [merged]
            self._added[name] = folder
        self._check(name)
        return rows

    def _check(self, name: str) -> None:
        held = self.read(name).count()
        if held != self.rows[name]:
            raise RuntimeError(f"{name} holds {held} rows instead of {self.rows[name]}")

    def commit(self, *done: str) -> None:
        """Switch all tables at once, and note the work that is ``done``."""
        row = self.spark.createDataFrame([(self.number, self.tables, self.rows, list(done), None)], COMMIT)
        (row.withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").json(f"{self.warehouse.root}/commits"))
