"""Reading text tables, and measuring whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import checkpoint_root
from .words import Texts, slices

WORD = r"[^\x20\x09-\x0D]+"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of ``rows``. The shuffle files it took go at once, and not
    when Spark's driver next collects its garbage: those of a whole corpus take
    more disk than what comes out."""
    checkpoint_root(rows.sparkSession)
    conf = rows.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, "true")
    try:
        return rows.select("*").checkpoint()  # a new plan: the setting is read when it is made
    finally:
        conf.set(DROP_SHUFFLES, before)


def with_row(rows: DataFrame, fields: str) -> StructType:
    """``fields`` after the column ``row`` of ``rows``, as it is there."""
    return StructType([rows.schema["row"], *StructType.fromDDL(fields).fields])


def measured(rows: DataFrame, text: str, keep: Sequence[str], fields: str,
             measure: Callable[[Texts], dict[str, np.ndarray]]) -> DataFrame:
    """One row per row of ``rows``: ``row``, a struct of the columns ``keep``,
    and ``found``, a struct of what ``measure`` says about the whole text.

    ``measure`` gets a run of texts and returns an array for each of
    ``fields`` ("name type, ..."). Wrapping the kept columns lets them have any
    names, those of the measures included.
    """
    source = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).alias("text"))
    names = [part.split()[0] for part in fields.split(",")]
    kinds = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(texts) for texts in slices(batch.column("text"))]
            found = [pa.array(np.concatenate([p[n] for p in parts]) if parts else [], kinds.field(n).type)
                     for n in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.StructArray.from_arrays(found, names=names)], ["row", "found"])

    found_type = ",".join(f"{n}:{part.split()[1]}" for n, part in zip(names, fields.split(","), strict=True))
    return source.mapInArrow(run, with_row(source, f"found struct<{found_type}>"))
