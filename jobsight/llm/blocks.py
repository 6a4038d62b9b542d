"""Asking the whole corpus about names.

Texts are dealt to blocks of a bounded size. A block finds the names in its
texts (64-bit hashes of words or passages), sends each once to the task that
owns the name, and gets an answer that takes every block into account. So a name
that is everywhere costs one entry for each block and not one for each place.
Entries travel as packed arrays, one row for each block and owner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, slices

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, size: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, row, text), and the number of blocks, which grows with the
    text so that each holds about ``size`` bytes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // size + 1
    return docs.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(count)).alias("block"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text"), count


def owner_of(names: np.ndarray, owners: int) -> np.ndarray:
    return ((names >> np.uint64(20)) % np.uint64(owners)).astype(np.int64)


def group_texts(table: pa.Table) -> Iterator[Texts]:
    """The texts of a block; ``first`` counts rows of the whole table."""
    row = 0
    for part in table.column("text").chunks:
        for texts in slices(part):
            yield Texts(row + texts.first, texts.data, texts.offsets)
        row += len(part)


def packed(key: np.ndarray, key_name: str, columns: dict[str, np.ndarray], **constant: int) -> pa.Table:
    """One row for each value of ``key``: its entries of ``columns`` as bytes,
    in their order."""
    order = np.argsort(key, kind="stable")
    keys, start = np.unique(key[order], return_index=True)
    ends = np.append(start, len(key))[1:].astype(np.int64)
    found = {key_name: pa.array(keys, pa.int64())} | {k: pa.array([v] * len(keys), pa.int64()) for k, v in constant.items()}
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        found[name] = pa.array([values[a:b].tobytes() for a, b in zip(start, ends, strict=True)], pa.binary())
    return pa.table(found)


def unpacked(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(v or b"" for v in table.column(name).to_pylist()), dtype=dtype)


def repeated_key(table: pa.Table, key: str, name: str, dtype: type) -> np.ndarray:
    """``key`` of each entry of the packed column ``name``."""
    sizes = [len(v or b"") // np.dtype(dtype).itemsize for v in table.column(name).to_pylist()]
    return np.repeat(table.column(key).to_numpy(), sizes)


def first_of_each(group: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Where each distinct (group, name) first stands, ordered by both."""
    order = np.lexsort((names, group))
    group, names = group[order], names[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (group[1:] != group[:-1]) | (names[1:] != names[:-1])
    return order[new]


def totals(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names' sums of ``counts``, and each entry's place there."""
    distinct, place = np.unique(names, return_inverse=True)
    return np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64), place
