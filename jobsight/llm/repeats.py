"""Remove long byte strings that stand more than once in a corpus.

A string of ``length`` bytes repeats if the suffix that begins with it shares
that much with another suffix. As in induced suffix sorting, a sample of the
suffixes is compared first, and the others follow from it:

1. Each start is assigned to the sampled place at or after it where a short
   hash is least among the next ``REACH`` places. That depends on the string
   alone, so equal strings agree on it. Neighbouring starts with one sampled
   place are a unit, about 60 bytes.
2. Units are compared by what follows the sampled place and by their whole
   reach. Where a unit's reach repeats, so do all strings that begin in it.
   Where nothing else follows the sampled place in the same way, none does.
3. Only for the units in between, at the edges of repeated passages, single
   starts are compared.

The texts are shuffled once. What travels besides is about a quarter of a byte
for each byte of text, as each block of texts sends a name once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .blocks import group_texts, in_blocks, owner_of, packed, repeated_key, totals, unpacked
from .tables import with_row
from .words import Spans, Texts

LENGTH = 200
REACH = 0.6  # of the length: how far the sampled place may lie from a start
GRAM = 24

REPEATS, COMPARE = 1, 2


@dataclass
class Units:
    """first..last are the starts of each unit; ``after`` names what follows
    its sampled place, ``name`` the whole of its strings."""
    first: np.ndarray
    last: np.ndarray
    after: np.ndarray
    name: np.ndarray


def find_units(texts: Texts, spans: Spans, length: int) -> Units:
    size, reach = len(texts.data), int(length * REACH)
    gram = min(GRAM, length - reach)
    if size < length:
        return Units(*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2)
    place = np.arange(size - gram + 1)
    least = (spans.hashes(place, place + gram) & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    width = 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[:width - reach], least[reach - width:])
    end = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    starts = np.flatnonzero(np.arange(size) + length <= end)
    sampled = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(sampled) != 0) | (np.diff(starts) != 1)
    begin = np.flatnonzero(new)
    first, last, sampled = starts[begin], starts[np.append(begin[1:], len(starts))[:len(begin)] - 1], sampled[begin]
    return Units(first, last, spans.hashes(sampled, sampled + length - reach + 1), spans.hashes(first, last + length))


def _look_up(names: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` of each name, 0 where it isn't ``known`` (in order)."""
    if not len(known):
        return np.zeros(len(names), dtype=np.uint8)
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    return np.where(known[at] == names, values[at], 0)


def _answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    names, states = unpacked(table, "names", np.uint64), unpacked(table, "states", np.uint8)
    order = np.argsort(names)
    return names[order], states[order]


def _each_start(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    sizes = last - first + 1
    return np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum()) \
        if len(first) else np.zeros(0, np.int64)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, text, n_bytes, n_removed, n_spans, kept_sha256) for every row.

    Every byte goes that a string of ``length`` bytes covers which also begins
    anywhere else in the corpus, in the same text or another. ``row`` is a
    struct of the other columns, ``text`` the rest of the text, without
    characters that were cut in two. A null text counts as empty and stays
    null. Rows that repeat are texts like others, so they remove each other.
    """
    texts, owners = in_blocks(docs)

    def send_units(table: pa.Table) -> pa.Table:
        parts = [find_units(t, Spans(t.data), length) for t in group_texts(table)]
        name, at, count = np.unique(np.concatenate([p.name for p in parts]), return_index=True, return_counts=True)
        after = np.concatenate([p.after for p in parts])[at]
        return packed(owner_of(after, owners), "owner", {"after": after, "names": name, "often": count > 1},
                      block=table.column("block")[0].as_py())

    def compare_units(table: pa.Table) -> pa.Table:
        name, after = unpacked(table, "names", np.uint64), unpacked(table, "after", np.uint64)
        count, place = totals(name, 1 + unpacked(table, "often", np.bool_))
        earliest = np.zeros(len(name), dtype=bool)
        earliest[np.unique(place, return_index=True)[1]] = True
        kinds, after_place = totals(after, earliest)
        repeats, mixed = count[place] > 1, kinds[after_place] > 1
        # Of units that repeat, one is enough to compare others with.
        state = np.where(repeats, REPEATS, 0) + np.where(mixed & (earliest | ~repeats), COMPARE, 0)
        told = state > 0
        return packed(repeated_key(table, "block", "names", np.uint64)[told], "block",
                      {"names": name[told], "states": state[told].astype(np.uint8)})

    def send_starts(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, states = _answers(answers)
        names, certain = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for t in group_texts(table):
            spans = Spans(t.data)
            units = find_units(t, spans, length)
            state = _look_up(units.name, known, states)
            chosen = (state & COMPARE) > 0
            start = _each_start(units.first[chosen], units.last[chosen])
            names.append(spans.hashes(start, start + length))
            certain.append(np.repeat((state[chosen] & REPEATS) > 0, (units.last - units.first + 1)[chosen]))
        name, place, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        sure = np.bincount(place, weights=np.concatenate(certain), minlength=len(name))
        block = table.column("block")[0].as_py() if len(table) else 0
        return packed(owner_of(name, owners), "owner",
                      {"names": name, "often": (count > 1) | (sure > 0), "asks": sure < count}, block=block)

    def compare_starts(table: pa.Table) -> pa.Table:
        name = unpacked(table, "names", np.uint64)
        count, place = totals(name, 1 + unpacked(table, "often", np.bool_))
        told = (count[place] > 1) & unpacked(table, "asks", np.bool_)
        return packed(repeated_key(table, "block", "names", np.uint64)[told], "block",
                      {"names": name[told], "states": np.zeros(told.sum(), np.uint8)})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, states = _answers(answers)
        found = []
        for t in group_texts(table):
            spans = Spans(t.data)
            units = find_units(t, spans, length)
            state = _look_up(units.name, known[states > 0], states[states > 0])
            edges = np.zeros(len(t.data) + 1, dtype=np.int64)
            whole = (state & REPEATS) > 0
            np.add.at(edges, units.first[whole], 1)
            np.add.at(edges, units.last[whole] + length, -1)
            single = state == COMPARE
            start = _each_start(units.first[single], units.last[single])
            start = start[_look_up(spans.hashes(start, start + length), known[states == 0], states[states == 0] + 1) > 0]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            for a, b in zip(t.offsets[:-1], t.offsets[1:], strict=True):
                here, data = gone[a:b], t.data[a:b]
                kept = data[~here].tobytes()
                spans_here = int(np.count_nonzero(here[1:] & ~here[:-1])) + int(b > a and here[0])
                found.append((kept.decode("utf-8", "ignore"), int(b - a), int(here.sum()), spans_here,
                              hashlib.sha256(kept).hexdigest()))
        kept, *counts = zip(*found, strict=True) if found else [()] * 5
        nulls = table.column("text").is_null().to_numpy()
        return pa.table([table.column("row"), pa.array(kept, pa.string(), mask=nulls),
                         *[pa.array(c, pa.int64()) for c in counts[:3]], pa.array(counts[3], pa.string())],
                        names=["row", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    grouped = texts.groupBy("block")
    units = grouped.applyInArrow(send_units, "owner long, block long, after binary, names binary, often binary")
    answers = units.groupBy("owner").applyInArrow(compare_units, "block long, names binary, states binary")
    starts = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        send_starts, "owner long, block long, names binary, often binary, asks binary")
    answers = answers.union(starts.groupBy("owner").applyInArrow(compare_starts, "block long, names binary, states binary"))
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        cut, with_row(texts, "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
