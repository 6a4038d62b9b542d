"""Join texts whose sets of word runs are alike (Jaccard), and group them.

Each set is put in one global order, the most common runs last, and only its
first runs are indexed. Two sets that are alike enough share so many of their
first runs that most sets can be left out at once: those too few of whose first
runs occur anywhere else. What is left goes through the index in two steps:

1. Each index list has a leading set, and the others are compared with it
   alone. A set that is like the leader takes over its group: sets that were
   both found to be like the leader need no comparison with each other. This is
   done twice, with other leaders the second time.
2. In each list, sets outside the leader's group are compared with the sets of
   other groups. A set's place in the list of its own runs tells how many more
   it can share from there on, and so how large a partner may be. The rest of
   the list is skipped.

So no link between groups is lost, and a list that holds thousands of near
copies gives one pair for each and not all their pairs. Equal sets are one set
from the start. Every pair that counts is checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components_of_links
from ..sources.tables import read_table
from .blocks import group_texts, in_blocks, owner_of, packed, repeated_key, totals, unpacked
from .tables import stored
from .words import Texts, find_words, mix, slices, windows

RUN = 5
PERCENT = 80
SPARE = 10  # a tenth of a set is indexed beyond what one shared run needs
COMMON_RUNS = 50_000
LEADERS = 8


def common_runs(docs: DataFrame, run: int = RUN, most: int = COMMON_RUNS) -> np.ndarray:
    """The runs met most often, the most common last. They only set the order
    in which runs are indexed: any order gives the same result, and this one
    keeps the index lists short."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Slice by slice, so that no more than a slice's runs are held.
        for texts in (t for batch in batches for t in slices(batch.column(0))):
            names, counts = np.unique(windows(find_words(texts), run)[1], return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(names[often].view(np.int64)), pa.array(counts[often])], ["name", "n"])

    rows = (docs.select("text").mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "name").limit(most).collect())
    return np.array([r["name"] for r in reversed(rows)], dtype=np.int64).view(np.uint64)


def run_sets(texts: Texts, run: int = RUN) -> Iterator[np.ndarray]:
    """The distinct runs of ``run`` words of each text, in order of their
    hash. A shorter text is one run; one without words has none."""
    words = find_words(texts)
    begin, hashes = windows(words, run)
    first = np.searchsorted(begin, words.first)
    for i in range(len(texts)):
        count = words.first[i + 1] - words.first[i]
        if count >= run:
            yield np.unique(hashes[first[i]:first[i + 1]])
        elif count:
            own = words.hash[words.first[i]:words.first[i + 1]]
            yield mix(np.array([hash(tuple(own.tolist())) & (1 << 63) - 1], dtype=np.uint64) + np.uint64(count))
        else:
            yield np.zeros(0, np.uint64)


def first_count(size: int, percent: int) -> int:
    """How many runs of a set are indexed."""
    return size - -(-percent * size // 100) + 1 + size // SPARE


def shared_at_least(size: Column, other: Column, percent: int) -> Column:
    """How many first runs two sets of these sizes share if they are alike.

    They have at least ``both`` runs in common. The k-th of these comes at most
    (size - both) + k places from the front of each set.
    """
    both = F.ceil(percent * (size + other) / (100 + percent))
    unindexed = [F.ceil(percent * n / 100) - 1 - F.floor(n / SPARE) for n in (size, other)]
    return both - F.greatest(*unindexed)


def largest_partner(size: Column, left: Column, percent: int) -> Column:
    """The size of the largest set that may be like a set of this size, if the
    first run they share is followed by so few others.

    ``left`` counts the set's indexed runs from that one on. The two share no
    more than these and the runs that are not indexed.
    """
    unindexed = F.ceil(percent * size / 100) - 1 - F.floor(size / SPARE)
    return F.floor((100 + percent) * (unindexed + left) / percent) - size


def first_runs(runs: np.ndarray, order: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """The first runs of a set in the global order. ``order`` are the common
    runs by hash, and ``place`` is where each comes among them."""
    count = first_count(len(runs), percent)
    if len(order):
        at = np.minimum(np.searchsorted(order, runs), len(order) - 1)
        rank = np.where(order[at] == runs, place[at] + 1, 0)
        if rank.any():
            runs = runs[np.argsort(rank, kind="stable")]
    return runs[:count]


def index_sets(docs: DataFrame, run: int, percent: int) -> DataFrame:
    """(id, size, name1, name2, firsts, runs) for each row: its set's size and
    128-bit name, and for sets that may have a partner, the first runs that
    occur in other texts and all runs (packed)."""
    common = common_runs(docs, run)
    by_hash = np.argsort(common)
    order, place = common[by_hash], by_hash
    texts, owners = in_blocks(docs.select("doc_id", "text"))

    def send(table: pa.Table) -> pa.Table:
        found = [first_runs(s, order, place, percent) for t in group_texts(table) for s in run_sets(t, run)]
        names, counts = np.unique(np.concatenate(found), return_counts=True)
        return packed(owner_of(names, owners), "owner", {"names": names, "often": counts > 1},
                      block=table.column("block")[0].as_py())

    def compare(table: pa.Table) -> pa.Table:
        names = unpacked(table, "names", np.uint64)
        count, at = totals(names, 1 + unpacked(table, "often", np.bool_))
        shared = count[at] > 1
        return packed(repeated_key(table, "block", "names", np.uint64)[shared], "block", {"names": names[shared]})

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.sort(unpacked(answers, "names", np.uint64))
        rows = []
        for t in group_texts(table):
            for runs in run_sets(t, run):
                firsts = first_runs(runs, order, place, percent)
                if len(shared):
                    firsts = firsts[shared[np.minimum(np.searchsorted(shared, firsts), len(shared) - 1)] == firsts]
                possible = len(shared) and len(runs) and len(firsts) > percent * len(runs) // 100 // SPARE
                names = [int(mix(runs + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
                rows.append((len(runs), *names, firsts.view(np.int64) if possible else None,
                             runs.tobytes() if possible else None))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
        return pa.table([pa.compute.struct_field(table.column("row"), 0),
                         *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                        names=["id", "size", "name1", "name2", "firsts", "runs"])

    grouped = texts.groupBy("block")
    answers = (grouped.applyInArrow(send, "owner long, block long, names binary, often binary")
               .groupBy("owner").applyInArrow(compare, "block long, names binary"))
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        choose, "id long, size long, name1 long, name2 long, firsts array<long>, runs binary")


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose whole sets are alike."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(check, "a long, b long"))


def group_alike(docs: DataFrame, run: int = RUN, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked if their sets have at least ``percent`` of all their
    runs in common; ``component_id`` is the smallest id that links lead to. A
    null or empty text, or one without words, has an empty set and no links. A
    row without id takes the id of nothing: its component is null. Rows that
    repeat an id are one text for the links of that id.
    """
    every = stored(index_sets(docs, run, percent))
    found = every.where("runs is not null and id is not null")
    equal = found.groupBy("name1", "name2", "size").agg(F.min("id").alias("leader"))
    copies = found.select("id", "name1", "name2", "size").join(equal, ["name1", "name2", "size"]).select("id", "leader")
    sets = found.join(equal.select(F.col("leader").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    # Of near copies, the original has the fewest runs of its own, and is the best to compare others with.
    index = (sets.select("id", "size", F.size("firsts").alias("count"), F.posexplode("firsts").alias("place", "run"))
             .select("id", "size", (-100 * F.col("count") / F.col("size")).cast("int").alias("own"), "run",
                     largest_partner(F.col("size"), F.col("count") - F.col("place"), percent).cast("int").alias("most")))

    def grouped(links: DataFrame | None) -> DataFrame:
        """The index with the group of each set so far."""
        if links is None:
            return index.withColumn("group", F.col("id"))
        groups = components_of_links(links)
        return (index.join(groups, index["id"] == groups["node"], "left")
                .select(*index.columns, F.coalesce("component", "id").alias("group")))

    def led(placed: DataFrame, order: Column, parts: int) -> DataFrame:
        """Pairs of a set and the first by ``order`` in its lists, if they
        share enough of the lists, of which one in ``parts`` has that leader."""
        leads = placed.groupBy("run").agg(F.min(F.struct(order.alias("order"), "id", "size", "group")).alias("lead"))
        fits = f"100 * least(size, lead.size) >= {percent} * greatest(size, lead.size)"
        return (placed.join(leads, "run").where(f"{fits} and group <> lead.group")
                .groupBy(F.col("lead.id").alias("a"), F.col("id").alias("b"), "size", F.col("lead.size").alias("other"))
                .agg(F.count(F.lit(1)).alias("shared"))
                .where(F.col("shared") * parts >= shared_at_least(F.col("size"), F.col("other"), percent)).select("a", "b"))

    links = stored(alike(led(grouped(None), F.col("own"), 1), sets, percent))
    # Copies of copies may be far from the original, so what is left meets one leader for each part of the lists.
    chance = F.xxhash64("id", F.pmod(F.xxhash64("run"), F.lit(LEADERS)))
    links = stored(links.union(alike(led(grouped(links), chance, 2 * LEADERS), sets, percent)))
    placed = grouped(links)
    lists = (placed.groupBy("run").agg(F.min(F.struct("own", "id", "group"))["group"].alias("lead"),
                                       F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.min("size").alias("least")).where("low <> high"))
    outside = (placed.join(lists, "run").where("group <> lead and most >= least")
               .select("run", F.col("id").alias("a"), F.col("size").alias("other_size"), F.col("most").alias("other_most"),
                       F.col("group").alias("other_group"), "lead"))
    rest = (outside.join(placed, "run").where("group <> other_group and size <= other_most and other_size <= most"
                                              " and (group = lead or a < id)")
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
            .join(sets.select(F.col("id").alias("a"), "size", F.col("firsts").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("size").alias("other_size"), F.col("firsts").alias("other")), "b")
            .where(F.size(F.array_intersect("one", "other")) >= shared_at_least(F.col("size"), F.col("other_size"), percent))
            .select("a", "b"))
    more = stored(alike(rest, sets, percent))
    groups = components_of_links(links.union(more).union(copies.select("leader", "id")))
    return (every.join(groups, every["id"] == groups["node"], "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def run_alike_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents like it."""
    return group_alike(read_table(spark, data_dir, "documents"))
