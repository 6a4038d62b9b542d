"""Mend the turns of conversations with the cheapest edits.

A conversation should be an optional system message and then pairs of user and
assistant. Each message is kept, given the other role or deleted, and missing
ones are inserted. Blank and repeated messages must go, and keeping one that was
cut off costs as much as an insertion. The edits are found by dynamic
programming over the four states of that form, from the end of a conversation to
its start; a forward pass then takes the cheapest edit at each message, and the
first by letter among equally cheap ones.

A conversation may hold any number of messages, so it is cut into chunks that are
solved side by side. What lies behind a chunk shows in it only as a vector of four
costs. Each chunk first guesses this vector. Then those whose successor came to
another one run again, only as far back as their costs differ from before by more
than a constant, until none is left. Differences die out within a few messages
in nearly all conversations; where they don't, as among messages of one role only, a
pass settles one more chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .order import number_within

CHUNK = 1 << 14
SPACES = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# What a conversation holds so far: nothing, or a last message of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a message of the role that is due leads.
NEXT = (USER, USER, ASSISTANT, USER)
# How many messages are missing at the end, and what they cost.
MISSING = (0, 2, 1, 0)
AT_END = tuple(INSERT * n for n in MISSING)


def _edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, state after it) of each edit that a message allows, by
    letter. Its code is 3 * role + fault: 0 for none, 1 if cut off, 2 if it must go."""
    role, fault = divmod(code, 3)
    edits = [("D", DELETE, state), ("I", INSERT, NEXT[state])]
    if fault < 2:
        if role == 0 and state == START:
            edits.append(("K", CUT_OFF * fault, SYSTEM))
        elif role in (1, 2) and NEXT[state] == role + 1:
            edits.append(("K", CUT_OFF * fault, NEXT[state]))
        edits.append(("R", RETYPE + CUT_OFF * fault, NEXT[state]))
    return edits


@cache
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of a message and all that follows, by the state before it, from
    the costs after it."""
    costs = [min(cost + after[to] for letter, cost, to in _edits(code, state) if letter != "I") for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def levelled(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the smallest: equal for vectors that differ by a constant."""
    return tuple(c - min(costs) for c in costs)


@cache
def edit_at(code: int, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """The cheapest edits of a message, least by letter: the insertions before
    it, its letter, and the state after it."""
    costs, inserted = costs_before(code, after), 0
    while True:
        for letter, cost, to in _edits(code, state):
            if cost + (costs if letter == "I" else after)[to] == costs[state]:
                break
        if letter != "I":
            return inserted, letter, to
        state, inserted = to, inserted + 1


def costs_back(codes: bytes, end: tuple[int, ...], known: bytes = b"") -> bytes:
    """Levelled costs before each message and at the end, four bytes each. With
    ``known``, the answer for another end, only what differs is worked out."""
    found = bytearray(known or bytes(4 * len(codes) + 4))
    found[-4:] = row = bytes(end)
    for at in range(len(codes) - 1, -1, -1):
        row = bytes(levelled(costs_before(codes[at], tuple(row))))
        if known and found[4 * at:4 * at + 4] == row:
            break
        found[4 * at:4 * at + 4] = row
    return bytes(found)


def judge_turns(turns: DataFrame) -> DataFrame:
    """Each row of ``turns`` as the struct ``row``, with its ``conv_id``,
    ``turn`` and ``role``, its ``place`` in the conversation and its ``fault``:
    blank, duplicate (role and text stood earlier), truncated (no full stop,
    question or exclamation mark at the end) or null.

    Messages are in the order of ``turn``, null first; those of one turn by role
    and text. A null role or text counts as one space, and messages without a
    conversation are one.
    """
    said = turns.select(F.struct(*[F.col(f"`{c}`") for c in turns.columns]).alias("row"), "conv_id", "turn",
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    named = said.select("row", "conv_id", "turn", "role", F.xxhash64("role", "text").alias("name"),
                        F.length("text").alias("size"), F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1).alias("last"))
    placed = number_within(named, ["conv_id"], ["turn", "role", "name"], "place")
    firsts = (placed.groupBy("conv_id", "role", "name", "size").agg(F.min("place").alias("at"))
              .select(F.col("conv_id").alias("conv"), "at"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("at").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return (placed.join(firsts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("at")), "left")
            .select("row", "conv_id", "turn", "role", "place", fault.alias("fault")))


def _of_type(field: str, rows: DataFrame) -> str:
    return f"{field} {rows.schema[field].dataType.simpleString()}"


def _solve(chunks: DataFrame) -> DataFrame:
    """The ``costs`` of chunks for their ``end``, and the first of them. Costs
    that are there already are for another end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, ends, known = (batch.column(c).to_pylist() for c in ("codes", "end", "costs"))
            costs = [costs_back(c, e, k) for c, e, k in zip(codes, ends, known, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(costs), pa.array([c[:4] for c in costs])],
                                             batch.schema.names)

    return chunks.mapInArrow(run, f"{_of_type('conv_id', chunks)}, chunk long, last boolean, codes binary, end binary, "
                                  "costs binary, first binary")


def solve_chunks(judged: DataFrame, size: int = CHUNK) -> DataFrame:
    """Chunks of up to ``size`` messages, with the right costs before each."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    # Codes are below 128 and so one byte of a string each.
    codes = judged.select("conv_id", F.expr(f"place div {size}").alias("chunk"), "place",
                          F.char((3 * role + fault).cast("long")).alias("code"))
    finals = codes.groupBy(F.col("conv_id").alias("conv")).agg(F.max("chunk").alias("final"))
    guess = F.lit(bytes(AT_END))
    packed = (codes.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("c"))
              .join(finals, F.col("conv_id").eqNullSafe(F.col("conv")))
              .select("conv_id", "chunk", (F.col("chunk") == F.col("final")).alias("last"),
                      F.encode(F.array_join("c.code", ""), "utf-8").alias("codes"), guess.alias("end"),
                      F.lit(b"").alias("costs"), F.lit(b"").alias("first")))
    solved = _solve(packed).checkpoint()
    while True:
        behind = solved.where("chunk > 0").select(F.col("conv_id").alias("conv"), (F.col("chunk") - 1).alias("before"),
                                                  F.col("first").alias("right_end"))
        met = solved.join(behind, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("chunk") == F.col("before")), "left")
        wrong = F.coalesce(F.col("right_end") != F.col("end"), F.lit(False))
        if met.where(wrong).isEmpty():
            return solved
        again = met.where(wrong).withColumn("end", F.col("right_end")).select(solved.columns)
        solved = met.where(~wrong).select(solved.columns).unionByName(_solve(again)).checkpoint()


def trace_chunks(solved: DataFrame, size: int = CHUNK) -> DataFrame:
    """(conv_id, place, state, inserted, letter) for each message: what the
    conversation holds before its edits, the insertions before it and its own
    edit. The end of a conversation is a row without a letter.

    A chunk is traced from each state it may begin in. Which one it was follows
    from the chunks before it, at four numbers for each of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (chunk, last, codes, costs) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("chunk", "last", "codes", "costs")), strict=True)):
                after = [tuple(costs[at:at + 4]) for at in range(4, len(costs), 4)]
                ends, traces = [], []
                for begin in range(4) if chunk else [START]:
                    state, steps = begin, []
                    for code, follows in zip(codes, after, strict=True):
                        inserted, letter, to = edit_at(code, state, follows)
                        steps.append({"state": state, "inserted": inserted, "letter": letter})
                        state = to
                    if last:
                        steps.append({"state": state, "inserted": MISSING[state], "letter": ""})
                    ends.append(state)
                    traces.append(steps)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(row, 1), pa.array([chunk]), pa.array([ends], pa.list_(pa.int32())),
                     pa.array([traces], steps_type)], ["conv_id", "chunk", "ends", "traces"])

    steps_type = pa.list_(pa.list_(pa.struct([("state", pa.int32()), ("inserted", pa.int32()), ("letter", pa.string())])))
    traced = solved.mapInArrow(run, f"{_of_type('conv_id', solved)}, chunk long, ends array<int>, "
                                    "traces array<array<struct<state:int,inserted:int,letter:string>>>").checkpoint()
    ways = traced.groupBy(F.col("conv_id").alias("conv")).agg(F.array_sort(F.collect_list(F.struct("chunk", "ends"))).alias("ways"))
    begins = F.aggregate("ways", F.array(F.lit(START)),
                         lambda found, way: F.concat(found, F.array(way["ends"][F.element_at(found, -1)])))
    chosen = ways.select("conv", F.posexplode(begins).alias("nth", "begin"))
    return (traced.join(chosen, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("chunk") == F.col("nth")))
            .select("conv_id", "chunk", F.posexplode(F.col("traces")[F.col("begin")]).alias("nth", "step"))
            .select("conv_id", (F.col("chunk") * size + F.col("nth")).alias("place"), "step.*"))


def repair_judged(judged: DataFrame, size: int = CHUNK) -> DataFrame:
    """The edits of conversations that ``judge_turns`` has read."""
    edits = trace_chunks(solve_chunks(judged, size), size).withColumnsRenamed({"conv_id": "conv", "place": "at"})
    each = (edits.join(judged, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
            .select("*", F.explode(F.sequence(F.lit(0), "inserted")).alias("step"))
            .withColumn("edit", F.when(F.col("step") < F.col("inserted"), "I").otherwise(F.col("letter")))
            .where("edit <> ''"))
    due = F.when((F.col("state") == USER) == (F.col("step") % 2 == 0), "assistant").otherwise("user")
    price = F.when(F.col("edit") == "I", INSERT).when(F.col("edit") == "D", DELETE).otherwise(
        F.when(F.col("edit") == "R", RETYPE).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    return each.select(
        F.col("conv").alias("conv_id"), F.col("at").alias("place"), "step", "edit", price.cast("long").alias("cost"),
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", due).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.coalesce("row.text", F.lit(" "))).alias("text"),
        F.when(F.col("edit") != "I", F.col("row")).alias("row"))


def repair_turns(turns: DataFrame, size: int = CHUNK) -> DataFrame:
    """One row for each edit of each conversation, in the order of ``place`` and
    ``step``: ``edit`` (K keep, R other role, D delete, I insert), its ``cost``, the
    ``role`` and ``text`` that the mended conversation has there (null if
    deleted), and the struct ``row`` of the message (null if inserted).

    See ``judge_turns`` for nulls, ties and repeats. An empty table gives an
    empty result.
    """
    return repair_judged(judge_turns(turns), size)


def _fingerprints(edits: DataFrame) -> DataFrame:
    """(conv, cost, audit, repaired_sha256) by conversation. Messages stream
    through the hash, so none is held longer than its batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_conv, done = None, []
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            for conv, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_conv is None or open_conv[0] != conv:
                    if open_conv:
                        done.append(open_conv)
                    open_conv, break_line = [conv, 0, [], hashlib.sha256()], ""
                open_conv[1] += cost
                open_conv[2].append(edit)
                if role is not None:
                    open_conv[3].update(f"{break_line}{role}:{text}".encode())
                    break_line = "\n"
            yield packed(done, kinds)
            done = []
        if open_conv:
            yield packed([open_conv], kinds)

    def packed(convs: list, kinds: list) -> pa.RecordBatch:
        rows = [(conv, cost, "".join(letters), digest.hexdigest()) for conv, cost, letters, digest in convs]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    names = ["conv", "cost", "audit", "repaired_sha256"]
    ordered = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
               .select("conv_id", "edit", "cost", "role", "text"))
    return ordered.mapInArrow(run, f"conv {edits.schema['conv_id'].dataType.simpleString()}, cost long, audit string, "
                                   "repaired_sha256 string")


def audit_turns(turns: DataFrame, size: int = CHUNK) -> DataFrame:
    """What is wrong with each conversation, and what mends it.

    Per ``conv_id``: ``gaps`` in the numbering of turns, messages that are
    ``blank``, ``duplicate`` or ``truncated``, neighbours with ``illegal`` roles, the
    ``cost`` of the cheapest edits, their letters in order (``audit``), and the
    SHA-256 of the mended conversation, a line ``role:text`` for each message.
    """
    judged = judge_turns(turns)
    initial = F.substring("role", 1, 1)
    behind = judged.select(F.col("conv_id").alias("conv"), (F.col("place") - 1).alias("before"), initial.alias("next"))
    pairs = judged.join(behind, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("before")), "left")
    legal = F.concat(initial, "next").isin("su", "ua", "au")
    counts = pairs.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("next").isNotNull() & ~legal).alias("illegal"))
    return (counts.join(_fingerprints(repair_judged(judged, size)), F.col("conv_id").eqNullSafe(F.col("conv")))
            .drop("conv"))
