"""Score texts with a hierarchical Pitman-Yor language model.

The probability of a word depends on the word before it. Each word that was
met often enough to learn from is a context of its own, and so are the start of
a text and all rarer words together. A context is a restaurant whose tables serve words; when
a table is opened, a customer goes to the parent restaurant, which all contexts
share, and from there to a uniform choice. Seats are drawn anew in each Gibbs
sweep given the seats of all other words, and the predictions of the later
sweeps are averaged.

Words are dealt by their hash to rooms, and each room seats its own words: a
word's probability is its room's, which is counted exactly, times its own within
the room. So rooms are sampled side by side and need nothing from each other.
A block of texts asks once for each word and context, so what a room holds of a
word grows with the number of blocks and not with the word's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from .blocks import first_of_each, group_texts, in_blocks, owner_of, packed, repeated_key, totals, unpacked
from .tables import with_row
from .words import Texts, find_words, mix, slices

CONTEXT_COUNT = 100  # a word met as often as this is a context
SWEEPS, BURN_IN = 8, 3
STRENGTH = 5.0
ROOM_STRENGTH = 10.0
END = mix(np.array([1], dtype=np.uint64))[0]


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, name) of all tokens: the words of each text, then its end."""
    words = find_words(texts)
    return (np.insert(words.text, words.first[1:], np.arange(len(texts))), np.insert(words.hash, words.first[1:], END))


def count_words(texts: DataFrame, owners: int) -> DataFrame:
    """(distinct, total, names, counts) for each part of the vocabulary, with
    the words of each that are contexts, and the end of texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens_of(texts)[1], return_counts=True) for texts in slices(batch.column(0))]
            if found:
                names = np.concatenate([f[0] for f in found])
                counts, _ = totals(names, np.concatenate([f[1] for f in found]))
                names = np.unique(names)
                yield from packed(owner_of(names, owners), "owner", {"names": names, "counts": counts}).to_batches()

    def count(table: pa.Table) -> pa.Table:
        names = unpacked(table, "names", np.uint64)
        sums, _ = totals(names, unpacked(table, "counts", np.int64))
        names = np.unique(names)
        often = (sums >= CONTEXT_COUNT) | (names == END)
        return pa.table({"distinct": [len(sums)], "total": [int(sums.sum())],
                         "names": [names[often].view(np.int64)], "counts": [sums[often]]})

    return (texts.select("text").mapInArrow(send, "owner long, names binary, counts binary")
            .groupBy("owner").applyInArrow(count, "distinct long, total long, names array<long>, counts array<long>"))


def take_seats(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """How many tables each dish has after its customers sat down one by one.

    The next customer opens a table with the weight ``opening``, and joins one
    with the weight of those seated less a discount for each table. From the
    32nd on, customers come in groups of a sixteenth, which see the same seats.
    """
    tables = (customers > 0).astype(np.int64)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = max(1, seated // 16)
        chance = opening[left] / (opening[left] + seated - discount * tables[left])
        tables[left] += draw.binomial(np.minimum(group, customers[left] - seated), chance)
        seated += group
        left = left[customers[left] > seated]
    return tables


def discount_of(customers: np.ndarray) -> float:
    """The usual estimate, from how many dishes have one customer and two."""
    once, twice = np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)
    return float(np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.95))


def seat_room(word: np.ndarray, context: np.ndarray, customers: np.ndarray, seed: int) -> np.ndarray:
    """The probability of each pair's word after its context, within the room.
    ``word`` numbers the room's words from 0; a pair without customers is one
    that is only asked for. All words never seen share one dish."""
    draw = np.random.default_rng(seed)
    here = np.bincount(context, weights=customers)
    seen = np.bincount(word, weights=customers) > 0
    uniform = 1.0 / (np.count_nonzero(seen) + 1)
    discount, upper_discount = discount_of(customers), discount_of(np.bincount(word, weights=customers))
    above = np.full(len(seen), uniform)
    tables_here = np.bincount(context, weights=customers > 0)
    upper_tables, average = float(np.count_nonzero(seen)), np.zeros(len(word))
    for sweep in range(SWEEPS):
        opening = (STRENGTH + discount * tables_here[context]) * above[word]
        tables = take_seats(customers, opening, discount, draw)
        tables_here = np.bincount(context, weights=tables)
        sent = np.bincount(word, weights=tables).astype(np.int64)
        upper = take_seats(sent, np.full(len(sent), (STRENGTH + upper_discount * upper_tables) * uniform),
                           upper_discount, draw)
        upper_tables = float(upper.sum())
        above = (sent - upper_discount * upper + (STRENGTH + upper_discount * upper_tables) * uniform) \
            / (STRENGTH + sent.sum())
        if sweep >= BURN_IN:
            average += ((customers - discount * tables + (STRENGTH + discount * tables_here[context]) * above[word])
                        / (STRENGTH + here[context]))
    return average / (SWEEPS - BURN_IN)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Each row's other columns as ``row``, with ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from rows that aren't ``held_out`` and scores all. Scores
    are log10 probabilities of the whole text; ``base_score`` is that of single
    words, each count raised by one. A null or empty text is one token, its
    end. Rows that repeat are texts like others. With nothing to learn from,
    all words are alike.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    texts, owners = in_blocks(marked)
    vocabulary = count_words(marked.where("not held_out"), owners).checkpoint()
    sums = vocabulary.agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = sums[0] or 0, sums[1] or 0
    common = vocabulary.select(F.explode(F.arrays_zip("names", "counts")).alias("w")).select("w.*").toArrow()
    names, counts = common.column("names").to_numpy().view(np.uint64), common.column("counts").to_numpy()
    order = np.argsort(names)
    names, counts = names[order], counts[order]
    train_texts = int(counts[names == END].sum())
    names, counts = names[names != END], counts[names != END]
    # Tokens after each context: rarer words, the common ones, the start.
    after = np.array([0, *counts, train_texts], dtype=np.int64)
    after[0] = total - after.sum()
    context_type = np.min_scalar_type(len(after))

    def asked(table: pa.Table) -> tuple:
        """The distinct (word, context) of a block with their training counts,
        and for each token its text and its place among them."""
        held = pa.compute.struct_field(table.column("row"), [table.schema.field("row").type.get_field_index("held_out")])
        held = held.to_numpy().astype(bool)
        text, word = zip(*[(text + t.first, name) for t in group_texts(table) for text, name in [tokens_of(t)]], strict=True)
        text, word = np.concatenate(text), np.concatenate(word)
        before = np.concatenate(([END], word[:-1]))
        at = np.minimum(np.searchsorted(names, before), max(0, len(names) - 1))
        context = np.where(names[at] == before, at + 1, 0) if len(names) else np.zeros(len(word), np.int64)
        context[before == END] = len(after) - 1
        pair, first, place = np.unique(mix(word + context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                       return_index=True, return_inverse=True)
        learnt = np.bincount(place, weights=~held[text], minlength=len(pair)).astype(np.int32)
        return word[first], context[first].astype(context_type), learnt, text, place

    def send(table: pa.Table) -> pa.Table:
        word, context, learnt, _, _ = asked(table)
        return packed(owner_of(word, owners), "owner", {"words": word, "contexts": context, "counts": learnt},
                      block=table.column("block")[0].as_py())

    def seat(table: pa.Table) -> pa.Table:
        owner = table.column("owner")[0].as_py()
        word, context = unpacked(table, "words", np.uint64), unpacked(table, "contexts", context_type).astype(np.int64)
        known, word_at = totals(word, unpacked(table, "counts", np.int32))
        pair, pair_at = np.unique(word_at * len(after) + context, return_inverse=True)
        customers = np.bincount(pair_at, weights=unpacked(table, "counts", np.int32)).astype(np.int64)
        pair_context = pair % len(after)
        inside = seat_room(pair // len(after), pair_context, customers, owner)
        room = np.bincount(pair_context, weights=customers, minlength=len(after))
        usual = (room.sum() + 1) / (total + owners)
        chance = inside * ((room + ROOM_STRENGTH * usual) / (after + ROOM_STRENGTH))[pair_context]
        block = repeated_key(table, "block", "words", np.uint64)
        scores = packed(block, "block", {"scores": np.log10(chance)[pair_at].astype(np.float32)}, owner=owner)
        # A word's count goes to a block once, whatever stands before it there.
        once = first_of_each(block, word)
        counts = packed(block[once], "block", {"known": known[word_at[once]].astype(np.int64)})
        return scores.append_column("known", counts.column("known"))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        word, _, _, text, place = asked(table)
        answers = answers.sort_by("owner")
        owner = owner_of(word, owners)
        chance = np.empty(len(word))
        chance[np.argsort(owner, kind="stable")] = unpacked(answers, "scores", np.float32)
        once = word[first_of_each(owner, word)]
        by_name = np.argsort(once)
        known = unpacked(answers, "known", np.int64)[by_name[np.searchsorted(once[by_name], word)]]
        tokens = np.bincount(text, minlength=len(table))

        def add(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, weights=values[place], minlength=len(table))

        return pa.table([table.column("row"), pa.array(tokens, pa.int64()), pa.array(add(known > 0).astype(np.int64)),
                         pa.array(add(np.log10(known + 1.0)) - tokens * np.log10(total + distinct + 1.0)),
                         pa.array(add(chance))], names=["row", "n_tokens", "n_known", "base_score", "score"])

    grouped = texts.groupBy("block")
    answers = (grouped.applyInArrow(send, "owner long, block long, words binary, contexts binary, counts binary")
               .groupBy("owner").applyInArrow(seat, "block long, owner long, scores binary, known binary"))
    scored = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        score, with_row(texts, "n_tokens long, n_known long, base_score double, score double"))
    return scored.select("row", "row.held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of them is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return scored.select("row.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
