"""Quality rules whose cutoffs come with a guarantee.

Each rule is a share of the text that junk has more of: symbols, capitals,
exclamation marks, repeated lines, repeated passages. A text is rejected where
the share is above the rule's cutoff. Cutoffs are chosen on labelled documents,
per stratum (the language): from the mildest down in a fixed order, cutoffs hold
while an exact binomial test shows that they reject few enough good documents.
The first that fails ends the search, so the steps need no correction.

With many labels each rule has cutoffs of its own, and may reject ``max_loss /
rules`` of good documents with an error of ``alpha`` over rules and strata. That
takes hundreds of labels. With fewer, all rules are tightened together, and what
they reject together is tested against the whole ``max_loss`` with an error of
``alpha`` over strata. Strata with too few labels for this as well are pooled.
So with probability 1 - alpha no stratum, the pool being one, loses more than
``max_loss`` of its good documents. If even the pool has too few labels, it gets
no cutoffs and loses nothing; nor does a stratum without good labels.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import measured
from .words import SPACE, Spans, Texts, find_words, mix, windows

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_capitals long, n_exclamations long")
STEPS = 200
TOGETHER = "together"
# Cutoffs of rules that are tightened together stand in this ratio: a word has about five characters.
PACE = {"symbols": 1, "capitals": 1, "exclamations": 1, "dup_lines": 5, "repeats": 5}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _in_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Names for (text, hash), so that equal ones lie in one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def measure_text(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each whole text."""
    data, offsets, count = texts.data, texts.offsets, len(texts)
    words = find_words(texts, lower=False)
    begin, hashes = windows(words, WINDOW)
    _, group, size = np.unique(_in_text(words.text[begin], hashes), return_inverse=True, return_counts=True)
    repeated = begin[size[group] > 1]
    edges = np.zeros(len(words.text) + 1, dtype=np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)

    solid = ~SPACE[data]
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)), len(data))
    ends_in_break = (end > start) & (data[np.maximum(end, 1) - 1] == 10) if len(data) else np.zeros(0, bool)
    end = end - ends_in_break
    solid_before = np.concatenate(([0], np.cumsum(solid, dtype=np.int64)))
    full = solid_before[end] > solid_before[start]
    start, end = start[full], end[full]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    _, earliest = np.unique(_in_text(line_text, Spans(data).hashes(start, end)), return_index=True)
    lines = np.bincount(line_text, minlength=count)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(SYMBOLS[data], offsets),
        "n_dup_lines": lines - np.bincount(line_text[earliest], minlength=count),
        "n_repeat_words": _per_text(np.cumsum(edges[:-1]) > 0, words.first),
        "n_lines": lines,
        "n_capitals": _per_text((data >= 65) & (data <= 90), offsets),
        "n_exclamations": _per_text(data == 33, offsets),
    }


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(f"found.{part}") / F.when(F.col(f"found.{whole}") > 0, F.col(f"found.{whole}")), F.lit(0.0))


def rules() -> dict[str, Column]:
    return {
        "symbols": _share("n_symbols", "word_chars"),
        "capitals": _share("n_capitals", "word_chars"),
        "exclamations": _share("n_exclamations", "word_chars"),
        "dup_lines": _share("n_dup_lines", "n_lines"),
        "repeats": _share("n_repeat_words", "n_words"),
    }


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p, exactly."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return math.exp(top) * math.fsum(math.exp(x - top) for x in logs)


def lowest_cutoff(at: np.ndarray, max_loss: float, level: float) -> float | None:
    """The last cutoff from the mildest down that is shown to reject at most
    ``max_loss``; ``at`` counts good documents by step."""
    total, above, cutoff = int(at.sum()), 0, None
    for step in range(STEPS, -1, -1):
        if above >= total * max_loss or chance_of_at_most(above, total, max_loss) > level:
            break
        cutoff = step / STEPS
        above += int(at[step])
    return cutoff


def choose_cutoffs(labelled: DataFrame, max_loss: float = 0.05, alpha: float = 0.05) -> DataFrame:
    """(stratum, cutoffs), a map from rule to cutoff, from rows (stratum,
    quality, and a column per rule). Only counts per step of a rule's value
    are gathered: at most STEPS + 1 rows for a stratum and rule."""
    names = list(rules())
    good = labelled.where("quality = 1")
    values = {n: F.col(n) for n in names} | {TOGETHER: F.greatest(*[F.col(n) / PACE[n] for n in names])}
    steps = (good.select("stratum", F.explode(F.create_map(*[x for n, v in values.items() for x in (F.lit(n), v)]))
                         .alias("rule", "value"))
             .groupBy("stratum", "rule", F.least(F.ceil(F.col("value") * STEPS), F.lit(STEPS)).cast("int").alias("step"))
             .agg(F.count(F.lit(1)).alias("n")))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rule = rows["rule"].iloc[0]
        strata = [(stratum if isinstance(stratum, str) else None,
                   np.bincount(part["step"], weights=part["n"], minlength=STEPS + 1).astype(np.int64))
                  for stratum, part in rows.groupby("stratum", dropna=False)]
        level = alpha / len(strata)
        single = max_loss / len(names), level / len(names)
        if rule != TOGETHER:
            chosen = [(stratum, rule, lowest_cutoff(at, *single)) for stratum, at in strata]
        else:
            few = [(stratum, at) for stratum, at in strata if lowest_cutoff(at, *single) is None]
            alone = {stratum: lowest_cutoff(at, max_loss, level) for stratum, at in few}
            pool = sum((at for stratum, at in few if alone[stratum] is None), np.zeros(STEPS + 1, np.int64))
            pooled = lowest_cutoff(pool, max_loss, level)
            found = {stratum: pooled if cutoff is None else cutoff for stratum, cutoff in alone.items()}
            chosen = [(stratum, n, min(1.0, cutoff * PACE[n])) for stratum, cutoff in found.items()
                      if cutoff is not None for n in names]
        return pd.DataFrame(chosen, columns=["stratum", "rule", "cutoff"])

    chosen = steps.groupBy("rule").applyInPandas(choose, "stratum string, rule string, cutoff double")
    return (chosen.where("cutoff is not null").groupBy("stratum")
            .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judge_quality(docs: DataFrame, labels: DataFrame, max_loss: float = 0.05, alpha: float = 0.05) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``found`` (its counts),
    ``base_failed`` (under 20 words, or over 30% of them in repeated passages)
    and ``kept``.

    A null or empty text has no words and fails. Labels without a document, or
    with a null quality, say nothing. A null language is a stratum like any
    other. Repeated rows are judged alike.
    """
    tried = measured(docs, "text", ["doc_id", "lang"], COUNTS, measure_text)
    labelled = (tried.select(F.col("row.doc_id").alias("doc_id"), F.col("row.lang").alias("stratum"),
                             *[c.alias(n) for n, c in rules().items()])
                .join(labels.select("doc_id", "quality"), "doc_id"))
    cutoffs = choose_cutoffs(labelled, max_loss, alpha)
    every = measured(docs, "text", docs.columns, COUNTS, measure_text)
    above = [F.coalesce(c > F.col("cutoffs")[n], F.lit(False)) for n, c in rules().items()]
    failed = (F.col("found.n_words") < 20) | (100 * F.col("found.n_repeat_words") > 30 * F.col("found.n_words"))
    joined = every.join(cutoffs, F.col("row.lang").eqNullSafe(F.col("stratum")), "left")
    rejected = above[0]
    for rule in above[1:]:
        rejected = rejected | rule
    return joined.select("row", "found", failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = judge_quality(docs.select("doc_id", "lang", "text"), read_table(spark, data_dir, "labels"))
    return judged.select("row.doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
                         "found.n_repeat_words", "base_failed", "kept")
