"""Conversations put together from messages that quote each other.

Quoted lines begin with one ">" for each level. A message answers the one whose
own words it quotes at the first level. Lines are compared by a hash of their
words in lower case. Where several messages of a conversation wrote a line, the
latest before the quote is meant, so there is at most one link for each quoted
line, however common the line and however long the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import components_of_links

_MARKS = r"^[ \t]*(?:>[ \t]*)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _passage(line: Column) -> Column:
    """What equal lines have in common; null without words."""
    words = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))
    return F.when(words != "", F.sha2(words, 256))


def quote_lines(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage, length) for each line with words:
    level 0 is the message's own."""
    lines = messages.select("conv_id", "turn", F.explode_outer(F.split("text", "\n")).alias("line"))
    line = F.col("line")
    return (lines.select("conv_id", "turn", _level(line).alias("level"), _passage(line).alias("passage"),
                         F.length(F.trim(F.regexp_replace(line, _MARKS, ""))).alias("length"))
            .where("passage is not null"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to, quoted, found): for each message that quotes an
    earlier one of its conversation, the turn it answers and how many
    characters it quotes of it. Of several, the most quoted counts, then the
    latest. ``found`` are the passages quoted from any of them."""
    lines = (quote_lines(messages).where("level <= 1 and conv_id is not null and turn is not null")
             .groupBy("conv_id", "passage", "turn")
             .agg(F.max(F.when(F.col("level") == 1, F.col("length"))).alias("length"), F.min("level").alias("level")))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    writer = F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(earlier)
    return (lines.withColumn("reply_to", writer).where("length is not null and reply_to is not null")
            .groupBy("conv_id", "turn", "reply_to").agg(F.sum("length").alias("quoted"), F.collect_set("passage").alias("found"))
            .groupBy("conv_id", "turn").agg(F.max(F.struct("quoted", "reply_to")).alias("best"),
                                            F.flatten(F.collect_list("found")).alias("found"))
            .select("conv_id", "turn", "best.reply_to", "best.quoted", "found"))


def build_threads(messages: DataFrame) -> DataFrame:
    """(conv_id, thread, turn, role, text, reply_to): every message without its
    quotes. Only lines that an earlier message wrote go, with what those quote in
    turn; a line that merely begins with ">" stays. Ordered by conv_id, thread and turn, each message comes after the
    one it answers; ``thread`` is the turn that began the exchange.

    A message that quotes nobody begins a thread. Null texts become empty. A
    null turn can't be placed: the message is a thread without number. Repeated
    rows stay, with the same links.
    """
    replies = link_quotes(messages).select("conv_id", "turn", "reply_to", "found")
    threads = (components_of_links(replies.select(F.struct("conv_id", "turn").alias("message"),
                                                  F.struct("conv_id", F.col("reply_to").alias("turn")).alias("answered")))
               .select("node.conv_id", "node.turn", F.col("component.turn").alias("thread")))
    # In a message that quotes, deeper levels and empty marked lines belong to its quotes.
    own = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.col("found").isNull() | (_level(line) == 0)
                   | ((_level(line) == 1) & _passage(line).isNotNull() & ~F.array_contains("found", F.coalesce(_passage(line), F.lit("")))))
    text = F.regexp_replace(F.array_join(own, "\n"), r"^\n+|\s+\z", "")
    return (messages.select("conv_id", "turn", "role", "text")
            .join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "role", text.alias("text"), "reply_to"))
