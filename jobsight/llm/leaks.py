"""Find benchmark questions in a corpus, re-worded ones with other numbers,
names or units included.

A text is cut into runs of ``WINDOW`` words, one after the other; a question is
cut at every word. So wherever a document holds a passage of 2 * WINDOW - 1
words of a question, some run of the document lies on a run of the question. In
each run, numbers, units and names give way to placeholders of their type; a run
that would be placeholders for the most part keeps its words instead. Runs with
equal templates are joined, and those of one question and document that lie
on one diagonal are counted together. The words behind the placeholders must
agree: where the question has the same value twice, so has the document. Up to
WINDOW - 1 words at either end of a passage lie in no full run and aren't
compared.

All of this is built-in Spark functions. Benchmark runs are broadcast only after
they have been counted; a larger benchmark is joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW = 7
BROADCAST_RUNS = 200_000

_UNITS = ("mm|cm|m|km|inches|inch|feet|foot|miles|mile|mg|g|kg|tons|pounds|ounces|ml|l|litres|liters|gallons|"
          "seconds|minutes|hours|days|weeks|months|years|percent|%|dollars|euros|cents|km/h|mph|degrees")
# The types, each with what it looks like where single spaces divide the words.
PLACEHOLDERS = {
    "\x01": r"(?<![^ ])[$€£]?[0-9][0-9.,:/]*[0-9]*[%]?(?=[.,;:!?)]*(?: |$))",
    "\x02": rf"(?<=\x01 )(?:{_UNITS})(?=[.,;:!?)]*(?: |$))",
    "\x03": r"\p{Lu}(?<=[\p{Ll},\x01\x02] .)[\p{L}'-]*",
}


def spaced(text: Column) -> Column:
    """The text with one space between words."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.when(text.contains("  "), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def template_of(text: Column) -> Column:
    """``text``, divided by single spaces, with placeholders and in lower
    case. It keeps the number of words."""
    typed = text
    for mark, pattern in PLACEHOLDERS.items():
        typed = F.regexp_replace(typed, pattern, mark)
    return F.lower(F.when(text.rlike(r"[0-9]|\p{Lu}(?<=[\p{Ll},] .)"), typed).otherwise(text))


def _runs(texts: DataFrame, key: str, pattern: str, group: int) -> DataFrame:
    """(key, at, run, template, open, before, after) of the runs that ``pattern``
    finds in (key, spaced), with the templates of the runs next to each. Runs
    that are placeholders for the most part aren't ``open`` to other values:
    their template is the run itself."""
    run, template = (F.regexp_extract_all(c, F.lit(pattern), F.lit(group)) for c in (F.lower("spaced"), template_of(F.col("spaced"))))
    typed = texts.select(key, run.alias("run"), template.alias("template"))
    runs = F.arrays_zip("run", "template", F.concat(F.array(F.lit("")), "template").alias("before"),
                        F.slice("template", 2, F.size("template")).alias("after"))
    few = F.regexp_count("template", F.lit("[\x01-\x03]")) * 2 <= WINDOW
    # The outer form, as Spark would work out the arrays a second time to drop empty ones beforehand.
    return (typed.select(key, F.posexplode_outer(runs).alias("at", "found")).select(key, "at", "found.*")
            .where("run is not null")
            .select(key, "at", "run", F.when(few, F.col("template")).otherwise(F.col("run")).alias("template"),
                    few.alias("open"), "before", "after"))


def _around(words: Column, at: Column) -> tuple[Column, Column]:
    """How many of a question's words just before and after its run at ``at``
    the document has in the same places, and how many there are."""
    left = F.least(at, F.lit(WINDOW))
    earlier, later = F.slice(words, at - left + 1, left), F.slice(words, at + WINDOW + 1, F.lit(WINDOW))
    said = F.split("before", " ")
    pairs = F.concat(F.arrays_zip(F.reverse(earlier).alias("asked"), F.reverse(said).alias("said")),
                     F.arrays_zip(later.alias("asked"), F.split(F.coalesce("after", F.lit("")), " ").alias("said")))
    return F.size(F.filter(pairs, lambda p: p["asked"] == p["said"])), F.size(earlier) + F.size(later)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5,
               broadcast_runs: int = BROADCAST_RUNS) -> DataFrame:
    """(doc_id, item_id, n_words, exact): documents that hold at least
    ``min_share`` of the runs that a question allows for, the words found, and
    whether they are the question's own words. A single run may be an everyday
    phrase, so it only counts where ``min_share`` of the words around it agree too. With other values, only runs
    open to them are asked for; the question's own words are enough where they
    make up the share of its whole length.

    Null and empty texts, and questions under WINDOW words, match nothing.
    Repeated rows give one result. Only doc_id, item_id and text are read.
    """
    tail = " [^ ]++" * (WINDOW - 1)
    # A question's first word may look like a name after the text before it, so both readings count.
    asked = benchmark.select("item_id", spaced(F.col("text")).alias("spaced"))
    after_text = asked.select("item_id", F.concat(F.lit("a "), F.ltrim("spaced")).alias("spaced"))
    pattern = rf"(?<![^ ])(?=([^ ]++{tail}))"
    own = _runs(asked, "item_id", pattern, 1).drop("before", "after")
    words = asked.select("item_id", F.split(template_of(F.col("spaced")), " ").alias("words"))
    lengths = own.groupBy("item_id").agg(F.count_distinct("at").alias("places"),
                                         F.count_distinct(F.when(F.col("open"), F.col("at"))).alias("open_places"))
    items = (own
             .union(_runs(after_text, "item_id", pattern, 1).where("at > 0").withColumn("at", F.col("at") - 1)
                    .drop("before", "after"))
             .join(lengths, "item_id").join(words, "item_id")
             .select("item_id", "words", "places", "open_places", F.col("at").alias("item_at"), F.col("run").alias("item_run"), "template")
             .distinct())
    parts = _runs(docs.select("doc_id", spaced(F.col("text")).alias("spaced")), "doc_id", rf"[^ ]++(?: [^ ]++){{0,{WINDOW - 1}}}+", 0)
    if items.count() <= broadcast_runs:
        items = F.broadcast(items)
    values = F.arrays_zip(F.split("item_run", " ").alias("asked"), F.split("run", " ").alias("said"),
                          F.split("template", " ").alias("type"))
    slots = F.transform(F.filter(values, lambda v: v["type"].rlike("[\x01-\x03]")),
                        lambda v: F.struct(v["asked"].alias("asked"), v["said"].alias("said")))
    same, near = _around(F.col("words"), F.col("item_at"))
    hits = (parts.join(items, "template")
            .select(same.alias("same"), near.alias("near"),
                    "doc_id", "item_id", "places", "open_places", "at", "open", (F.col("at") * WINDOW - F.col("item_at")).alias("diagonal"),
                    F.when(F.col("run") != F.col("item_run"), slots).alias("slots"))
            .groupBy("doc_id", "item_id", "places", "open_places", "diagonal")
            .agg(F.size(F.collect_set("at")).alias("runs"),
                 F.size(F.collect_set(F.when(F.col("open"), F.col("at")))).alias("open_runs"),
                 F.size(F.collect_set(F.when(F.col("slots").isNull(), F.col("at")))).alias("own_runs"),
                 F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
                 F.max(F.col("same") - min_share * F.col("near")).alias("around"), F.count("slots").alias("changed"))
            .where("runs > 1 or around >= 0"))
    agree = F.size(F.array_distinct(F.transform("slots", lambda s: s["asked"]))) == F.size("slots")

    def needed(places: str) -> Column:
        return min_share * F.col(places) / WINDOW

    # Where some values changed without agreeing, the runs left must be the whole share and not just near it.
    own_needed = F.when(F.col("changed") == 0, F.floor(needed("places"))).otherwise(F.ceil(needed("places")))
    return (hits.where((F.col("own_runs") >= F.greatest(F.lit(1), own_needed))
                       | (agree & (F.col("open_runs") >= F.greatest(F.lit(1), F.floor(needed("open_places"))))))
            .groupBy("doc_id", "item_id")
            .agg((F.max("runs") * WINDOW).alias("n_words"), (F.min("changed") == 0).alias("exact")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question; rows without an
    id are kept."""
    leaked = find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, with the question."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
