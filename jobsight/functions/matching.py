"""Whole-word term matching and work-type labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A "word character" for the boundary rule: a Unicode letter, a number or '_'.
_WORD = r"[\p{L}\p{N}_]"


def term_pattern(term: Column) -> Column:
    """Regex that finds ``term`` with no word character directly before or
    after it. Explicit look-arounds (rather than ``\\b``) keep the rule right
    for terms that start or end with punctuation, such as ``c++``. The term
    comes first, so that the text around it is looked at only where it occurs."""
    quoted = F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(r"\Q"), quoted, F.lit(rf"\E(?<!{_WORD}\Q"), quoted, F.lit(rf"\E)(?!{_WORD})"))


def match_term(lowered: Column, term: Column, pattern: Column) -> Column:
    """True when the already lower-cased text contains ``term``, whose
    ``term_pattern`` is given, as a whole word. The cheap ``contains`` guard
    skips the regex for most rows."""
    return lowered.contains(term) & F.regexp_like(lowered, pattern)


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, for a ``value`` that is costly to compute.

    Spark moves a filter on a plain column to where the column's inputs are, and
    computes the value there for every row and again for each use. A column
    that comes from a generator stays where it is, so each row's is computed once."""
    return df.withColumn(name, F.explode(F.array(value)))


def is_remote(*cols: Column | str) -> Column:
    """True when any of the columns, lower-cased, contains 'remote'.

    Substring semantics on purpose ('non-remote' counts); NULL never matches.
    """
    tests = [F.coalesce(F.lower(F.col(c) if isinstance(c, str) else c).contains("remote"), F.lit(False))
             for c in cols]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def work_type(*cols: Column | str) -> Column:
    """'Remote' or 'Onsite' from the given columns (title-or-city, or title only)."""
    return F.when(is_remote(*cols), F.lit("Remote")).otherwise(F.lit("Onsite"))
