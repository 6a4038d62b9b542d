"""Text expressions that behave like Python's ``str`` methods, built from
Spark's native functions so they stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() holds (29 of them: tab,
# newline, no-break space, the Unicode space separators and line breaks).
# Spark's trim() removes only ' ', so strip uses btrim with this set.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# An ISO-8601 instant: date, 'T', time with optional seconds and fraction,
# then 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"

# Runs of letters and runs of anything else; concatenated they rebuild the text.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each maximal run of letters and
    lower-case the rest; other characters and inner spaces are unchanged.

    Unlike ``initcap``, a word starts after any non-letter: ``sql/etl``
    becomes ``Sql/Etl`` and ``7+years`` becomes ``7+Years``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 0)
    cased = F.transform(
        runs,
        lambda t: F.when(t.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))
                   .otherwise(t))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def strip_title(c: Column | str) -> Column:
    """Strip, then title-case (the clean's rule for names and labels)."""
    return title_case(strip_text(c))


def lower_text(c: Column | str) -> Column:
    return F.lower(_col(c))


def contains_text(c: Column | str, needle: str) -> Column:
    """Substring test on the lower-cased text; NULL never matches."""
    return F.coalesce(F.lower(_col(c)).contains(needle.lower()), F.lit(False))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 instant text to a UTC timestamp; anything else (junk, an
    impossible date, '') to NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def week_start(ts: Column | str) -> Column:
    """The Monday (a date) of the Monday-to-Sunday UTC week holding ``ts``."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def format_query(role: Column | str, place: str = "india") -> Column:
    """Search text for a role: the role, a space and the place."""
    return F.concat_ws(" ", _col(role), F.lit(place))


# ---- the same rules as Spark SQL text ------------------------------------------
# Plans built from many small Column calls cost one JVM round trip each; the
# cleaning and tagging paths instead build one SQL expression per column,
# which Spark parses in a single call. The results are identical.

def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    out = []
    for ch in text:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 32 or ord(ch) in (0x7f, 0x85) or ch.isspace() and ch != " ":
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def strip_sql(expr: str) -> str:
    return f"btrim({expr}, {sql_literal(UNICODE_WHITESPACE)})"


def _title_by_runs_sql(expr: str) -> str:
    """Title case by splitting into letter and non-letter runs (a lambda per
    run, evaluated without generated code)."""
    letters = sql_literal(_LETTER_RUNS)
    first = sql_literal(r"^\p{L}")
    return (f"array_join(transform(regexp_extract_all({expr}, {letters}, 0), "
            f"t -> CASE WHEN t RLIKE {first} THEN concat(upper(substring(t, 1, 1)), lower(substring(t, 2))) "
            f"ELSE t END), '')")


# Marker put before a letter that follows a non-letter; the text itself must
# not contain it.
_MARK = r"\u0001"


def title_sql(expr: str) -> str:
    """Title case with generated code only: lower-case, put the marker and a
    space before every letter that follows a non-letter, let ``initcap``
    (which capitalises after spaces and at the start) do the casing, and
    remove the markers. Text that already holds the marker character takes
    the run-splitting form, so the result is always the same."""
    follows_non_letter = sql_literal(r"(\P{L})(?=\p{L})")
    marked = f"regexp_replace(lower({expr}), {follows_non_letter}, '$1{_MARK} ')"
    fast = f"replace(initcap({marked}), '{_MARK} ', '')"
    return f"CASE WHEN instr({expr}, '{_MARK}') > 0 THEN {_title_by_runs_sql(expr)} ELSE {fast} END"


def parse_instant_sql(expr: str) -> str:
    return f"CASE WHEN {expr} RLIKE {sql_literal(ISO_INSTANT)} THEN try_to_timestamp({expr}) END"
