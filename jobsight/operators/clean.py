"""Cleaning and de-duplication of the raw posting history.

The raw history repeats postings across weekly runs and role searches. The
curated table keeps, for each apply link, the sighting with the lowest id
(the first one loaded), and normalises its text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_instant_sql, sql_literal, strip_sql, strip_title, title_sql
from ..schemas import RAW_COLUMNS

# Fill values for missing location fields.
DEFAULT_CITY = "Unknown"
DEFAULT_COUNTRY = "India"


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "id") -> DataFrame:
    """One row per key combination: the one with the smallest ``order``.

    NULL keys compare equal, so all rows with a NULL key form one group. The
    ``row_number() == 1`` filter is planned as a WindowGroupLimit: each map
    task keeps one row per key before the shuffle, so a hot key (a generic
    portal link, the NULL link) reaches the reducer as at most one row per
    map task instead of all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (df.withColumn("_first", F.row_number().over(w))
              .where(F.col("_first") == 1)
              .drop("_first"))


def fill_defaults(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Replace NULL with a default per column; empty strings stay."""
    return df.na.fill(dict(values))


# Per-column rules as Spark SQL over the column's own name.
FULL_RULES: dict[str, str] = {
    "role_searched": title_sql(strip_sql("role_searched")),
    "job_title": title_sql(strip_sql("job_title")),
    "job_description": strip_sql("job_description"),
    "job_city": title_sql(strip_sql(f"coalesce(job_city, {sql_literal(DEFAULT_CITY)})")),
    "job_country": f"coalesce({title_sql(strip_sql('job_country'))}, {sql_literal(DEFAULT_COUNTRY)})",
    "posted_date": parse_instant_sql("posted_date"),
}

# The scheduled light clean: location fill and the city's normalisation only.
LIGHT_RULES: dict[str, str] = {
    "job_city": FULL_RULES["job_city"],
    "job_country": f"coalesce(job_country, {sql_literal(DEFAULT_COUNTRY)})",
}


def normalise(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply per-column SQL rules in one projection, keeping column order."""
    return df.selectExpr(*[f"{rules[c]} AS `{c}`" if c in rules else f"`{c}`" for c in df.columns])


def clean(raw: DataFrame, rules: Mapping[str, str], key: str = "job_apply_link") -> DataFrame:
    """Keep the first sighting per link, then normalise it.

    No rule changes the id or the link, so de-duplicating first gives the same
    table while the text functions run only on the survivors.
    """
    return normalise(keep_first(raw.select(*RAW_COLUMNS), [key]), rules)


def clean_full(raw: DataFrame) -> DataFrame:
    """The curated jobs table: fill, strip, title-case, parse, keep first per link."""
    return clean(raw, FULL_RULES)


def clean_light(raw: DataFrame) -> DataFrame:
    """The light clean: fill city and country, normalise the city, keep first per link."""
    return clean(raw, LIGHT_RULES)


def dedup_by_identity(raw: DataFrame) -> DataFrame:
    """First raw row per (title, city, company), raw values, NULL equal to NULL."""
    return keep_first(raw.select(*RAW_COLUMNS), ["job_title", "job_city", "company_name"])


def normalize_employment_type(raw: DataFrame) -> DataFrame:
    """Employment types of all raw rows, stripped and title-cased, counted."""
    typed = (raw.select(strip_title("job_employment_type").alias("job_employment_type"))
                .where(F.col("job_employment_type").isNotNull()))
    return (typed.groupBy("job_employment_type").agg(F.count(F.lit(1)).alias("count"))
                 .orderBy(F.col("count").desc(), F.col("job_employment_type")))
