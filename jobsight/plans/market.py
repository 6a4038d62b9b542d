"""The job market over time: how fast companies hire, which skills gain, how long
postings stay open, and what the curated tables leave out or count twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.matching import match_term, term_pattern, with_computed
from ..functions.text import UNICODE_WHITESPACE, strip_text, week_start
from ..operators.clean import FULL_RULES, clean_full, normalise
from ..operators.counting import count_by
from ..operators.history import run_date
from ..operators.skills import normalised_terms
from ..sources.tables import raw_jobs, skill_terms
from . import curated
from .analyses import DATA_ROLES, explode_skills
from .skill_insights import skill_rows_with_job_marker

# Endings of company names that say nothing about who the company is.
LEGAL_FORMS = ("pvt", "private", "ltd", "limited", "llp", "inc")

_WORD = r"[\p{L}\p{Nd}]+"
_SPACE = f"[{UNICODE_WHITESPACE}]"
# "3 years", "5+ yrs", "3 - 5 years": group 1 is the first number.
_YEARS = (rf"(?i)(?<![\p{{L}}\p{{Nd}}.])([0-9]{{1,2}}){_SPACE}*(?:\+|(?:-|–|to){_SPACE}*[0-9]{{1,2}}{_SPACE}*\+?)?{_SPACE}*"
          r"(?:years?|yrs?)(?!\p{L})")


def load_dates(rows: DataFrame) -> Column:
    """All load dates in order, as one array: there is one a week."""
    return rows.agg(F.array_sort(F.collect_set(run_date()))).scalar()


def _postings(raw: DataFrame, *first: Column) -> DataFrame:
    """One row per link that isn't NULL: the numbers, from 1, of the first and
    last load that hold it, how many loads there are, and the ``first`` columns of
    its row with the lowest id."""
    loads = load_dates(raw)
    found = (raw.where("job_apply_link is not null").groupBy("job_apply_link")
             .agg(F.min(run_date()).alias("run_date"), F.max(run_date()).alias("_last"),
                  F.min_by(F.struct(*first), "id").alias("_first")))
    return found.select("run_date", "_first.*", F.array_position(loads, F.col("run_date")).alias("opened"),
                        F.array_position(loads, F.col("_last")).alias("seen_last"), F.size(loads).alias("loads"))


def company_hiring_velocity(raw: DataFrame, after: int = 4) -> DataFrame:
    """New postings of each company in each load, and how many of them were
    still open ``after`` loads later (NULL if so many haven't passed)."""
    rows = _postings(raw, F.col("company_name"))
    passed = F.col("opened") + after <= F.col("loads")
    counts = rows.groupBy("company_name", "run_date").agg(
        F.count(F.lit(1)).alias("new_postings"),
        F.sum(F.when(passed, (F.col("seen_last") >= F.col("opened") + after).cast("long"))).alias("still_open"))
    return counts.withColumn("open_share", F.col("still_open") / F.col("new_postings"))


def posting_survival(raw: DataFrame) -> DataFrame:
    """The share of each role's postings that stay open for at least so many
    loads, by the Kaplan-Meier estimate: postings still there in the last load
    count as long as they were seen, and not as closed."""
    rows = _postings(normalise(raw.select("id", "role_searched", "job_apply_link", "created_at"),
                               {"role_searched": FULL_RULES["role_searched"]}), F.col("role_searched"))
    ends = (rows.groupBy("role_searched", (F.col("seen_last") - F.col("opened") + 1).alias("k"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("seen_last") < F.col("loads")).alias("closed")))
    # From here on there is a row for each role and number of loads.
    spans = ends.groupBy("role_searched").agg(F.map_from_entries(F.collect_list(F.struct("k", F.struct("n", "closed")))).alias("ends"),
                                              F.max("k").alias("longest"))
    steps = spans.select("role_searched", "ends", F.explode(F.sequence(F.lit(1), F.col("longest").cast("int"))).alias("loads_open"))
    end = F.col("ends")[F.col("loads_open").cast("long")]
    counted = steps.select("role_searched", "loads_open", F.coalesce(end["n"], F.lit(0)).alias("n"),
                           F.coalesce(end["closed"], F.lit(0)).alias("closed"))
    by_role = Window.partitionBy("role_searched")
    left = counted.withColumn("at_risk", F.sum("n").over(by_role.orderBy(F.desc("loads_open"))))
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_role.orderBy("loads_open"))
    return left.select("role_searched", "loads_open", "at_risk", "closed", share.alias("open_share"))


def skill_trend_shift(tagged: DataFrame) -> DataFrame:
    """Each skill's share of postings in the first and in the last quarter of
    the loads, and the change, ranked by size."""
    loads = load_dates(tagged)
    rows = skill_rows_with_job_marker(tagged.withColumns({"_at": F.array_position(loads, run_date()), "_n": F.size(loads)}), "_at", "_n")
    quarter = F.greatest(F.expr("_n div 4"), F.lit(1))
    early, late = F.col("_at") <= quarter, F.col("_at") > F.col("_n") - quarter
    counts = rows.groupBy("skill").agg(F.count_if(early).alias("early"), F.count_if(late).alias("late"),
                                       F.count_if(early & F.col("_job")).alias("_e"), F.count_if(late & F.col("_job")).alias("_l"))
    everything = Window.partitionBy()
    counts = counts.withColumns({"all_early": F.sum("_e").over(everything), "all_late": F.sum("_l").over(everything)}) \
        .where("skill is not null and early + late > 0")
    # Compared as whole numbers over the common denominator, so equal changes tie.
    size = F.abs(F.col("late").cast("decimal(19,0)") * F.col("all_early") - F.col("early").cast("decimal(19,0)") * F.col("all_late"))
    first, last = F.col("early") / F.col("all_early"), F.col("late") / F.col("all_late")
    return counts.select("skill", first.alias("first_share"), last.alias("last_share"), (last - first).alias("shift"),
                         F.row_number().over(Window.orderBy(size.desc(), "skill")).alias("rank"))


def skill_demand_by_week_and_role(tagged: DataFrame, roles: Sequence[str] = DATA_ROLES) -> DataFrame:
    """Jobs of each role asking for each skill, by the Monday of the posting week."""
    rows = explode_skills(tagged.where(F.col("role_searched").isin(list(roles))).withColumn("week_start", week_start("posted_date")),
                          "week_start", "role_searched")
    return count_by(rows, ["week_start", "role_searched", "skill"], "job_count")


def merge_company_names(jobs: DataFrame, legal_forms: Sequence[str] = LEGAL_FORMS) -> DataFrame:
    """The spellings of each employer's name, with the most used one. Case,
    punctuation and legal forms at the end make no difference."""
    words = F.array_join(F.regexp_extract_all(F.lower("company_name"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0), " ")
    key = F.regexp_replace(words, f"(?: (?:{'|'.join(legal_forms)}))+$", "")
    names = (jobs.select(key.alias("company_key"), strip_text("company_name").alias("name")).where("company_key <> ''")
             .groupBy("company_key", "name").agg(F.count(F.lit(1)).alias("n")))
    return names.groupBy("company_key").agg(
        F.min(F.struct(-F.col("n"), F.col("name")))["name"].alias("company_name"),
        F.array_sort(F.collect_list("name")).alias("names"), F.sum("n").alias("job_count"))


def lost_postings(raw: DataFrame, jobs: DataFrame) -> DataFrame:
    """Postings, by title, company and city, that no curated job stands for
    because their link belongs to another posting. An unknown city is any city."""
    company = F.lower(strip_text("company_name")).alias("company")
    rows = normalise(raw.select("id", "job_title", "company_name", "job_city", "job_apply_link"),
                     {c: FULL_RULES[c] for c in ("job_title", "job_city")})
    seen = (rows.select("id", "job_title", company, "job_city", "job_apply_link").groupBy("job_title", "company", "job_city")
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("sightings"), F.min_by("job_apply_link", "id").alias("link")))
    held = jobs.select(F.col("job_title").alias("t"), company.alias("c"), "job_city").groupBy("t", "c").agg(F.collect_set("job_city").alias("cities"))
    stands = F.col("cities").isNotNull() & ((F.col("job_city") == "Unknown") | F.array_contains("cities", F.lit("Unknown"))
                                            | F.array_contains("cities", F.col("job_city")))
    lost = (seen.join(held, F.col("job_title").eqNullSafe(F.col("t")) & F.col("company").eqNullSafe(F.col("c")), "left")
            .where(~stands))
    keepers = jobs.select(F.col("id").alias("kept_id"), "job_apply_link")
    return (lost.join(keepers, F.col("link").eqNullSafe(F.col("job_apply_link")))
            .select("job_title", "company", "job_city", "first_id", "sightings", "kept_id"))


def missing_skill_terms(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """Words and pairs of words in descriptions that no dictionary term
    matches, with how much more often each role's jobs have them than all jobs."""
    text = F.lower("job_description")
    pair = rf"(?<![\p{{L}}\p{{Nd}}])(?=({_WORD}{_SPACE}+{_WORD}))"
    pairs = F.transform(F.regexp_extract_all(text, F.lit(pair), 1), lambda p: F.regexp_replace(p, f"{_SPACE}+", " "))
    found = F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(_WORD), 0), pairs))
    counts = count_by(jobs.select("role_searched", F.explode_outer(found).alias("candidate")).where("candidate is not null"),
                      ["candidate", "role_searched"], "jobs_in_role")
    known = normalised_terms(terms).select("term", term_pattern(F.col("term")).alias("pattern"))
    dictionary = known.agg(F.collect_list(F.struct("term", "pattern"))).scalar()
    # Looked up once for each candidate and role, not for each time a job has it.
    matches = F.exists("_terms", lambda t: match_term(F.col("candidate"), t["term"], t["pattern"]))
    new = with_computed(counts.withColumn("_terms", F.coalesce(dictionary, F.array())), "_known", matches).where("not _known")
    sizes = count_by(jobs, ["role_searched"], "role_jobs").withColumnRenamed("role_searched", "role")
    sizes = sizes.withColumn("all_jobs", F.sum("role_jobs").over(Window.partitionBy()))
    overall = F.sum("jobs_in_role").over(Window.partitionBy("candidate"))
    return (new.withColumn("jobs_overall", overall).join(sizes, F.col("role_searched").eqNullSafe(F.col("role")))
            .select("candidate", "role_searched", "jobs_in_role", "jobs_overall",
                    ((F.col("jobs_in_role") / F.col("role_jobs")) / (F.col("jobs_overall") / F.col("all_jobs"))).alias("lift")))


def address_of(link: Column) -> Column:
    """An apply link without what may vary in it: the case of scheme and host,
    and parameters that only track where a visitor came from."""
    site = F.regexp_extract(link, r"^[A-Za-z0-9+.-]+://[^/?#]*", 0)
    link = F.concat(F.lower(site), F.substring(link, F.length(site) + 1, F.length(link)))
    parts = r"(?s)^([^?#]*)\?([^#]*)(.*)$"
    kept = F.filter(F.split(F.regexp_extract(link, parts, 2), "&"), lambda p: ~F.lower(p).startswith("utm_"))
    return F.when(link.rlike(parts), F.concat(F.regexp_extract(link, parts, 1),
                                              F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""),
                                              F.regexp_extract(link, parts, 3))).otherwise(link)


def double_counted_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs whose address another job of lower id has too."""
    rows = jobs.where("job_apply_link is not null").select("id", address_of(F.col("job_apply_link")).alias("address"))
    return (rows.withColumn("kept_id", F.min("id").over(Window.partitionBy("address"))).where("id > kept_id")
            .select("id", "kept_id", "address"))


def required_experience(jobs: DataFrame) -> DataFrame:
    """Jobs of each role by the years of experience they ask for, and the jobs
    open to someone with that many; NULL years ask for none."""
    asked = F.concat(*[F.transform(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_YEARS), 1), lambda n: n.cast("int"))
                       for c in ("job_title", "job_description")])
    counts = count_by(jobs.select("role_searched", F.array_max(asked).alias("years")), ["role_searched", "years"], "job_count")
    return counts.withColumn("open_jobs", F.sum("job_count").over(Window.partitionBy("role_searched").orderBy("years")))


# ---- runners -----------------------------------------------------------------

def run_company_hiring_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_hiring_velocity(raw_jobs(spark, data_dir))


def run_posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting_survival(raw_jobs(spark, data_dir))


def run_skill_trend_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_trend_shift(curated.tagged(spark, data_dir))


def run_skill_demand_by_week_and_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_demand_by_week_and_role(curated.tagged(spark, data_dir))


def run_merge_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_company_names(curated.jobs(spark, data_dir))


def run_lost_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_jobs(spark, data_dir)
    return lost_postings(raw, clean_full(raw))


def run_missing_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_skill_terms(curated.jobs(spark, data_dir), skill_terms(spark, data_dir))


def run_double_counted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_counted_jobs(curated.jobs(spark, data_dir))


def run_required_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return required_experience(curated.jobs(spark, data_dir))
