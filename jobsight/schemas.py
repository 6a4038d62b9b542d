"""Declared schemas of every table the engine reads or writes."""

from pyspark.sql import types as T

RAW_JOBS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("role_searched", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("job_employment_type", T.StringType()),
    T.StructField("job_city", T.StringType()),
    T.StructField("job_country", T.StringType()),
    T.StructField("job_apply_link", T.StringType()),
    T.StructField("posted_date", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RAW_COLUMNS = [f.name for f in RAW_JOBS.fields]

# The curated table: as raw_jobs, with posted_date parsed to an instant.
TRANSFORMED_JOBS = T.StructType([
    f if f.name != "posted_date" else T.StructField("posted_date", T.TimestampType())
    for f in RAW_JOBS.fields
])

JOB_SKILLS = T.StructType([
    T.StructField("job_id", T.LongType(), False),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("skill", T.StringType(), False),
    T.StructField("role_searched", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("run_id", T.LongType()),
    T.StructField("role_searched", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("num_pages", T.StringType()),
    T.StructField("date_posted", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

RESPONSE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SKILL_TERMS = T.StructType([
    T.StructField("term_id", T.LongType(), False),
    T.StructField("term", T.StringType()),
    T.StructField("term_group", T.StringType()),
    T.StructField("in_default", T.BooleanType()),
])

# One posting object inside a search response page. Every field is optional;
# values are kept as text exactly as sent.
POSTING_FIELDS = [
    "job_id", "job_title", "employer_name", "job_description",
    "job_employment_type", "job_city", "job_country", "job_apply_link",
    "job_posted_at_datetime_utc",
]

RESPONSE_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(name, T.StringType()) for name in POSTING_FIELDS]))),
])

# Postings flattened from pages, before ids and load time are assigned.
POSTINGS = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("role_searched", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("job_employment_type", T.StringType()),
    T.StructField("job_city", T.StringType()),
    T.StructField("job_country", T.StringType()),
    T.StructField("job_apply_link", T.StringType()),
    T.StructField("posted_date", T.StringType()),
])

TABLES = {
    "raw_jobs": RAW_JOBS,
    "search_requests": SEARCH_REQUESTS,
    "response_pages": RESPONSE_PAGES,
    "skill_terms": SKILL_TERMS,
}
