"""What to expect of the job market: the demand for each skill in the coming
loads, and the order in which to learn the skills of a role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import run_date
from ..session import checkpoint_root
from . import curated
from .analyses import DATA_ROLES
from .skill_insights import skill_rows_with_job_marker

# How much less each load counts than the one after it, as the forecast may
# choose: 0 repeats the last share, 1 is the mean of all loads.
DECAYS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)

PATH_COLUMNS = "role_searched string, step int, skill string, new_jobs long, jobs_in_reach long, reach_share double"


def skill_demand_forecast(tagged: DataFrame, ahead: int = 4, trials: int = 12) -> DataFrame:
    """Each skill's share of the jobs in the next ``ahead`` weekly loads, and
    in the last ``ahead`` as forecast from the loads before them.

    A forecast is the share over all loads so far, the older ones counting
    less. How much less is what would have been best in up to ``trials`` earlier
    forecasts whose outcome was known by then; where there is none, the last
    share is repeated. With no more than ``ahead`` loads, only coming loads
    are forecast. Once the jobs are counted, there is a row for each skill and load.
    """
    checkpoint_root(tagged.sparkSession)
    rows = skill_rows_with_job_marker(tagged.withColumn("run_date", run_date()), "run_date")
    counts = (rows.groupBy("run_date", "skill").agg(F.count(F.lit(1)).alias("asking"), F.count_if("_job").alias("jobs"))
              .checkpoint())
    loads = (counts.groupBy("run_date").agg(F.sum("jobs").alias("jobs"))
             .agg(F.array_sort(F.collect_list(F.struct("run_date", "jobs")))).scalar())
    skills = (counts.where("skill is not null").groupBy("skill")
              .agg(F.map_from_entries(F.collect_list(F.struct("run_date", "asking"))).alias("asking")))
    cells = (skills.select("skill", "asking", F.size(loads).alias("loads"), F.posexplode(loads).alias("at", "load"))
             .select("skill", (F.col("loads") - 1).alias("last"), "at", "load.*",
                     F.coalesce(F.col("asking")[F.col("load.run_date")], F.lit(0)).alias("asking")))

    first = F.greatest("at", F.col("last") - (2 * ahead + trials - 1))
    weight = F.pow("decay", F.col("origin") - F.col("at"))
    forecasts = (cells.withColumn("origin", F.explode(F.sequence(first, "last")))
                 .withColumn("decay", F.explode(F.array(*map(F.lit, DECAYS))))
                 .groupBy("skill", "last", "origin", "decay")
                 .agg((F.sum(weight * F.col("asking")) / F.sum(weight * F.col("jobs"))).alias("forecast_share")))
    outcomes = cells.select("skill", "at", "run_date", (F.col("asking") / F.col("jobs")).alias("actual_share"))

    tried = (forecasts.join(outcomes, "skill").where(f"at > origin and at <= origin + {ahead}")
             .groupBy("last", "origin", "decay").agg(F.sum(F.pow(F.col("forecast_share") - F.col("actual_share"), 2)).alias("error")))
    # Only trials that had ended when the forecast was made.
    best = (tried.withColumn("origin_", F.explode(F.array("last", F.col("last") - ahead)))
            .where(f"origin <= origin_ - {ahead} and origin > origin_ - {ahead + trials}")
            .groupBy(F.col("origin_").alias("origin"), "decay").agg(F.sum("error").alias("error"))
            .groupBy("origin").agg(F.min(F.struct("error", "decay"))["decay"].alias("best")))
    made = (forecasts.where(f"origin in (last, last - {ahead})").join(best, "origin", "left")
            .where("decay = coalesce(best, 0)")
            .withColumn("at", F.explode(F.sequence(F.col("origin") + 1, F.col("origin") + ahead))))
    coming = F.date_add(loads[F.col("last")]["run_date"], 7 * (F.col("at") - F.col("last")))
    return (made.join(outcomes, ["skill", "at"], "left")
            .select("skill", F.coalesce("run_date", coming).alias("run_date"), "forecast_share", "actual_share"))


def learning_path(tagged: DataFrame, roles: Sequence[str] = DATA_ROLES) -> DataFrame:
    """For each role, the order in which to learn its skills so that each next
    one brings the most further jobs into reach, i.e. jobs all of whose skills
    are learned. Ties go to the skill that most jobs out of reach ask for.

    Jobs that ask for the same skills are counted once, and each step is one
    aggregation of these counts. Only the skill chosen for each role reaches
    Spark's driver, so there are as many steps as the dictionary has terms at most.
    """
    spark = tagged.sparkSession
    checkpoint_root(spark)
    wanted = (tagged.where(F.col("role_searched").isin(list(roles)) & (F.size("skills_found") > 0))
              .groupBy("role_searched", F.array_sort("skills_found").alias("skills")).agg(F.count(F.lit(1)).alias("jobs")).checkpoint())
    total = {r["role_searched"]: r["jobs"] for r in wanted.groupBy("role_searched").agg(F.sum("jobs").alias("jobs")).collect()}
    learned: dict[str, list[str]] = {role: [] for role in total}
    reach = dict.fromkeys(total, 0)
    path = []
    while any(reach[role] < total[role] for role in total):
        known = F.coalesce(*[F.when(F.col("role_searched") == role, F.array(*map(F.lit, skills)).cast("array<string>"))
                             for role, skills in learned.items()])
        missing = wanted.select("role_searched", "jobs", F.array_except("skills", known).alias("missing"))
        gains = (missing.select("role_searched", "jobs", (F.size("missing") == 1).alias("opens"), F.explode("missing").alias("skill"))
                 .groupBy("role_searched", "skill")
                 .agg(F.sum(F.when(F.col("opens"), F.col("jobs")).otherwise(0)).alias("new_jobs"), F.sum("jobs").alias("asking")))
        chosen = gains.groupBy("role_searched").agg(F.min(F.struct(-F.col("new_jobs"), -F.col("asking"), "skill", "new_jobs")).alias("next"))
        for role, choice in chosen.collect():
            learned[role].append(choice["skill"])
            reach[role] += choice["new_jobs"]
            path.append((role, len(learned[role]), choice["skill"], choice["new_jobs"], reach[role], reach[role] / total[role]))
    return spark.createDataFrame(path, PATH_COLUMNS)


# ---- runners -----------------------------------------------------------------

def run_skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_demand_forecast(curated.tagged(spark, data_dir))


def run_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning_path(curated.tagged(spark, data_dir))
