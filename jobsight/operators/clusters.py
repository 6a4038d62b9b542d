"""Connected components of raw sightings.

Rows are linked through shared keys: the apply link, and the identity
(title, company, city after strip and lower-case, all present). Each row is
linked to the first row with the same key, found by a grouped minimum that
combines map-side, so a hot key (the generic portal link) gives one link per
row. The components of these links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from .components import components_of_links


def key_edges(raw: DataFrame) -> DataFrame:
    """(id, key) for every key a row carries."""
    norm = [F.lower(strip_text(c)) for c in ("job_title", "company_name", "job_city")]
    identity = F.when(norm[0].isNotNull() & norm[1].isNotNull() & norm[2].isNotNull(),
                      F.concat(F.lit("I"), F.to_json(F.array(*norm))))
    link = F.when(F.col("job_apply_link").isNotNull(), F.concat(F.lit("L"), F.col("job_apply_link")))
    edges = raw.select("id", F.explode_outer(F.array(link, identity)).alias("key"))
    return edges.where(F.col("key").isNotNull())


def connected_components(raw: DataFrame) -> DataFrame:
    """(id, cluster_id): the smallest id in each row's component."""
    edges = key_edges(raw)
    first = edges.groupBy("key").agg(F.min("id").alias("first"))
    groups = components_of_links(edges.join(first, "key").where("id <> first").select("id", "first"))
    return (raw.select("id").join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("cluster_id")))
