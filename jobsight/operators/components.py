"""Connected components of a graph given as a table of links.

Alternates two steps until no link changes. Each node links its larger
neighbours to the smallest node it knows (large star), then its smaller
neighbours and itself to that node (small star). Chains shrink by a factor in
each round, so long chains need few rounds, and there is no round limit. The
smallest neighbour is a grouped minimum that is combined before the shuffle,
and the links are joined to it, so a node with very many links is never
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components_of_links(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns hold
    the ends of each link. ``component`` is the smallest node that can be
    reached, in Spark's order of the nodes' type. Links with a null end are
    left out; links to oneself and repeated links change nothing.
    """
    checkpoint_root(links.sparkSession)
    one, other = links.columns
    links = (links.dropna().select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
             .distinct().checkpoint())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))))
        links = small.union(links.where("a = b").select("a", F.col("a").alias("b"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.union(links.select("b", "b")).groupBy("a").agg(F.min("b").alias("m")).toDF("node", "component")
