"""Deal documents to shards down a weighted tree of regions, racks and shards.

At each level every child draws a number from the hash of its name and the
document's id, an exponential one with the child's weight as its rate, and the
lowest draw wins. So a child is chosen as often as its share of the weight says,
and a change of one weight changes one draw: documents only move into a child
that became heavier or out of one that became lighter. The weight of a rack or
region is that of its shards, so what moves stays within the subtrees whose
weights change and, at each level above, goes to or comes from them.

A shard that opens a new region takes documents only into itself. One added to a
rack also draws documents into that rack's other shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .order import number_within

LEVELS = 3


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_layout(count: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Shards 0 to ``count`` - 1 of equal weight. Racks and regions fill up one
    after the other."""
    return [Shard(f"region{i // (per_rack * racks)}", f"rack{i // per_rack % racks}", i) for i in range(count)]


def _children(shards: Iterable[Shard]) -> Column:
    """A map from each node's path to its children (path, weight)."""
    tree: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for shard in shards:
        if shard.weight < 0:
            raise ValueError(f"shard {shard.number} has a negative weight")
        if shard.weight:
            path = ["", shard.region, f"{shard.region}/{shard.rack}", f"{shard.region}/{shard.rack}/{shard.number}"]
            for parent, child in zip(path, path[1:], strict=False):
                tree[parent][child] += shard.weight
    if not tree:
        raise ValueError("no shard has a weight")
    return F.create_map(*[x for parent, nodes in tree.items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight"))
                                 for n, w in nodes.items()]))])


def shard_of(key: Column, shards: Iterable[Shard]) -> Column:
    """The number of the shard that ``key``, a hash, belongs to."""
    children = _children(shards)

    def draw(child: Column) -> Column:
        share = (F.pmod(F.xxhash64(key, child["node"]), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
        return F.struct((-F.ln(share) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit("")
    for _ in range(LEVELS):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["node"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def deal_documents(docs: DataFrame, shards: Iterable[Shard], later: Iterable[Shard] | None = None) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``size`` (bytes of
    the text and one for its end), its ``shard``, and ``later_shard``, where it
    belongs once the shards are those of ``later`` (null without them).

    ``doc_id`` alone decides, so repeated ids lie together. Rows without an id
    are dealt by their text. A null text has no bytes. An empty table gives an
    empty result.
    """
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    hashed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"),
                         (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    return hashed.select("row", "size", shard_of(F.col("key"), shards).alias("shard"),
                         (shard_of(F.col("key"), later) if later else F.lit(None).cast("int")).alias("later_shard"))


def run_shards(spark: SparkSession, data_dir: str, count: int = 16) -> DataFrame:
    """The shard of every document, its place there, and its shard once there is
    one more."""
    dealt = deal_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           even_layout(count), even_layout(count + 1))
    placed = dealt.select("row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
                          F.lit("key").alias("law"), "shard", "later_shard")
    return (number_within(placed, ["shard"], ["doc_id"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.col("later_shard").alias("grown_shard")))
