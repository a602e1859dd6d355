"""Groups of linked rows, computed without listing the pairs inside a group.

``star_pairs`` pairs each row with one hub of its buckets. ``cross_pairs``
then proposes the pairs that the hubs left open: only pairs whose members are
not yet in one group, each with at least one member outside the bucket's
largest group. ``components`` labels every node with the smallest node that
it can reach. All steps are joins and aggregations with a map-side part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import stored


def star_pairs(members: DataFrame, fits: Column | None = None) -> DataFrame:
    """One pair (a < b) for each node of ``members`` (bucket, node, ...) with the
    hub of its buckets: the node that shares most buckets with others, which in
    a group of edited copies is the least edited one. ``fits`` is a condition on
    the node's row and the hub's, under the aliases ``l`` and ``r``."""
    more = [c for c in members.columns if c not in ("bucket", "node")]
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    degree = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("degree"))
    hubs = (
        members.join(degree, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct(F.col("degree"), (-F.col("node")).alias("neg"), *more)).alias("top"))
        .select("bucket", "top", (-F.col("top.neg")).alias("node"), *(F.col(f"top.{c}") for c in more))
    )
    linked = (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.node") != F.col("r.node"))
    return (
        members.alias("l").join(hubs.alias("r"), linked if fits is None else linked & fits)
        .groupBy(F.col("l.node").alias("node")).agg((-F.max("r.top")["neg"]).alias("hub"))
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        .distinct()
    )


def hub_pairs(members: DataFrame) -> DataFrame:
    """(node, hub): each node of ``members`` (bucket, node, size) with the hub of every
    bucket that it is in; the hub is the node that shares most buckets with others.
    ``size`` is the number of nodes in the bucket."""
    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    hubs = members.join(degree, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("hub"))
    return members.join(hubs, "bucket").where("node != hub").select("node", "hub").distinct()


def with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``grp``: the component of ``node``, or the node itself."""
    return members.join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node")).drop("component")


def cross_pairs(members: DataFrame, fits: Column) -> DataFrame:
    """Distinct pairs (a < b) of nodes that share a bucket, are in different
    groups (``grp``) and meet ``fits``, a condition on the columns of the two
    rows under the aliases ``l`` and ``r``."""
    counts = members.groupBy("bucket", "grp").agg(F.count(F.lit(1)).alias("n"))
    split = (
        counts.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("groups"), F.max_by("grp", F.struct("n", "grp")).alias("main"))
        .where("groups > 1")
        .select("bucket", "main")
    )
    open_members = members.join(split, "bucket")
    # A pair of two minority members appears from both sides; distinct() keeps one.
    left = open_members.where("grp != main").alias("l")
    right = open_members.alias("r")
    return (
        left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.grp") != F.col("r.grp")) & fits)
        .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    reachable. Alternates between linking larger and smaller neighbours to the
    smallest one, so that chains halve instead of shrinking by one; each step
    is stored, and the loop ends when the links no longer change."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
