"""The user-device graph: edges, degrees and connected groups of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.session import materialize


def user_device_edges(pings: DataFrame) -> DataFrame:
    """(user_id, device, n_pings) over distinct pings having both keys."""
    return (pings.where(F.col("user_id").isNotNull() & F.col("device").isNotNull())
            .groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n_pings")))


def user_device_counts(pings: DataFrame) -> DataFrame:
    """Distinct non-null devices per non-null user (0 when all are null)."""
    return (pings.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count_distinct("device").alias("associated_devices")))


def device_user_counts(pings: DataFrame) -> DataFrame:
    """Distinct non-null users and distinct pings per non-null device."""
    return (pings.where(F.col("device").isNotNull())
            .groupBy("device").agg(F.count_distinct("user_id").alias("n_users"),
                                   F.count(F.lit(1)).alias("n_pings")))


def top_shared_devices(device_counts: DataFrame, n: int = 100) -> DataFrame:
    """The n devices with most distinct users (ties: device text), ranked from 1.

    The global ordering runs as a top-k (take ordered) so only n rows per task
    reach the final ranking.
    """
    top = device_counts.orderBy(F.col("n_users").desc(), F.col("device").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_users").desc(), F.col("device").asc()))
    return top.select(rank.cast("int").alias("rank"), "device", "n_users", "n_pings")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node each node of `links` (a, b) can reach.

    Star contraction: each round, every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Paths shorten by a share
    of their length each time, so a chain of n nodes takes about log n rounds.
    Each half round is one grouped minimum and one join on the links.
    """
    def joined_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
        return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    def sign(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = sign(stars)
    while True:
        both = stars.where("a != b").unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = joined_to_least(both.where("b >= a"), least).unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()
        large = materialize(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        stars = materialize(joined_to_least(large, least).unionByName(
            least.select("a", F.col("least").alias("b"))).select(
                F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        after = sign(stars)
        if after == before:
            return stars.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "node")
        before = after


def device_graph_components(edges: DataFrame) -> DataFrame:
    """Groups of users connected through shared devices, across any number of hops.

    Users are linked to the smallest user of each of their devices, which
    connects the same users as the device does with one link each.
    """
    e = materialize(edges.select("user_id", "device").distinct())
    first = e.groupBy("device").agg(F.min("user_id").alias("first"))
    labels = smallest_reachable(e.join(first, "device").select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    labels = materialize(labels.select(F.col("node").alias("user_id"), "label"))
    sizes = e.join(labels, "user_id").groupBy("label").agg(
        F.count_distinct("user_id").alias("component_users"),
        F.count_distinct("device").alias("component_devices"))
    return (labels.join(sizes, "label")
            .select("user_id", F.col("label").alias("component_id"), "component_users", "component_devices"))
