"""Connected components of a link table, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has columns ``a`` and ``b`` of a sortable type.  Returns ``node``
    and ``component``.

    Alternates two steps until every component is a star around its smallest
    node.  First every node hands its larger neighbours to the smallest node it
    knows; then every node hands itself and its smaller neighbours to the
    smallest.  The number of rounds grows with the logarithm of a component's size.  A node with very many links meets its one-row
    minimum in a join, which Spark can split; each round is written to the
    shared scratch folder, so lost executors cost one round at most.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "links")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def are_stars(df: DataFrame) -> bool:
        """Whether every node is either a centre or linked to one centre only."""
        ends = df.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
        return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("outer")).filter(
            "ups > 1 OR (ups = 1 AND outer = 0)").isEmpty()

    def linked_to_smallest(pairs: DataFrame) -> DataFrame:
        """``pairs`` of node and neighbour, each neighbour linked to the node's smallest."""
        least = pairs.groupBy("node").agg(F.min("near").alias("least"))
        return pairs.join(least, "node").select("node", "near", F.least("node", "least").alias("least"))

    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct())
    while not are_stars(stars):
        both = stars.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            stars.select(F.col("b").alias("node"), F.col("a").alias("near")))
        outward = (linked_to_smallest(both).filter("near > node")
                   .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        inward = linked_to_smallest(outward)
        stars = written(
            inward.select(F.col("near").alias("a"), F.col("least").alias("b"))
            .unionByName(inward.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .filter("a <> b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def add_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` after further links ``a, b`` between any nodes.

    Only the new links are followed, each as a link between whole components.
    """
    def renamed(df: DataFrame, side: str) -> DataFrame:
        known = groups.select(F.col("node").alias(side), "component")
        return df.join(known, side, "left").withColumn(side, F.coalesce("component", side)).drop(
            "component")

    moved = connected_components(renamed(renamed(links, "a"), "b"))
    further = moved.select(F.col("node").alias("component"), F.col("component").alias("main"))
    return (groups.join(further, "component", "left")
            .select("node", F.coalesce("main", "component").alias("component"))
            .unionByName(moved.join(groups, "node", "left_anti")))
