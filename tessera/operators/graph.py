"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stage_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by
    its smallest node.

    Each round moves every node to its smallest neighbour (or itself), then
    replaces the ends of each edge by where they moved and drops edges that have
    become loops.  At least half of the linked nodes vanish in a round, so a long
    chain takes a logarithmic number of rounds.  Edges and labels are written
    after every round.  Edges with a null end and loops link nothing.
    """
    a, b = F.col(src), F.col(dst)
    links = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), (a == b).alias("loop")) \
        .where("loop is not null")
    links = stage_table(links.distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("label", F.col("node"))
    links = links.where("not loop").select("a", "b")
    while not links.isEmpty():
        moves = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")) \
            .select("node", F.least("node", "to").alias("to"))
        moves = stage_table(moves, "moves")
        labels = stage_table(
            labels.join(moves.withColumnRenamed("node", "label"), "label", "left")
            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        ends = links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("ta")), "a") \
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("tb")), "b")
        links = stage_table(ends.where("ta <> tb").select(F.least("ta", "tb").alias("a"),
                                                          F.greatest("ta", "tb").alias("b")).distinct(),
                            "links")
    return labels.withColumnRenamed("label", "component")
