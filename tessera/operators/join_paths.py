"""Shortest ways to join the models of a project over its declared relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stage_table

PAIR = ["kind", "project_id", "from_model", "to_model"]


def join_paths(relationships: DataFrame) -> DataFrame:
    """For each ordered pair of linked models, the relationships to follow from one to the other.

    ``path`` uses relationships in both directions; ``lookup_path`` only steps that find at
    most one row, so that following it never multiplies rows (null where there is no such
    way).  Both are as short as possible, and of equally short ones the one with the smallest
    ids from the start.

    Known paths double in length with every pass: each path of exactly the longest length so
    far is followed by any known path from where it ends.  The first half of a shortest path
    is itself a shortest one, so no pair is missed, and a chain of n models takes log2(n) passes.
    """
    steps = _steps(relationships)
    known = stage_table(steps.groupBy(*PAIR).agg(F.array(F.min("relationship_id")).alias("path")), "join_paths")
    length = 1
    while True:
        heads = known.where(F.size("path") == length).withColumnRenamed("to_model", "mid")
        tails = known.select("kind", "project_id", F.col("from_model").alias("mid"), "to_model", F.col("path").alias("rest"))
        longer = heads.join(tails, ["kind", "project_id", "mid"]).where("from_model <> to_model") \
            .join(known.select(*PAIR), PAIR, "left_anti") \
            .withColumn("path", F.concat("path", "rest")) \
            .groupBy(*PAIR).agg(F.min(F.struct(F.size("path").alias("size"), "path")).alias("best")) \
            .select(*PAIR, "best.path")
        longer = stage_table(longer, "join_paths")
        if longer.isEmpty():
            break
        known = stage_table(known.unionByName(longer), "join_paths")
        length *= 2
    lookups = known.where("kind = 'lookup'").select(*PAIR[1:], F.col("path").alias("lookup_path"))
    return known.where("kind = 'any'").drop("kind").join(lookups, PAIR[1:], "left")


def _steps(relationships: DataFrame) -> DataFrame:
    """Each relationship as steps in both directions, and again as those that find at most one row."""
    kind = F.upper(F.trim("join_type"))

    def step(start: str, end: str, single: list[str]):
        kinds = F.when(kind.isin(single), F.array(F.lit("any"), F.lit("lookup"))).otherwise(F.array(F.lit("any")))
        return F.struct(F.col(start).alias("from_model"), F.col(end).alias("to_model"), kinds.alias("kinds"))

    both = F.array(step("from_model", "to_model", ["MANY_TO_ONE", "ONE_TO_ONE"]),
                   step("to_model", "from_model", ["ONE_TO_MANY", "ONE_TO_ONE"]))
    return relationships.where("from_model <> to_model").select("project_id", "relationship_id", F.explode(both).alias("s")) \
        .select("project_id", "relationship_id", "s.from_model", "s.to_model", F.explode("s.kinds").alias("kind"))
