"""What each deployment of a semantic model changed against the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import strict_json
from tessera.functions.text import trim_ws
from tessera.operators.relational import prefix_sum


def deployment_changes(deploys: DataFrame) -> DataFrame:
    """Models and columns added, removed or retyped by each successful deployment.

    Deployments are numbered within their project by a distributed running count over ids
    alone, and each meets its predecessor by an equi-join.  Manifests that did not change are
    left out before any is taken apart, and each distinct manifest is taken apart once.
    """
    done = deploys.where("status = 'SUCCESS'").withColumn("parsed", strict_json("manifest")) \
        .where(F.schema_of_variant("parsed").startswith("OBJECT")) \
        .select("project_id", "deploy_id", "created_at", "parsed", F.sha2("manifest", 256).alias("digest"))
    numbered = prefix_sum(done.select("project_id", "deploy_id", "created_at", "digest", F.lit(1).alias("one")),
                          ["created_at", "deploy_id"], "one", "position", partition_by=["project_id"])
    before = numbered.select("project_id", (F.col("position") + 1).alias("position"),
                             F.col("deploy_id").alias("previous_deploy_id"), F.col("digest").alias("old_digest"))
    pairs = numbered.join(before, ["project_id", "position"]).where("digest <> old_digest")
    models = done.groupBy("digest").agg(F.any_value("parsed").alias("parsed")) \
        .select("digest", F.explode(_named(F.try_variant_get("parsed", "$.models", "array<variant>"), lambda m: _named(
            F.try_variant_get(m, "$.columns", "array<variant>"), lambda c: F.try_variant_get(c, "$.type", "string")))).alias("m")) \
        .select("digest", F.col("m.name").alias("model_name"), F.col("m.value").alias("columns"))
    key = ["project_id", "deploy_id", "previous_deploy_id"]
    sides = pairs.select(*key, F.explode(F.array(F.struct(F.col("old_digest").alias("digest"), F.lit("old").alias("side")),
                                                 F.struct("digest", F.lit("new").alias("side")))).alias("s")) \
        .select(*key, "s.*").join(models, "digest")
    met = sides.groupBy(*key, "model_name").agg(*[F.max(F.when(F.col("side") == s, F.col("columns"))).alias(s) for s in ("old", "new")])
    whole = met.where("old is null or new is null").select(
        *key, F.when(F.col("old").isNull(), "ADDED_MODEL").otherwise("REMOVED_MODEL").alias("change"), "model_name",
        *[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_type", "new_type")])
    columns = met.where("old <> new").select(*key, "model_name", F.explode(F.concat(_side("old"), _side("new"))).alias("c")) \
        .groupBy(*key, "model_name", "c.name").agg(
            *[F.max(F.when(F.col("c.side") == s, F.struct(F.lit(1).alias("found"), F.col("c.type").alias("type")))).alias(s) for s in ("old", "new")])
    same = trim_ws(F.lower("old.type")).eqNullSafe(trim_ws(F.lower("new.type")))
    change = F.when(F.col("old").isNull(), "ADDED_COLUMN").when(F.col("new").isNull(), "REMOVED_COLUMN").when(~same, "CHANGED_TYPE")
    return whole.unionByName(columns.withColumn("change", change).where("change is not null").select(
        *key, "change", "model_name", F.col("name").alias("column_name"),
        F.col("old.type").alias("old_type"), F.col("new.type").alias("new_type")))


def _named(objects: Column, value) -> Column:
    """(name, value) of each object that has a name, the first of each name; none for a missing array."""
    pairs = F.filter(F.transform(objects, lambda o: F.struct(F.try_variant_get(o, "$.name", "string").alias("name"),
                                                             value(o).alias("value"))), lambda p: p["name"].isNotNull())
    # One-element arrays hold the pairs and their names, so that neither is worked out again for each pair.
    listed = F.transform(F.array(pairs), lambda ps: F.struct(ps.alias("pairs"), F.transform(ps, lambda p: p["name"]).alias("names")))
    first = F.transform(listed, lambda x: F.filter(x["pairs"], lambda p, i: F.array_position(x["names"], p["name"]) == i + 1))
    return F.coalesce(first[0], F.array())


def _side(side: str) -> Column:
    return F.transform(side, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("type"), F.lit(side).alias("side")))
