"""Misspelt names matched to a list of right ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.shaping import bounded_broadcast
from tallyspark.session import stage


def _one_shorter(rows: DataFrame) -> DataFrame:
    """``rows`` with each ``key`` as it is and with each of its characters left out in turn, every result once."""
    spread = rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("key"))))
    rest = F.concat(F.substring("key", F.lit(1), F.col("at") - 1), F.substring("key", F.col("at") + 1, F.length("key")))
    return spread.withColumn("key", F.when(F.col("at") == 0, F.col("key")).otherwise(rest)).drop("at").distinct()


def nearest_names(names: DataFrame, known: DataFrame, most_edits: int = 2) -> DataFrame:
    """The ``known`` name nearest to each of ``names``, if it is at most ``most_edits`` edits away.

    Both have one column, ``name``. An edit inserts, deletes or replaces one
    character; case doesn't matter, and of equally near names the first by code
    points counts. Two names that are so near become equal when each loses at
    most ``most_edits`` characters, so candidates come from an equality join on
    such shortened names, and only they are compared. Returns ``name``,
    ``nearest`` and ``distance`` for names with a match.
    """
    longest = known.agg(F.max(F.length("name"))).first()[0] or 0

    def keyed(rows: DataFrame, called: str) -> DataFrame:
        rows = rows.where(F.length(F.lower("name")) <= longest + most_edits).select(F.col("name").alias(called), F.lower("name").alias("key")).distinct()
        for _ in range(most_edits):
            rows = _one_shorter(rows)
        return rows

    right = stage(keyed(known, "nearest"), "known_names")
    pairs = keyed(names, "name").join(bounded_broadcast(right), "key").select("name", "nearest").distinct()
    near = pairs.withColumn("distance", F.levenshtein(F.lower("name"), F.lower("nearest"))).where(F.col("distance") <= most_edits)
    best = near.groupBy("name").agg(F.min(F.struct("distance", "nearest")).alias("best"))
    return best.select("name", "best.nearest", "best.distance")


def repair_names(lines: DataFrame, known: DataFrame, typed_col: str = "typed_name") -> DataFrame:
    """``lines`` with the ``product_name`` behind their typed name and its ``distance``, both null without a match."""
    found = stage(nearest_names(lines.select(F.col(typed_col).alias("name")).distinct(), known), "nearest_names")
    found = found.withColumnsRenamed({"name": "found name", "nearest": "product_name"})
    return lines.join(bounded_broadcast(found), F.col(typed_col) == F.col("found name"), "left").drop("found name")
