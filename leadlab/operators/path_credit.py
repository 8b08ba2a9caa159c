"""Credit for the stops of many paths, by what would be lost without each stop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def path_steps(stops: DataFrame, key: str, time: str, order: list[str], stop: str) -> DataFrame:
    """(stop, next, steps): how often a stop is followed by the next one on a key's path, null standing for the end.

    Paths are ordered by ``time``, then by ``order``. Each day of a key is put in order by itself, and
    then the days, so that a key with very many stops is not sorted in one task.
    """
    at = F.struct(time, *order, stop)
    rows = stops.select(key, F.to_date(time).alias("day"), at.alias("at"))
    within = Window.partitionBy(key, "day").orderBy("at")
    inner = rows.select(F.col(f"at.{stop}").alias("stop"), F.lead(f"at.{stop}").over(within).alias("next"), F.lead("at").over(within).isNotNull().alias("more"))
    days = rows.groupBy(key, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = days.select(F.col(f"last.{stop}").alias("stop"), F.lead(f"first.{stop}").over(Window.partitionBy(key).orderBy("day")).alias("next"))
    return inner.where("more").select("stop", "next").unionByName(between).groupBy("stop", "next").agg(F.count("*").alias("steps"))


def removal_effects(steps: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """How many stops all paths together would lose if every step into a stop led to the end.

    ``steps[i, j]`` counts the steps from stop i to stop j, ``leaves[i]`` those from i to the end. With
    A = diag(stops) - steps, row i of A's inverse times the stops' counts gives the stops expected
    from i on, and its diagonal how often a path comes back to i; their ratio is what is lost from the first visit on.
    """
    counts = steps.sum(1) + leaves
    inverse = np.linalg.inv(np.diag(counts) - steps)
    return inverse @ counts / np.diag(inverse)
