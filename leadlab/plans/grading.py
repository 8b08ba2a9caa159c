"""Grading of a cleaned lead file against the defects that were put into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.text import strip_ws
from leadlab.operators.relational import blackout
from leadlab.plans.leads import damage

JUDGED = {"sentinel": ("VisitorId",), "suffix": ("utm_campaign_8",), "blank_dates": ("createDate", "modifiedDate"),
          "none": ("createDate", "modifiedDate", "utm_campaign_8", "VisitorId")}


def graded(submission: DataFrame, leads: DataFrame, seed: int = config.DEFAULT_SEED) -> DataFrame:
    """(defect, leads, correct, wrong, lost): what a cleaned file made of each kind of damaged lead and of the undamaged ones.

    ``leads`` is the written lead table before damage; ``seed`` the one it was damaged with. A lead is
    lost if the submission has no row for it, and correct if it has one, with the right values: those before the
    damage, campaign ids trimmed. Null, '' and visitor -1 are equal. As nobody can restore them, null is also right for a
    sentinel's visitor, for blanked dates and for visitor 0.
    """
    planted = damage(leads, seed)
    rest = blackout(leads, "createDate", *config.BLACKOUT).join(planted.select("audit_id").distinct(), "audit_id", "left_anti")
    columns = JUDGED["none"]
    expected = planted.where("defect != 'blackout'").unionByName(rest.select("audit_id", F.lit("none").alias("defect"), *columns))
    given = submission.where("audit_id is not null").groupBy("audit_id").agg(F.count("*").alias("rows"), F.min(F.struct(*columns)).alias("given"))

    def right(column: str):
        own, want = F.col(f"given.{column}"), F.col(column)
        if column == "VisitorId":
            own, want, excused = F.nullif(own, F.lit(-1)), F.nullif(want, F.lit(-1)), (F.col("defect") == "sentinel") | F.coalesce(want == 0, F.lit(False))
        elif column == "utm_campaign_8":
            own, want, excused = F.nullif(own, F.lit("")), F.nullif(strip_ws(want), F.lit("")), F.lit(False)
        else:
            excused = F.col("defect") == "blank_dates"
        return own.eqNullSafe(want) | (own.isNull() & excused)

    all_right = F.lit(False)
    for defect, judged in JUDGED.items():
        fine = F.col("defect") == defect
        for column in judged:
            fine = fine & right(column)
        all_right = all_right | fine
    correct = (F.col("rows") == 1) & all_right
    counts = expected.join(given, "audit_id", "left").groupBy("defect").agg(
        F.count("*").alias("leads"), F.count_if(correct).alias("correct"), F.count_if(F.col("rows").isNotNull() & ~correct).alias("wrong"), F.count_if(F.col("rows").isNull()).alias("lost"))
    defects = leads.sparkSession.createDataFrame([(d,) for d in JUDGED], "defect string")
    return defects.join(counts, "defect", "left").select("defect", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("leads", "correct", "wrong", "lost")))
