"""A key holding a third of the rows: same result, and the shuffle join splits it."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlab.operators.relational import semi_join

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def skewed(spark, rows: int = 30000):
    audit = spark.range(rows).select(
        F.col("id").alias("audit_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 100).alias("state_id"),
        F.concat(F.lit("payload-"), F.col("id").cast("string")).alias("data1"))
    state = spark.range(100, 1097).select(F.col("id").alias("state_id")).union(
        spark.createDataFrame([(7,)], "state_id long"))
    return audit, state


def test_hot_key_keeps_each_row_once(spark):
    audit, state = skewed(spark)
    odd = state.where("state_id % 2 = 1")
    found = sorted(r.audit_id for r in semi_join(audit, odd.union(odd), "state_id").collect())
    assert found == sorted(r.audit_id for r in audit.where("state_id % 2 = 1").collect())


def test_hot_key_is_split_by_the_shuffle_join(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        audit, state = skewed(spark)
        joined = semi_join(audit.repartition(8, "audit_id"), state, "state_id")
        assert len(joined.collect()) == audit.count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
