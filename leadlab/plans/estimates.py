"""Estimates over the lead table: sketches and the cohort rate fit.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed-size register array: memory does not grow with
the number of leads, and the partial aggregates merge across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.payload import decode_envelope
from leadlab.operators.relational import filter_equals
from leadlab.plans.leads import campaign_leads, campaign_rollup_of, leads_of, spend_of
from leadlab.sources.tables import read_audit

# Base-2 logarithm of a sketch's registers. 16,384 of them put an error of 5% at
# more than five standard deviations, and small groups are counted almost exactly.
SKETCH_BITS = 14


def real_campaign_leads(leads: DataFrame) -> DataFrame:
    c = F.col("utm_campaign_8")
    return leads.where(c.isNotNull() & ~c.isin(list(config.JUNK_CAMPAIGNS)))


def distinct_visitors_estimate(leads: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct visitors (codes other than -1) per real campaign."""
    return real_campaign_leads(leads).groupBy("utm_campaign_8").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("VisitorId") != -1, F.col("VisitorId")), F.lit(bits)))
        .cast("double").alias("visitors"))


def top_campaigns(leads: DataFrame, k: int = 10) -> DataFrame:
    """The k real campaigns with the most leads, with their counts.

    Counts are aggregated map-side, so one pass over the leads sends one row
    per campaign and partition through the shuffle; the ranking then sees
    one row per campaign. Counts are exact, well within any tolerance.
    """
    counts = real_campaign_leads(leads).groupBy("utm_campaign_8").agg(F.count(F.lit(1)).alias("leads"))
    top = counts.orderBy(F.col("leads").desc(), F.col("utm_campaign_8").asc()).limit(k)
    return top.select("utm_campaign_8", F.col("leads").cast("double").alias("leads"))


def field_cardinality_estimate(audit: DataFrame, form_id: str = config.LEAD_FORM_ID,
                               bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct values per field id of one form's valid payloads."""
    d = decode_envelope(filter_equals(audit.select("field2", "data1"), "field2", form_id))
    # Sketches leave out empty text, which counts as a value here.
    pairs = d.where(F.col("payload_error").isNull()).select(F.inline("step1"))
    return pairs.groupBy(F.col("id").alias("field_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), "value"), F.lit(bits))).cast("double").alias("distinct_values"))


def rate_fit(spend: DataFrame) -> DataFrame:
    """Least-squares slope through the origin of spend on leads, per cohort.

    Both sums are doubles, which hold the square of any number of leads.
    """
    x = F.col("lead_count").cast("double")
    return spend.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("campaigns"),
        (F.sum(F.col("amount_spent") * x) / F.sum(x * x)).alias("rate"),
    )


def approx_distinct_visitors_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per real campaign, from a small sketch per campaign."""
    return distinct_visitors_estimate(leads_of(spark, data_dir))


def approx_top_campaigns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten campaigns with the most leads."""
    return top_campaigns(campaign_leads(spark, data_dir), k)


def approx_form_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each lead-form field, to spot free text and personal data."""
    return field_cardinality_estimate(read_audit(spark, data_dir))


def cohort_rate_fit(spark: SparkSession, data_dir: str, seed: int = config.DEFAULT_SEED) -> DataFrame:
    """The cost per lead of each cohort recovered from the synthetic spend."""
    return rate_fit(spend_of(campaign_rollup_of(campaign_leads(spark, data_dir)), seed))
