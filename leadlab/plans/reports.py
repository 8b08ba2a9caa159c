"""Reports on the clean delivered leads and the spend file.

They answer the analyst's questions: how leads develop by month and origin,
how cost-effective each campaign and cohort was, which ids fail to match,
and which visitors come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.dates import parse_minute_or_second
from leadlab.functions.money import money_sum
from leadlab.functions.text import strip_ws
from leadlab.operators.ranking import rank_by
from leadlab.operators.relational import split_at
from leadlab.plans.delivered import clean_sales_of, origin, real_campaign
from leadlab.session import written
from leadlab.sources.tables import read_campaigns, read_marketing_sales
from leadlab.operators.packing import expand_packed


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------

def summary_by_month(clean: DataFrame) -> DataFrame:
    """Leads, distinct visitors and leads without a visitor by month and origin."""
    return clean.groupBy(
        F.trunc(F.col("createDate"), "month").alias("month"), origin().alias("origin"),
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_distinct("VisitorId").alias("visitors"),
        F.count_if(F.col("VisitorId").isNull()).alias("missing_visitor"),
    )


def spend_by_campaign(campaigns: DataFrame) -> DataFrame:
    """One row per trimmed campaign id: earliest parsed start, cohort and total non-null spend."""
    c = campaigns.select(
        strip_ws(F.col("utm_campaign_8")).alias("utm_campaign_8"),
        parse_minute_or_second(F.col("start_date")).alias("start_date"),
        "amount_spent",
    )
    agg = c.groupBy("utm_campaign_8").agg(F.min("start_date").alias("start_date"),
                                          money_sum(F.col("amount_spent")).alias("amount_spent"))
    return agg.withColumn("cohort", split_at("start_date", config.COHORT_CUTOFF))


def cost_effectiveness(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, leads and cost per lead for every campaign of the spend table, ranked.

    Leads are counted per campaign before the join, so the join meets one
    row per campaign on each side; campaigns without leads are kept with 0.
    ``cost_rank`` is 1 + the number of campaigns with a strictly lower cost
    (SQL ``rank``), computed by ``rank_by`` without a single-task window.
    """
    leads = clean.where(F.col("utm_campaign_8").isNotNull()).groupBy("utm_campaign_8").agg(
        F.count(F.lit(1)).alias("leads"))
    spend = spend_by_campaign(campaigns)
    joined = spend.join(leads, "utm_campaign_8", "left").withColumn("leads", F.coalesce("leads", F.lit(0)))
    cpl = F.when(F.col("leads") > 0, F.col("amount_spent") / F.col("leads"))
    # One row per campaign, written because the ranking reads it twice; the leads are cleaned once.
    ranked = rank_by(written(joined.withColumn("cost_per_lead", cpl), "campaign_costs"), "cost_per_lead", "cost_rank")
    return ranked.select("utm_campaign_8", "start_date", "cohort", "amount_spent",
                         F.col("leads").cast("bigint").alias("leads"), "cost_per_lead", "cost_rank")


def cohort_totals(per_campaign: DataFrame) -> DataFrame:
    """Per cohort: campaigns, total spend, leads of campaigns with spend, ratio of sums."""
    agg = per_campaign.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("campaigns"),
        money_sum(F.col("amount_spent")).alias("amount_spent"),
        F.coalesce(F.sum(F.when(F.col("amount_spent").isNotNull(), F.col("leads"))), F.lit(0)).alias("leads"),
    )
    return agg.withColumn("cost_per_lead", F.when(F.col("leads") > 0, F.col("amount_spent") / F.col("leads")))


def unmatched(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign ids with leads but no spend row, and spend rows without leads."""
    leads = clean.where(F.col("utm_campaign_8").isNotNull()).groupBy("utm_campaign_8").agg(
        F.count(F.lit(1)).alias("leads"), F.bool_or(real_campaign()).alias("real"))
    spend = campaigns.select(strip_ws(F.col("utm_campaign_8")).alias("utm_campaign_8")).distinct().withColumn("spent", F.lit(True))
    both = leads.join(spend, "utm_campaign_8", "full")
    side = F.when(F.col("leads").isNull(), "no_leads").when(F.col("spent").isNull() & F.col("real"), "no_spend")
    return both.select("utm_campaign_8", side.alias("side"), F.coalesce("leads", F.lit(0)).alias("leads")).where("side is not null")


def id_collisions(campaigns: DataFrame, sales: DataFrame) -> DataFrame:
    """Campaign ids that differ only by case or surrounding white space."""
    lead_ids = expand_packed(sales.select("data1"), "data1", ["utm_campaign_8"]).select("utm_campaign_8")
    raw = campaigns.select("utm_campaign_8").unionByName(lead_ids).where(F.col("utm_campaign_8").isNotNull())
    raw = raw.distinct()
    norm = raw.withColumn("norm_id", F.lower(strip_ws(F.col("utm_campaign_8"))))
    grouped = norm.groupBy("norm_id").agg(F.array_sort(F.collect_list("utm_campaign_8")).alias("variants"))
    return grouped.withColumn("n_variants", F.size("variants").cast("bigint")).where(F.col("n_variants") >= 2)


def daily_leads(clean: DataFrame) -> DataFrame:
    """Leads per day and real campaign."""
    return (clean.where(F.col("createDate").isNotNull() & real_campaign())
            .groupBy(F.to_date("createDate").alias("day"), "utm_campaign_8")
            .agg(F.count(F.lit(1)).alias("leads")))


def repeat_visitors(clean: DataFrame) -> DataFrame:
    """Visitors with two or more clean leads, their campaigns and first and last lead."""
    return (clean.where(F.col("VisitorId").isNotNull())
            .groupBy("VisitorId")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count_distinct(F.when(real_campaign(), F.col("utm_campaign_8"))).alias("campaigns"),
                 F.min("createDate").alias("first_lead"),
                 F.max("createDate").alias("last_lead"))
            .where(F.col("leads") >= 2))


# ---------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def lead_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean leads by month and organic or campaign origin."""
    return summary_by_month(clean_sales_of(spark, data_dir))


def campaign_cost_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, leads and cost per lead of every campaign in the spend table, ranked from cheapest."""
    return cost_effectiveness(clean_sales_of(spark, data_dir), read_campaigns(spark, data_dir))


def cohort_cost_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early and late cohorts compared by spend, leads and cost per lead."""
    return cohort_totals(campaign_cost_effectiveness(spark, data_dir))


def unmatched_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign ids on only one side of the lead-to-spend join."""
    return unmatched(clean_sales_of(spark, data_dir), read_campaigns(spark, data_dir))


def campaign_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-alike campaign ids across the spend table and the delivered leads."""
    return id_collisions(read_campaigns(spark, data_dir), read_marketing_sales(spark, data_dir))


def campaign_daily_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lead counts per campaign from the clean delivered leads."""
    return daily_leads(clean_sales_of(spark, data_dir))


def visitor_repeat_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who submitted several leads."""
    return repeat_visitors(clean_sales_of(spark, data_dir))


# ---------------------------------------------------------------------------
# Further reports for the analysis
# ---------------------------------------------------------------------------

def source_mix(clean: DataFrame) -> DataFrame:
    """Leads and distinct visitors per month, traffic source and medium."""
    return clean.groupBy(
        F.trunc(F.col("createDate"), "month").alias("month"), "utm_source_9", "utm_medium_10",
    ).agg(F.count(F.lit(1)).alias("leads"), F.count_distinct("VisitorId").alias("visitors"))


def cost_by_start_month(per_campaign: DataFrame) -> DataFrame:
    """Campaigns grouped by the month they started: spend, leads and cost per lead (ratio of sums)."""
    agg = per_campaign.groupBy(F.trunc(F.col("start_date"), "month").alias("start_month")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        money_sum(F.col("amount_spent")).alias("amount_spent"),
        F.coalesce(F.sum(F.when(F.col("amount_spent").isNotNull(), F.col("leads"))), F.lit(0)).alias("leads"),
    )
    return agg.withColumn("cost_per_lead", F.when(F.col("leads") > 0, F.col("amount_spent") / F.col("leads")))


def conflicting_records(clean: DataFrame) -> DataFrame:
    """Lead ids that still have several different rows after cleaning."""
    return (clean.groupBy("audit_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("utm_campaign_8").alias("campaigns"),
                 F.count_distinct("VisitorId").alias("visitors"))
            .where(F.col("versions") >= 2))


def lead_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean leads by month, traffic source and medium, to compare channels."""
    return source_mix(clean_sales_of(spark, data_dir))


def campaign_cost_by_start_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per lead of campaigns grouped by start month, to see how cost-effectiveness moved over the year."""
    return cost_by_start_month(campaign_cost_effectiveness(spark, data_dir))


def conflicting_lead_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered leads whose id carries different contents, which deduplication cannot resolve."""
    return conflicting_records(clean_sales_of(spark, data_dir))
