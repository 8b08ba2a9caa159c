"""Reports for the analyst's questions: this year's campaigns, the delivered file's defects, and how fast campaigns start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.dates import parse_minute_or_second
from leadlab.functions.money import money_sum
from leadlab.functions.text import strip_ws
from leadlab.plans.delivered import clean_leads, clean_sales_of, expand_leads
from leadlab.plans.reports import cost_effectiveness, spend_by_campaign
from leadlab.sources.tables import read_campaigns, read_marketing_sales


def against_year_rate(per_campaign: DataFrame, year: int) -> DataFrame:
    """Campaigns that started in the year, with what their leads would have cost at the year's overall rate.

    The rate is the year's spend divided by the leads of campaigns with spend,
    so campaigns with many leads weigh more than in a mean of rates.
    """
    own = per_campaign.where(F.year("start_date") == year).select("utm_campaign_8", "start_date", "amount_spent", "leads", "cost_per_lead")
    spent = own.where("amount_spent is not null").agg(money_sum(F.col("amount_spent")).alias("spend"), F.sum("leads").alias("n"))
    rate = spent.select(F.expr("CASE WHEN n > 0 THEN spend / n END").alias("year_cost_per_lead"))
    # One row: the totals of the year.
    return own.crossJoin(F.broadcast(rate)).withColumn("spend_at_year_rate", F.col("leads") * F.col("year_cost_per_lead"))


def defect_shares(sales: DataFrame) -> DataFrame:
    """Per month of the lead time, the share of delivered rows with each defect, and with any.

    Equal rows are counted together first, by a digest of their packed text;
    all but one of them are duplicates.
    """
    clean = clean_leads(sales)[0]
    conflicts = clean.groupBy("audit_id").count().where("count > 1").select("audit_id", F.lit(True).alias("conflicting"))
    blank = F.lit(False)
    for c in ("createDate", "modifiedDate"):
        blank = blank | (F.coalesce(strip_ws(F.col(c)), F.lit("")) == "")
    campaign, visitor = F.col("utm_campaign_8"), F.col("VisitorId")
    rows = expand_leads(sales).select(
        *(F.col(c) for c in sales.columns if c != "data1"), F.sha2("data1", 256).alias("digest"), blank.alias("blank_dates"),
        (visitor.isNull() | visitor.isin(list(config.VISITOR_SENTINELS))).alias("no_visitor"),
        F.coalesce(strip_ws(campaign) != campaign, F.lit(False)).alias("padded_campaign"))
    equal = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).join(conflicts, "audit_id", "left")
    flags = ("blank_dates", "no_visitor", "padded_campaign", "conflicting")
    equal = equal.withColumn("conflicting", F.coalesce("conflicting", F.lit(False)))
    months = equal.groupBy(F.trunc(parse_minute_or_second(F.col("createDate")), "month").alias("month")).agg(
        F.sum("n").alias("rows"), *(F.sum(F.expr(f"if({f}, n, 0)")).alias(f) for f in flags), F.sum(F.col("n") - 1).alias("duplicate"),
        F.sum(F.expr(f"if({' or '.join(flags)}, n, n - 1)")).alias("any_defect"))
    return months.select("month", "rows", *((F.col(c) / F.col("rows")).alias(c) for c in ("blank_dates", "no_visitor", "padded_campaign", "duplicate", "conflicting", "any_defect")))


def days_to_leads(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Days from each campaign's start to its first, tenth and hundredth lead.

    Leads are counted by day first, so a campaign takes a row for each of its
    days, however many leads it has.
    """
    days = clean.where("createDate is not null and utm_campaign_8 is not null").groupBy("utm_campaign_8", F.to_date("createDate").alias("day")).count()
    so_far = days.withColumn("total", F.sum("count").over(Window.partitionBy("utm_campaign_8").orderBy("day")))
    reached = so_far.groupBy("utm_campaign_8").agg(*(F.min(F.expr(f"if(total >= {n}, day, null)")).alias(c) for n, c in ((1, "first"), (10, "tenth"), (100, "hundredth"))))
    starts = spend_by_campaign(campaigns).select("utm_campaign_8", "start_date")
    return starts.join(reached, "utm_campaign_8", "left").select(
        "utm_campaign_8", "start_date", *(F.date_diff(c, F.to_date("start_date")).cast("long").alias(f"days_to_{c}") for c in ("first", "tenth", "hundredth")))


def year_cost_effectiveness(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """How cost-effective the year's campaigns have been, against the year's overall cost per lead."""
    return against_year_rate(cost_effectiveness(clean_sales_of(spark, data_dir), read_campaigns(spark, data_dir)), year)


def lead_defect_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of delivered lead rows with each defect, month by month."""
    return defect_shares(read_marketing_sales(spark, data_dir))


def campaign_launch_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days each campaign took to its first, tenth and hundredth lead."""
    return days_to_leads(clean_sales_of(spark, data_dir), read_campaigns(spark, data_dir))
