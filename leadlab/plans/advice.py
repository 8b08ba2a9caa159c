"""What to make of the campaign figures: meant ids, dated changes of pace, how sure a cost per lead is, and credit for later leads."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.text import is_in, strip_ws
from leadlab.operators.path_credit import path_steps, removal_effects
from leadlab.operators.periods import steady_periods
from leadlab.operators.resampling import resampled_bounds
from leadlab.operators.typos import nearest
from leadlab.plans.delivered import clean_sales_of
from leadlab.plans.reports import cost_effectiveness, daily_leads, unmatched
from leadlab.session import written
from leadlab.sources.tables import read_campaigns


def suggested_ids(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each campaign id that has leads but no spend: the ids of the spend table that are nearest to it."""
    lost = unmatched(clean, campaigns).where("side = 'no_spend'").select("utm_campaign_8", "leads")
    lost = written(lost, "unmatched")
    found = nearest(lost, campaigns.select(strip_ws(F.col("utm_campaign_8")).alias("suggested_id")), "utm_campaign_8", "suggested_id")
    return found.join(lost, "utm_campaign_8")


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    at = (pd.to_datetime(days["day"]) - pd.Timestamp(0)).dt.days.to_numpy()
    counts = np.zeros(at.max() - at.min() + 1, np.int64)
    counts[at - at.min()] = days["leads"]
    found = steady_periods(counts)
    leads = [int(counts[a : b + 1].sum()) for a, b in found]
    start, end = ([(pd.Timestamp(0) + pd.Timedelta(days=int(at.min()) + p[k])).date() for p in found] for k in (0, 1))
    return pd.DataFrame({"utm_campaign_8": days["utm_campaign_8"].iloc[0], "start_day": start, "end_day": end, "leads": leads,
                         "leads_per_day": [n / (b - a + 1) for n, (a, b) in zip(leads, found)]})


def rate_periods(daily: DataFrame) -> DataFrame:
    """Periods of steady pace for each campaign of a table (day, utm_campaign_8, leads).

    From a campaign's first to its last day; days without a row count 0. A campaign has one row a
    day at most, so its group stays small however many leads it has.
    """
    return daily.groupBy("utm_campaign_8").applyInPandas(_periods, "utm_campaign_8 string, start_day date, end_day date, leads bigint, leads_per_day double")


def cost_intervals(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The middle 95 % of each campaign's cost per lead, were the visitors drawn anew with replacement.

    A visitor brings all their leads each time; a lead without a visitor is one of its own. ``high`` is null
    where too many draws have no lead. Only how many visitors brought how many leads reaches a campaign's task.
    """
    leads = written(clean.select("utm_campaign_8", "VisitorId"), "visits")
    costs = cost_effectiveness(leads, campaigns).where("cost_per_lead is not null").select("utm_campaign_8", "cost_per_lead", "amount_spent")
    drawn = leads.agg(F.count_distinct("VisitorId") + F.count_if(F.col("VisitorId").isNull())).first()[0]
    known = leads.where("utm_campaign_8 is not null and VisitorId is not null").groupBy("utm_campaign_8", "VisitorId").agg(F.count("*").alias("size"))
    single = leads.where("utm_campaign_8 is not null and VisitorId is null").groupBy("utm_campaign_8").agg(F.count("*").alias("visitors")).withColumn("size", F.lit(1).cast("bigint"))
    sizes = known.groupBy("utm_campaign_8", "size").agg(F.count("*").alias("visitors")).unionByName(single).groupBy("utm_campaign_8", "size").agg(F.sum("visitors").alias("visitors"))

    def bounds(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = resampled_bounds(rows["size"].to_numpy(), rows["visitors"].to_numpy(), drawn)
        return pd.DataFrame({"utm_campaign_8": rows["utm_campaign_8"].iloc[:1], "fewest": [low], "most": [high]})

    found = sizes.groupBy("utm_campaign_8").applyInPandas(bounds, "utm_campaign_8 string, fewest bigint, most bigint")
    return costs.join(found, "utm_campaign_8").select("utm_campaign_8", "cost_per_lead", F.expr("amount_spent / nullif(most, 0)").alias("low"), F.expr("amount_spent / nullif(fewest, 0)").alias("high"))


def path_credits(clean: DataFrame) -> DataFrame:
    """(utm_campaign_8, leads, credit): all leads, shared out by how many would be lost without each campaign.

    Leads without a time, visitor or real campaign don't count. Only how often one campaign follows another
    reaches the driver, so what it holds grows with the square of the campaigns, not with the leads.
    """
    real = clean.where("createDate is not null and VisitorId is not null and utm_campaign_8 is not null").where(~is_in(F.col("utm_campaign_8"), config.JUNK_CAMPAIGNS))
    counted = path_steps(real, "VisitorId", "createDate", ["audit_id"], "utm_campaign_8").toPandas()
    names = np.array(sorted(set(counted["stop"])), dtype=object)
    place = {name: i for i, name in enumerate(names)}
    steps, leaves = np.zeros((len(names), len(names))), np.zeros(len(names))
    for stop, following, n in counted.itertuples(index=False):
        if following is None or following != following:
            leaves[place[stop]] += n
        else:
            steps[place[stop], place[following]] += n
    leads = steps.sum(1) + leaves
    effects = removal_effects(steps, leaves)
    rows = [(name, int(n), float(leads.sum() * e / effects.sum())) for name, n, e in zip(names, leads, effects)]
    return clean.sparkSession.createDataFrame(rows, "utm_campaign_8 string, leads bigint, credit double")


def nearest_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which campaign of the spend table each unmatched campaign id was probably meant to be."""
    return suggested_ids(clean_sales_of(spark, data_dir), read_campaigns(spark, data_dir))


def campaign_rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each campaign's flow of leads rose, fell or broke off."""
    return rate_periods(daily_leads(clean_sales_of(spark, data_dir)))


def cost_per_lead_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's cost per lead and how far chance alone may move it."""
    return cost_intervals(clean_sales_of(spark, data_dir), read_campaigns(spark, data_dir))


def campaign_path_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's credit for its own leads and for the later ones that its visitors bring."""
    return path_credits(clean_sales_of(spark, data_dir))
