"""Jobs over the delivered files: the packed lead file and the campaign spend file.

The lead file (``marketing_sales``) keeps its dates as text and its form
fields packed into one JSON column; the spend file (``campaigns``) keeps its
start dates as text. These jobs load them without repair, expand and clean
them, and profile what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab.functions.payload import one_object
from leadlab import config
from leadlab.functions.dates import parse_minute_or_second
from leadlab.functions.text import blank_to_null, is_blank, strip_ws
from leadlab.operators.cleaning import clean_keys, deduplicate, find_gaps, normalize_missing, parse_dates
from leadlab.operators.packing import expand_packed
from leadlab.session import scratch_path
from leadlab.sources.tables import read_campaigns, read_marketing_sales

TEXT_FIELDS = config.PACKED_FIELDS
EXPANDED_COLUMNS = ("audit_id", "createDate", "modifiedDate", *TEXT_FIELDS, "VisitorId", "packed_storageId")
CLEAN_COLUMNS = ("audit_id", "state_id", "createDate", "modifiedDate", "storageId", "VisitorId", *TEXT_FIELDS)


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------

def expand_leads(sales: DataFrame) -> DataFrame:
    """Packed form fields, ``VisitorId`` and ``packed_storageId`` as columns; ``_not_object`` flags bad packing."""
    return expand_packed(sales, "data1", TEXT_FIELDS,
                         {"VisitorId": "VisitorId", "storageId": "packed_storageId"}, bad_col="_not_object")


def split_packed(sales: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``(rows whose data1 is a JSON object, the rest)``, values untouched.

    Each row is checked once and written to ``path``, into a folder for each of the two.
    """
    flagged = sales.withColumn("quarantined", F.expr(f"{one_object('data1')} IS NULL"))
    flagged.write.partitionBy("quarantined").parquet(path)
    loaded = sales.sparkSession.read.schema(flagged.schema).parquet(path)
    return loaded.where("not quarantined").drop("quarantined"), loaded.where("quarantined").drop("quarantined")


def clean_leads(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean leads, quarantine)`` of a delivered lead file.

    Rows whose data1 is not a JSON object go to the quarantine. The rest get
    their dates parsed, campaign ids trimmed, blank text and sentinel visitor
    codes turned into null, and exact duplicates over the cleaned columns
    removed, so rows that differed only by a trailing space collapse.
    """
    expanded = expand_leads(sales)
    quarantine = expanded.where(F.col("_not_object")).select(*sales.columns)
    ok = expanded.where(~F.col("_not_object"))
    cleaned = ok.select(
        "audit_id", "state_id",
        parse_minute_or_second(F.col("createDate")).alias("createDate"),
        parse_minute_or_second(F.col("modifiedDate")).alias("modifiedDate"),
        "storageId",
        F.when(~F.col("VisitorId").isin(list(config.VISITOR_SENTINELS)), F.col("VisitorId")).alias("VisitorId"),
        *[blank_to_null(strip_ws(F.col(f)) if f == config.CAMPAIGN_FIELD else F.col(f)).alias(f)
          for f in TEXT_FIELDS],
    )
    return deduplicate(cleaned), quarantine


def origin(campaign: str = "utm_campaign_8") -> F.Column:
    """'organic' for a null campaign or an organic label, else 'campaign'."""
    c = strip_ws(F.col(campaign))
    return F.when(c.isNull() | c.isin(list(config.ORGANIC_LABELS)), F.lit("organic")).otherwise(F.lit("campaign"))


def real_campaign(campaign: str = "utm_campaign_8") -> F.Column:
    c = F.col(campaign)
    return c.isNotNull() & ~c.isin(list(config.ORGANIC_LABELS))


# ---------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def clean_sales_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean delivered leads, not written anywhere."""
    return clean_leads(read_marketing_sales(spark, data_dir))[0]


def load_delivered_leads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The delivered lead file under its declared schema, rows with a JSON-object data1 only.

    All are written to ``out_dir`` (by default a new folder below the shared folder), the
    other rows into a quarantine of their own. Values are returned exactly as stored.
    """
    return split_packed(read_marketing_sales(spark, data_dir), out_dir or scratch_path(spark, "delivered_leads"))[0]


def expand_packed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lead file with its packed JSON column turned into typed columns."""
    return expand_leads(read_marketing_sales(spark, data_dir)).select(*EXPANDED_COLUMNS)


def normalize_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded delivered leads with blank text and sentinel visitor codes as null."""
    expanded = expand_leads(read_marketing_sales(spark, data_dir)).select(*EXPANDED_COLUMNS)
    return normalize_missing(expanded, ["createDate", "modifiedDate", *TEXT_FIELDS], "VisitorId",
                             config.VISITOR_SENTINELS)


def deduplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lead file without exact duplicate rows."""
    return deduplicate(read_marketing_sales(spark, data_dir))


def parse_lead_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lead file's date text parsed into timestamps; anything else is null."""
    sales = read_marketing_sales(spark, data_dir).select("audit_id", "createDate", "modifiedDate")
    return parse_dates(sales, ["createDate", "modifiedDate"])


def parse_campaign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign spend file with its start dates parsed into timestamps."""
    return parse_dates(read_campaigns(spark, data_dir), ["start_date"])


def clean_campaign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered lead's campaign id as stored and trimmed of surrounding white space."""
    ex = expand_leads(read_marketing_sales(spark, data_dir))
    raw = ex.select("audit_id", F.col("utm_campaign_8").alias("raw_campaign"))
    return clean_keys(raw, "raw_campaign", out="utm_campaign_8")


def find_date_gaps(spark: SparkSession, data_dir: str, min_days: int = 1) -> DataFrame:
    """Runs of calendar days without a delivered lead."""
    sales = read_marketing_sales(spark, data_dir)
    return find_gaps(sales.select(parse_minute_or_second(F.col("createDate")).alias("t")), "t", min_days)


def clean_marketing_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean delivered lead table and its quarantine; return the clean table."""
    out = out_dir or scratch_path(spark, "clean_sales")
    clean, quarantine = clean_leads(read_marketing_sales(spark, data_dir))
    quarantine.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/leads")
    return spark.read.parquet(f"{out}/leads")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and sentinels per column of the delivered lead file, before cleaning.

    One aggregation pass computes every count; the result is unpivoted into
    one row per column.
    """
    ex = expand_leads(read_marketing_sales(spark, data_dir))
    cols = ["createDate", "modifiedDate", "VisitorId", *TEXT_FIELDS]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        col = F.col(c)
        blank = F.lit(0) if c == "VisitorId" else F.count_if(is_blank(col))
        sentinel = F.count_if(col.isin(list(config.VISITOR_SENTINELS))) if c == "VisitorId" else F.lit(0)
        aggs += [F.count_if(col.isNull()).alias(f"{c}__nulls"), blank.cast("bigint").alias(f"{c}__blanks"),
                 sentinel.cast("bigint").alias(f"{c}__sentinels")]
    wide = ex.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__sentinels`" for c in cols)
    return wide.selectExpr(
        "rows", f"stack({len(cols)}, {stack}) as (column_name, nulls, blanks, sentinels)"
    ).select("column_name", "rows", "nulls", "blanks", "sentinels")
