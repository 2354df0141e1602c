"""Which campaign led to each purchase, and what campaigns earned for their budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.operators.events import decoded_events, sequence_as_number
from lakesmith.operators.lookups import left_lookup
from lakesmith.plans.events import DECODED_EVENTS_SQL, first_bodies, time_slice, valid_events
from lakesmith.sources.tables import read_table


def credited_purchases(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``user_id, value_normalized, credited``: each purchase with its buyer's last known campaign.

    A purchase that names a campaign itself is credited to that one.  Events of a user
    are looked through by slices of time; what an earlier slice ended with comes from
    a table with one row per user and slice, so no task holds all events of a user.
    """
    order = ["event_ts", sequence_as_number(), "shard_id"]
    rows = (left_lookup(events, campaigns, "campaign_id", "campaign_id", {"contact": ("campaign_id", None)})
            .withColumn("purchase", F.lower("event_type") == "purchase").where("purchase OR contact IS NOT NULL")
            .select("user_id", "event_ts", "sequence_number", "shard_id", "value_normalized", "contact", "purchase",
                    time_slice("event_ts").alias("slice")))
    within = Window.partitionBy("user_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("contact").isNotNull(), F.struct("event_ts", sequence_as_number().alias("number"), "shard_id"))
    carried = (rows.groupBy("user_id", "slice").agg(F.max_by("contact", place).alias("ends_with"))
               .select("user_id", "slice", F.last("ends_with", ignorenulls=True).over(before).alias("carried")))
    return (rows.withColumn("met", F.last("contact", ignorenulls=True).over(within)).where("purchase")
            .join(carried, ["user_id", "slice"])
            .select("user_id", "value_normalized", F.coalesce("met", "carried").alias("credited")))


def campaign_revenue(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue of every campaign, and of none, against its budget."""
    totals = purchases.groupBy("credited").agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum(F.coalesce("value_normalized", F.lit(0.0))).alias("revenue"))
    budgets = campaigns.select("campaign_id", "budget")
    none = campaigns.sparkSession.createDataFrame([(None, None)], budgets.schema.simpleString()[7:-1].replace(":", " "))
    return (budgets.unionByName(none).join(totals, F.col("campaign_id").eqNullSafe(F.col("credited")), "left")
            .fillna(0, ["purchases", "buyers", "revenue"])
            .select("campaign_id", "purchases", "buyers", "revenue", "budget",
                    (F.col("revenue") / F.nullif("budget", F.lit(0.0))).alias("revenue_per_budget")))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each campaign by the last contact before a purchase, re-sent messages counted once."""
    records = first_bodies(read_table(spark, data_dir, "stream_records"))
    events = valid_events(decoded_events(records)).where("event_ts IS NOT NULL")
    campaigns = read_table(spark, data_dir, "campaigns")
    return campaign_revenue(credited_purchases(events, campaigns), campaigns)


# Expected result, stated as DuckDB SQL over the same tables.
CAMPAIGN_ATTRIBUTION_SQL = DECODED_EVENTS_SQL + """
, kept AS (SELECT DISTINCT ON (data) shard_id, sequence_number FROM stream_records
           ORDER BY data, arrival_ts, CAST(sequence_number AS HUGEINT), shard_id),
c AS (SELECT ev.*, campaigns.campaign_id AS contact, lower(event_type) = 'purchase' AS purchase
      FROM ev JOIN kept USING (shard_id, sequence_number) LEFT JOIN campaigns USING (campaign_id)
      WHERE error IS NULL AND event_ts IS NOT NULL),
credited AS (SELECT *, last_value(contact IGNORE NULLS) OVER (PARTITION BY user_id
               ORDER BY event_ts, CAST(sequence_number AS HUGEINT), shard_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS met FROM c),
totals AS (SELECT met, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
                  sum(coalesce(value_normalized, 0)) AS revenue FROM credited WHERE purchase GROUP BY met),
b AS (SELECT campaign_id, budget FROM campaigns UNION ALL SELECT NULL, NULL)
SELECT campaign_id, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers,
       coalesce(revenue, 0) AS revenue, budget, coalesce(revenue, 0) / nullif(budget, 0) AS revenue_per_budget
FROM b LEFT JOIN totals ON campaign_id IS NOT DISTINCT FROM met
"""
