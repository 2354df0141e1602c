"""Jobs that take in orders, files and events as they come: any split gives the result of one run."""

import base64
import json
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.plans import campaigns, order_facts
from lakesmith.streaming import activity
from tests.test_live import landed_in_parts, rows_of


def test_facts_do_not_depend_on_the_order_of_loads(spark, sf_small, scratch):
    orders, rows, changes = (spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
                             for name in ("order_rows", "customer_rows", "customer_changes"))
    part = F.abs(F.hash("order_id", "updated_at")) % 3
    for orders_part, changes_part in ((2, 1), (0, 2), (1, 0)):
        found = order_facts.update_facts(orders.where(part == orders_part), rows,
                                         changes.where(F.col("change_seq") % 3 == changes_part), scratch, 4)
    assert rows_of(found) == rows_of(order_facts.order_facts(spark, sf_small))
    again = order_facts.update_facts(orders, rows, changes, scratch, 4)
    assert rows_of(again) == rows_of(found)


def test_activity_resumes_with_files_in_any_order(spark, sf_small, scratch):
    for parts in ([2, 0], [3, 1]):
        landed_in_parts(spark, sf_small, os.path.join(scratch, "in"), parts)
        found = activity.run_activity(spark, os.path.join(scratch, "in"), os.path.join(scratch, "run"), files_per_batch=1, buckets=4)
    assert rows_of(found) == rows_of(activity.user_activity(spark, sf_small))


def test_reach_and_return_of_users(spark):
    days = spark.createDataFrame([("a", "2026-03-01"), ("a", "2026-03-08"), ("b", "2026-03-01"), ("b", "2026-03-09"),
                                  ("c", "2026-04-08")], "user_id string, day string").withColumn("day", F.to_date("day"))
    found = activity.daily_activity(days).orderBy("day").collect()
    assert [(f"{r.day:%m-%d}", *r[1:]) for r in found] == [
        ("03-01", 2, 2, 1, 2, 2), ("03-08", 1, 0, 0, 1, 2), ("03-09", 1, 0, 0, 2, 2), ("04-08", 1, 1, 0, 1, 1)]


def written_events(spark, folder, bodies):
    (spark.createDataFrame([(str(i), "s", "p", base64.b64encode(b.encode()).decode()) for i, b in enumerate(bodies)],
                           "sequence_number string, shard_id string, partition_key string, data string")
     .withColumn("arrival_ts", F.timestamp_seconds(F.lit(1_772_323_200) + F.col("sequence_number").cast("int")))
     .write.parquet(os.path.join(folder, "stream_records.parquet")))


def test_purchases_go_to_the_last_campaign_met(spark, scratch):
    """Made-up events of two users; one buys before any campaign, one names an unknown campaign."""
    def event(user, second, kind, campaign=None):
        return json.dumps({"user_id": user, "event_type": kind, "timestamp": f"2026-03-01T00:00:0{second}Z", "value": second}
                          | ({"campaign_id": campaign} if campaign else {}))
    written_events(spark, scratch, [event("a", 1, "purchase"), event("a", 2, "view", "c1"), event("a", 3, "PURCHASE", "none"),
                                    event("a", 4, "purchase", "c2"), event("b", 5, "view", "c1"), event("b", 5, "purchase")])
    spark.createDataFrame([("c1", 10.0), ("c2", 0.0), ("c3", None)], "campaign_id string, budget double").write.parquet(
        os.path.join(scratch, "campaigns.parquet"))
    assert rows_of(campaigns.campaign_attribution(spark, scratch)) == sorted(
        [("c1", 2, 2, 8.0, 10.0, 0.8), ("c2", 1, 1, 4.0, 0.0, None), ("c3", 0, 0, 0.0, None, None), (None, 1, 1, 1.0, None, None)], key=str)


def plain_account(path, content):
    kind = next((k for k in ("json", "csv") if path.endswith("." + k)), "other")
    if kind == "other" or not content:
        return path, kind, "skipped", "unsupported_format" if kind == "other" else "no_content", 0, 0
    if kind == "csv":
        header, *lines = content.split("\n")
        lines = [line for line in lines if line]
        kept = sum(line.count(",") == header.count(",") for line in lines)
        return path, kind, "loaded", None, kept, len(lines) - kept
    try:
        document = json.loads(content)
    except ValueError:
        return path, kind, "skipped", "invalid_json", 0, 0
    data = document.get("data") if isinstance(document, dict) else None
    if not isinstance(data, list):
        return path, kind, "skipped", "no_data_array", 0, 0
    kept = sum(isinstance(record, dict) for record in data)
    return path, kind, "loaded", None, kept, len(data) - kept
