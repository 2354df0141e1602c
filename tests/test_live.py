"""Live jobs and bucketed tables: files in any order, a stop in the middle, and plain expected results."""

import base64
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.buckets import BucketedTable
from lakesmith.operators.loads import merge_upsert
from lakesmith.plans import customer_history as history
from lakesmith.plans import customers, enrichment
from lakesmith.plans import events as batch
from lakesmith.streaming import live
from tests.oracle import assert_same_rows

LOOKUP_TABLES = ["user_profiles", "ip_geo", "product_catalog", "campaigns", "locations", "weather"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def landed_in_parts(spark, source, folder, parts):
    """The stream's records in the given order of files, of which some repeat records of another."""
    records = spark.read.parquet(os.path.join(source, "stream_records.parquet")).withColumn("part", F.abs(F.hash("data")) % 4)
    target = os.path.join(folder, "stream_records.parquet")
    for part in parts:
        records.where(F.col("part").isin(part, (part + 1) % 4)).drop("part").coalesce(1).write.mode("append").parquet(target)


@pytest.fixture
def inputs(spark, sf_small, scratch):
    for name in LOOKUP_TABLES:
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).write.parquet(os.path.join(scratch, "in", f"{name}.parquet"))
    return os.path.join(scratch, "in")


def test_live_jobs_resume_without_loss_or_repeats(spark, sf_small, inputs, scratch):
    run = os.path.join(scratch, "run")
    for parts in ([3, 1], [0, 2]):
        landed_in_parts(spark, sf_small, inputs, parts)
        live.run_enrichment(spark, inputs, os.path.join(run, "enriched"), files_per_batch=1)
        sessions = live.run_sessions(spark, inputs, os.path.join(run, "sessions"), files_per_batch=1, buckets=4)
    enriched = spark.read.parquet(os.path.join(run, "enriched", "enriched"))
    shared = enrichment.ENRICHED_COLUMNS
    assert rows_of(enriched.select(shared)) == rows_of(enrichment.event_enrichment(spark, sf_small).select(shared))
    published = spark.read.json(os.path.join(run, "enriched", "published"))
    assert published.count() == enriched.count() and published.where("key IS NULL").isEmpty()
    assert rows_of(sessions.withColumn("value_total", F.round("value_total", 3))) == plain_sessions(spark, sf_small)


def plain_sessions(spark, data_dir):
    events = batch.valid_events(batch.events_of(spark, data_dir)).where("event_ts IS NOT NULL")
    found, open_ = [], None
    rows = events.select("user_id", "event_ts", "event_type", F.coalesce("value_normalized", F.lit(0.0))).collect()
    for user, at, kind, value in sorted(map(tuple, rows), key=lambda r: r[:2]):
        if open_ is None or open_[0] != user or (at - open_[2]).total_seconds() >= 1800:
            open_ = [user, at, at, 0, 0.0, False]
            found.append(open_)
        open_[2:] = at, open_[3] + 1, open_[4] + value, open_[5] or kind.lower() == "purchase"
    return sorted([(*s[:4], round(s[4], 3), s[5]) for s in found], key=str)


def test_weather_and_location_follow_numbers_and_cities(spark, inputs, scratch):
    """Made-up events: coordinates as numbers or text, with and without a city."""
    spark.createDataFrame([("10.0.0.1", "c", "r", "Here", None, None), ("10.0.0.2", "c", "r", None, None, None),
                           ("10.0.0.3", "c", "r", "Nowhere", None, None)],
                          "ip_address string, country string, region string, city string, timezone string, isp string"
                          ).write.mode("overwrite").parquet(os.path.join(inputs, "ip_geo.parquet"))
    spark.createDataFrame([("12_-4", None, "coast", None)], "cell string, type string, category string, landmarks array<string>"
                          ).write.mode("overwrite").parquet(os.path.join(inputs, "locations.parquet"))
    spark.createDataFrame([("Here", "sun", 70.0, None), ("12_-4", "fog", None, 90.0)],
                          "place string, condition string, temperature double, humidity double"
                          ).write.mode("overwrite").parquet(os.path.join(inputs, "weather.parquet"))
    at = '"coordinates": {"lat": 12.5, "lon": -3.2}'
    bodies = ['{"ip_address": "10.0.0.1", %s}' % at, '{"ip_address": "10.0.0.2", %s}' % at, '{"ip_address": "10.0.0.3", %s}' % at,
              '{%s}' % at, '{"coordinates": {"lat": "12.5", "lon": -3.2}}', '{"coordinates": 5}']
    (spark.createDataFrame([(str(i), "s", "p", base64.b64encode(b.encode()).decode()) for i, b in enumerate(bodies)],
                           "sequence_number string, shard_id string, partition_key string, data string")
     .withColumn("arrival_ts", F.lit("2026-03-01").cast("timestamp")).write.parquet(os.path.join(inputs, "stream_records.parquet")))
    found = live.stream_event_enrichment(spark, inputs).orderBy("sequence_number").select(
        "location_type", "location_category", "nearby_landmarks", "weather_condition", "temperature", "humidity")
    place, none = ("unknown", "coast", []), (None, None, None)
    assert [tuple(r) for r in found.collect()] == [
        (*place, "sun", 70.0, 0.0), (*place, "fog", 0.0, 90.0), (*place, *none), (*place, "fog", 0.0, 90.0), (*none, *none), (*none, *none)]


def test_history_matches_expected_rows(spark, sf_mid):
    assert_same_rows(history.customer_history(spark, sf_mid), history.CUSTOMER_HISTORY_SQL, sf_mid)


def test_history_is_the_same_in_steps_and_ends_in_the_current_table(spark, sf_small, scratch):
    rows, changes = (spark.read.parquet(os.path.join(sf_small, f"customer_{name}.parquet")) for name in ("rows", "changes"))
    table = BucketedTable(spark, os.path.join(scratch, "history"), history.HISTORY, ["id"], 8)
    top = changes.agg(F.max("change_seq")).first()[0]
    for part in (0.2, 0.2, 0.7, 1):
        found = history.update_history(rows, changes.where(F.col("change_seq") <= part * top), table)
    assert rows_of(found) == rows_of(history.customer_history(spark, sf_small))
    current = found.where("is_current").select("id", *history.VALUES)
    assert rows_of(current) == rows_of(customers.customer_cdc_apply(spark, sf_small).select("id", *history.VALUES))


def test_a_customer_that_was_first_deleted_keeps_that_time(spark, scratch):
    schema = "change_seq bigint, op string, id bigint, first_name string, last_name string, email string, created_at timestamp, changed_at timestamp"
    steps = [(1, "D", 7, "2026-03-09"), (2, "I", 7, "2026-03-02"), (3, "U", 7, "2026-03-12")]
    table = BucketedTable(spark, os.path.join(scratch, "history"), history.HISTORY, ["id"])
    nobody = spark.createDataFrame([], "id bigint, first_name string, last_name string, email string, created_at timestamp")
    for seq, op, key, day in steps:
        change = spark.createDataFrame([(seq, op, key, "A", None, None, None)], schema.rsplit(",", 1)[0]).withColumn("changed_at", F.lit(day).cast("timestamp"))
        found = history.update_history(nobody, change, table)
    assert [(r.version, f"{r.valid_from:%d}", r.valid_to and f"{r.valid_to:%d}", r.is_current) for r in found.orderBy("version").collect()] == [
        (1, "09", "12", False), (2, "12", None, True)]


def test_a_load_rewrites_only_its_buckets(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "table"), "id bigint, value string", ["id"], 100)
    table.merge(spark.range(5000).selectExpr("id", "'old' AS value"), lambda _, new: new, 1)
    before = table.folders()
    change = spark.createDataFrame([(17, "new"), (9999, "new")], "id bigint, value string")
    for _ in range(2):
        table.merge(change, lambda old, new: merge_upsert(old, new, ["id"]), 2)
    changed = [bucket for bucket, folder in table.folders().items() if before.get(bucket) != folder]
    assert len(before) == 100 and 1 <= len(changed) <= 2
    assert table.read().count() == 5001 and table.read().where("value = 'new'").count() == 2
    with pytest.raises(Exception, match="broken"):
        table.merge(change, lambda old, new: new.withColumn("value", F.raise_error(F.lit("broken"))), 3)
    assert table.mark() == 2 and table.read().count() == 5001
    table.merge(spark.range(5000).union(spark.range(9999, 10000)).selectExpr("id", "'' AS value"), lambda old, _: old.where("false"), 4)
    assert table.read().count() == 0 and table.mark() == 4
