"""Jobs on the live event stream that stop and resume without lost or repeated records.

A record may be delivered again at any time.  Each micro-batch writes the
identities of its records by day of arrival, and a later one reads only the days
that it holds itself.  So nothing is kept in memory, and late files lose nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions.payload import decode_records, is_json_number, json_type
from lakesmith.operators.buckets import BucketedTable
from lakesmith.operators.events import RECORD_KEYS, RECORD_SCHEMA, with_event_fields
from lakesmith.operators.lookups import left_lookup
from lakesmith.plans.enrichment import (GEO_ATTRIBUTES, LOCATION_ATTRIBUTES, WEATHER_ATTRIBUTES, cell_key,
                                        enrich_campaign_from, enrich_market_from, enrich_product_from, enrich_user_from)
from lakesmith.plans.events import calendar_columns, hourly_value_windows
from lakesmith.session import new_run_dir
from lakesmith.sources import fs
from lakesmith.sources.tables import read_table
from lakesmith.streaming.runner import run_batches, stream_table, write_late_rows

IDENTITY = "shard_id string, sequence_number string, arrival_day string, batch_id int"


def new_records(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The records of a micro-batch that no earlier one held, each once.

    Copies of a record arrive with the same time, so only identities of the same
    days are compared.  A replayed batch finds the same records new.
    """
    spark = batch.sparkSession
    day = F.date_format("arrival_ts", "yyyy-MM-dd")
    fresh = batch.dropDuplicates(RECORD_KEYS).withColumn("arrival_day", day)
    if any(name.startswith("batch_id=") for name in fs.list_names(spark, seen_dir)):
        days = [r[0] for r in fresh.select("arrival_day").distinct().collect()]
        seen = (spark.read.schema(IDENTITY).parquet(seen_dir)
                .where((F.col("batch_id") < batch_id) & F.col("arrival_day").isin(days)).select(*RECORD_KEYS))
        fresh = fresh.join(seen, RECORD_KEYS, "left_anti")
    (fresh.select(*RECORD_KEYS, "arrival_day").repartition("arrival_day").write.mode("overwrite")
     .partitionBy("arrival_day").parquet(os.path.join(seen_dir, f"batch_id={batch_id}")))
    return fresh.drop("arrival_day")


def run_live(spark: SparkSession, data_dir: str, run_dir: str, handle: Callable[[DataFrame, int], None],
             files_per_batch: int | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream):
    """Give ``handle`` the new records of each micro-batch; go on where the last run in ``run_dir`` stopped.

    ``prepare`` adds columns to the stream.  Returns the finished query.
    """
    def new_only(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(new_records(batch, batch_id, os.path.join(run_dir, "seen")), batch_id)
        finally:
            batch.unpersist()

    stream = stream_table(spark, data_dir, "stream_records", RECORD_SCHEMA, files_per_batch)
    return run_batches(prepare(stream), os.path.join(run_dir, "checkpoint"), new_only)


# Enrichment -------------------------------------------------------------------------------

ENRICHED = ("shard_id string, sequence_number string, user_segment string, user_tier string, user_region string, "
            "user_ltv double, behavior_score int, country string, geo_region string, city string, timezone string, "
            "isp string, location_type string, location_category string, nearby_landmarks array<string>, "
            "product_category string, product_price double, product_rating double, market_trend string, "
            "competitor_price double, market_demand string, campaign_type string, campaign_budget double, "
            "campaign_target_audience string, weather_condition string, temperature double, humidity double, "
            "is_business_hour boolean, day_of_week string, season string")
ENRICHED_COLUMNS = [field.split()[0] for field in ENRICHED.split(", ")]
#: Key that an event must have, and a column that is null where no row matched it.
LOOKUPS = {"user": ("user_id", "user_tier"), "address": ("ip_address", "country"), "location": ("cell", "location_type"),
           "product": ("product_id", "product_category"), "campaign": ("campaign_id", "campaign_type"),
           "weather": ("place", "weather_condition")}


def _coordinate(name: str) -> Column:
    """A coordinate that the event gives as a JSON number."""
    value = F.try_variant_get("payload", f"$.coordinates.{name}", "variant")
    return F.when(is_json_number(json_type(value)), F.try_variant_get(value, "$", "double"))


def enriched_events(records: DataFrame, data_dir: str) -> DataFrame:
    """Decodable records with all attributes that the lookup tables know of them.

    The weather is that of the address's city; only without one it is that of the
    grid cell around the event's coordinates.
    """
    spark = records.sparkSession

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    events = (with_event_fields(decode_records(records.repartition(*RECORD_KEYS))).where("decode_error IS NULL")
              .withColumn("cell", cell_key(_coordinate("lat"), _coordinate("lon")))
              .select(*RECORD_KEYS, "user_id", "ip_address", "product_id", "campaign_id", "cell", "local_ts"))
    events = enrich_user_from(events, table("user_profiles"))
    address = F.when(F.col("ip_address") != "", F.col("ip_address"))
    events = left_lookup(events, table("ip_geo"), address, "ip_address", GEO_ATTRIBUTES | {"known_city": ("city", None)})
    events = left_lookup(events, table("locations"), "cell", "cell", LOCATION_ATTRIBUTES)
    events = enrich_product_from(events, table("product_catalog"))
    events = enrich_market_from(events, table("product_catalog"))
    events = enrich_campaign_from(events, table("campaigns"))
    events = events.withColumn("place", F.coalesce("known_city", "cell"))
    return left_lookup(events, table("weather"), "place", "place", WEATHER_ATTRIBUTES).select("*", *calendar_columns())


def run_enrichment(spark: SparkSession, data_dir: str, run_dir: str, files_per_batch: int | None = None) -> None:
    """Enrich what the stream holds and publish it as JSON by user; run again to go on.

    ``run_dir`` gets the ``enriched`` table, the ``published`` messages and, as
    ``warnings``, how many events named a key that no lookup row has.
    """
    def publish(records: DataFrame, batch_id: int) -> None:
        def folder(name: str) -> str:
            return os.path.join(run_dir, name, f"batch_id={batch_id}")

        enriched_events(records, data_dir).write.mode("overwrite").parquet(folder("enriched"))
        stored = spark.read.parquet(folder("enriched"))
        user = F.when(F.col("user_id") != "", F.col("user_id"))
        (stored.select(F.coalesce(user, F.lit("default")).alias("key"), F.to_json(F.struct("user_id", *ENRICHED_COLUMNS)).alias("value"))
         .write.mode("overwrite").json(folder("published")))
        missed = [F.count_if((F.col(key) != "") & F.col(hit).isNull()).alias(name) for name, (key, hit) in LOOKUPS.items()]
        stored.agg(*missed).write.mode("overwrite").parquet(folder("warnings"))

    run_live(spark, data_dir, run_dir, publish, files_per_batch)


def stream_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable event of the live stream with user, address, location, product, campaign and weather."""
    run = new_run_dir(spark, "stream_event_enrichment")
    run_enrichment(spark, data_dir, run)
    path = os.path.join(run, "enriched")
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ENRICHED)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


# Sessions ---------------------------------------------------------------------------------

SESSION_GAP_MINUTES = 30
SESSIONS = ("user_id string, session_start timestamp, session_end timestamp, events bigint, "
            "value_total double, purchased boolean")


def _totals() -> list[Column]:
    return [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"), F.sum("value_total").alias("value_total"),
            F.bool_or("purchased").alias("purchased")]


def typed_events(stream: DataFrame) -> DataFrame:
    """Decoded records with their event fields; done on the stream, a cached batch holds the results."""
    return with_event_fields(decode_records(stream.repartition(*RECORD_KEYS))).drop("payload")


def event_stretches(events: DataFrame) -> DataFrame:
    """Valid events in the form of sessions: those of a user in one half hour of the clock belong together.

    This leaves at most 48 rows a day of any user, however many events they send.
    """
    slot = F.floor(F.unix_micros("event_ts") / (SESSION_GAP_MINUTES * 60_000_000))
    return (events.where("error IS NULL AND event_ts IS NOT NULL")
            .select("user_id", F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"),
                    F.lit(1).alias("events"), F.coalesce("value_normalized", F.lit(0.0)).alias("value_total"),
                    (F.lower("event_type") == "purchase").alias("purchased"), slot.alias("slot"))
            .groupBy("user_id", "slot").agg(*_totals()).drop("slot"))


def joined_sessions(sessions: DataFrame, more: DataFrame) -> DataFrame:
    """Sessions less than the gap apart become one, also where an event between two of them is late."""
    rows = sessions.unionByName(more)
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(before) >= SESSION_GAP_MINUTES * 60_000_000
    return (rows.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session").agg(*_totals()).drop("session"))


def run_sessions(spark: SparkSession, data_dir: str, run_dir: str, files_per_batch: int | None = None,
                 buckets: int = 32) -> DataFrame:
    """Add what the stream holds to the table of sessions and return it; run again to go on."""
    table = BucketedTable(spark, os.path.join(run_dir, "sessions"), SESSIONS, ["user_id"], buckets)

    def merge(records: DataFrame, batch_id: int) -> None:
        table.merge(event_stretches(records), joined_sessions, batch_id)

    run_live(spark, data_dir, run_dir, merge, files_per_batch, typed_events)
    return table.read()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of all users, split by half an hour without an event."""
    return run_sessions(spark, data_dir, new_run_dir(spark, "user_sessions"))


# Value windows ----------------------------------------------------------------------------

VALUE_WINDOW_WATERMARK = "3 days"
VALUE_WINDOWS = ("window_start timestamp, window_end timestamp, event_type string, events bigint, "
                 "value_sum double, value_avg double, value_max double, valued bigint")


def joined_windows(windows: DataFrame, more: DataFrame) -> DataFrame:
    """The totals of equal windows together."""
    total = F.sum("value_sum")
    return (windows.unionByName(more).groupBy("window_start", "window_end", "event_type")
            .agg(F.sum("events").alias("events"), total.alias("value_sum"), (total / F.nullif(F.sum("valued"), F.lit(0))).alias("value_avg"),
                 F.max("value_max").alias("value_max"), F.sum("valued").alias("valued")))


def run_value_windows(spark: SparkSession, data_dir: str, run_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Add what the stream holds to the table of hourly windows and return it; run again to go on.

    Each micro-batch adds to the windows of its events, so even one later than the
    watermark counts; ``late_rows`` reports what the stream dropped as too late.
    """
    table = BucketedTable(spark, os.path.join(run_dir, "windows"), VALUE_WINDOWS, ["window_start", "event_type"], 8)

    def typed(stream: DataFrame) -> DataFrame:
        return typed_events(stream).withWatermark("event_ts", VALUE_WINDOW_WATERMARK)

    def merge(records: DataFrame, batch_id: int) -> None:
        valid = records.where("error IS NULL")
        table.merge(hourly_value_windows(valid, F.count("value_normalized").alias("valued")), joined_windows, batch_id)

    query = run_live(spark, data_dir, run_dir, merge, files_per_batch, typed)
    write_late_rows(spark, query, os.path.join(run_dir, "late_rows"))
    return table.read().drop("valued")


def event_value_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time windows per event type over the whole stream."""
    return run_value_windows(spark, data_dir, new_run_dir(spark, "event_value_windows"))
