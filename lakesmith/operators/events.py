"""Typed fields and validation of decoded stream events.

Input is a table of raw stream records (``shard_id``, ``sequence_number``,
``partition_key``, ``arrival_ts``, ``data``).  Copies of a delivered record
share shard and sequence number and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions import rules
from lakesmith.functions.payload import (decode_records, is_json_number, json_field, json_string, json_type,
                                         normalized_number)
from lakesmith.functions.timefmt import iso_instant, iso_local

RECORD_SCHEMA = ("sequence_number string, shard_id string, partition_key string, "
                 "arrival_ts timestamp, data string")
RECORD_KEYS = ["shard_id", "sequence_number"]
# Inclusive range of a valid normalised value.
VALUE_MIN, VALUE_MAX = 0.0, 1_000_000.0
DATA_VERSION = "1.0"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (shard_id, sequence_number)."""
    return records.dropDuplicates(RECORD_KEYS)


def sequence_as_number(col: str = "sequence_number") -> Column:
    """Stream sequence numbers are decimal digit strings of up to 38 digits."""
    return F.col(col).cast("decimal(38,0)")


def _number_text(key: str) -> Column:
    """The characters of a number without fraction or exponent that ``key`` holds."""
    value = json_field(F.col("payload"), key)
    text = F.from_json("body", f"{key} string")[key]
    return F.when(is_json_number(json_type(value)) & text.rlike(r"^-?[0-9]+\z"), text)


def with_event_fields(decoded: DataFrame, numbers_as_ids: bool = False) -> DataFrame:
    """Typed event fields and the first failing check, from a decoded record table.

    Adds ``user_id``/``event_type`` (JSON strings only), ``ts_text``,
    ``event_ts`` (instant, honouring the offset), ``local_ts`` (wall clock in
    the text's own offset), ``value_normalized``, optional lookup keys and
    ``error`` (null for a valid event).  With ``numbers_as_ids`` a whole number as
    user or event type counts as a string of the same characters.
    """
    p = F.col("payload")
    uid_t = json_type(json_field(p, "user_id"))
    et_t = json_type(json_field(p, "event_type"))
    ts_t = json_type(json_field(p, "timestamp"))
    ts_text = json_string(p, "timestamp")
    value = normalized_number(p, "value")
    user_id, event_type = json_string(p, "user_id"), json_string(p, "event_type")
    if numbers_as_ids:
        user_id, event_type = F.coalesce(user_id, _number_text("user_id")), F.coalesce(event_type, _number_text("event_type"))
        uid_t, et_t = F.when(user_id.isNotNull(), "STRING").otherwise(uid_t), F.when(event_type.isNotNull(), "STRING").otherwise(et_t)
    out = decoded.withColumns({
        "user_id": user_id,
        "event_type": event_type,
        "ts_text": ts_text,
        "event_ts": iso_instant(ts_text),
        "local_ts": iso_local(ts_text),
        "value_normalized": value,
        "ip_address": json_string(p, "ip_address"),
        "product_id": json_string(p, "product_id"),
        "campaign_id": json_string(p, "campaign_id"),
        "lat": F.try_variant_get(p, "$.coordinates.lat", "double"),
        "lon": F.try_variant_get(p, "$.coordinates.lon", "double"),
        "__uid_t": uid_t, "__et_t": et_t, "__ts_t": ts_t,
    })
    u, e, t = F.col("__uid_t"), F.col("__et_t"), F.col("__ts_t")
    v = F.col("value_normalized")
    error = (F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
             .when(_missing(u), "missing_user_id")
             .when(_missing(e), "missing_event_type")
             .when(_missing(t), "missing_timestamp")
             .when(u != "STRING", "user_id_not_string")
             .when(e != "STRING", "event_type_not_string")
             .when(v.isNotNull() & ((v < VALUE_MIN) | (v > VALUE_MAX)), "value_out_of_range"))
    return out.withColumn("error", error).drop("__uid_t", "__et_t", "__ts_t")


def _missing(json_type_name: Column) -> Column:
    """Key absent (SQL null) or JSON null."""
    return json_type_name.isNull() | (json_type_name == "VOID")


def decoded_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct records, decoded, with typed event fields and their validation error.

    Decoding runs before the de-duplication on purpose: the aggregate that
    removes copies materialises the decoded columns, so later filters (for
    example ``error IS NULL``) read them instead of being rewritten into
    repeated decoding of the raw text.
    """
    if not dedupe:
        return with_event_fields(decode_records(records)).drop("payload")
    # Hash-partition the raw records by their identity once: decoding then runs
    # with full parallelism after the exchange, and the de-duplication reuses
    # that partitioning instead of shuffling the decoded columns again.
    clustered = records.repartition(*RECORD_KEYS)
    return distinct_records(with_event_fields(decode_records(clustered)).drop("payload"))


def processed_columns(events: DataFrame) -> list[Column]:
    """Output columns of a processed (valid) event."""
    v = F.col("value_normalized")
    return [F.col("shard_id"), F.col("sequence_number"), F.col("partition_key"),
            F.col("user_id"), F.col("event_type"), F.col("event_ts"),
            F.sha2(F.col("user_id"), 256).alias("user_id_hash"),
            v.alias("value_normalized"),
            rules.band(v, *rules.VALUE_BANDS).alias("value_category"),
            F.lit(DATA_VERSION).alias("data_version")]
