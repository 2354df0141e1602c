"""Batch jobs over the raw event stream table.

Every job starts from the same decoded view: distinct records, decoded
from base64 through UTF-8 to a JSON object, with typed fields and the first
failing validation check (see ``operators.events``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions import timefmt
from lakesmith.operators.events import decoded_events, sequence_as_number
from lakesmith.operators.sinks import spread_by
from lakesmith.operators.windows import DEFAULT_CHUNK_ROWS, finish_frames, ordered_frames
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_events(_records(spark, data_dir))


def valid_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("error").isNull())


def decodable(events: DataFrame) -> DataFrame:
    return events.where(F.col("decode_error").isNull())


# Dead letters and batch metrics --------------------------------------------------

def dead_letters(events: DataFrame) -> DataFrame:
    return (events.where(F.col("error").isNotNull())
            .select("shard_id", "sequence_number", "partition_key", "data", "error",
                    F.date_trunc("hour", "arrival_ts").alias("arrival_hour")))


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable or invalid records with their original data and reason,
    written partitioned by arrival hour."""
    path = os.path.join(new_run_dir(spark, "stream_dead_letter"), "dead_letters")
    # One task per hour folder: few, whole files instead of one file per task and hour.
    spread_by(dead_letters(events_of(spark, data_dir)), "arrival_hour").write.mode("overwrite") \
        .partitionBy("arrival_hour").parquet(path)
    return spark.read.parquet(path).select(
        "shard_id", "sequence_number", "partition_key", "data", "error",
        F.col("arrival_hour").cast("timestamp").alias("arrival_hour"))


def batch_metrics(events: DataFrame, batch_col) -> DataFrame:
    ok = F.count_if(F.col("error").isNull())
    bad = F.count_if(F.col("error").isNotNull())
    return (events.groupBy(batch_col.alias("batch_hour"))
            .agg(ok.alias("succeeded"), bad.alias("failed"))
            .withColumn("success_pct",
                        F.round(F.lit(100.0) * F.col("succeeded")
                                / (F.col("succeeded") + F.col("failed")), 2)))


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded, failed and success percentage per arrival hour."""
    return batch_metrics(events_of(spark, data_dir), F.date_trunc("hour", "arrival_ts"))


# Value statistics ---------------------------------------------------------------

def event_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: records and statistics of the normalised values."""
    v = F.col("value_normalized")
    return (valid_events(events_of(spark, data_dir)).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("records"), F.count(v).alias("value_count"),
                 F.sum(v).alias("value_sum"), F.avg(v).alias("value_avg"),
                 F.min(v).alias("value_min"), F.max(v).alias("value_max"),
                 F.stddev_samp(v).alias("value_stddev"), F.var_samp(v).alias("value_variance")))


def hourly_value_windows(valid: DataFrame, *more: Column) -> DataFrame:
    """Hourly tumbling windows of event time per event type, with any further aggregates."""
    v = F.col("value_normalized")
    return (valid.where(F.col("event_ts").isNotNull())
            .groupBy(F.window("event_ts", "1 hour").alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum(v).alias("value_sum"),
                 F.avg(v).alias("value_avg"), F.max(v).alias("value_max"), *more)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w"))


# Calendar context ----------------------------------------------------------------

def calendar_columns() -> list:
    local = F.col("local_ts")
    return [timefmt.is_business_hour(local).alias("is_business_hour"),
            timefmt.day_of_week(local).alias("day_of_week"),
            timefmt.season(local).alias("season")]


def event_calendar_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business hour, weekday and season in each event's own offset."""
    return decodable(events_of(spark, data_dir)).select(
        "shard_id", "sequence_number", *calendar_columns())


# Ordered per-key analytics --------------------------------------------------------

# Width of the time slices that bound how many rows of one key a single task ranks.
# A key holding a third of a very large stream still spreads over one slice per second.
SLICE = "second"


def time_slice(ts_col: str) -> F.Column:
    return F.date_trunc(SLICE, ts_col)


def decoded_once(events: DataFrame, *columns: str) -> DataFrame:
    """The given columns, written and read back: ordered frames read their rows several
    times, and decoding costs far more than reading."""
    path = os.path.join(new_run_dir(events.sparkSession, "decoded_events"), "events")
    rows = events.select(*columns)
    rows.write.parquet(path)
    return events.sparkSession.read.schema(rows.schema).parquet(path)


def _ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable events with string ids, a parsable time and a value."""
    ev = decodable(events_of(spark, data_dir))
    ev = ev.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
                  & F.col("event_ts").isNotNull() & F.col("value_normalized").isNotNull())
    return decoded_once(ev, "shard_id", "sequence_number", "user_id", "event_type", "event_ts",
                        "value_normalized")


def rolling_frames(events: DataFrame, keys, order, slice_col, preceding: int,
                   chunk_rows: int) -> tuple[DataFrame, Window]:
    return ordered_frames(events, keys, order, slice_col, preceding, 0, chunk_rows)


def rolling_mean_of(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Mean of the value over the row and up to ten rows before it, per user and type."""
    order = [F.col("event_ts"), sequence_as_number()]
    framed, w = rolling_frames(events, ["user_id", "event_type"], order,
                               time_slice("event_ts"), 10, chunk_rows)
    out = framed.withColumn("rolling_avg", F.avg("value_normalized").over(w.rowsBetween(-10, 0)))
    return finish_frames(out).select("shard_id", "sequence_number", "user_id", "event_type",
                                     "event_ts", "value_normalized", "rolling_avg")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_mean_of(_ordered_events(spark, data_dir))


ANOMALY_HISTORY = 100
ANOMALY_SIGMAS = 3.0


def anomaly_status(value, mean, stddev, n) -> F.Column:
    """ANOMALY when |value - mean| > 3 sample deviations of at least two earlier values."""
    return (F.when((n >= 2) & (F.abs(value - mean) > ANOMALY_SIGMAS * stddev), "ANOMALY")
            .otherwise("NORMAL"))


def exact_mean(value, frame) -> F.Column:
    """Mean over a frame; that of equal values is the value itself, without rounding."""
    low = F.min(value).over(frame)
    return F.when(low == F.max(value).over(frame), low).otherwise(F.avg(value).over(frame))


def rolling_anomaly_of(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    order = [F.col("event_ts"), sequence_as_number()]
    framed, w = rolling_frames(events, ["user_id", "event_type"], order,
                               time_slice("event_ts"), ANOMALY_HISTORY, chunk_rows)
    prev = w.rowsBetween(-ANOMALY_HISTORY, -1)
    v = F.col("value_normalized")
    out = framed.withColumns({"__n": F.count(v).over(prev), "__m": exact_mean(v, prev),
                              "__s": F.stddev_samp(v).over(prev)})
    enough = F.col("__n") >= 2
    out = out.withColumns({
        "prev_mean": F.when(enough, F.col("__m")),
        "prev_stddev": F.when(enough, F.col("__s")),
        "anomaly_status": anomaly_status(v, F.col("__m"), F.col("__s"), F.col("__n"))})
    return finish_frames(out).select("shard_id", "sequence_number", "user_id", "event_type",
                                     "value_normalized", "prev_mean", "prev_stddev",
                                     "anomaly_status")


def rolling_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_anomaly_of(_ordered_events(spark, data_dir))


def user_event_sequence_of(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Position, previous and next event type, and seconds since the previous event."""
    order = [F.col("event_ts"), sequence_as_number(), F.col("shard_id")]
    framed, w = ordered_frames(events, ["user_id"], order, time_slice("event_ts"), 1, 1, chunk_rows)
    prev_ts = F.lag("event_ts", 1).over(w)
    out = framed.withColumns({
        "event_number": (F.col("__pos") + 1).cast("int"),
        "prev_event_type": F.lag("event_type", 1).over(w),
        "next_event_type": F.lead("event_type", 1).over(w),
        "seconds_since_prev": (F.unix_micros("event_ts") - F.unix_micros(prev_ts)) / 1e6})
    return finish_frames(out).select("shard_id", "sequence_number", "user_id", "event_ts",
                                     "event_number", "prev_event_type", "next_event_type",
                                     "seconds_since_prev")


def user_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = decodable(events_of(spark, data_dir))
    ev = ev.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
                  & F.col("event_ts").isNotNull())
    return user_event_sequence_of(decoded_once(
        ev, "shard_id", "sequence_number", "user_id", "event_type", "event_ts"))




def arrival_rolling_analytics_of(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                                 more: Sequence[str] = ()) -> DataFrame:
    """Per user and type in arrival order, the rolling mean of eleven values and the anomaly
    flag against up to one hundred earlier values; columns named in ``more`` stay."""
    order = [F.col("arrival_ts"), sequence_as_number()]
    framed, w = rolling_frames(events, ["user_id", "event_type"], order,
                               time_slice("arrival_ts"), ANOMALY_HISTORY, chunk_rows)
    v = F.col("value_normalized")
    prev = w.rowsBetween(-ANOMALY_HISTORY, -1)
    out = framed.withColumns({
        "rolling_avg": F.avg(v).over(w.rowsBetween(-10, 0)),
        "anomaly_status": anomaly_status(v, exact_mean(v, prev), F.stddev_samp(v).over(prev),
                                         F.count(v).over(prev))})
    return finish_frames(out).select("shard_id", "sequence_number", "user_id", "event_type",
                                     "event_ts", F.col("value_normalized").alias("value"),
                                     "rolling_avg", "anomaly_status", *more)


def first_bodies(records: DataFrame) -> DataFrame:
    """One record per distinct message body: the earliest arrival, then the smallest
    sequence number, then the smallest shard.  Planned as a combinable aggregate."""
    first = (records.groupBy("data")
             .agg(F.min_by(F.struct("shard_id", "sequence_number", "partition_key", "arrival_ts"),
                           F.struct("arrival_ts", sequence_as_number().alias("seq"), "shard_id"))
                  .alias("r")))
    return first.select("r.*", "data")


def stream_dedupe_of(records: DataFrame) -> DataFrame:
    """The first record of each distinct message body, with the body's MD5."""
    return first_bodies(records).withColumn("body_md5", F.md5("data")).drop("data")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-sent messages: one record per distinct body, the first to arrive."""
    return stream_dedupe_of(_records(spark, data_dir))


# Expected results, stated as DuckDB SQL over the same tables.  ``DECODED_EVENTS_SQL``
# is a WITH clause that decodes and validates each distinct record into ``ev``.
DECODED_EVENTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (shard_id, sequence_number) * FROM stream_records),
d AS (SELECT *, regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0 AS b64_ok FROM r),
t AS (SELECT *, CASE WHEN b64_ok THEN TRY(decode(from_base64(data))) END AS body FROM d),
j AS (SELECT *, TRY_CAST(body AS JSON) AS doc FROM t),
e AS (
  SELECT shard_id, sequence_number, partition_key, arrival_ts, data, body,
         CASE WHEN NOT b64_ok THEN 'bad_base64' WHEN body IS NULL THEN 'bad_utf8'
              WHEN doc IS NULL THEN 'bad_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' END
           AS decode_error,
         CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj
  FROM j),
f AS (
  SELECT *,
         json_type(obj, '$.user_id') AS uid_t, json_type(obj, '$.event_type') AS et_t,
         json_type(obj, '$.timestamp') AS ts_t, json_type(obj, '$.value') AS v_t,
         CASE WHEN json_type(obj, '$.user_id') = 'VARCHAR' THEN obj ->> '$.user_id' END AS user_id,
         CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' THEN obj ->> '$.event_type' END AS event_type,
         CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN obj ->> '$.timestamp' END AS ts_text,
         CASE WHEN json_type(obj, '$.ip_address') = 'VARCHAR' THEN obj ->> '$.ip_address' END AS ip_address,
         CASE WHEN json_type(obj, '$.product_id') = 'VARCHAR' THEN obj ->> '$.product_id' END AS product_id,
         CASE WHEN json_type(obj, '$.campaign_id') = 'VARCHAR' THEN obj ->> '$.campaign_id' END AS campaign_id,
         replace(obj ->> '$.value', ',', '') AS v_text
  FROM e),
g AS (
  SELECT *,
         TRY_CAST(ts_text AS TIMESTAMPTZ) AS event_ts,
         CASE WHEN v_t IS NULL OR v_t = 'NULL' THEN NULL
              WHEN v_t IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(obj ->> '$.value' AS DOUBLE)
              WHEN v_t = 'VARCHAR' THEN CASE
                WHEN regexp_full_match(v_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                  THEN coalesce(TRY_CAST(trim(v_text) AS DOUBLE), 0.0) ELSE 0.0 END
              ELSE 0.0 END AS value_normalized
  FROM f),
ev AS (
  SELECT *,
         CASE WHEN decode_error IS NOT NULL THEN decode_error
              WHEN uid_t IS NULL OR uid_t = 'NULL' THEN 'missing_user_id'
              WHEN et_t IS NULL OR et_t = 'NULL' THEN 'missing_event_type'
              WHEN ts_t IS NULL OR ts_t = 'NULL' THEN 'missing_timestamp'
              WHEN uid_t <> 'VARCHAR' THEN 'user_id_not_string'
              WHEN et_t <> 'VARCHAR' THEN 'event_type_not_string'
              WHEN value_normalized < 0 OR value_normalized > 1000000 THEN 'value_out_of_range' END AS error
  FROM g)
"""

STREAM_DECODE_SQL = DECODED_EVENTS_SQL + """
SELECT shard_id, sequence_number, partition_key, arrival_ts, body,
       CASE WHEN decode_error IS NULL THEN user_id END AS user_id,
       CASE WHEN decode_error IS NULL THEN event_type END AS event_type, decode_error
FROM ev
"""

STREAM_DEAD_LETTER_SQL = DECODED_EVENTS_SQL + """
SELECT shard_id, sequence_number, partition_key, data, error, date_trunc('hour', arrival_ts) AS arrival_hour
FROM ev WHERE error IS NOT NULL
"""

EVENT_VALUE_STATS_SQL = DECODED_EVENTS_SQL + """
SELECT event_type, count(*) AS records, count(value_normalized) AS value_count,
       sum(value_normalized) AS value_sum, avg(value_normalized) AS value_avg,
       min(value_normalized) AS value_min, max(value_normalized) AS value_max,
       stddev_samp(value_normalized) AS value_stddev, var_samp(value_normalized) AS value_variance
FROM ev WHERE error IS NULL GROUP BY event_type
"""

EVENT_CALENDAR_CONTEXT_SQL = DECODED_EVENTS_SQL + """
, c AS (SELECT shard_id, sequence_number,
               CASE WHEN event_ts IS NOT NULL THEN CAST(substr(ts_text, 1, 19) AS TIMESTAMP) END AS lt
        FROM ev WHERE decode_error IS NULL)
SELECT shard_id, sequence_number,
       coalesce(hour(lt) BETWEEN 9 AND 17, false) AS is_business_hour,
       coalesce(dayname(lt), 'unknown') AS day_of_week,
       CASE WHEN lt IS NULL THEN 'unknown' WHEN month(lt) IN (12, 1, 2) THEN 'winter'
            WHEN month(lt) IN (3, 4, 5) THEN 'spring' WHEN month(lt) IN (6, 7, 8) THEN 'summer'
            ELSE 'fall' END AS season
FROM c
"""

_ORDERED_SQL = """
, o AS (SELECT * FROM ev WHERE decode_error IS NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
         AND event_ts IS NOT NULL AND value_normalized IS NOT NULL)
"""

ROLLING_MEAN_SQL = DECODED_EVENTS_SQL + _ORDERED_SQL + """
SELECT shard_id, sequence_number, user_id, event_type, event_ts, value_normalized,
       avg(value_normalized) OVER (PARTITION BY user_id, event_type
         ORDER BY event_ts, CAST(sequence_number AS HUGEINT) ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
         AS rolling_avg
FROM o
"""

ROLLING_ANOMALY_SQL = DECODED_EVENTS_SQL + _ORDERED_SQL + """
, w AS (SELECT *,
          count(value_normalized) OVER p AS n, avg(value_normalized) OVER p AS m,
          stddev_samp(value_normalized) OVER p AS s
        FROM o WINDOW p AS (PARTITION BY user_id, event_type
          ORDER BY event_ts, CAST(sequence_number AS HUGEINT) ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
SELECT shard_id, sequence_number, user_id, event_type, value_normalized,
       CASE WHEN n >= 2 THEN m END AS prev_mean, CASE WHEN n >= 2 THEN s END AS prev_stddev,
       CASE WHEN n >= 2 AND abs(value_normalized - m) > 3 * s THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_status
FROM w
"""

USER_EVENT_SEQUENCE_SQL = DECODED_EVENTS_SQL + """
, o AS (SELECT * FROM ev WHERE decode_error IS NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
         AND event_ts IS NOT NULL)
SELECT shard_id, sequence_number, user_id, event_ts,
       CAST(row_number() OVER p AS INTEGER) AS event_number,
       lag(event_type) OVER p AS prev_event_type, lead(event_type) OVER p AS next_event_type,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER p)) / 1e6 AS seconds_since_prev
FROM o WINDOW p AS (PARTITION BY user_id ORDER BY event_ts, CAST(sequence_number AS HUGEINT), shard_id)
"""

EVENT_VALUE_WINDOWS_SQL = DECODED_EVENTS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS events, sum(value_normalized) AS value_sum, avg(value_normalized) AS value_avg,
       max(value_normalized) AS value_max
FROM ev WHERE error IS NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

STREAM_DEDUPE_SQL = """
SELECT DISTINCT ON (data) shard_id, sequence_number, partition_key, arrival_ts, md5(data) AS body_md5
FROM stream_records ORDER BY data, arrival_ts, CAST(sequence_number AS HUGEINT), shard_id
"""

STREAM_BATCH_METRICS_SQL = DECODED_EVENTS_SQL + """
SELECT date_trunc('hour', arrival_ts) AS batch_hour,
       count(*) FILTER (WHERE error IS NULL) AS succeeded, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       round(100.0 * count(*) FILTER (WHERE error IS NULL) / count(*), 2) AS success_pct
FROM ev GROUP BY 1
"""

STREAM_KEYED_REPUBLISH_SQL = DECODED_EVENTS_SQL + """
SELECT shard_id, sequence_number,
       CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id ELSE 'default' END AS output_key,
       body AS payload
FROM ev WHERE decode_error IS NULL
"""

EVENT_ROLLING_ANALYTICS_SQL = DECODED_EVENTS_SQL + """
, o AS (SELECT * FROM ev WHERE error IS NULL AND value_normalized IS NOT NULL),
w AS (SELECT *,
        avg(value_normalized) OVER (PARTITION BY user_id, event_type
          ORDER BY arrival_ts, CAST(sequence_number AS HUGEINT) ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ra,
        count(value_normalized) OVER p AS n, avg(value_normalized) OVER p AS m,
        stddev_samp(value_normalized) OVER p AS s
      FROM o WINDOW p AS (PARTITION BY user_id, event_type
        ORDER BY arrival_ts, CAST(sequence_number AS HUGEINT) ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
SELECT shard_id, sequence_number, user_id, event_type, event_ts, value_normalized AS value, ra AS rolling_avg,
       CASE WHEN n >= 2 AND abs(value_normalized - m) > 3 * s THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_status
FROM w
"""
