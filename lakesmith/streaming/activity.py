"""Daily figures of active, new and returning users, kept up to date from the live stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.operators.buckets import BucketedTable
from lakesmith.plans.events import DECODED_EVENTS_SQL
from lakesmith.session import new_run_dir
from lakesmith.streaming.live import run_live, typed_events

USER_DAYS = "user_id string, day date"
#: A new user returned if they come again within this many days.
RETURN_DAYS = 7


def user_days(events: DataFrame) -> DataFrame:
    """The UTC days on which each user sent a valid event."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_ts") / 86_400_000_000).cast("int"))
    return events.where("error IS NULL AND event_ts IS NOT NULL").select("user_id", day.alias("day")).distinct()


def daily_activity(days: DataFrame) -> DataFrame:
    """One row per day with users: active, new, returned, and reach over 7 and 30 days.

    A user counts for the reach of a day until their last one is too long ago.  So each
    of their days starts a stretch that ends then or at their next day, and the reach
    is the running total of starts less ends.
    """
    order = Window.partitionBy("user_id").orderBy("day")
    first = F.lag("day").over(order).isNull()
    again = F.lead("day").over(order)
    rows = days.withColumns({"first": first, "again": again})
    active = rows.groupBy("day").agg(
        F.count("*").alias("active_users"), F.count_if("first").alias("new_users"),
        F.count_if(F.col("first") & (F.date_diff("again", "day") <= RETURN_DAYS)).alias("returned_users"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def ends(length: int) -> DataFrame:
        return (rows.groupBy(F.least(F.date_add("day", length), "again").alias("day"))
                .agg(F.count("*").alias(f"ends_{length}")))

    # From here on there is one row per day of the calendar.
    reach = active.join(ends(7), "day", "full").join(ends(30), "day", "full").fillna(0)
    running = {f"active_users_{n}d": F.sum(F.col("active_users") - F.col(f"ends_{n}")).over(so_far) for n in (7, 30)}
    return (reach.withColumns(running).where("active_users > 0")
            .select("day", "active_users", "new_users", "returned_users", *running))


def run_activity(spark: SparkSession, data_dir: str, run_dir: str, files_per_batch: int | None = None,
                 buckets: int = 32) -> DataFrame:
    """Add what the stream holds to the users' days and return the figures; run again to go on.

    Late events simply add their day, which may change the figures of other days.
    """
    table = BucketedTable(spark, os.path.join(run_dir, "user_days"), USER_DAYS, ["user_id"], buckets)

    def merge(records: DataFrame, batch_id: int) -> None:
        table.merge(user_days(records), lambda old, new: old.union(new).distinct(), batch_id)

    run_live(spark, data_dir, run_dir, merge, files_per_batch, typed_events)
    return daily_activity(table.read())


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and returned users of each day of the whole stream."""
    return run_activity(spark, data_dir, new_run_dir(spark, "user_activity"))


# Expected result, stated as DuckDB SQL over the same tables.
USER_ACTIVITY_SQL = DECODED_EVENTS_SQL + """
, days AS (SELECT DISTINCT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ev
           WHERE error IS NULL AND event_ts IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
back AS (SELECT DISTINCT user_id FROM days JOIN firsts USING (user_id) WHERE day > first_day AND day <= first_day + 7),
active AS (SELECT day, count(*) AS active_users, count(*) FILTER (WHERE day = first_day) AS new_users,
                  count(*) FILTER (WHERE day = first_day AND back.user_id IS NOT NULL) AS returned_users
           FROM days JOIN firsts USING (user_id) LEFT JOIN back USING (user_id) GROUP BY day)
SELECT a.*, count(DISTINCT p.user_id) FILTER (WHERE p.day > a.day - 7) AS active_users_7d,
       count(DISTINCT p.user_id) AS active_users_30d
FROM active a JOIN days p ON p.day BETWEEN a.day - 29 AND a.day GROUP BY ALL
"""
