"""Edge cases of loads, parsing and streams, on small rows made up here."""

import datetime as dt
import json
import os

from lakesmith.functions import payload, timefmt
from lakesmith.operators.loads import merge_upsert
from lakesmith.plans import config_job, events, members
from lakesmith.sources.tables import read_table


def test_time_of_day_alone_is_no_instant(spark):
    rows = spark.createDataFrame([("10:30",), ("2026-03-01T10:30:00Z",), ("2026-03-01",)], "t string")
    assert [r[0] is None for r in rows.select(timefmt.iso_instant("t")).collect()] == [True, False, False]


def test_null_keys_merge_only_when_asked(spark):
    old = spark.createDataFrame([(None, 1)], "k string, v int")
    new = spark.createDataFrame([(None, 2)], "k string, v int")
    assert merge_upsert(old, new, ["k"], null_safe=True).collect() == new.collect()
    assert merge_upsert(old, new, ["k"]).count() == 2


def test_equal_values_are_no_anomaly(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("s", str(i), "u", "t", start + dt.timedelta(minutes=i), v) for i, v in enumerate([0.1] * 6 + [0.2])]
    table = spark.createDataFrame(rows, "shard_id string, sequence_number string, user_id string, event_type string, "
                                        "event_ts timestamp, value_normalized double")
    found = events.rolling_anomaly_of(table).orderBy("sequence_number").collect()
    assert [r.anomaly_status for r in found] == ["NORMAL"] * 6 + ["ANOMALY"]


def test_default_fill_by_name(spark):
    rows = spark.createDataFrame([(None,), ("x",)], "c string")
    filled = config_job.transform(rows, {"null_handling": {"c": "fill_default"}})
    assert sorted(r.c for r in filled.collect()) == ["", "x"]


def test_zones_keep_other_dates_and_sources(spark, sf_small, scratch):
    rows = read_table(spark, sf_small, "member_rows")
    few = rows.limit(5)
    days = [dt.date(2026, 3, 30), dt.date(2026, 3, 31)]
    for day, sources in ((days[0], {"a": rows}), (days[1], {"a": rows, "b": few}), (days[1], {"a": rows})):
        done = members.run_lake_zones(sources, scratch, day)
        assert {r["status"] for r in done.values()} == {"success"}, done
    raw = {name: dict(map(tuple, spark.read.parquet(os.path.join(scratch, "raw", name)).groupBy("extract_date")
                          .count().collect())) for name in "ab"}
    assert raw == {"a": dict.fromkeys(days, rows.count()), "b": {days[1]: 5}}
    assert os.listdir(os.path.join(scratch, "aggregated", "a")) and os.listdir(os.path.join(scratch, "aggregated", "b"))
