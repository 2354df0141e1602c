"""Boundary cases of the building blocks, on small rows built here (odd rows included)."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.functions import  timefmt
from lakesmith.operators import cleaning, loads, quality, rows
from lakesmith.operators.scores import behavior_score, user_ltv
from lakesmith.plans import orders as order_plans


def test_value_scores(spark):
    df = spark.createDataFrame([(300.0, 4.0, None, None, None), (300.0, 0.0, None, None, None),
                                (300.0, None, True, 1.0, 7.0), (None, None, None, None, None)],
                               "total_spent double, purchase_count double, is_premium boolean, "
                               "referral_count double, last_login_days double")
    got = df.select(user_ltv().alias("l"), behavior_score().alias("b")).collect()
    assert [r.l for r in got] == [900.0, 0.0, 3600.0, 0.0]
    assert [r.b for r in got] == [15, 15, 30, 15]


def test_calendar_context_uses_own_offset(spark):
    df = spark.createDataFrame([("2024-03-02T17:59:00-08:00",), ("garbage",), (None,)], "t string")
    local = timefmt.iso_local(F.col("t"))
    got = df.select(timefmt.is_business_hour(local).alias("b"), timefmt.day_of_week(local).alias("d"),
                    timefmt.season(local).alias("s")).collect()
    assert tuple(got[0]) == (True, "Saturday", "spring")
    assert tuple(got[1]) == (False, "unknown", "unknown") == tuple(got[2])


def test_pattern_prefix_versus_unanchored(spark):
    df = spark.createDataFrame([("abc",), (None,)], "s string")
    assert cleaning.filter_pattern_prefix(df, "s", "b").count() == 0
    report = quality.check_patterns(df, [{"column": "s", "pattern": "b"}]).first()
    assert report.mismatch_count == 0


def test_iqr_fences_and_integer_mean_fill(spark):
    df = spark.createDataFrame([(float(x),) if x is not None else (None,)
                                for x in [1, 2, 3, 4, 5, 100, None]], "v double")
    lo, hi = cleaning.iqr_fences(df, "v")
    assert (lo, hi) == (2.25 - 1.5 * 2.5, 4.75 + 1.5 * 2.5)
    kept = sorted(r.v for r in cleaning.filter_outliers_iqr(df, "v").collect())
    assert kept == [1.0, 2.0, 3.0, 4.0, 5.0]
    ints = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert sorted(r.v for r in cleaning.fill_mean(ints, ["v"]).collect()) == [2, 2, 3]


def test_null_and_duplicate_checks(spark):
    ten = spark.createDataFrame([(None,)] + [(i,) for i in range(9)], "v int")
    row = quality.check_nulls(ten).first()
    assert row.null_pct == 10.0 and row.passed
    keys = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k int")
    d = quality.check_duplicates(keys, ["k"]).first()
    assert (d.distinct_keys, d.duplicate_rows, d.duplicate_pct, d.passed) == (2, 2, 50.0, False)
    empty = spark.createDataFrame([], "k int")
    e = quality.check_duplicates(empty, ["k"]).first()
    assert e.duplicate_pct == 0.0 and e.passed


def test_upsert_keeps_first_creation_and_is_idempotent(spark, scratch):
    table = loads.VersionedTable(spark, os.path.join(scratch, "t"), "k int, created int, v int")
    first = spark.createDataFrame([(1, 10, 100), (2, 20, 200)], "k int, created int, v int")
    loads.upsert_table(table, first, ["k"], keep_target=["created"])
    change = spark.createDataFrame([(1, 99, None), (3, 30, 300)], "k int, created int, v int")
    once = sorted(map(tuple, loads.upsert_table(table, change, ["k"], keep_target=["created"]).collect()))
    assert once == [(1, 10, None), (2, 20, 200), (3, 30, 300)]
    twice = sorted(map(tuple, loads.upsert_table(table, change, ["k"], keep_target=["created"]).collect()))
    assert twice == once


def test_change_feed_apply(spark):
    snap = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    ch = spark.createDataFrame([(1, "U", 1, "a2"), (2, "D", 2, None), (4, "I", 3, "d"),
                                (4, "I", 3, "d"), (1, "U", 4, None)],
                               "id int, op string, seq int, v string")
    got = sorted(map(tuple, loads.apply_changes(snap, ch, ["id"], "seq", "op", ["v"]).collect()))
    assert got == [(1, None, 4), (3, "c", None), (4, "d", 3)]


def test_incremental_extract_resumes_from_saved_mark(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 19)), (2, dt.datetime(2026, 3, 20)),
                                (3, dt.datetime(2026, 3, 21)), (3, dt.datetime(2026, 3, 21))],
                               "id int, ts timestamp")
    state = os.path.join(scratch, "state")
    rows_1, mark = order_plans.incremental_extract(df, "ts", state, os.path.join(scratch, "b1"),
                                                   "2026-03-20T00:00:00Z")
    assert rows_1.count() == 2 and mark == dt.datetime(2026, 3, 21)
    rows_2, mark_2 = order_plans.incremental_extract(df, "ts", state, os.path.join(scratch, "b2"),
                                                     "2026-03-20T00:00:00Z")
    assert rows_2.count() == 0 and mark_2 == mark


def test_sort_union_trim_and_conform(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in rows.sort_rows(df, [("v", "asc")]).collect()] == [1, 2, None]
    assert [r.v for r in rows.sort_rows(df, [("v", "desc")]).collect()] == [None, 2, 1]
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    u = rows.union_by_name([a, b]).orderBy("id").collect()
    assert u[1].s is None
    t = rows.trim_all_strings(spark.createDataFrame([(" a ", 1)], "s string, n int")).first()
    assert t.s == "a" and t.n == 1
    src = spark.createDataFrame([("1", "abcdef"), ("x", "ab"), (None, "ab")], "id string, name string")
    ok, bad = rows.conform_to_schema(src, "id int, name string", {"name": 4}, required=["id"])
    assert ok.count() == 0
    assert sorted(r.reject_reason for r in bad.collect()) == ["bad_id", "missing_id", "name_too_long"]


def test_envelopes_hold_every_record(spark):
    df = spark.range(0, 250).withColumnRenamed("id", "record_id")
    docs = rows.envelopes(df, 100, "test", "record_id")
    import json
    counts = [json.loads(r.document)["metadata"]["record_count"] for r in docs.collect()]
    assert sum(counts) == 250 and len(counts) == 3


def test_normalised_values(spark):
    from lakesmith.functions.payload import normalized_number
    df = spark.createDataFrame([('{"value": "1,234.5"}',), ('{"value": "abc"}',), ('{"value": null}',),
                                ('{}',), ('{"value": 7}',), ('{"value": true}',)], "t string")
    got = [r.v for r in df.select(normalized_number(F.parse_json("t")).alias("v")).collect()]
    assert got == [1234.5, 0.0, None, None, 7.0, 0.0]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got if v is not None)


def test_duration_by_query(spark):
    from lakesmith.operators.aggregates import duration_by_query
    # Query-log rows below are made up for the test.
    log = spark.createDataFrame([("q1", dt.datetime(2026, 3, 30), 100.0), ("q1", dt.datetime(2026, 3, 29), 300.0),
                                 ("q2", dt.datetime(2026, 3, 30), 250.0), ("q3", dt.datetime(2026, 3, 1), 999.0)],
                                "query_id string, started_at timestamp, duration_ms double")
    got = [tuple(r) for r in duration_by_query(log, "2026-03-31T00:00:00Z").collect()]
    assert got == [("q2", 250.0, 1), ("q1", 200.0, 2)]


def test_layout_helpers_and_top_k(spark, scratch):
    from lakesmith.operators.sinks import dated_path, with_time_partitions
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 5, 7)), (2, dt.datetime(2026, 3, 6, 8)),
                                (3, None)], "id int, ts timestamp")
    parts = with_time_partitions(df, "ts", hourly=True).orderBy("id").collect()
    assert (parts[0].year, parts[0].month, parts[0].day, parts[0].hour) == ("2026", "03", "05", "07")
    assert parts[2].year is None
    assert dated_path("extract", dt.date(2026, 3, 5)) == os.path.join("extract", "2026", "03", "05")
    laid = rows.clustered_for_load(df, "id", ["ts"])
    assert laid.count() == 3
    top = rows.top_k(df, 2, [F.col("ts").desc_nulls_last(), F.col("id")]).collect()
    assert [(r.row_rank, r.id) for r in top] == [(1, 2), (2, 1)]


def test_lookup_same_result_broadcast_or_shuffled(spark):
    from lakesmith.operators.lookups import fits_broadcast, left_lookup
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "z")], "id int, k string")
    dim = spark.createDataFrame([("a", "x"), ("b", None)], "k string, attr string")
    attrs = {"attr_out": ("attr", "default")}
    assert fits_broadcast(dim, 2) and not fits_broadcast(dim, 1)
    small = sorted(map(tuple, left_lookup(facts, dim, "k", "k", attrs).collect()), key=str)
    shuffled = sorted(map(tuple, left_lookup(facts, dim, "k", "k", attrs, max_broadcast_rows=1).collect()), key=str)
    assert small == shuffled
    assert dict((r[0], r[2]) for r in small) == {1: "x", 2: "default", 3: None, 4: None}
