"""Jobs that write tables: rules in order, one log for many loads, faithful copies, segments, late rows."""

import json
import os

import numpy as np
import pytest

from lakesmith.operators.loads import VersionedTable
from lakesmith.plans import  products, segments, table_sync
from tests.oracle import assert_same_rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_configured_sync_matches_expected_rows(spark, sf_mid):
    synced = table_sync.configured_table_sync(spark, sf_mid)
    assert f"{synced.schema.simpleString()}".startswith("struct<order_id:bigint,customer_id:bigint,order_date:timestamp,total_amount:decimal(10,2)")
    assert synced.where("etl_processed_at IS NULL OR etl_batch_id NOT LIKE 'batch_%'").isEmpty()
    assert_same_rows(synced.drop("etl_processed_at", "etl_batch_id"), table_sync.SYNCED_ORDERS_SQL, sf_mid)


def test_rules_run_in_list_order_on_what_is_left(spark, scratch):
    """Made-up rows on which another order of the rules gives another result."""
    rows = spark.createDataFrame([(1, " a b! ", 5, "2026-01-02"), (1, "x", None, "2026-01-03"), (2, "a-b", 900, "bad"), (3, None, 7, None)],
                                 "id int, name string, n int, day string")
    config = {"newest_first": "day",
              "columns": [{"rule": "trim", "column": "name"}, {"rule": "remove_special", "column": "name"},
                          {"rule": "replace", "column": "name", "old": "a", "new": "c"}, {"rule": "date_format", "column": "day", "format": "%d/%m"},
                          {"rule": "cast", "column": "n", "type": "string"}, {"rule": "upper", "column": "absent"}],
              "validation": [{"rule": "not_null", "column": "n"}, {"rule": "unique", "column": "id"}, {"rule": "pattern", "column": "n", "pattern": "[0-9]$"}],
              "cleansing": [{"rule": "normalize_space", "column": "name"}, {"rule": "fill_null", "column": "name", "value": "none"}]}
    target = VersionedTable(spark, os.path.join(scratch, "t"), "id bigint, name string, n bigint, day string, more double")
    for batch in ("first", "second"):
        found = table_sync.sync_table(rows, config, target, scratch, batch_id=batch)
    assert rows_of(found) == [(1, "c b", 5, "02/01", None), (3, "none", 7, None, None)]
    removed = spark.read.parquet(os.path.join(scratch, "removed")).where("batch_id = 'second'").orderBy("place")
    assert [r.rows_removed for r in removed.collect()] == [1, 0, 1]
    assert spark.read.parquet(os.path.join(scratch, "backup", "second")).count() == 2
    with pytest.raises(ValueError):
        table_sync.apply_rule(rows, {"rule": "guess", "column": "n"})


def test_segments_are_tight(spark, sf_mid, scratch):
    rows = spark.read.parquet(os.path.join(sf_mid, "order_rows.parquet"))
    found = segments.run_segments(rows, segments.CUSTOMER_SEGMENTS, scratch).toPandas()
    points = np.column_stack([found["recency_days"], np.log1p(found["order_count"]), np.log1p(found["total_amount"].astype(float))])
    points /= points.std(axis=0, ddof=1)
    own = found["segment"].to_numpy()
    centres = np.array([points[own == i].mean(axis=0) for i in range(3)])
    far = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (far.argmin(axis=1) == own).mean() >= 0.95
    assert far[np.arange(len(own)), own].sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    assert spark.read.json(os.path.join(scratch, "metrics")).first().metric == "silhouette"
    assert segments.run_segments(rows.where("false"), segments.CUSTOMER_SEGMENTS, os.path.join(scratch, "none")).count() == 0


def test_long_categories_are_refused(spark, scratch):
    feeds = spark.createDataFrame([(1, "api", "2026-03-01T00:00:00Z", [(1, "n", 2.0, "c" * 101), (2, "n", 2.0, "c" * 100)])],
                                  "feed_id bigint, api_source string, fetched_at string, data array<struct<id bigint, name string, price double, category string>>")
    target = VersionedTable(spark, os.path.join(scratch, "products"), products.PRODUCT_TARGET_SCHEMA)
    assert products.load_products(feeds, target, os.path.join(scratch, "run"))["rejected"] == 1
    assert [r.record_id for r in target.read().collect()] == ["PRD_2"]
