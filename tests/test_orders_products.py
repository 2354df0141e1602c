import os

import pytest

from lakesmith.operators.loads import VersionedTable
from lakesmith.plans import orders, products
from tests.oracle import assert_same_rows

CASES = [
    (orders.conform_orders, orders.CONFORM_ORDERS_SQL),
    (orders.order_status_filter, orders.ORDER_STATUS_FILTER_SQL),
    (orders.order_value_range_filter, orders.ORDER_VALUE_RANGE_FILTER_SQL),
    (orders.order_timestamp_formats, orders.ORDER_TIMESTAMP_FORMATS_SQL),
    (orders.order_type_casts, orders.ORDER_TYPE_CASTS_SQL),
    (orders.order_version_rank, orders.ORDER_VERSION_RANK_SQL),
    (orders.orders_latest_version, orders.ORDERS_LATEST_VERSION_SQL),
    (orders.customer_order_totals, orders.CUSTOMER_ORDER_TOTALS_SQL),
    (orders.order_amount_outliers, orders.ORDER_AMOUNT_OUTLIERS_SQL),
    (orders.extract_recent_orders, orders.EXTRACT_RECENT_ORDERS_SQL),
    (orders.extract_incremental_orders, orders.EXTRACT_INCREMENTAL_ORDERS_SQL),
    (orders.record_quarantine_summary, orders.RECORD_QUARANTINE_SUMMARY_SQL),
    (products.product_items, products.PRODUCT_ITEMS_SQL),
    (products.product_load_rejects, products.PRODUCT_LOAD_REJECTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_root, query, sql, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data), sql, data)


def test_routed_load_fills_both_tables_and_repeats(spark, sf_small, scratch):
    rows = orders.conform_orders_from(spark.read.parquet(os.path.join(sf_small, "order_rows.parquet")))
    feeds = spark.read.parquet(os.path.join(sf_small, "product_feeds.parquet"))
    items = products.conform_items(products.explode_items(feeds, keep_null_items=False))
    records = {"order": (rows, ["updated_at"]), "product": (items, ["feed_id", "position"])}
    for run in (1, 2):
        counts = {r.record_type: r for r in orders.load_routed(records, scratch).collect()}
        assert spark.read.parquet(os.path.join(scratch, "run_log")).count() == 2 * run
        for record_type, (source, order) in records.items():
            last = {}
            good = [r for r in source.collect() if not r.issues]
            for r in sorted(good, key=lambda r: [r[c] for c in order]):
                last[r.record_id] = [r[c] for c in order]
            loaded = VersionedTable(spark, os.path.join(scratch, orders.ROUTES[record_type])).read().collect()
            assert len(loaded) == len(last) and {r.record_id: [r[c] for c in order] for r in loaded} == last
            assert counts[record_type].loaded == len(good)
            assert counts[record_type].total == len(good) + counts[record_type].quarantined


def test_version_ranks_split_equal_plain(spark, sf_mid):
    from lakesmith.plans.orders import version_ranks
    df = spark.read.parquet(os.path.join(sf_mid, "order_rows.parquet")).select("order_id", "updated_at", "status")
    cols = ["order_id", "updated_at", "version_rank"]
    split = sorted(map(tuple, version_ranks(df, chunk_rows=2).select(*cols).collect()))
    plain = sorted(map(tuple, version_ranks(df).select(*cols).collect()))
    assert split == plain and len(split) == df.count()
