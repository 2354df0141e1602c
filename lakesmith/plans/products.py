"""Product API envelopes: flatten, conform, quarantine, reject and load.

``product_feeds`` holds one row per API response envelope with an array of
items; the same product appears in many envelopes at different prices.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import rules
from lakesmith.functions.timefmt import iso_instant
from lakesmith.operators.loads import VersionedTable, merge_upsert
from lakesmith.operators.sinks import write_counted, write_report_rows
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

# Column limits of the typed products table.
NAME_MAX_CHARS = 255
CATEGORY_MAX_CHARS = 100
API_SOURCE_MAX_CHARS = 100
PRICE_LIMIT = 100_000_000  # decimal(10,2) holds less than this


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feeds")


def explode_items(feeds: DataFrame, keep_null_items: bool = True) -> DataFrame:
    """One row per array element with its 0-based ``position`` and the envelope fields.

    A null or empty array gives no rows.
    """
    items = feeds.select("feed_id", "api_source", "fetched_at",
                         F.posexplode("data").alias("position", "item"))
    if not keep_null_items:
        items = items.where(F.col("item").isNotNull())
    return items.select("feed_id", F.col("position").cast("int").alias("position"),
                        "api_source", "fetched_at",
                        F.col("item").isNull().alias("item_is_null"),
                        "item.id", "item.name", "item.price", "item.category")


def product_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten envelopes into one row per item, null items included."""
    return explode_items(_feeds(spark, data_dir))


def product_issues(item_id: Column, price: Column) -> Column:
    return rules.issue_list([("missing_record_id", item_id.isNull()),
                             ("missing_price", price.isNull()),
                             ("negative_price", price < 0)])


def conform_items(items: DataFrame) -> DataFrame:
    price = F.col("price")
    return items.select(
        "feed_id", "position",
        F.lit("product").alias("record_type"),
        F.concat(F.lit("PRD_"), F.col("id").cast("string")).alias("record_id"),
        "name", "price", "category", "api_source",
        iso_instant("fetched_at").alias("source_timestamp"),
        rules.band(price, *rules.PRICE_BANDS).alias("price_category"),
        (price > 50).alias("is_premium"),
        product_issues(F.col("id"), price).alias("issues"))


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records with price band, premium flag, source time and issues."""
    return conform_items(explode_items(_feeds(spark, data_dir), keep_null_items=False))


def product_item_issues_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``issues`` of every non-null item (used by the quarantine summary)."""
    items = explode_items(_feeds(spark, data_dir), keep_null_items=False)
    return items.select(product_issues(F.col("id"), F.col("price")).alias("issues"))


def rounded_price(price: Column) -> Column:
    """Price rounded half up to cents (Spark's ``round`` rounds half up)."""
    return F.round(price, 2)


def reject_reason(name: Column, category: Column, api_source: Column, price: Column) -> Column:
    """First column rule of the typed table that the item breaks, else null."""
    return (F.when(F.char_length(name) > NAME_MAX_CHARS, "name_too_long")
            .when(F.char_length(category) > CATEGORY_MAX_CHARS, "category_too_long")
            .when(F.char_length(api_source) > API_SOURCE_MAX_CHARS, "api_source_too_long")
            .when(rounded_price(price) >= PRICE_LIMIT, "price_overflow"))


def clean_items(items: DataFrame) -> DataFrame:
    """Items that pass quarantine: non-null id and a non-null, non-negative price."""
    return items.where(F.col("id").isNotNull() & F.col("price").isNotNull() & (F.col("price") >= 0))


def product_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean items the typed products table would refuse, with the first reason."""
    items = clean_items(explode_items(_feeds(spark, data_dir), keep_null_items=False))
    reason = reject_reason(F.col("name"), F.col("category"), F.col("api_source"), F.col("price"))
    return (items.select("feed_id", "position", "id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


PRODUCT_TARGET_SCHEMA = ("record_id string, name string, price decimal(10,2), category string, "
                         "api_source string, source_timestamp timestamp, price_category string, "
                         "is_premium boolean, load_timestamp timestamp")


def load_products(feeds: DataFrame, target: VersionedTable, run_dir: str,
                  run_time: dt.datetime | None = None) -> dict:
    """Quarantine, reject, conform and upsert product items by record id.

    Items apply in (feed_id, position) order; the last one per record id
    wins all columns.  Quarantined and rejected items are written with
    their reasons and counted in one appended load-log row.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    items = explode_items(feeds, keep_null_items=False)
    issues = product_issues(F.col("id"), F.col("price"))
    tagged = items.withColumn("issues", issues)
    quarantined = write_counted(tagged.where(F.size("issues") > 0),
                                os.path.join(run_dir, "quarantine"), "product_quarantine")
    clean = tagged.where(F.size("issues") == 0).drop("issues")
    reason = reject_reason(F.col("name"), F.col("category"), F.col("api_source"), F.col("price"))
    checked = clean.withColumn("reject_reason", reason)
    rejected = write_counted(checked.where(F.col("reject_reason").isNotNull()),
                             os.path.join(run_dir, "rejects"), "product_rejects")
    accepted = checked.where(F.col("reject_reason").isNull())
    conformed = accepted.select(
        "feed_id", "position",
        F.concat(F.lit("PRD_"), F.col("id").cast("string")).alias("record_id"),
        "name", rounded_price(F.col("price")).cast("decimal(10,2)").alias("price"),
        "category", "api_source",
        iso_instant("fetched_at").alias("source_timestamp"),
        rules.band(F.col("price"), *rules.PRICE_BANDS).alias("price_category"),
        (F.col("price") > 50).alias("is_premium"),
        F.lit(run_time).alias("load_timestamp"))
    cols = [c for c in conformed.columns if c not in ("feed_id", "position")]
    changes = (conformed.groupBy("record_id")
               .agg(F.max_by(F.struct(*cols), F.struct("feed_id", "position")).alias("r"))
               .select("r.*"))
    merged = merge_upsert(target.read().select(*cols), changes, ["record_id"])
    path = target.commit(merged)
    total = items.count()
    log = feeds.sparkSession.createDataFrame(
        [(f"load_{run_time:%Y%m%d_%H%M%S}", run_time, total, total - quarantined - rejected,
          quarantined + rejected)],
        "load_id string, load_timestamp timestamp, total_records bigint, "
        "successful_records bigint, failed_records bigint")
    write_report_rows(log, os.path.join(run_dir, "load_log"))
    return {"table_path": path, "total": total, "quarantined": quarantined, "rejected": rejected}


def product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, quarantine, reject and upsert product items; return the products table."""
    run = new_run_dir(spark, "product_load")
    target = VersionedTable(spark, os.path.join(run, "products"), PRODUCT_TARGET_SCHEMA)
    result = load_products(_feeds(spark, data_dir), target, run)
    return spark.read.parquet(result["table_path"])


# Expected results, stated as DuckDB SQL over the same tables.

_ITEMS_SQL = """
SELECT feed_id, api_source, fetched_at, CAST(pos - 1 AS INTEGER) AS position, data[pos] AS it
FROM product_feeds, LATERAL (SELECT unnest(range(1, len(data) + 1)) AS pos)
WHERE data IS NOT NULL
"""

PRODUCT_ITEMS_SQL = f"""
SELECT feed_id, position, api_source, fetched_at, it IS NULL AS item_is_null,
       it.id AS id, it.name AS name, it.price AS price, it.category AS category
FROM ({_ITEMS_SQL})
"""

PRODUCT_LOAD_REJECTS_SQL = f"""
SELECT feed_id, position, it.id AS id,
       CASE WHEN length(it.name) > 255 THEN 'name_too_long'
            WHEN length(it.category) > 100 THEN 'category_too_long'
            WHEN length(api_source) > 100 THEN 'api_source_too_long'
            WHEN round(it.price, 2) >= 100000000 THEN 'price_overflow' END AS reason
FROM ({_ITEMS_SQL})
WHERE it IS NOT NULL AND it.id IS NOT NULL AND it.price IS NOT NULL AND it.price >= 0
  AND (length(it.name) > 255 OR length(it.category) > 100 OR length(api_source) > 100
       OR round(it.price, 2) >= 100000000)
"""

CONFORM_PRODUCTS_SQL = f"""
SELECT feed_id, position, 'product' AS record_type,
       CASE WHEN it.id IS NULL THEN NULL ELSE 'PRD_' || it.id END AS record_id,
       it.name AS name, it.price AS price, it.category AS category, api_source,
       TRY_CAST(fetched_at AS TIMESTAMPTZ) AS source_timestamp,
       CASE WHEN it.price IS NULL THEN NULL WHEN it.price < 20 THEN 'budget'
            WHEN it.price < 100 THEN 'standard' ELSE 'premium' END AS price_category,
       it.price > 50 AS is_premium,
       list_filter([CASE WHEN it.id IS NULL THEN 'missing_record_id' END,
                    CASE WHEN it.price IS NULL THEN 'missing_price' END,
                    CASE WHEN it.price < 0 THEN 'negative_price' END], lambda x: x IS NOT NULL) AS issues
FROM ({_ITEMS_SQL}) WHERE it IS NOT NULL
"""
