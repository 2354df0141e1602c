"""Enrichment of decoded stream events with dimension attributes.

Every lookup is a left equi-join on an exact string key: a miss leaves the
source's columns null, while a matched row with a null attribute takes the
attribute's default.  Dimensions are broadcast only after a bounded size
check; the profile table, which grows with the stream, otherwise joins by
shuffle, where adaptive execution splits the partition of a hot user.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.lookups import left_lookup
from lakesmith.operators.scores import behavior_score, user_ltv
from lakesmith.plans.events import DECODED_EVENTS_SQL, calendar_columns, decodable, events_of
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

# Output column -> (dimension column, default for a matched row with a null value).
USER_ATTRIBUTES = {
    "user_segment": ("segment", "unknown"),
    "user_tier": ("tier", "standard"),
    "user_region": ("region", "unknown"),
    "user_preferences": ("preferences", {}),
    "user_ltv": ("user_ltv", None),
    "behavior_score": ("behavior_score", None),
}
GEO_ATTRIBUTES = {
    "country": ("country", "unknown"),
    "geo_region": ("region", "unknown"),
    "city": ("city", "unknown"),
    "timezone": ("timezone", "UTC"),
    "isp": ("isp", "unknown"),
}
PRODUCT_ATTRIBUTES = {
    "product_category": ("category", "unknown"),
    "product_price": ("price", 0.0),
    "product_rating": ("rating", 0.0),
}
MARKET_ATTRIBUTES = {
    "market_trend": ("market_trend", "stable"),
    "competitor_price": ("competitor_price", 0.0),
    "market_demand": ("market_demand", "medium"),
}
CAMPAIGN_ATTRIBUTES = {
    "campaign_type": ("type", "unknown"),
    "campaign_budget": ("budget", 0.0),
    "campaign_target_audience": ("target_audience", "unknown"),
}


def user_dimension(profiles: DataFrame) -> DataFrame:
    """Profiles with their lifetime value and behaviour score."""
    return profiles.select("user_id", "segment", "tier", "region", "preferences",
                           user_ltv().alias("user_ltv"), behavior_score().alias("behavior_score"))


def enrich_user_from(events: DataFrame, profiles: DataFrame) -> DataFrame:
    return left_lookup(events, user_dimension(profiles), "user_id", "user_id", USER_ATTRIBUTES)


def enrich_geo_from(events: DataFrame, geo: DataFrame) -> DataFrame:
    key = F.when(F.col("ip_address") != "", F.col("ip_address"))
    return left_lookup(events, geo, key, "ip_address", GEO_ATTRIBUTES)


def enrich_product_from(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return left_lookup(events, catalog, "product_id", "product_id", PRODUCT_ATTRIBUTES)


def enrich_market_from(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return left_lookup(events, catalog, "product_id", "product_id", MARKET_ATTRIBUTES)


def enrich_campaign_from(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    return left_lookup(events, campaigns, "campaign_id", "campaign_id", CAMPAIGN_ATTRIBUTES)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decodable(events_of(spark, data_dir))


def enrich_user(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _decoded(spark, data_dir).select("shard_id", "sequence_number", "user_id")
    return enrich_user_from(ev, read_table(spark, data_dir, "user_profiles"))


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _decoded(spark, data_dir).select("shard_id", "sequence_number", "ip_address")
    return enrich_geo_from(ev, read_table(spark, data_dir, "ip_geo"))


def enrich_product(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = (_decoded(spark, data_dir).where(F.col("product_id").isNotNull())
          .select("shard_id", "sequence_number", "product_id"))
    return enrich_product_from(ev, read_table(spark, data_dir, "product_catalog"))


def enrich_market(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = (_decoded(spark, data_dir).where(F.col("product_id").isNotNull())
          .select("shard_id", "sequence_number", "product_id"))
    return enrich_market_from(ev, read_table(spark, data_dir, "product_catalog"))


def enrich_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = (_decoded(spark, data_dir).where(F.col("campaign_id").isNotNull())
          .select("shard_id", "sequence_number", "campaign_id"))
    return enrich_campaign_from(ev, read_table(spark, data_dir, "campaigns"))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value and behaviour score of every profile."""
    return read_table(spark, data_dir, "user_profiles").select(
        "user_id", user_ltv().alias("user_ltv"), behavior_score().alias("behavior_score"))


ENRICHED_COLUMNS = ["shard_id", "sequence_number", "user_segment", "user_tier", "user_region",
                    "user_ltv", "behavior_score", "country", "geo_region", "city", "timezone",
                    "isp", "product_category", "product_price", "product_rating", "market_trend",
                    "competitor_price", "market_demand", "campaign_type", "campaign_budget",
                    "campaign_target_audience", "is_business_hour", "day_of_week", "season"]


def enrich_all(events: DataFrame, profiles: DataFrame, geo: DataFrame, catalog: DataFrame,
               campaigns: DataFrame) -> DataFrame:
    """User, address, product, market and campaign attributes plus calendar context."""
    ev = events.select("shard_id", "sequence_number", "user_id", "ip_address", "product_id",
                       "campaign_id", "local_ts")
    ev = enrich_user_from(ev, profiles)
    ev = enrich_geo_from(ev, geo)
    ev = enrich_product_from(ev, catalog)
    ev = enrich_market_from(ev, catalog)
    ev = enrich_campaign_from(ev, campaigns)
    return ev.select("*", *calendar_columns())


def missing_enrichment_counts(enriched: DataFrame) -> dict[str, int]:
    """Records that named a key but found no match, per source (warnings, not failures)."""
    row = enriched.agg(
        F.count_if(F.col("user_id").isNotNull() & F.col("user_tier").isNull()).alias("user"),
        F.count_if((F.col("ip_address") != "") & F.col("country").isNull()).alias("geo"),
        F.count_if(F.col("product_id").isNotNull() & F.col("product_category").isNull()).alias("product"),
        F.count_if(F.col("campaign_id").isNotNull() & F.col("campaign_type").isNull()).alias("campaign"),
    ).first()
    return row.asDict()


def event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every decoded event and publish it as JSON keyed by user id."""
    run = new_run_dir(spark, "event_enrichment")
    enriched = enrich_all(_decoded(spark, data_dir),
                          read_table(spark, data_dir, "user_profiles"),
                          read_table(spark, data_dir, "ip_geo"),
                          read_table(spark, data_dir, "product_catalog"),
                          read_table(spark, data_dir, "campaigns"))
    table = os.path.join(run, "enriched")
    enriched.drop("local_ts").write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    published = stored.select(
        F.coalesce(F.when(F.col("user_id") != "", F.col("user_id")), F.lit("default")).alias("key"),
        F.to_json(F.struct(*[c for c in stored.columns])).alias("value"))
    published.write.mode("overwrite").json(os.path.join(run, "published"))
    warnings = missing_enrichment_counts(stored)
    spark.createDataFrame([(k, int(v)) for k, v in warnings.items()],
                          "source string, unmatched bigint") \
        .write.mode("overwrite").parquet(os.path.join(run, "warnings"))
    return stored.select(*ENRICHED_COLUMNS)


# Expected results, stated as DuckDB SQL over the same tables.
USER_VALUE_SCORES_SQL = """
SELECT user_id,
       CASE WHEN coalesce(purchase_count, 1) > 0
            THEN 12.0 * coalesce(total_spent, 0) / coalesce(purchase_count, 1) ELSE 0.0 END AS user_ltv,
       CAST(least(CASE WHEN is_premium THEN 20 ELSE 0 END + CASE WHEN referral_count > 0 THEN 10 ELSE 0 END
                  + CASE WHEN last_login_days IS NULL OR last_login_days < 7 THEN 15 ELSE 0 END, 100)
            AS INTEGER) AS behavior_score
FROM user_profiles
"""


# Location and weather ---------------------------------------------------------------

# Grid step, in degrees, of the location cells events are matched on.
CELL_DEGREES = 1.0


def cell_key(lat, lon, step: float = CELL_DEGREES) -> F.Column:
    """``'<floor(lat/step)>_<floor(lon/step)>'``; null without both coordinates."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return F.when(la.isNotNull() & lo.isNotNull(),
                  F.concat_ws("_", F.floor(la / step).cast("string"), F.floor(lo / step).cast("string")))


LOCATION_ATTRIBUTES = {
    "location_type": ("type", "unknown"),
    "location_category": ("category", "unknown"),
    "nearby_landmarks": ("landmarks", []),
}
WEATHER_ATTRIBUTES = {
    "weather_condition": ("condition", "unknown"),
    "temperature": ("temperature", 0.0),
    "humidity": ("humidity", 0.0),
}


def enrich_location_from(events: DataFrame, locations: DataFrame,
                         step: float = CELL_DEGREES) -> DataFrame:
    """Location type, category and nearby landmarks of events with coordinates, by the
    grid cell of their coordinates; ``locations`` is ``(cell, type, category, landmarks)``."""
    ev = events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .withColumn("cell", cell_key("lat", "lon", step))
    return left_lookup(ev, locations, "cell", "cell", LOCATION_ATTRIBUTES)


def enrich_weather_from(events: DataFrame, geo: DataFrame, weather: DataFrame,
                        step: float = CELL_DEGREES) -> DataFrame:
    """Weather of events with a city (from the address lookup) or coordinates.

    ``weather`` is ``(place, condition, temperature, humidity)`` where a place is a
    city name or a grid cell; the city is tried first, then the cell.
    """
    with_city = enrich_geo_from(events, geo).withColumn(
        "city", F.when(F.col("city") != "unknown", F.col("city")))
    ev = (with_city.withColumn("cell", cell_key("lat", "lon", step))
          .where(F.col("city").isNotNull() | F.col("cell").isNotNull()))
    by_city = left_lookup(ev, weather, "city", "place",
                          {f"city_{k}": v for k, v in WEATHER_ATTRIBUTES.items()})
    by_cell = left_lookup(by_city, weather, "cell", "place",
                          {f"cell_{k}": v for k, v in WEATHER_ATTRIBUTES.items()})
    hit = F.col("city_weather_condition").isNotNull()
    return by_cell.select(
        "*", *[F.when(hit, F.col(f"city_{k}")).otherwise(F.col(f"cell_{k}")).alias(k)
               for k in WEATHER_ATTRIBUTES]).drop(
        *[f"{p}_{k}" for p in ("city", "cell") for k in WEATHER_ATTRIBUTES])


def decoded_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select("shard_id", "sequence_number", "ip_address", "lat", "lon")


def enrich_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location attributes of every event with coordinates."""
    ev = decoded_with_coordinates(spark, data_dir).drop("ip_address")
    return enrich_location_from(ev, read_table(spark, data_dir, "locations"))


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather at the city, or else the coordinates, of every event that has either."""
    weather = enrich_weather_from(decoded_with_coordinates(spark, data_dir), read_table(spark, data_dir, "ip_geo"),
                                  read_table(spark, data_dir, "weather"))
    return weather.select("shard_id", "sequence_number", "city", "cell", *WEATHER_ATTRIBUTES)


ENRICH_GEO_SQL = DECODED_EVENTS_SQL + """
SELECT e.shard_id, e.sequence_number, e.ip_address,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.country, 'unknown') END AS country,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.region, 'unknown') END AS geo_region,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.city, 'unknown') END AS city,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.timezone, 'UTC') END AS timezone,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.isp, 'unknown') END AS isp
FROM ev e LEFT JOIN ip_geo g ON e.ip_address <> '' AND e.ip_address = g.ip_address
WHERE e.decode_error IS NULL
"""

ENRICH_PRODUCT_SQL = DECODED_EVENTS_SQL + """
SELECT e.shard_id, e.sequence_number, e.product_id,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.category, 'unknown') END AS product_category,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.price, 0) END AS product_price,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.rating, 0) END AS product_rating
FROM ev e LEFT JOIN product_catalog p ON e.product_id = p.product_id
WHERE e.decode_error IS NULL AND e.product_id IS NOT NULL
"""

ENRICH_MARKET_SQL = DECODED_EVENTS_SQL + """
SELECT e.shard_id, e.sequence_number, e.product_id,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.market_trend, 'stable') END AS market_trend,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.competitor_price, 0) END AS competitor_price,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.market_demand, 'medium') END AS market_demand
FROM ev e LEFT JOIN product_catalog p ON e.product_id = p.product_id
WHERE e.decode_error IS NULL AND e.product_id IS NOT NULL
"""

ENRICH_CAMPAIGN_SQL = DECODED_EVENTS_SQL + """
SELECT e.shard_id, e.sequence_number, e.campaign_id,
       CASE WHEN c.campaign_id IS NOT NULL THEN coalesce(c.type, 'unknown') END AS campaign_type,
       CASE WHEN c.campaign_id IS NOT NULL THEN coalesce(c.budget, 0) END AS campaign_budget,
       CASE WHEN c.campaign_id IS NOT NULL THEN coalesce(c.target_audience, 'unknown') END
         AS campaign_target_audience
FROM ev e LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id
WHERE e.decode_error IS NULL AND e.campaign_id IS NOT NULL
"""

EVENT_ENRICHMENT_SQL = DECODED_EVENTS_SQL + """
, x AS (SELECT * FROM ev WHERE decode_error IS NULL),
u AS (SELECT user_id AS uid, segment, tier, region, total_spent, purchase_count, is_premium,
             referral_count, last_login_days FROM user_profiles)
SELECT x.shard_id, x.sequence_number,
       CASE WHEN u.uid IS NOT NULL THEN coalesce(u.segment, 'unknown') END AS user_segment,
       CASE WHEN u.uid IS NOT NULL THEN coalesce(u.tier, 'standard') END AS user_tier,
       CASE WHEN u.uid IS NOT NULL THEN coalesce(u.region, 'unknown') END AS user_region,
       CASE WHEN u.uid IS NOT NULL THEN
            CASE WHEN coalesce(u.purchase_count, 1) > 0
                 THEN 12.0 * coalesce(u.total_spent, 0) / coalesce(u.purchase_count, 1) ELSE 0.0 END END
         AS user_ltv,
       CASE WHEN u.uid IS NOT NULL THEN CAST(least(
            CASE WHEN u.is_premium THEN 20 ELSE 0 END + CASE WHEN u.referral_count > 0 THEN 10 ELSE 0 END
            + CASE WHEN u.last_login_days IS NULL OR u.last_login_days < 7 THEN 15 ELSE 0 END, 100) AS INTEGER) END
         AS behavior_score,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.country, 'unknown') END AS country,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.region, 'unknown') END AS geo_region,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.city, 'unknown') END AS city,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.timezone, 'UTC') END AS timezone,
       CASE WHEN g.ip_address IS NOT NULL THEN coalesce(g.isp, 'unknown') END AS isp,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.category, 'unknown') END AS product_category,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.price, 0) END AS product_price,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.rating, 0) END AS product_rating,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.market_trend, 'stable') END AS market_trend,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.competitor_price, 0) END AS competitor_price,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.market_demand, 'medium') END AS market_demand,
       CASE WHEN c.campaign_id IS NOT NULL THEN coalesce(c.type, 'unknown') END AS campaign_type,
       CASE WHEN c.campaign_id IS NOT NULL THEN coalesce(c.budget, 0) END AS campaign_budget,
       CASE WHEN c.campaign_id IS NOT NULL THEN coalesce(c.target_audience, 'unknown') END
         AS campaign_target_audience,
       coalesce(hour(CASE WHEN x.event_ts IS NOT NULL THEN CAST(substr(x.ts_text, 1, 19) AS TIMESTAMP) END)
                BETWEEN 9 AND 17, false) AS is_business_hour,
       coalesce(dayname(CASE WHEN x.event_ts IS NOT NULL THEN CAST(substr(x.ts_text, 1, 19) AS TIMESTAMP) END),
                'unknown') AS day_of_week,
       CASE WHEN x.event_ts IS NULL THEN 'unknown'
            WHEN month(CAST(substr(x.ts_text, 1, 19) AS TIMESTAMP)) IN (12, 1, 2) THEN 'winter'
            WHEN month(CAST(substr(x.ts_text, 1, 19) AS TIMESTAMP)) IN (3, 4, 5) THEN 'spring'
            WHEN month(CAST(substr(x.ts_text, 1, 19) AS TIMESTAMP)) IN (6, 7, 8) THEN 'summer'
            ELSE 'fall' END AS season
FROM x
LEFT JOIN u ON x.user_id = u.uid
LEFT JOIN ip_geo g ON x.ip_address <> '' AND x.ip_address = g.ip_address
LEFT JOIN product_catalog p ON x.product_id = p.product_id
LEFT JOIN campaigns c ON x.campaign_id = c.campaign_id
"""

ENRICH_USER_SQL = DECODED_EVENTS_SQL + """
SELECT e.shard_id, e.sequence_number, e.user_id,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.segment, 'unknown') END AS user_segment,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.tier, 'standard') END AS user_tier,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.region, 'unknown') END AS user_region,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.preferences, MAP {}::MAP(VARCHAR, VARCHAR)) END
         AS user_preferences,
       CASE WHEN u.user_id IS NOT NULL THEN
            CASE WHEN coalesce(u.purchase_count, 1) > 0
                 THEN 12.0 * coalesce(u.total_spent, 0) / coalesce(u.purchase_count, 1) ELSE 0.0 END END
         AS user_ltv,
       CASE WHEN u.user_id IS NOT NULL THEN CAST(least(
            CASE WHEN u.is_premium THEN 20 ELSE 0 END + CASE WHEN u.referral_count > 0 THEN 10 ELSE 0 END
            + CASE WHEN u.last_login_days IS NULL OR u.last_login_days < 7 THEN 15 ELSE 0 END, 100) AS INTEGER) END
         AS behavior_score
FROM ev e LEFT JOIN user_profiles u ON e.user_id = u.user_id
WHERE e.decode_error IS NULL
"""
