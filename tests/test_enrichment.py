import math
import os

import pandas as pd
import pytest

from lakesmith.plans import enrichment
from tests.oracle import assert_same_rows
from tests.plain_events import decode


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_value_scores_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(enrichment.user_value_scores(spark, data), enrichment.USER_VALUE_SCORES_SQL, data)


def _decoded_objects(data):
    recs = pd.read_parquet(os.path.join(data, "stream_records.parquet"))
    recs = recs.drop_duplicates(["shard_id", "sequence_number"])
    out = {}
    for r in recs.itertuples(index=False):
        _, obj, err = decode(r.data)
        if err is None:
            out[(r.shard_id, r.sequence_number)] = obj
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geo_and_user_lookups_match_python(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    objs = _decoded_objects(data)
    geo = pd.read_parquet(os.path.join(data, "ip_geo.parquet")).set_index("ip_address")
    prof = pd.read_parquet(os.path.join(data, "user_profiles.parquet")).set_index("user_id")
    got_geo = {(r.shard_id, r.sequence_number): r for r in enrichment.enrich_geo(spark, data).collect()}
    got_user = {(r.shard_id, r.sequence_number): r for r in enrichment.enrich_user(spark, data).collect()}
    assert set(got_geo) == set(objs) == set(got_user)
    for key, obj in objs.items():
        ip = obj.get("ip_address")
        g = got_geo[key]
        if isinstance(ip, str) and ip and ip in geo.index:
            row = geo.loc[ip]
            assert g.country == row.country
            assert g.timezone == (row.timezone if row.timezone is not None else "UTC")
            assert g.isp == (row.isp if row.isp is not None else "unknown")
        else:
            assert g.country is None and g.timezone is None
        uid = obj.get("user_id")
        u = got_user[key]
        if isinstance(uid, str) and uid in prof.index:
            p = prof.loc[uid]
            assert u.user_tier == (p.tier if p.tier is not None else "standard")
            spent = 0.0 if pd.isna(p.total_spent) else p.total_spent
            cnt = 1.0 if pd.isna(p.purchase_count) else p.purchase_count
            assert math.isclose(u.user_ltv, 12 * spent / cnt if cnt > 0 else 0.0, rel_tol=1e-12)
        else:
            assert u.user_tier is None and u.user_ltv is None and u.behavior_score is None


def test_event_enrichment_runs(spark, sf_small):
    df = enrichment.event_enrichment(spark, sf_small)
    assert df.columns == enrichment.ENRICHED_COLUMNS
    assert df.count() > 0


def test_location_and_weather_lookups(spark):
    # Invented events and places.
    events = spark.createDataFrame(
        [("a", "1.1.1.1", 12.5, -3.2), ("b", None, 12.5, -3.2), ("c", "2.2.2.2", 50.0, 8.0), ("d", None, None, None)],
        "sequence_number string, ip_address string, lat double, lon double")
    geo = spark.createDataFrame([("1.1.1.1", "X", "R", "Ashmere", "UTC", "I")],
                                "ip_address string, country string, region string, city string, timezone string, isp string")
    locations = spark.createDataFrame([("12_-4", "rural", None, ["Tower"])],
                                      "cell string, type string, category string, landmarks array<string>")
    weather = spark.createDataFrame([("Ashmere", "rain", 8.0, 90.0), ("12_-4", "sunny", 25.0, None)],
                                    "place string, condition string, temperature double, humidity double")
    found = enrichment.enrich_location_from(events, locations).collect()
    assert {r.sequence_number: (r.location_type, r.location_category, r.nearby_landmarks) for r in found} == {
        "a": ("rural", "unknown", ["Tower"]), "b": ("rural", "unknown", ["Tower"]), "c": (None, None, None)}
    found = enrichment.enrich_weather_from(events, geo, weather).collect()
    assert {r.sequence_number: (r.weather_condition, r.temperature, r.humidity) for r in found} == {
        "a": ("rain", 8.0, 90.0), "b": ("sunny", 25.0, 0.0), "c": (None, None, None)}


def test_events_find_locations_and_weather(spark, sf_small):
    assert enrichment.enrich_location(spark, sf_small).where("location_type is not null").count() > 0
    assert enrichment.enrich_weather(spark, sf_small).where("weather_condition is not null").count() > 0
