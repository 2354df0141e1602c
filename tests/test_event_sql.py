import os

import pytest

from lakesmith.plans import enrichment, events
from tests.oracle import assert_same_rows

CASES = [
    (events.stream_dead_letter, events.STREAM_DEAD_LETTER_SQL),
    (events.event_value_stats, events.EVENT_VALUE_STATS_SQL),
    (events.event_calendar_context, events.EVENT_CALENDAR_CONTEXT_SQL),
    (events.rolling_mean, events.ROLLING_MEAN_SQL),
    (events.rolling_anomaly, events.ROLLING_ANOMALY_SQL),
    (events.user_event_sequence, events.USER_EVENT_SEQUENCE_SQL),
    (events.stream_dedupe, events.STREAM_DEDUPE_SQL),
    (enrichment.enrich_geo, enrichment.ENRICH_GEO_SQL),
    (enrichment.enrich_product, enrichment.ENRICH_PRODUCT_SQL),
    (enrichment.enrich_market, enrichment.ENRICH_MARKET_SQL),
    (enrichment.enrich_campaign, enrichment.ENRICH_CAMPAIGN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_queries_match_sql(spark, data_root, query, sql, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data), sql, data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_metrics_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(events.stream_batch_metrics(spark, data), events.STREAM_BATCH_METRICS_SQL, data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_enrichment_matches_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(enrichment.event_enrichment(spark, data), enrichment.EVENT_ENRICHMENT_SQL, data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_user_matches_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(enrichment.enrich_user(spark, data), enrichment.ENRICH_USER_SQL, data)
