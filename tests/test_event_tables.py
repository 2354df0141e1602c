"""Event-table jobs against the plain-Python reading of the same records."""

import math
import os

import pandas as pd
import pytest

from lakesmith.plans import enrichment, events
from tests.plain_events import decode, events_frame


@pytest.fixture(scope="module")
def ref(data_root):
    recs = pd.read_parquet(os.path.join(data_root, "sf0.01", "stream_records.parquet"))
    return events_frame(recs)


def test_dead_letters_and_batch_metrics(spark, sf_mid, ref):
    got = {(r.shard_id, r.sequence_number): r.error for r in events.stream_dead_letter(spark, sf_mid).collect()}
    want = {(r.shard_id, r.sequence_number): r.error for r in ref.itertuples() if r.error is not None}
    assert got == want
    ref = ref.assign(hour=pd.to_datetime(ref.arrival_ts).dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h"))
    grouped = ref.groupby("hour").agg(ok=("error", lambda s: int(s.isna().sum())), n=("error", "size"))
    metrics = {pd.Timestamp(r.batch_hour): r for r in events.stream_batch_metrics(spark, sf_mid).collect()}
    assert len(metrics) == len(grouped)
    for hour, g in grouped.iterrows():
        m = metrics[hour]
        assert (m.succeeded, m.failed) == (g.ok, g.n - g.ok)
        assert m.success_pct == round(100.0 * g.ok / g.n, 2)


def test_value_stats(spark, sf_mid, ref):
    valid = ref[ref.error.isna()]
    got = {r.event_type: r for r in events.event_value_stats(spark, sf_mid).collect()}
    assert set(got) == set(valid.event_type)
    for et, g in valid.groupby("event_type"):
        r, v = got[et], g.value_normalized.dropna()
        assert r.records == len(g) and r.value_count == len(v)
        if len(v):
            assert math.isclose(r.value_sum, v.sum(), rel_tol=1e-9)
        if len(v) >= 2:
            assert math.isclose(r.value_stddev, v.std(ddof=1), rel_tol=1e-9)
        else:
            assert r.value_stddev is None


def test_keyed_lookups_match_python(spark, data_root):
    data = os.path.join(data_root, "odd")
    recs = pd.read_parquet(os.path.join(data, "stream_records.parquet")).drop_duplicates(
        ["shard_id", "sequence_number"])
    catalog = pd.read_parquet(os.path.join(data, "product_catalog.parquet")).set_index("product_id")
    campaigns = pd.read_parquet(os.path.join(data, "campaigns.parquet")).set_index("campaign_id")
    want_p, want_c = {}, {}
    for r in recs.itertuples(index=False):
        _, obj, err = decode(r.data)
        if err:
            continue
        pid, cid = obj.get("product_id"), obj.get("campaign_id")
        if isinstance(pid, str):
            row = catalog.loc[pid] if pid in catalog.index else None
            want_p[(r.shard_id, r.sequence_number)] = (
                None if row is None else (row.market_trend or "stable"))
        if isinstance(cid, str):
            row = campaigns.loc[cid] if cid in campaigns.index else None
            want_c[(r.shard_id, r.sequence_number)] = (
                None if row is None else (0.0 if pd.isna(row.budget) else row.budget))
    got_p = {(r.shard_id, r.sequence_number): r.market_trend
             for r in enrichment.enrich_market(spark, data).collect()}
    got_c = {(r.shard_id, r.sequence_number): r.campaign_budget
             for r in enrichment.enrich_campaign(spark, data).collect()}
    assert got_p == want_p
    assert got_c == want_c


def test_calendar_context_matches_python(spark, sf_mid):
    import datetime as dt
    recs = pd.read_parquet(os.path.join(sf_mid, "stream_records.parquet")).drop_duplicates(
        ["shard_id", "sequence_number"])
    want = {}
    for r in recs.itertuples(index=False):
        _, obj, err = decode(r.data)
        if err:
            continue
        ts = obj.get("timestamp")
        try:
            local = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")) if isinstance(ts, str) else None
        except ValueError:
            local = None
        if local is None:
            want[(r.shard_id, r.sequence_number)] = (False, "unknown", "unknown")
        else:
            season = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
                      6: "summer", 7: "summer", 8: "summer"}.get(local.month, "fall")
            want[(r.shard_id, r.sequence_number)] = (9 <= local.hour <= 17, local.strftime("%A"), season)
    got = {(r.shard_id, r.sequence_number): (r.is_business_hour, r.day_of_week, r.season)
           for r in events.event_calendar_context(spark, sf_mid).collect()}
    assert got == want
