import math
import os

import pandas as pd
import pytest

from lakesmith.operators.events import decoded_events
from lakesmith.plans import events
from tests.plain_events import events_frame


@pytest.fixture(scope="module")
def expected(data_root):
    out = {}
    for folder in ("sf0.01", "odd"):
        recs = pd.read_parquet(os.path.join(data_root, folder, "stream_records.parquet"))
        out[folder] = events_frame(recs).set_index(["shard_id", "sequence_number"])
    return out


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or pd.isna(b)
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_and_validation_match_python(spark, data_root, expected, folder):
    df = decoded_events(spark.read.parquet(os.path.join(data_root, folder, "stream_records.parquet")))
    got = df.select("shard_id", "sequence_number", "decode_error", "body", "user_id", "event_type",
                    "event_ts", "value_normalized", "error").toPandas()
    want = expected[folder]
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        w = want.loc[(r.shard_id, r.sequence_number)]
        for col in ("decode_error", "body", "user_id", "event_type", "value_normalized", "error"):
            assert _same(getattr(r, col), None if pd.isna(w[col]) else w[col]), (col, r, dict(w))
        ts = None if pd.isna(r.event_ts) else pd.Timestamp(r.event_ts)
        wts = None if pd.isna(w["event_ts"]) else pd.Timestamp(w["event_ts"])
        assert ts == wts, (r, w["event_ts"])


def _brute_rolling(ref: pd.DataFrame):
    ev = ref.reset_index()
    ev = ev[ev.decode_error.isna() & ev.user_id.notna() & ev.event_type.notna()
            & ev.event_ts.notna() & ev.value_normalized.notna()].copy()
    ev["seq"] = ev.sequence_number.map(int)
    ev = ev.sort_values(["user_id", "event_type", "event_ts", "seq"])
    out = {}
    for _, g in ev.groupby(["user_id", "event_type"], sort=False):
        vals = list(g.value_normalized)
        for i, key in enumerate(zip(g.shard_id, g.sequence_number)):
            win = vals[max(0, i - 10): i + 1]
            prev = pd.Series(vals[max(0, i - 100): i], dtype=float)
            mean = prev.mean() if len(prev) >= 2 else None
            sd = prev.std(ddof=1) if len(prev) >= 2 else None
            status = "ANOMALY" if (mean is not None and abs(vals[i] - mean) > 3 * sd) else "NORMAL"
            out[key] = (sum(win) / len(win), mean, sd, status)
    return out


@pytest.mark.parametrize("chunk_rows", [(13, 101), (200_000, 200_000)])
def test_rolling_frames_match_brute_force(spark, sf_mid, expected, chunk_rows):
    mean_chunk, anomaly_chunk = chunk_rows
    want = _brute_rolling(expected["sf0.01"])
    ev = events._ordered_events(spark, sf_mid)
    means = events.rolling_mean_of(ev, mean_chunk).collect()
    assert len(means) == len(want)
    for r in means:
        assert math.isclose(r.rolling_avg, want[(r.shard_id, r.sequence_number)][0], rel_tol=1e-9)
    anomalies = events.rolling_anomaly_of(ev, anomaly_chunk).collect()
    assert len(anomalies) == len(want)
    for r in anomalies:
        _, mean, sd, status = want[(r.shard_id, r.sequence_number)]
        assert r.anomaly_status == status, (r, mean, sd)
        if mean is None:
            assert r.prev_mean is None
        else:
            assert math.isclose(r.prev_mean, mean, rel_tol=1e-9, abs_tol=1e-9)


def test_user_sequence_split_equals_unsplit(spark, sf_mid):
    ev = events.decodable(events.events_of(spark, sf_mid))
    ev = ev.where("user_id is not null and event_type is not null and event_ts is not null")
    a = sorted(map(tuple, events.user_event_sequence_of(ev, 5).collect()))
    b = sorted(map(tuple, events.user_event_sequence_of(ev).collect()))
    assert a == b and len(a) > 0
    first = [r for r in a if r[4] == 1]
    assert all(r[5] is None and r[7] is None for r in first)


def test_ordered_frames_read_decoded_events(spark, sf_mid):
    for query in (events.rolling_mean, events.user_event_sequence):
        files = query(spark, sf_mid).inputFiles()
        assert files and not any("stream_records" in name for name in files)
