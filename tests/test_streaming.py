import os

import pytest

from lakesmith.plans import events as batch
from lakesmith.streaming import live


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_value_windows_equal_batch(spark, sf_mid):
    got = live.event_value_windows(spark, sf_mid)
    want = batch.hourly_value_windows(batch.valid_events(batch.events_of(spark, sf_mid)))
    cols = ["window_start", "event_type", "events"]
    assert _rows(got, cols) == _rows(want, cols)
