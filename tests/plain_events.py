"""Plain-Python reading of raw stream records, used as a brute-force check."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json

import pandas as pd


def decode(data: str):
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return None, None, "bad_base64"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "bad_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return text, None, "bad_json"
    if not isinstance(obj, dict):
        return text, None, "not_object"
    return text, obj, None


def normalize(obj):
    if "value" not in obj or obj["value"] is None:
        return None
    v = obj["value"]
    if isinstance(v, bool):
        return 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.replace(",", ""))
        except ValueError:
            return 0.0
    return 0.0


def parse_ts(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def validate(obj, err):
    if err:
        return err
    for key in ("user_id", "event_type", "timestamp"):
        if obj.get(key) is None:
            return f"missing_{key}"
    if not isinstance(obj["user_id"], str):
        return "user_id_not_string"
    if not isinstance(obj["event_type"], str):
        return "event_type_not_string"
    v = normalize(obj)
    if v is not None and not (0 <= v <= 1_000_000):
        return "value_out_of_range"
    return None


def events_frame(records: pd.DataFrame) -> pd.DataFrame:
    recs = records.drop_duplicates(["shard_id", "sequence_number"])
    rows = []
    for r in recs.itertuples(index=False):
        body, obj, err = decode(r.data)
        o = obj or {}
        rows.append({
            "shard_id": r.shard_id, "sequence_number": r.sequence_number,
            "arrival_ts": r.arrival_ts, "body": body, "decode_error": err,
            "user_id": o.get("user_id") if isinstance(o.get("user_id"), str) else None,
            "event_type": o.get("event_type") if isinstance(o.get("event_type"), str) else None,
            "event_ts": parse_ts(o.get("timestamp")),
            "value_normalized": normalize(o) if obj is not None else None,
            "error": validate(o, err),
        })
    return pd.DataFrame(rows)
