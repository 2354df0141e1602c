"""Load jobs against a plain pandas simulation of the same rules."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from lakesmith.plans import customers, orders, products

AS_OF = pd.Timestamp("2026-03-31T00:00:00")


def _naive(s):
    s = pd.to_datetime(s)
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_load_matches_simulation(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    src = pd.read_parquet(os.path.join(data, "order_rows.parquet"))
    for c in ("order_date", "created_at", "updated_at"):
        src[c] = _naive(src[c])
    src = src.drop_duplicates()
    amt = src.total_amount.astype(float)
    good = src[~(amt.isna() | src.status.isna() | (amt < 0))].copy()
    good = good.sort_values(["order_id", "updated_at"])
    last = good.groupby("order_id").tail(1).set_index("order_id")
    first_created = good.groupby("order_id").head(1).set_index("order_id").created_at
    got = {r.record_id: r for r in orders.order_load(spark, data).collect()}
    assert len(got) == len(last)
    for oid, row in last.iterrows():
        g = got[f"ORD_{oid}"]
        a = float(row.total_amount)
        recent = pd.notna(row.order_date) and row.order_date > AS_OF - pd.Timedelta(days=8)
        status = row.status.upper()
        score = (3 if a > 500 else 2 if a > 200 else 1 if a > 50 else 0) + (2 if recent else 0) + \
            (2 if status == "PENDING" else 1 if status == "PROCESSING" else 0)
        assert g.status == status and float(g.total_amount) == a
        assert pd.Timestamp(g.created_at) == first_created[oid]
        assert pd.Timestamp(g.updated_at) == row.updated_at
        assert g.is_recent == recent and g.priority_score == min(score, 10)
        assert g.amount_category == ("low" if a < 50 else "medium" if a < 200 else "high")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_load_matches_simulation(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    feeds = pd.read_parquet(os.path.join(data, "product_feeds.parquet"))
    rows = []
    for f in feeds.itertuples(index=False):
        if f.data is None:
            continue
        for pos, it in enumerate(f.data):
            if it is None:
                continue
            rows.append((f.feed_id, pos, f.api_source, it["id"], it["name"], it["price"], it["category"]))
    items = pd.DataFrame(rows, columns=["feed_id", "position", "api_source", "id", "name", "price", "category"])
    ok = items[items.id.notna() & items.price.notna() & (items.price >= 0)]
    ok = ok[~((ok.name.str.len() > 255) | (ok.category.str.len() > 100)
              | (ok.api_source.str.len() > 100) | (ok.price.round(2) >= 1e8))]
    last = ok.sort_values(["feed_id", "position"]).groupby("id").tail(1).set_index("id")
    got = {r.record_id: r for r in products.product_load(spark, data).collect()}
    assert len(got) == len(last)
    for pid, row in last.iterrows():
        g = got[f"PRD_{int(pid)}"]
        assert g.name == row["name"] and g.api_source == row.api_source
        assert math.isclose(float(g.price), round(row.price + 1e-12, 2), abs_tol=0.0051)
        assert g.is_premium == (row.price > 50)


def test_customer_sync_matches_simulation(spark, sf_mid):
    src = pd.read_parquet(os.path.join(sf_mid, "customer_rows.parquet"))
    src["created_at"] = _naive(src.created_at)
    day = pd.Timestamp("2026-03-30")
    x = src[src.created_at >= day].copy()
    x = x[x.email.notna()]
    x["first_name"], x["last_name"], x["email"] = x.first_name.str.upper(), x.last_name.str.upper(), x.email.str.lower()
    x = x.sort_values(["created_at", "email"]).groupby(x.id.fillna(-1), dropna=False).head(1)
    x = x[x.id.notna()]
    got = {r.id: r for r in customers.customer_sync(spark, sf_mid).collect()}
    assert set(got) == set(x.id.astype(int))
    for r in x.itertuples(index=False):
        g = got[int(r.id)]
        assert (g.first_name, g.last_name, g.email) == (r.first_name, r.last_name, r.email)
        assert g.etl_batch_id.startswith("batch_")


def test_conform_customers_matches_python(spark, data_root):
    import re
    data = os.path.join(data_root, "odd")
    src = pd.read_parquet(os.path.join(data, "customer_rows.parquet"))
    pat = re.compile(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$", re.IGNORECASE)
    def key(t):
        return tuple((x is None, str(x)) for x in t)
    want = sorted(((int(r.id), None if r.first_name is None else r.first_name.strip(" ").upper(),
                    r.email if (r.email is not None and pat.match(r.email)) else None)
                   for r in src.itertuples(index=False) if not pd.isna(r.id)), key=key)
    got = sorted(((r.id, r.first_name, r.email)
                  for r in customers.conform_customers(spark, data).collect()), key=key)
    assert got == want
