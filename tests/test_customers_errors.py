import os

import pandas as pd
import pytest

from lakesmith.plans import customers


def test_name_cleanup_against_pandas(spark, sf_mid):
    got = customers.customer_name_cleanup(spark, sf_mid).toPandas()
    src = pd.read_parquet(os.path.join(sf_mid, "customer_rows.parquet"))

    def norm(s):
        return None if s is None else " ".join(s.split())

    import re
    want_first = [norm(s) for s in src.first_name]
    want_ascii = [None if s is None else re.sub(r"[^A-Za-z0-9\s]", "", s) for s in src.last_name]
    assert sorted(map(str, got.first_name_norm)) == sorted(map(str, want_first))
    assert sorted(map(str, got.last_name_ascii)) == sorted(map(str, want_ascii))


def test_change_feed_applies_incrementally(spark, sf_mid, scratch):
    from pyspark.sql import functions as F

    from lakesmith.operators.loads import VersionedTable
    snap = spark.read.parquet(os.path.join(sf_mid, "customer_rows.parquet"))
    changes = spark.read.parquet(os.path.join(sf_mid, "customer_changes.parquet"))
    mid = changes.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    stepwise = VersionedTable(spark, os.path.join(scratch, "step"))
    customers.cdc_apply_table(snap, changes.where(F.col("change_seq") <= mid), stepwise)
    again = customers.cdc_apply_table(snap, changes.where(F.col("change_seq") <= mid), stepwise)
    final = customers.cdc_apply_table(snap, changes, stepwise)
    at_once = customers.cdc_apply_table(snap, changes, VersionedTable(spark, os.path.join(scratch, "once")))
    assert again.count() > 0
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, final.collect()), key=key) == sorted(map(tuple, at_once.collect()), key=key)
