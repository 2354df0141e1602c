import os

import pytest

from lakesmith.plans import members
from tests.oracle import assert_same_rows

CASES = [
    (members.members_by_state, members.MEMBERS_BY_STATE_SQL),
    (members.members_by_party, members.MEMBERS_BY_PARTY_SQL),
    (members.members_by_gender, members.MEMBERS_BY_GENDER_SQL),
    (members.member_dedupe, members.MEMBER_DEDUPE_SQL),
    (members.member_lake_zones, members.MEMBER_LAKE_ZONES_SQL),
    (members.member_null_profile, members.MEMBER_NULL_PROFILE_SQL),
    (members.member_table_gate, members.MEMBER_TABLE_GATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_queries_match_sql(spark, data_root, query, sql, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data), sql, data)


def test_gate_fails_on_missing_column_and_empty_table(spark, sf_small):
    from lakesmith.operators import quality
    df = spark.read.parquet(os.path.join(sf_small, "member_rows.parquet")).drop("party")
    rows = {r.column_name: r for r in quality.table_gate(df.limit(0), members.REQUIRED_COLUMNS).collect()}
    assert rows["party"].severity == "FAIL" and rows["party"].null_count is None
    assert rows["*"].severity == "FAIL"
    assert not quality.gate_passed(quality.table_gate(df, members.REQUIRED_COLUMNS))


def test_failing_source_does_not_stop_others(spark, sf_small, scratch):
    good = spark.read.parquet(os.path.join(sf_small, "member_rows.parquet"))
    result = members.run_lake_zones({"broken": good.drop("id"), "members": good}, scratch)
    assert result["broken"]["status"] == "failed_gate"
    assert result["members"]["status"] == "success"
    summary = spark.read.parquet(os.path.join(scratch, "reports", "output_summary"))
    assert summary.count() == 5
