import os

import pytest
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_prep_matches_sql(spark, data_root, folder):
    from lakesmith.plans import profiles
    data = os.path.join(data_root, folder)
    assert_same_rows(profiles.ml_feature_prep(spark, data), profiles.ML_FEATURE_PREP_SQL, data)
