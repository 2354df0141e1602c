from lakesmith.plans import sales
from tests.oracle import assert_same_rows


def test_sales_by_region_matches_sql(spark, sf_mid):
    assert_same_rows(sales.sales_by_region(spark, sf_mid), sales.SALES_BY_REGION_SQL, sf_mid)


def test_sales_by_category_matches_sql(spark, sf_mid):
    assert_same_rows(sales.sales_by_category(spark, sf_mid), sales.SALES_BY_CATEGORY_SQL, sf_mid)


def test_sales_by_day_matches_sql(spark, sf_mid):
    assert_same_rows(sales.sales_by_day(spark, sf_mid), sales.SALES_BY_DAY_SQL, sf_mid)


def test_sales_by_region_on_odd_rows(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    assert_same_rows(sales.sales_by_region(spark, odd), sales.SALES_BY_REGION_SQL, odd)
