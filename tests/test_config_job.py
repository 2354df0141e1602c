import os

import pytest
from pyspark.ml import PipelineModel

from lakesmith.plans import config_job, profiles
from lakesmith.sources.tables import read_table


def test_steps_run_in_order(spark):
    rows = spark.createDataFrame(
        [("a", " Done ", "10"), ("b", "done", "20"), ("b", "done", "20"), ("c", None, "5"), (None, "open", "1")],
        "id string, status string, amount string")
    steps = {
        "null_handling": {"id": "drop", "status": {"action": "fill_default", "value": "open"}},
        "duplicate_handling": {"key_columns": ["id"]},
        "type_conversions": {"amount": "int"},
        "string_transformations": {"status": ["trim", "lowercase"]},
        "derived_columns": {"large": "amount > 8"},
        "window_functions": {"place": {"function": "rank", "partition_by": ["status"], "order_by": ["amount"]}},
        "aggregations": {"group_by": ["status", "large"],
                         "aggregations": {"amount": ["count", "sum", "max"], "place": ["max"]}},
        "conditional_logic": {"state": {"column": "status", "value": "done", "then_value": "closed",
                                        "else_value": "waiting"}},
    }
    found = sorted(tuple(r) for r in config_job.transform(rows, steps).collect())
    assert found == [("done", True, 2, 30, 20, 2, "closed"), ("open", False, 1, 5, 5, 1, "waiting")]
    steps["filter_conditions"] = [{"column": "amount_count", "operator": "greater_than", "value": 1}]
    assert [r.status for r in config_job.transform(rows, steps).collect()] == ["done"]
    counted = config_job.transform(rows, {"aggregations": {"group_by": ["status"]}})
    assert {r.status: r["count"] for r in counted.collect()} == {" Done ": 1, "done": 2, None: 1, "open": 1}


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "orc"])
def test_a_source_reads_an_earlier_output(spark, scratch, fmt):
    rows = [(1, "a, b", 1.5), (2, 'say "x"', None), (3, "é", -2.0)]
    path = os.path.join(scratch, "in")
    spark.createDataFrame(rows, "id int, name string, value double").write.parquet(path)
    config = {"data_sources": {"first": {"path": path}, "second": {"output": "first"}},
              "outputs": {"first": {"format": fmt}}}
    written = config_job.run_job(spark, config, os.path.join(scratch, "run"))
    found = spark.read.parquet(written["second"]).select("id", "name", "value")
    assert sorted(map(tuple, found.collect())) == rows
    assert dict(found.dtypes)["value"] == "double"


def test_model_step_saves_a_scorer_and_its_metrics(spark, scratch):
    path = os.path.join(scratch, "in")
    spark.range(600).selectExpr("id", "cast(id % 60 as double) x", "if(id % 2 = 0, 'a', 'b') kind",
                                "id % 60 >= 30 large").write.parquet(path)
    run = os.path.join(scratch, "run")
    config_job.run_job(spark, {"data_sources": {"rows": {"path": path}}, "models": {"rows": {
        "task": "classification", "model": "logistic_regression", "numeric": ["x"], "categorical": ["kind"],
        "label": "large"}}}, run)
    metrics = {r.metric: r.value for r in spark.read.json(os.path.join(run, "model_metrics", "rows")).collect()}
    scored = PipelineModel.load(os.path.join(run, "models", "rows")).transform(spark.read.parquet(path))
    assert metrics["accuracy"] > 0.9
    assert scored.where("prediction = cast(large as double)").count() > 0.9 * 600


def test_example_job_reports_every_segment(spark, sf_small, scratch):
    written = config_job.run_job(spark, config_job.example_config(sf_small), scratch)
    report = spark.read.csv(written["segment_report"], header=True, inferSchema=True)
    users = read_table(spark, sf_small, "user_profiles")
    assert report.agg({"user_id_count": "sum"}).first()[0] == users.where("user_id is not null").count()
    assert report.count() == users.selectExpr("lower(trim(coalesce(segment, 'unknown')))").distinct().count()


def test_premium_scorer_scores_other_tables_like_the_fitted_one(spark, sf_mid, scratch):
    users = read_table(spark, sf_mid, "user_profiles")
    scorer = profiles.fit_premium_scorer(users, scratch)
    # One region only: indexes fitted on these rows would differ from those of the training rows.
    region = users.where("region is not null").agg({"region": "max"}).first()[0]
    rows = profiles.feature_rows(users)
    before = {(r.user_id, r.prediction) for r in scorer.transform(rows).where(rows.region == region).collect()}
    after = PipelineModel.load(scratch).transform(rows.where(rows.region == region))
    assert {(r.user_id, r.prediction) for r in after.collect()} == before != set()
