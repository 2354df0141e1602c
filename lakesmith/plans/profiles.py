"""User profiles: fills, features and MLlib models.

Features follow one recipe: the rows with all four numeric attributes,
the numeric attributes followed by one-hots of segment, tier and region.
Held-out users are those whose id ends in 0 or 5.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators import cleaning, ml
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

NUMERIC = ["total_spent", "purchase_count", "referral_count", "last_login_days"]
CATEGORICAL = ["segment", "tier", "region"]
SPEND_NUMERIC = ["purchase_count", "referral_count", "last_login_days"]


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


# Fills --------------------------------------------------------------------------

def profile_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null numeric attributes replaced by the column mean of the values present."""
    df = _profiles(spark, data_dir).select("user_id", *NUMERIC)
    return cleaning.fill_mean(df, NUMERIC)


# Defaults for missing profile labels.
LABEL_DEFAULTS = {"segment": "unknown", "tier": "standard", "region": "unknown", "is_premium": False}


def profile_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _profiles(spark, data_dir).select("user_id", "segment", "tier", "region", "is_premium")
    return cleaning.fill_constant(df, LABEL_DEFAULTS)


# Features -----------------------------------------------------------------------

def feature_rows(profiles: DataFrame) -> DataFrame:
    """Profiles with all four numeric attributes."""
    return cleaning.filter_not_null(profiles, NUMERIC)


def fit_features(rows: DataFrame, numeric=NUMERIC, scale: bool = True) -> PipelineModel:
    return ml.feature_pipeline(numeric, CATEGORICAL, scale=scale).fit(rows)


def ml_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes, one-hot features and standard / min-max scaled features per user."""
    rows = feature_rows(_profiles(spark, data_dir))
    out = fit_features(rows).transform(rows)
    return out.select("user_id",
                      *[F.col(f"{c}_indexed").cast("int").alias(f"{c}_index") for c in CATEGORICAL],
                      vector_to_array("features").alias("features"),
                      vector_to_array("scaled_features").alias("scaled_features"),
                      vector_to_array("minmax_features").alias("minmax_features"))


def is_test_user(col: str = "user_id") -> F.Column:
    return F.substring(F.col(col), -1, 1).isin("0", "5")


def _features(spark: SparkSession, data_dir: str, numeric=NUMERIC) -> DataFrame:
    rows = feature_rows(_profiles(spark, data_dir))
    return fit_features(rows, numeric, scale=False).transform(rows)


def premium_data(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    return (feats.where(F.col("is_premium").isNotNull())
            .withColumn("label", F.col("is_premium").cast("double")))


def spend_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, SPEND_NUMERIC).withColumn("label", F.col("total_spent"))


def train_and_score(data: DataFrame, task: str, name: str, params: dict | None = None,
                    model_dir: str | None = None) -> tuple[DataFrame, dict, object]:
    """Fit on training users, score held-out users, return (scored, metrics, model)."""
    data = data.persist()
    train, test = data.where(~is_test_user()), data.where(is_test_user())
    model = ml.build_model(task, name, params).fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(test)
    metrics = (ml.classification_metrics(scored) if task == "classification"
               else ml.regression_metrics(scored))
    data.unpersist()
    return scored, metrics, model


def _metrics_table(spark: SparkSession, model: str, metrics: dict) -> DataFrame:
    return spark.createDataFrame([(model, k, float(v)) for k, v in metrics.items()],
                                 "model string, metric string, value double")


def _classifier(spark: SparkSession, data_dir: str, name: str, params: dict,
                with_probability: bool) -> DataFrame:
    run = new_run_dir(spark, f"premium_{name}")
    scored, metrics, _ = train_and_score(premium_data(spark, data_dir), "classification", name,
                                         params, os.path.join(run, "model"))
    _metrics_table(spark, name, metrics).write.mode("overwrite").parquet(os.path.join(run, "metrics"))
    cols = ["user_id", "label", "prediction"]
    if with_probability:
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
        cols.append("probability")
    return scored.select(*cols)


def premium_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "random_forest", {"num_trees": 100, "max_depth": 5}, True)


def premium_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "logistic_regression", {"max_iter": 100, "reg_param": 0.0}, True)


def premium_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "gradient_boosting", {"max_iter": 100, "max_depth": 5}, False)


def _regressor(spark: SparkSession, data_dir: str, name: str, params: dict) -> DataFrame:
    run = new_run_dir(spark, f"spend_{name}")
    scored, metrics, _ = train_and_score(spend_data(spark, data_dir), "regression", name, params)
    _metrics_table(spark, name, metrics).write.mode("overwrite").parquet(os.path.join(run, "metrics"))
    return scored.select("user_id", "label", "prediction")


def spend_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, "random_forest", {"num_trees": 100, "max_depth": 5})


def spend_linear_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, "linear_regression", {"max_iter": 100, "reg_param": 0.0})


def spend_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, "gradient_boosting", {"max_iter": 100, "max_depth": 5})


def _clusters(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = new_run_dir(spark, f"user_clusters_{name}")
    feats = _features(spark, data_dir).persist()
    model = ml.build_model("clustering", name, {"k": 3, "max_iter": 20}).fit(feats)
    scored = model.transform(feats)
    _metrics_table(spark, name, ml.clustering_metrics(scored)) \
        .write.mode("overwrite").parquet(os.path.join(run, "metrics"))
    feats.unpersist()
    return scored.select("user_id", F.col("prediction").cast("int").alias("cluster"))


def user_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clusters(spark, data_dir, "kmeans")


def user_clusters_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clusters(spark, data_dir, "bisecting_kmeans")


def profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feature vectors projected on the ten leading principal components."""
    feats = _features(spark, data_dir)
    model = ml.pca(10).fit(feats)
    return model.transform(feats).select("user_id", vector_to_array("pca_features").alias("pca_features"))


# Config-driven training and batch scoring --------------------------------------------

DEFAULT_TRAINING_CONFIG = {
    "classification": {"label": "is_premium", "models": {
        "random_forest": {"num_trees": 100, "max_depth": 5},
        "logistic_regression": {"max_iter": 100, "reg_param": 0.0},
        "gradient_boosting": {"max_iter": 100, "max_depth": 5}}},
    "regression": {"label": "total_spent", "models": {
        "random_forest": {"num_trees": 100, "max_depth": 5},
        "linear_regression": {"max_iter": 100, "reg_param": 0.0},
        "gradient_boosting": {"max_iter": 100, "max_depth": 5}}},
    "clustering": {"models": {"kmeans": {"k": 3, "max_iter": 20},
                              "bisecting_kmeans": {"k": 3, "max_iter": 20}}},
}


def run_training(spark: SparkSession, profiles: DataFrame, config: dict, run_dir: str) -> DataFrame:
    """Train and evaluate each configured model; returns ``(task, model, metric, value)``."""
    rows = feature_rows(profiles)
    results = []
    if "classification" in config:
        data = (fit_features(rows, scale=False).transform(rows)
                .where(F.col("is_premium").isNotNull())
                .withColumn("label", F.col("is_premium").cast("double")))
        for name, params in config["classification"]["models"].items():
            _, metrics, _ = train_and_score(data, "classification", name, params,
                                            os.path.join(run_dir, "models", f"classifier_{name}"))
            results += [("classification", name, k, float(v)) for k, v in metrics.items()]
    if "regression" in config:
        data = (fit_features(rows, SPEND_NUMERIC, scale=False).transform(rows)
                .withColumn("label", F.col("total_spent")))
        for name, params in config["regression"]["models"].items():
            _, metrics, _ = train_and_score(data, "regression", name, params,
                                            os.path.join(run_dir, "models", f"regressor_{name}"))
            results += [("regression", name, k, float(v)) for k, v in metrics.items()]
    if "clustering" in config:
        data = fit_features(rows, scale=False).transform(rows).persist()
        for name, params in config["clustering"]["models"].items():
            scored = ml.build_model("clustering", name, params).fit(data).transform(data)
            results += [("clustering", name, k, float(v))
                        for k, v in ml.clustering_metrics(scored).items()]
        data.unpersist()
    return spark.createDataFrame(results, "task string, model string, metric string, value double")


def ml_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the configured classifiers, regressors and clusterings."""
    run = new_run_dir(spark, "ml_training_job")
    metrics = run_training(spark, _profiles(spark, data_dir), DEFAULT_TRAINING_CONFIG, run)
    path = os.path.join(run, "metrics")
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_premium_scorer(profiles: DataFrame, path: str) -> PipelineModel:
    """Fit the premium forest and save it together with its feature stages.

    A table that is scored later gets the category indexes of the training
    rows, whatever categories it holds itself.
    """
    rows = feature_rows(profiles)
    features = fit_features(rows, scale=False)
    data = (features.transform(rows).where(F.col("is_premium").isNotNull())
            .withColumn("label", F.col("is_premium").cast("double")))
    _, _, forest = train_and_score(data, "classification", "random_forest",
                                   {"num_trees": 100, "max_depth": 5})
    scorer = PipelineModel([*features.stages, forest])
    scorer.write().overwrite().save(path)
    return scorer


def ml_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the premium scorer, load it back and score every feature row."""
    profiles = _profiles(spark, data_dir)
    path = os.path.join(new_run_dir(spark, "ml_batch_scoring"), "scorer")
    fit_premium_scorer(profiles, path)
    return PipelineModel.load(path).transform(feature_rows(profiles)).select("user_id", "prediction")


# Expected results, stated as DuckDB SQL over the same tables.
PROFILE_FILL_MEAN_SQL = """
SELECT user_id,
       coalesce(total_spent, avg(total_spent) OVER ()) AS total_spent,
       coalesce(purchase_count, avg(purchase_count) OVER ()) AS purchase_count,
       coalesce(referral_count, avg(referral_count) OVER ()) AS referral_count,
       coalesce(last_login_days, avg(last_login_days) OVER ()) AS last_login_days
FROM user_profiles
"""

PROFILE_FILL_DEFAULTS_SQL = """
SELECT user_id, coalesce(segment, 'unknown') AS segment, coalesce(tier, 'standard') AS tier,
       coalesce(region, 'unknown') AS region, coalesce(is_premium, false) AS is_premium
FROM user_profiles
"""

ML_FEATURE_PREP_SQL = """
WITH k AS (SELECT * FROM user_profiles WHERE total_spent IS NOT NULL AND purchase_count IS NOT NULL
           AND referral_count IS NOT NULL AND last_login_days IS NOT NULL),
sg AS (SELECT segment AS v, row_number() OVER (ORDER BY count(*) DESC, segment) - 1 AS i
       FROM k WHERE segment IS NOT NULL GROUP BY segment),
tr AS (SELECT tier AS v, row_number() OVER (ORDER BY count(*) DESC, tier) - 1 AS i
       FROM k WHERE tier IS NOT NULL GROUP BY tier),
rg AS (SELECT region AS v, row_number() OVER (ORDER BY count(*) DESC, region) - 1 AS i
       FROM k WHERE region IS NOT NULL GROUP BY region),
x0 AS (
  SELECT k.*, (SELECT count(*) FROM sg) AS ns, (SELECT count(*) FROM tr) AS nt, (SELECT count(*) FROM rg) AS nr,
         sg.i AS si0, tr.i AS ti0, rg.i AS ri0
  FROM k LEFT JOIN sg ON k.segment = sg.v LEFT JOIN tr ON k.tier = tr.v LEFT JOIN rg ON k.region = rg.v),
x1 AS (SELECT *, coalesce(si0, ns) AS si, coalesce(ti0, nt) AS ti, coalesce(ri0, nr) AS ri FROM x0),
x AS (
  SELECT user_id, si, ti, ri,
         [total_spent, purchase_count, referral_count, last_login_days]
         || list_transform(range(ns), lambda p: CASE WHEN p = si THEN 1.0 ELSE 0.0 END)
         || list_transform(range(nt), lambda p: CASE WHEN p = ti THEN 1.0 ELSE 0.0 END)
         || list_transform(range(nr), lambda p: CASE WHEN p = ri THEN 1.0 ELSE 0.0 END) AS f
  FROM x1),
e AS (SELECT user_id, unnest(f) AS v, unnest(range(len(f))) AS pos FROM x),
s AS (SELECT pos, avg(v) AS m, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM e GROUP BY pos),
z AS (SELECT e.user_id,
             list(CASE WHEN s.sd > 0 THEN (e.v - s.m) / s.sd ELSE 0.0 END ORDER BY e.pos) AS scaled,
             list(CASE WHEN s.hi > s.lo THEN (e.v - s.lo) / (s.hi - s.lo) ELSE 0.5 END ORDER BY e.pos) AS mm
      FROM e JOIN s USING (pos) GROUP BY e.user_id)
SELECT x.user_id, CAST(si AS INTEGER) AS segment_index, CAST(ti AS INTEGER) AS tier_index,
       CAST(ri AS INTEGER) AS region_index, f AS features, z.scaled AS scaled_features, z.mm AS minmax_features
FROM x JOIN z USING (user_id)
"""
