"""MLlib feature building, models and evaluation.

Everything is an MLlib estimator or evaluator, so fitting and scoring are
distributed; only fitted models and metric scalars reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import (ClusteringEvaluator, MulticlassClassificationEvaluator,
                                   RegressionEvaluator)
from pyspark.ml.feature import (PCA, MinMaxScaler, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def index_and_encode(categorical: Sequence[str]) -> list:
    """Stages: ``<col>_indexed`` by descending frequency (ties alphabetical, null and
    unseen labels at the end) and ``<col>_encoded`` one-hots whose last index is all zeros."""
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_indexed", handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
    if stages:
        stages.append(OneHotEncoder(inputCols=[f"{c}_indexed" for c in categorical],
                                    outputCols=[f"{c}_encoded" for c in categorical], dropLast=True))
    return stages


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str],
                     output_col: str = "features", scale: bool = True) -> Pipeline:
    """Index, encode, assemble and (optionally) scale: ``features``, ``scaled_features``
    (centred, unit sample deviation) and ``minmax_features`` (0 to 1)."""
    stages = index_and_encode(categorical)
    stages.append(VectorAssembler(inputCols=[*numeric, *[f"{c}_encoded" for c in categorical]],
                                  outputCol=output_col, handleInvalid="skip"))
    if scale:
        stages.append(StandardScaler(inputCol=output_col, outputCol="scaled_features",
                                     withMean=True, withStd=True))
        stages.append(MinMaxScaler(inputCol=output_col, outputCol="minmax_features"))
    return Pipeline(stages=stages)


def as_arrays(df: DataFrame, *vector_cols: str) -> DataFrame:
    return df.withColumns({c: vector_to_array(c) for c in vector_cols})


CLASSIFIERS = {
    "random_forest": lambda p: RandomForestClassifier(numTrees=p.get("num_trees", 100),
                                                      maxDepth=p.get("max_depth", 5), seed=SEED),
    "logistic_regression": lambda p: LogisticRegression(maxIter=p.get("max_iter", 100),
                                                        regParam=p.get("reg_param", 0.0)),
    "gradient_boosting": lambda p: GBTClassifier(maxIter=p.get("max_iter", 100),
                                                 maxDepth=p.get("max_depth", 5), seed=SEED),
}
REGRESSORS = {
    "random_forest": lambda p: RandomForestRegressor(numTrees=p.get("num_trees", 100),
                                                     maxDepth=p.get("max_depth", 5), seed=SEED),
    "linear_regression": lambda p: LinearRegression(maxIter=p.get("max_iter", 100),
                                                    regParam=p.get("reg_param", 0.0)),
    "gradient_boosting": lambda p: GBTRegressor(maxIter=p.get("max_iter", 100),
                                                maxDepth=p.get("max_depth", 5), seed=SEED),
}
CLUSTERERS = {
    "kmeans": lambda p: KMeans(k=p.get("k", 3), maxIter=p.get("max_iter", 20), seed=SEED),
    "bisecting_kmeans": lambda p: BisectingKMeans(k=p.get("k", 3), maxIter=p.get("max_iter", 20),
                                                  seed=SEED),
}


def build_model(task: str, name: str, params: dict | None = None,
                features: str = "features", label: str = "label"):
    params = params or {}
    table = {"classification": CLASSIFIERS, "regression": REGRESSORS, "clustering": CLUSTERERS}[task]
    if name not in table:
        raise ValueError(f"unknown {task} model {name!r}")
    model = table[name](params).setFeaturesCol(features)
    if task != "clustering":
        model = model.setLabelCol(label)
    return model


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> dict[str, float]:
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction)
    return {m: ev.setMetricName(m).evaluate(scored)
            for m in ("accuracy", "f1", "weightedPrecision", "weightedRecall")}


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> dict[str, float]:
    ev = RegressionEvaluator(labelCol=label, predictionCol=prediction)
    return {m: ev.setMetricName(m).evaluate(scored) for m in ("rmse", "mae", "r2")}


def clustering_metrics(scored: DataFrame, features: str = "features",
                       prediction: str = "prediction") -> dict[str, float]:
    ev = ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                             distanceMeasure="squaredEuclidean", metricName="silhouette")
    return {"silhouette": ev.evaluate(scored)}


def pca(k: int = 10, input_col: str = "features", output_col: str = "pca_features") -> PCA:
    return PCA(k=k, inputCol=input_col, outputCol=output_col)


_METRICS = {"classification": classification_metrics, "regression": regression_metrics,
            "clustering": clustering_metrics}


def train_pipeline(df: DataFrame, path: str, task: str, model: str, numeric: Sequence[str],
                   categorical: Sequence[str] = (), label: str | None = None,
                   params: dict | None = None) -> dict[str, float]:
    """Fit a model with its feature stages, save both as one pipeline and return its metrics.

    Rows without the label or a numeric value are left out.  A fifth of the rows, picked
    by a hash of their features, is kept from the fit and measured; a clustering has no
    label and is fitted and measured on all rows.
    """
    rows = df.dropna(subset=[*numeric, *([label] if label else [])])
    train = test = rows
    if task != "clustering":
        rows = rows.withColumn("label", F.col(label).cast("double"))
        held_out = F.pmod(F.xxhash64(*numeric, *categorical), F.lit(5)) == 0
        train, test = rows.where(~held_out), rows.where(held_out)
    features = feature_pipeline(numeric, categorical, scale=False).getStages()
    fitted = Pipeline(stages=[*features, build_model(task, model, params)]).fit(train)
    fitted.write().overwrite().save(path)
    return _METRICS[task](fitted.transform(test))
