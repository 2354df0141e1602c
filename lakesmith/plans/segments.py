"""Aggregate, scale and cluster rows by one configuration."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators import ml
from lakesmith.operators.loads import latest_per_key
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

#: Customers by how lately, how often and for how much they ordered, up to the end of March 2026.
CUSTOMER_SEGMENTS = {
    "current": {"keys": ["order_id"], "newest_by": ["updated_at"]},
    "filter": "customer_id IS NOT NULL AND total_amount >= 0",
    "group_by": ["customer_id"],
    "aggregates": {
        "order_count": "count(*)",
        "total_amount": "CAST(sum(total_amount) AS DECIMAL(20,2))",
        "recency_days": "(unix_micros(TIMESTAMP '2026-03-31T00:00:00Z') - unix_micros(max(created_at))) / 86400000000D",
    },
    "features": {"recency": "recency_days", "frequency": "ln(1 + order_count)", "amount": "ln(1 + total_amount)"},
    "model": {"name": "kmeans", "params": {"k": 3, "max_iter": 20}},
}


def run_segments(rows: DataFrame, config: Mapping, run_dir: str) -> DataFrame:
    """Each group with its aggregates and ``segment``, as written to ``run_dir/segments``.

    Features are divided by their sample deviations.  The fitted ``model`` and its
    ``metrics`` lie beside the segments; with fewer than two segments there are none
    to compare.
    """
    spark = rows.sparkSession
    current = latest_per_key(rows, config["current"]["keys"], config["current"]["newest_by"]).where(config["filter"])
    groups = current.groupBy(*config["group_by"]).agg(*[F.expr(e).alias(name) for name, e in config["aggregates"].items()])
    path = os.path.join(run_dir, "groups")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    columns = [*groups.columns, F.lit(None).cast("int").alias("segment")]
    if groups.isEmpty():
        return groups.select(*columns)
    features = config["features"]
    prepared = groups.select("*", *[F.expr(e).cast("double").alias(f"feature_{name}") for name, e in features.items()]).persist()
    try:
        fitted = Pipeline(stages=[
            VectorAssembler(inputCols=[f"feature_{name}" for name in features], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
            ml.build_model("clustering", config["model"]["name"], config["model"]["params"])]).fit(prepared)
        fitted.write().save(os.path.join(run_dir, "model"))
        scored = fitted.transform(prepared)
        segments = os.path.join(run_dir, "segments")
        scored.select(*groups.columns, F.col("prediction").cast("int").alias("segment")).write.parquet(segments)
        found = scored.select("prediction").distinct().count()
        metrics = ml.clustering_metrics(scored) if found > 1 else {}
        (spark.createDataFrame(list(metrics.items()), "metric string, value double").coalesce(1)
         .write.json(os.path.join(run_dir, "metrics")))
    finally:
        prepared.unpersist()
    return spark.read.parquet(segments)


def customer_order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in three segments by their current orders."""
    return run_segments(read_table(spark, data_dir, "order_rows"), CUSTOMER_SEGMENTS, new_run_dir(spark, "customer_order_segments"))
