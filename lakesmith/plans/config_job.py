"""Config-driven batch job: read, check, transform, aggregate, write and train.

A config names its sources and, per source, the quality checks, the
transformation steps, the output and a model to train on that output.  A
source may also be the output of an earlier one.  Steps run in a fixed order:
null handling, de-duplication, casts, string rules, timestamp renderings,
derived columns, windows, aggregation, conditional columns and finally the
filter, so the filter acts on aggregated rows (like SQL ``HAVING``).
Unknown step names, functions and operators are rejected up front.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions import strings
from lakesmith.operators import aggregates, cleaning, ml, quality, windows
from lakesmith.operators.sinks import write_files
from lakesmith.session import new_run_dir
from lakesmith.sources.files import read_files
from lakesmith.sources.tables import table_path

_STEPS = ("null_handling", "duplicate_handling", "type_conversions", "string_transformations",
          "timestamp_columns", "derived_columns", "window_functions", "aggregations",
          "conditional_logic", "filter_conditions")
_STRING_RULES = {"trim": strings.trim_spaces, "uppercase": F.upper, "lowercase": F.lower,
                 "remove_special_chars": strings.remove_special}


def read_source(spark: SparkSession, source: Mapping) -> DataFrame:
    """Read one configured source: ``{path, format='parquet', options, schema, infer_schema}``."""
    return read_files(spark, source["path"], source.get("format", "parquet"), source.get("options"),
                      source.get("schema"), infer_csv_types=source.get("infer_schema", False))


def transform(df: DataFrame, steps: Mapping) -> DataFrame:
    """Apply the configured steps in the fixed order."""
    unknown = set(steps) - set(_STEPS)
    if unknown:
        raise ValueError(f"unknown transformation steps {sorted(unknown)}")
    nulls = steps.get("null_handling", {})
    for column, rule in nulls.items():
        action = rule["action"] if isinstance(rule, Mapping) else rule
        if action == "drop":
            df = cleaning.filter_not_null(df, [column])
        elif action == "fill_default":
            rule = rule if isinstance(rule, Mapping) else {}
            if "value" not in rule and dict(df.dtypes)[column] != "string":
                raise ValueError(f"fill_default on non-string column {column!r} needs a value")
            df = cleaning.fill_constant(df, {column: rule.get("value", "")})
        elif action == "fill_mean":
            df = cleaning.fill_mean(df, [column])
        else:
            raise ValueError(f"unknown null action {action!r}")
    dup = steps.get("duplicate_handling")
    if dup:
        if dup.get("strategy", "remove") != "remove":
            raise ValueError("only the 'remove' duplicate strategy exists")
        df = cleaning.dedupe_keys(df, dup.get("key_columns"))
    if steps.get("type_conversions"):
        df = cleaning.cast_columns(df, steps["type_conversions"])
    for column, rules in steps.get("string_transformations", {}).items():
        expr = F.col(column)
        for r in ("trim", "uppercase", "lowercase", "remove_special_chars"):
            if r in rules:
                expr = _STRING_RULES[r](expr)
        unknown = set(rules) - set(_STRING_RULES)
        if unknown:
            raise ValueError(f"unknown string rules {sorted(unknown)}")
        df = df.withColumn(column, expr)
    for name, spec in steps.get("timestamp_columns", {}).items():
        df = df.withColumn(name, F.date_format(F.col(spec["column"]), spec["format"]))
    for name, sql in steps.get("derived_columns", {}).items():
        df = df.withColumn(name, F.expr(sql))
    for name, spec in steps.get("window_functions", {}).items():
        df = windows.window_function(df, name, spec["function"], spec.get("partition_by", []),
                                     spec.get("order_by", []), spec.get("column"),
                                     spec.get("offset", 1))
    agg = steps.get("aggregations")
    if agg:
        df = aggregates.group_aggregate(df, agg.get("group_by", []), agg.get("aggregations", {}))
    for name, spec in steps.get("conditional_logic", {}).items():
        expr = F.when(F.col(spec["column"]) == F.lit(spec["value"]), F.lit(spec["then_value"]))
        for extra in spec.get("additional_conditions", []):
            expr = expr.when(F.col(extra["column"]) == F.lit(extra["value"]), F.lit(extra["then_value"]))
        df = df.withColumn(name, expr.otherwise(F.lit(spec.get("else_value"))))
    if steps.get("filter_conditions"):
        df = cleaning.filter_conditions(df, steps["filter_conditions"])
    return df


def run_job(spark: SparkSession, config: Mapping, run_dir: str) -> dict[str, str]:
    """Run every source of the config; returns ``{source: written output path}``.

    Each source writes to its own output folder; its quality report, its model
    and the model's metrics are saved beside it.
    """
    written, outputs = {}, {}
    for name, source in config["data_sources"].items():
        df = read_source(spark, outputs[source["output"]] if "output" in source else source)
        checks = config.get("data_quality", {}).get(name)
        if checks:
            report = quality.quality_suite(
                df, null_columns=checks.get("null_columns"),
                max_null_percentage=checks.get("max_null_percentage", 10),
                duplicate_keys=checks.get("duplicate_keys"),
                max_duplicate_percentage=checks.get("max_duplicate_percentage", 5),
                ranges=checks.get("ranges", ()), patterns=checks.get("patterns", ()))
            report.coalesce(1).write.mode("overwrite").json(os.path.join(run_dir, "reports", name))
        out = transform(df, config.get("transformations", {}).get(name, {}))
        spec = config.get("outputs", {}).get(name, {})
        path = os.path.join(run_dir, "outputs", name)
        write_files(out, path, fmt=spec.get("format", "parquet"), mode=spec.get("mode", "overwrite"),
                    partition_by=spec.get("partition_by", ()))
        written[name] = path
        outputs[name] = {"path": path, "format": spec.get("format", "parquet"), "infer_schema": True}
        model = config.get("models", {}).get(name)
        if model:
            metrics = ml.train_pipeline(read_source(spark, outputs[name]),
                                        os.path.join(run_dir, "models", name), **model)
            (spark.createDataFrame(list(metrics.items()), "metric string, value double").coalesce(1)
             .write.mode("overwrite").json(os.path.join(run_dir, "model_metrics", name)))
    return written


def example_config(data_dir: str) -> dict:
    """The order and profile job: order status summary, cleaned profiles with a model of
    who is premium, and the size and spending of each segment."""
    return {
        "data_sources": {
            "orders": {"path": table_path(data_dir, "order_rows"), "format": "parquet"},
            "profiles": {"path": table_path(data_dir, "user_profiles"), "format": "parquet"},
            "segments": {"output": "profiles"},
            "segment_report": {"output": "segments"},
        },
        "data_quality": {
            "orders": {"duplicate_keys": ["order_id", "updated_at"],
                       "ranges": [{"column": "total_amount", "min_value": 0, "max_value": 10000}],
                       "patterns": [{"column": "status", "pattern": "^[a-z]+$"}]},
            "profiles": {"duplicate_keys": ["user_id"]},
        },
        "transformations": {
            "orders": {
                "null_handling": {"order_id": "drop", "status": {"action": "fill_default",
                                                                 "value": "unknown"}},
                "duplicate_handling": {"strategy": "remove", "key_columns": ["order_id", "updated_at"]},
                "type_conversions": {"total_amount": "double"},
                "string_transformations": {"status": ["trim", "lowercase"]},
                "timestamp_columns": {"order_month": {"column": "order_date", "format": "yyyy-MM"}},
                "derived_columns": {"is_large": "total_amount > 200"},
                "aggregations": {"group_by": ["status", "order_month"],
                                 "aggregations": {"total_amount": ["count", "sum", "avg", "min",
                                                                   "max", "stddev"]}},
                "conditional_logic": {"status_group": {
                    "column": "status", "value": "completed", "then_value": "closed",
                    "additional_conditions": [{"column": "status", "value": "cancelled",
                                               "then_value": "closed"}],
                    "else_value": "open"}},
                "filter_conditions": [{"column": "total_amount_count", "operator": "greater_than",
                                       "value": 0}],
            },
            "profiles": {
                "null_handling": {"total_spent": "fill_mean", "purchase_count": "fill_mean",
                                  "segment": {"action": "fill_default", "value": "unknown"}},
                "string_transformations": {"segment": ["trim", "lowercase"]},
                "window_functions": {"spend_rank": {"function": "rank", "partition_by": ["segment"],
                                                    "order_by": ["total_spent"]}},
            },
            "segments": {"aggregations": {"group_by": ["segment"],
                                          "aggregations": {"user_id": ["count"], "total_spent": ["avg"]}}},
            "segment_report": {"derived_columns": {"total_spent_avg": "round(total_spent_avg, 2)"}},
        },
        "outputs": {"orders": {"format": "parquet"},
                    "profiles": {"format": "orc", "partition_by": ["segment"]},
                    "segments": {"format": "json"},
                    "segment_report": {"format": "csv"}},
        "models": {"profiles": {"task": "classification", "model": "logistic_regression",
                                "numeric": ["total_spent", "purchase_count"],
                                "categorical": ["segment", "tier", "region"], "label": "is_premium"}},
    }


def config_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example config and return the order summary it wrote."""
    run = new_run_dir(spark, "config_batch_job")
    config = example_config(data_dir)
    written = run_job(spark, config, run)
    return spark.read.parquet(written["orders"])
