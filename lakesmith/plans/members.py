"""Legislator records through raw, clean and aggregated lake zones.

Cleaning scores completeness on the raw values, then fills the full name
from its parts, maps gender codes to long forms and defaults the party.
The three summaries group the clean rows by state, party and gender.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators import quality
from lakesmith.operators.sinks import write_files, write_report_rows
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

EXTRACT_DATE = dt.date(2026, 3, 31)
REQUIRED_COLUMNS = ["id", "name", "gender", "state", "party"]
# Gender codes mapped (case-sensitively) to long forms; anything else is 'Unknown'.
MALE_CODES = ["M", "Male"]
FEMALE_CODES = ["F", "Female"]


def gender_clean(col) -> F.Column:
    g = F.col(col) if isinstance(col, str) else col
    return (F.when(g.isin(*MALE_CODES), "Male").when(g.isin(*FEMALE_CODES), "Female")
            .otherwise("Unknown"))


def full_name(name="name", first="first_name", last="last_name") -> F.Column:
    n, f, la = F.col(name), F.col(first), F.col(last)
    joined = F.when(f.isNull() & la.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", f, la))
    return F.coalesce(n, joined)


def clean_members(raw: DataFrame, extract_date: dt.date = EXTRACT_DATE) -> DataFrame:
    """One clean row per raw row: score first, then fill and map."""
    return raw.select(
        "id",
        full_name().alias("full_name"),
        gender_clean("gender").alias("gender_clean"),
        F.coalesce(F.col("party"), F.lit("Unknown")).alias("party_clean"),
        "state", "in_office",
        quality.completeness_score("name", "state", "party").alias("data_quality_score"),
        F.lit(extract_date).alias("extract_date"),
    )


def _gender_counts():
    return [F.count_if(F.col("gender_clean") == "Male").alias("male_count"),
            F.count_if(F.col("gender_clean") == "Female").alias("female_count"),
            F.count_if(F.col("in_office")).alias("active_count")]


def _pcts(total: str):
    return [(F.lit(100.0) * F.col("male_count") / F.col(total)).alias("male_percentage"),
            (F.lit(100.0) * F.col("female_count") / F.col(total)).alias("female_percentage")]


def by_state(clean: DataFrame) -> DataFrame:
    """Per state: legislators, distinct parties, men, women, in office, percentages."""
    agg = clean.groupBy("state", "extract_date").agg(
        F.count(F.lit(1)).alias("total_legislators"),
        F.count_distinct("party_clean").alias("parties_represented"), *_gender_counts())
    return agg.select("state", "extract_date", "total_legislators", "parties_represented",
                      "male_count", "female_count", "active_count", *_pcts("total_legislators"))


def by_party(clean: DataFrame) -> DataFrame:
    """Per party: legislators, distinct states, men, women, in office, percentages."""
    agg = clean.groupBy(F.col("party_clean").alias("party"), "extract_date").agg(
        F.count(F.lit(1)).alias("total_legislators"),
        F.count_distinct("state").alias("states_represented"), *_gender_counts())
    return agg.select("party", "extract_date", "total_legislators", "states_represented",
                      "male_count", "female_count", "active_count", *_pcts("total_legislators"))


def by_gender(clean: DataFrame) -> DataFrame:
    """Per clean gender: legislators, distinct states and parties."""
    return (clean.groupBy(F.col("gender_clean").alias("gender"), "extract_date")
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_distinct("state").alias("states_represented"),
                 F.count_distinct("party_clean").alias("parties_represented")))


SUMMARIES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "legislators_by_state": by_state,
    "legislators_by_party": by_party,
    "legislators_by_gender": by_gender,
}


def add_lineage(df: DataFrame, source_name: str, run_time: dt.datetime,
                extract_date: dt.date) -> DataFrame:
    return df.withColumns({"source_name": F.lit(source_name),
                           "extract_timestamp": F.lit(run_time),
                           "extract_date": F.lit(extract_date)})


def run_lake_zones(sources: Mapping[str, DataFrame], root: str,
                   extract_date: dt.date = EXTRACT_DATE,
                   run_time: dt.datetime | None = None) -> dict:
    """Raw -> clean -> aggregated for each member source.

    Each source is gated (empty input or a missing required column stops that
    source only), landed in the raw zone with lineage, profiled for nulls into
    a history table, cleaned into the clean zone and summarised into the
    aggregated zone, under the source's name; a rerun replaces its own date only.
    Every written table's row count is appended to a report.
    Returns ``{source: {"status": ..., "clean_path": ...}}``.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    own_date = F.col("extract_date") == F.lit(extract_date)

    def replace_date(df: DataFrame, path: str) -> int:
        """Write the run's date, leave the others, and count its rows."""
        write_files(df, path, partition_by=["extract_date"], options={"partitionOverwriteMode": "dynamic"})
        return df.sparkSession.read.parquet(path).where(own_date).count()

    results: dict = {}
    for name, raw in sources.items():
        try:
            gate = quality.table_gate(raw, REQUIRED_COLUMNS)
            if not quality.gate_passed(gate):
                results[name] = {"status": "failed_gate"}
                continue
            counts = {}
            raw_path = os.path.join(root, "raw", name)
            counts[f"raw_{name}"] = replace_date(add_lineage(raw, name, run_time, extract_date), raw_path)
            landed = raw.sparkSession.read.parquet(raw_path).where(own_date).select(*raw.columns)
            profile = quality.null_profile(landed, name).withColumn("report_time", F.lit(run_time))
            write_report_rows(profile, os.path.join(root, "reports", "quality_history"))
            clean = clean_members(landed, extract_date)
            clean_path = os.path.join(root, "clean", name)
            counts[f"clean_{name}"] = replace_date(clean, clean_path)
            clean_back = raw.sparkSession.read.parquet(clean_path).where(own_date)
            for table, build in SUMMARIES.items():
                counts[f"agg_{table}"] = replace_date(build(clean_back), os.path.join(root, "aggregated", name, table))
            summary = raw.sparkSession.createDataFrame(
                [(t, n, "success" if n else "empty", run_time) for t, n in counts.items()],
                "table_name string, row_count bigint, status string, report_time timestamp")
            write_report_rows(summary, os.path.join(root, "reports", "output_summary"))
            results[name] = {"status": "success", "clean_path": clean_path, "counts": counts}
        except Exception as exc:  # one failing source does not stop the others
            results[name] = {"status": "error", "error": f"{type(exc).__name__}: {exc}"}
    return results


# Queries over member_rows -------------------------------------------------

def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_rows")


def member_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member id (rows sharing an id are copies)."""
    return _members(spark, data_dir).dropDuplicates(["id"])


def member_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every raw member column, appended to a history table."""
    profile = quality.null_profile(_members(spark, data_dir), "member_rows")
    history = os.path.join(new_run_dir(spark, "member_null_profile"), "quality_history")
    write_report_rows(profile.withColumn("report_time", F.current_timestamp()), history)
    return spark.read.parquet(history).drop("report_time")


def member_table_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate rows for the required member columns and the table as a whole."""
    return quality.table_gate(_members(spark, data_dir), REQUIRED_COLUMNS)


def member_lake_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three zones for member_rows and return the clean zone as written."""
    root = new_run_dir(spark, "member_lake_zones")
    result = run_lake_zones({"members": _members(spark, data_dir)}, root)["members"]
    if result["status"] != "success":
        raise RuntimeError(f"member zones failed: {result}")
    return spark.read.parquet(result["clean_path"]).select(
        "id", "full_name", "gender_clean", "party_clean", "state", "in_office",
        "data_quality_score", F.col("extract_date").cast("date").alias("extract_date"))


def members_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_state(clean_members(_members(spark, data_dir)))


def members_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_party(clean_members(_members(spark, data_dir)))


def members_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_gender(clean_members(_members(spark, data_dir)))


# Expected results, stated as DuckDB SQL over the same tables.
_CLEAN_MEMBERS_SQL = """
SELECT id, state, in_office,
       CASE WHEN gender IN ('M','Male') THEN 'Male' WHEN gender IN ('F','Female') THEN 'Female'
            ELSE 'Unknown' END AS gender_clean,
       coalesce(party, 'Unknown') AS party_clean
FROM member_rows
"""

MEMBERS_BY_STATE_SQL = f"""
WITH c AS ({_CLEAN_MEMBERS_SQL})
SELECT state, DATE '2026-03-31' AS extract_date, count(*) AS total_legislators,
       count(DISTINCT party_clean) AS parties_represented,
       count(*) FILTER (WHERE gender_clean = 'Male') AS male_count,
       count(*) FILTER (WHERE gender_clean = 'Female') AS female_count,
       count(*) FILTER (WHERE in_office) AS active_count,
       100.0 * count(*) FILTER (WHERE gender_clean = 'Male') / count(*) AS male_percentage,
       100.0 * count(*) FILTER (WHERE gender_clean = 'Female') / count(*) AS female_percentage
FROM c GROUP BY state
"""

MEMBERS_BY_PARTY_SQL = f"""
WITH c AS ({_CLEAN_MEMBERS_SQL})
SELECT party_clean AS party, DATE '2026-03-31' AS extract_date, count(*) AS total_legislators,
       count(DISTINCT state) AS states_represented,
       count(*) FILTER (WHERE gender_clean = 'Male') AS male_count,
       count(*) FILTER (WHERE gender_clean = 'Female') AS female_count,
       count(*) FILTER (WHERE in_office) AS active_count,
       100.0 * count(*) FILTER (WHERE gender_clean = 'Male') / count(*) AS male_percentage,
       100.0 * count(*) FILTER (WHERE gender_clean = 'Female') / count(*) AS female_percentage
FROM c GROUP BY party_clean
"""

MEMBERS_BY_GENDER_SQL = f"""
WITH c AS ({_CLEAN_MEMBERS_SQL})
SELECT gender_clean AS gender, DATE '2026-03-31' AS extract_date, count(*) AS total_count,
       count(DISTINCT state) AS states_represented,
       count(DISTINCT party_clean) AS parties_represented
FROM c GROUP BY gender_clean
"""

MEMBER_DEDUPE_SQL = "SELECT DISTINCT ON (id) * FROM member_rows"

MEMBER_LAKE_ZONES_SQL = """
SELECT id,
       coalesce(name, CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
                           ELSE concat_ws(' ', first_name, last_name) END) AS full_name,
       CASE WHEN gender IN ('M','Male') THEN 'Male' WHEN gender IN ('F','Female') THEN 'Female'
            ELSE 'Unknown' END AS gender_clean,
       coalesce(party, 'Unknown') AS party_clean, state, in_office,
       CASE WHEN name IS NOT NULL AND state IS NOT NULL AND party IS NOT NULL THEN 100
            WHEN name IS NOT NULL AND state IS NOT NULL THEN 80
            WHEN name IS NOT NULL THEN 60 ELSE 40 END AS data_quality_score,
       DATE '2026-03-31' AS extract_date
FROM member_rows
"""

MEMBER_NULL_PROFILE_SQL = """
SELECT 'member_rows' AS source_name, column_name, total_rows, null_count,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * null_count / total_rows END AS null_pct
FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE first_name IS NULL) AS first_name,
         count(*) FILTER (WHERE last_name IS NULL) AS last_name,
         count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE type IS NULL) AS type,
         count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE party IS NULL) AS party,
         count(*) FILTER (WHERE in_office IS NULL) AS in_office,
         count(*) FILTER (WHERE birthday IS NULL) AS birthday, count(*) FILTER (WHERE url IS NULL) AS url,
         count(*) FILTER (WHERE social_handle IS NULL) AS social_handle,
         count(*) FILTER (WHERE district IS NULL) AS district,
         count(*) FILTER (WHERE term_start IS NULL) AS term_start
  FROM member_rows
) UNPIVOT (null_count FOR column_name IN (id, name, first_name, last_name, gender, type, state,
          party, in_office, birthday, url, social_handle, district, term_start))
"""

MEMBER_TABLE_GATE_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name,
  count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE state IS NULL) AS state,
  count(*) FILTER (WHERE party IS NULL) AS party FROM member_rows),
u AS (SELECT column_name, null_count FROM t
      UNPIVOT (null_count FOR column_name IN (id, name, gender, state, party)))
SELECT column_name, true AS present, null_count,
       CASE WHEN null_count > 0 THEN 'WARN' ELSE 'OK' END AS severity FROM u
UNION ALL
SELECT '*', true, NULL, CASE WHEN n = 0 THEN 'FAIL' ELSE 'OK' END FROM t
"""
