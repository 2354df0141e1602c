"""Session settings and the shared work folder.

Jobs that cut lineage or land intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private folder of its own (tests and laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON payloads with a repeated key keep the last value instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "lakesmith",
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    Serializer settings can only be given here, before the context starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private folder is created and registered;
    on a cluster an unset folder is an error, because a machine-local path is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return _strip_uuid_leaf(current)
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lakesmith-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def _strip_uuid_leaf(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; jobs share its parent.
    head, leaf = os.path.split(path.rstrip("/"))
    try:
        uuid.UUID(leaf)
        return head
    except ValueError:
        return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 ** 2) -> dict:
    """Settings that keep shuffle and scan partitions near ``partition_bytes`` for an input
    of ``input_bytes`` on ``total_cores`` cores (at least two tasks per core), with
    adaptive execution free to coalesce small partitions and split skewed ones."""
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
