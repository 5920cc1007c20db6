"""Spark session settings and the shared scratch folder.

Jobs that must cut lineage or stage intermediate results write under the
folder the cluster names in ``spark.checkpoint.dir``. A local session without
that setting gets a fresh folder of its own; a cluster session must set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "fxmart", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged intermediate results."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="fxmart-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder path under the scratch root (not created yet)."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
