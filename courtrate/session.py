"""Session settings and shared storage locations.

Jobs never change session options themselves; ``build_session`` is the
recommended way to start a session for them, and the location helpers read
where the cluster keeps shared state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# timestamps are read and windowed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "courtrate", conf: dict | None = None) -> SparkSession:
    """Create or return a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent (a bare local session) a folder inside the
    session's warehouse is used and registered, so reliable checkpoints still
    land on shared storage rather than on one machine's temporary disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(warehouse_root(spark), "_checkpoints")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder for file outputs (exports) inside the session's warehouse."""
    return _join(warehouse_root(spark), *parts)


def state_path(spark: SparkSession, *parts: str) -> str:
    """A folder for job state (stream checkpoints, stage markers) under the checkpoint root."""
    return _join(checkpoint_root(spark), *parts)


def stream_path(spark: SparkSession, *parts: str) -> str:
    """Progress of a streaming job, kept in the warehouse beside the tables it writes.

    Stream progress and the tables it describes must live and die together: a
    checkpoint that outlived its tables would resume and write nothing.
    """
    return output_path(spark, "_streams", *parts)


def source_tag(path: str) -> str:
    """Short stable tag of an input location, used to keep state of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]
