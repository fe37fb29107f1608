"""Spark session settings and the shared storage locations jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and Arrow for the few pandas paths.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# The subset a job applies to a session it did not create: planning settings
# only, nothing that changes results or other writers.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.headroom.outputDir"


def build_session(master: str | None = None, app_name: str = "headroom", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew splitting on an existing session."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change at runtime
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Root folder for stored results.

    Taken from ``spark.headroom.outputDir``; otherwise a ``headroom`` folder
    inside the cluster's shared checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"Set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for stored results"
        )
    return base.rstrip("/") + "/headroom"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext uses the configured shared checkpoint folder."""
    path = checkpoint_dir(spark)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path
