"""Session settings the library relies on, and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: zone-less UTC arithmetic, ANSI errors on bad
# casts, adaptive execution for skewed keys and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.redaction.string.regex": "(?i)secret|password|token",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "ledgerloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job depends on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.adaptive.enabled",
                "spark.sql.redaction.string.regex"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local-mode session without
    it (a laptop or a test) gets a fresh folder of its own, which is also
    registered as the session's checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile
    base = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint directory."""
    return os.path.join(shared_base(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def reuse(df):
    """Materialise a DataFrame that several actions will read, cutting its lineage.

    The rows are written once to the shared checkpoint folder, so later
    reads (and recovery after a lost executor) start from that copy instead
    of recomputing the plan.
    """
    shared_base(df.sparkSession)
    return df.checkpoint(eager=True)
