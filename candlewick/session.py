"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app: str = "candlewick",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Times are UTC wall times, adaptive execution re-plans joins and partition
    counts at run time, and the UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made active on the context.

    ``spark.checkpoint.dir`` is used when set. Only on a local master without
    it is a new temporary folder made; on a cluster the setting must exist,
    because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="candlewick-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
