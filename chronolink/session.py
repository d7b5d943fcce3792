"""Session and working-folder helpers.

Jobs that must cut lineage or stage files use the shared folder named by the
session's ``spark.checkpoint.dir``; on a cluster that setting points at
storage every executor can reach.  Only when it is unset (a local session, as
in tests) is a fresh local folder made and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app: str = "chronolink", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution
    with skew-join splitting, and no web UI.

    Several stages are CPU-heavy per row while their shuffle input is small in
    bytes (pairs of ids joined to term sets, pages joined to their texts), so
    adaptive coalescing may merge partitions down to 64 KB instead of the
    default 1 MB; large shuffles still coalesce to the advisory 64 MB.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, parts: int) -> Iterator[None]:
    """Shuffles planned inside have ``parts`` partitions; the session's setting is put back afterwards."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; registers a fresh local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronolink-ckpt-"))
    return sc.getCheckpointDir()


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
