"""Session settings and the shared work folder.

Every job in this package works in UTC: dates of sale, window bounds and
stored alert times are all UTC wall-clock values.  ``use_utc`` pins the
session zone so that date and timestamp functions agree with that.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

SPLIT_SIZE = "32m"


def build_session(app_name: str = "shelfcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partition counts, join
    strategies and skewed partitions are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all stored times are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_split_session(spark: SparkSession) -> SparkSession:
    """A session of its own in UTC that reads files in small splits, for work on text.

    Text packs well, and what a task sorts or sums before a shuffle is held in
    memory, so a split of the usual size would take a lot of it.  The caller's
    settings stay as they are.
    """
    session = spark.newSession()
    use_utc(session)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_SIZE)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this must be the folder named by ``spark.checkpoint.dir``
    (shared storage every executor can reach).  Only a local-mode session
    without that setting gets a private folder of its own, which is then
    recorded as the session's checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir points at a per-application sub-folder; its parent is the shared one.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on a cluster")
    local_dir = tempfile.mkdtemp(prefix="shelfcast-")
    sc.setCheckpointDir(local_dir)
    return local_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def new_run_id() -> str:
    """Sortable run identifier: UTC time to the microsecond plus a random tail."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"
