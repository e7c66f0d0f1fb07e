"""Session helpers: a tuned local session, the UTC clock and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

#: Every day and hour in this library is a UTC calendar day or hour.
ZONE = "UTC"
#: Session setting that keeps the work folder of a local session without ``spark.checkpoint.dir``.
WORK = "shoplens.work.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens", local_memory: str = "16g"
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so that one shuffle partition holds roughly 128-256 MB; AQE then
    coalesces small partitions and splits skewed ones at run time. In local
    mode the driver is the only executor, so it gets ``local_memory``.
    """
    builder = SparkSession.builder.master(master)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
    spark = (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", ZONE)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC and let JSON objects repeat a key (the last one wins)."""
    spark.conf.set("spark.sql.session.timeZone", ZONE)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs and stream checkpoints under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when a local session names none, as in tests, a fresh
    temporary folder is made and used from then on; on a cluster, where each
    machine would see its own, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set(WORK, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    if "://" not in root and not root.startswith("/"):
        root = os.path.abspath(root)
    return root.rstrip("/") + "/" + name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's reliable checkpoint folder, set from ``work_dir`` when the session names none."""
    work_dir(spark, "checkpoints")
    return spark.sparkContext.getCheckpointDir()


def input_tag(root: str) -> str:
    """A folder-name-safe tag of an input folder, so outputs of different inputs never mix."""
    name = re.sub(r"[^A-Za-z0-9._-]+", "_", root.rstrip("/").split("/")[-1]) or "input"
    return f"{name}-{hashlib.sha1(root.encode()).hexdigest()[:10]}"
