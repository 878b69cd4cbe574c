"""Session construction and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Where a local session without spark.checkpoint.dir keeps its work folder.
LOCAL_ROOT_KEY = "concord.local.work.dir"


def build_session(master: str | None = None, app_name: str = "concord",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps in the tables carry no zone, so the session zone is pinned to
    UTC; adaptive execution is on so skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Output folders, saved models and streaming progress live below it so
    every executor sees them and they survive lost executors.  When the
    setting is absent on a local session a fresh folder is made and set; on
    a cluster an absent setting is an error, as a machine-local folder would
    not be visible to the other machines.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="concord-")
    spark.conf.set(LOCAL_ROOT_KEY, root)
    return root


def work_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder below the checkpoint root; ``fresh`` adds a unique leaf."""
    path = "/".join([checkpoint_root(spark), "concord", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a reliable target."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The default output folder of ``job`` run over ``tables_dir``.

    Keyed by a digest of the input folder so runs over different tables
    never write into each other's outputs.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_folder(spark, "outputs", job, digest)
