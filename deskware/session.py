"""Session settings and the shared scratch location of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where the library records the folder it chose when the cluster names none.
CHOSEN_ROOT_CONF = "deskware.checkpoint.root"


def build_session(master: str | None = None, app_name: str = "deskware", **conf) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and partition counts from real sizes
    and splits skewed join partitions; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cores(spark: SparkSession) -> int:
    """Task slots of the cluster, or the shuffle partition count when that is not visible."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:  # sessions without a local context (remote clients)
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def require_shared(master: str, folder: str) -> None:
    """Stop when several machines would each write to a disk of their own.

    Spark's default warehouse folder is a ``file:`` path, which only one
    machine sees.  A path without a scheme is taken for one too.
    """
    one_machine = master.startswith("local") and not master.startswith("local-cluster")
    if not one_machine and folder.partition(":")[0] in ("file", folder):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share; {folder} is on one machine")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent the folder defaults to a subfolder of the
    session's warehouse directory, which is shared storage on a cluster; the
    choice is recorded for the session and given to the context, so lineage
    cuts and scratch tables use the same place.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHOSEN_ROOT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        require_shared(spark.sparkContext.master, warehouse)
        root = f"{warehouse}/_deskware_checkpoints"
        spark.conf.set(CHOSEN_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
