"""Session, checkpoint and workspace helpers.

Jobs cut long lineages with reliable checkpoints or written tables in the
shared folder named by ``spark.checkpoint.dir``. A local session without that
setting gets a private temporary folder; a cluster session must set it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "vinsift.workspace"

# Private checkpoint folders of local sessions without spark.checkpoint.dir, per application.
_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  driver_memory: str = "8g", app: str = "vinsift") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if needed.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without the setting falls back to a fresh temporary folder, since a
    machine-local folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = _LOCAL_FALLBACK.get(sc.applicationId)
        if root is None:
            root = _LOCAL_FALLBACK[sc.applicationId] = tempfile.mkdtemp(prefix="vinsift-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs: ``vinsift.workspace`` or one beside the checkpoints."""
    base = _conf(spark, WORKSPACE_CONF)
    if not base:
        base = checkpoint_root(spark).rstrip("/") + "/vinsift-workspace"
    return "/".join([base.rstrip("/"), *parts])


def input_workspace(spark: SparkSession, input_dir: str, *parts: str) -> str:
    """A workspace folder that is stable for one input folder within a session.

    Jobs that publish a model and jobs that use it share this folder, so a
    scoring job finds the model a training job published from the same input.
    """
    name = input_dir if "://" in input_dir else os.path.abspath(input_dir)
    tag = hashlib.sha1(name.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, f"in-{tag}", *parts)


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused output folder for one run of a job."""
    return workspace(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
