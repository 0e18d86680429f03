"""Session helpers: a configured local session and the shared work folder of a job.

Jobs that write tables (ingest, keyed-table commits, stream checkpoints) put them under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, which every executor can
reach. A session without one gets a private temporary folder only when it runs in local
mode; on a cluster the setting is required, because a machine-local folder would not be
visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ridelake") -> SparkSession:
    """A local session with the settings the library is tested with."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private temporary one in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a folder shared by "
            "all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def unique_name(prefix: str) -> str:
    """A session-unique identifier for temporary views and query names of one job run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


_work_dirs: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job.

    Nothing is created here; the first Spark write into the path creates it.
    """
    path = f"{checkpoint_root(spark)}/ridelake-work/{name}-{uuid.uuid4().hex}"
    _work_dirs.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process got from ``new_work_dir``; any other path raises ``ValueError``."""
    if path not in _work_dirs:
        raise ValueError(f"not a work folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _work_dirs.discard(path)
