"""Session helpers: a local session for trying things out, and the work folder.

Jobs that write (alert folders, archives, stream checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster.  A local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "tapewatch") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, set locally when unset.

    Only a local-mode session may fall back to a fresh local folder; a
    cluster session without the setting is an error, because executors on
    other machines could not see a local path.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder for this cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tapewatch-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"

