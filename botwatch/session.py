"""Session settings and the shared working folder.

Jobs that write intermediate tables, streaming checkpoints, logs, artifacts or
models put them under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster). Each run takes a fresh sub-folder so
reruns and retries never collide.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed multi-pass frames are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-title stream state lives off-heap in RocksDB, so a long-lived page population does not
    # pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running jobs that write")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``.

    When a local session names no checkpoint folder, a fresh temporary folder is
    created and set as the checkpoint folder first. On a cluster, executors would
    not see it, so ``spark.checkpoint.dir`` must name shared storage.
    """
    if not _has_checkpoint(spark):
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        fallback = tempfile.mkdtemp(prefix="botwatch-")
        log.warning("spark.checkpoint.dir is not set; using %s", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and cut its lineage.

    Used where one derived table (a split, windowed intervals) feeds several
    passes: sizing a filter, building it and probing it would otherwise each
    recompute the shuffles behind it. The checkpoint survives executor loss.
    """
    spark = df.sparkSession
    if not _has_checkpoint(spark):
        work_dir(spark, "checkpoint")
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new working folder and read it back from there.

    Unlike a frame of ``materialize``, each later pass reads only the columns and rows that it needs. The folder stays.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "botwatch") -> SparkSession:
    """A session with adaptive execution and Arrow on, the UI off, UTC time zone."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC"))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _has_checkpoint(spark: SparkSession) -> bool:
    try:
        checkpoint_root(spark)
        return True
    except ValueError:
        return False
