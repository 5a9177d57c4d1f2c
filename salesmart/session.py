"""Session-level helpers: where shared scratch data lives.

Jobs that cut lineage or keep state between runs write under the session's
``spark.checkpoint.dir``, the shared folder the cluster names for that.  A
session without it gets a private temporary folder only when Spark runs in
local mode, as in tests; on a cluster a missing setting is an error, since a
machine-local folder would not be seen by other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local runs if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of feed data.

    Shuffle partitions are chosen so each holds about ``target_partition_bytes``
    (at least two waves of the cluster's cores, so a slow task does not hold
    up the stage), input splits match the same size, and adaptive execution
    coalesces small partitions and splits skewed ones at run time.  Streams
    keep their state on disk, as it grows with the rows they remember.  Pass the
    result to ``SparkSession.builder.config(map=...)`` or ``spark-submit
    --conf``; the library itself leaves a session's settings as it found them.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
