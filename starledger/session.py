"""Spark settings for running the jobs on large inputs.

``cluster_settings`` sizes shuffle partitions from the input size so that each
shuffle partition holds about ``target_partition_bytes`` (uncompressed shuffle
data runs a few times the Parquet size), keeps adaptive execution on to merge
small partitions and split skewed ones at runtime, and names the shared folder
for reliable checkpoints. Apply the settings before the session starts, e.g.
``SparkSession.builder.config(map=cluster_settings(...))``.
"""

from __future__ import annotations

import math

MIB = 1 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def cluster_settings(input_bytes: int, checkpoint_dir: str, executor_cores_total: int,
                     target_partition_bytes: int = 256 * MIB, expansion: float = 3.0) -> dict[str, str]:
    """Recommended settings for reading ``input_bytes`` of Parquet on ``executor_cores_total`` cores."""
    shuffle_bytes = input_bytes * expansion
    # Beyond ~200k reducers the map-output bookkeeping dominates; partitions grow instead
    # (adaptive execution still splits skewed ones).
    partitions = min(MAX_SHUFFLE_PARTITIONS,
                     max(executor_cores_total * 2, math.ceil(shuffle_bytes / target_partition_bytes)))
    # About 20 waves of scan tasks, with splits between 128 MiB and 1 GiB.
    split = min(1024 * MIB, max(128 * MIB, input_bytes // max(1, executor_cores_total * 20)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
    }
