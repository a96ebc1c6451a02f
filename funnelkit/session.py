"""Session settings the jobs are written for.

The jobs rely on adaptive query execution to coalesce small shuffle
partitions, split skewed join partitions and switch to broadcast joins only
when a side is measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitions of about 128 MB after coalescing; raise the initial count with the data.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Broadcast only sides measured under 32 MB.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # Streaming state (seen documents, deduplication, hourly counts) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Keep local times exactly as stored.
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None,
              checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
