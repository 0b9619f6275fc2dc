"""A SparkSession configured for the pipeline's jobs.

Adaptive query execution re-plans at run time: it coalesces small shuffle partitions,
splits skewed ones in joins (a single school can hold a large share of all rows) and
switches a join to broadcast when a side turns out small.  Times are UTC throughout.
Callers that bring their own session keep its settings; these are the recommended ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target size of one shuffle partition and of one input split: large enough to keep
# task overhead low, small enough to sort and aggregate in executor memory without
# heavy spilling.
PARTITION_BYTES = 256 * 1024 * 1024

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, low: int = 200, high: int = 400_000) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``: one per partition size.

    Adaptive execution merges partitions that turn out small but does not split ones
    that are too large (skewed joins aside), so the initial count follows the input size.
    """
    return max(low, min(high, -(-input_bytes // PARTITION_BYTES)))


def build_session(app_name: str = "loanlake", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """A session with the recommended settings plus ``extra`` ones.

    ``input_bytes`` (the size of the largest input) sizes the shuffle partitions when
    ``shuffle_partitions`` is not given.
    """
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
