"""Partitioning for compute-intensive steps. Spark sizes tasks by bytes, which can leave cores idle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright


def get_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key, with an explicit partition count so that Spark does not coalesce the result."""
    return df.repartition(get_num_partitions(df), key)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would use at most half of them. Larger scans are unchanged.

    Chunks of 4,096 consecutive rows stay together, so that partial aggregation can still combine adjacent rows.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartitionById(
        n_cores, (shiftright(monotonically_increasing_id(), 12) % n_cores).cast("int")
    )
