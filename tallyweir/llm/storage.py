"""Materialization of the small intermediate tables that operators derive from a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir.session import materialize, get_shuffle_partitions

# Shuffle partitions are sized for full texts; ids and hashes are smaller by more than this factor.
_SIZE_REDUCTION_FACTOR = 32


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame without corpus text as a few evenly sized files on shared storage."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // _SIZE_REDUCTION_FACTOR,
    )
    return materialize(df.repartition(n_partitions))
