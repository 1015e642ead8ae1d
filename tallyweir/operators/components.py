"""Connected components by alternating large-star and small-star steps.

The number of iterations grows with the logarithm of a component's size, not with its diameter
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, when

from tallyweir.folders import scratch_folder
from tallyweir.operators.skew import with_group_minimum
from tallyweir.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum. Ignore self-loops."""
    src, dst = edges.columns
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    stars = _contract_to_stars(oriented_edges.distinct())
    return stars.unionByName(stars.select(col("root").alias("node"), "root").distinct())


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every component is a star.

    Each iteration is written to Parquet. A checkpoint would inherit the joins' size estimate,
    whose number of digits quadruples with each iteration until query planning stalls.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, "components") as scratch:
        for step in count():
            edges.write.parquet(f"{scratch}/{step}")
            edges = spark.read.schema(edges.schema).parquet(f"{scratch}/{step}")
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        with_group_minimum(_symmetrize_edges(edges), "centre", "neighbour", "least")
        .filter(col("neighbour") > col("centre"))
        .select(col("neighbour").alias("node"), least("least", "centre").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        with_group_minimum(edges, "node", "root", "least")
        .select(new_src.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(
            (bool_or(col("neighbour") < col("centre")) & (F.count("*") > 1)).alias(
                "inner"
            )
        )
        .filter(col("inner"))
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.select("node", "root").union(edges.select("root", "node"))
    return pairs.toDF("centre", "neighbour")
