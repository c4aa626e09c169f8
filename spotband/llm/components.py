"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spotband.operators.joins import join_on_hash, join_salted
from spotband.session import checkpoint

# The graph shrinks with every iteration, so the number of tasks and files follows the edge count.
EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, identified by one of its member nodes.

    ``edges_df`` has integer columns ``a`` and ``b``. Each iteration draws a new pseudo-random order
    and merges every node into the minimum of itself and its neighbours. This removes a constant
    fraction of the nodes in any graph, including long chains, and never adds edges. Every iteration
    is checkpointed, and nothing is collected to the driver.
    """
    mapping_dfs: list[DataFrame] = []
    edges_df = checkpoint(edges_df)
    while (edge_count := edges_df.count()) or not mapping_dfs:
        num_partitions = edge_count // EDGES_PER_TASK + 1
        mapping_dfs.append(
            checkpoint(
                _find_min_neighbours(edges_df, seed=len(mapping_dfs)).coalesce(
                    num_partitions
                )
            )
        )
        edges_df = checkpoint(
            _contract_edges(edges_df, mapping_dfs[-1]).coalesce(num_partitions)
        )

    components_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        resolved_df = components_df.toDF("component", "final")
        joined_df = join_salted(
            mapping_df, resolved_df, ["component"], "left", col("node")
        )
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components_df


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = join_on_hash(
            edges_df, mapping_df.toDF(endpoint, "component"), [endpoint], "inner"
        )
        edges_df = joined_df.withColumn(endpoint, col("component")).drop("component")
    canonical_edges_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges_df.filter("a < b").distinct()
