"""Boosted trees stored as DataFrames: margin conversion and traversal with native column expressions.

A *nodes* table has ``label``, ``round``, ``node``, ``feature``, ``threshold``, ``left``, ``right`` and
``value``. The root has the lowest node ID in its tree, and a leaf has ``feature`` -1. A row goes left
if its feature is at most the threshold, and its leaf's value is added to the label's *margin*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    exp,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from spotband.functions.values import ColumnLike, as_column

VALUES = "values"
LEAF = -1


def margin_to_probability(margin: ColumnLike) -> Column:
    """Convert a margin to a one-vs-rest probability, using the same formula as MLlib's boosters."""
    return 1 / (1 + exp(-2 * as_column(margin)))


def step_size(round_number: int, learning_rate: float) -> float:
    """Return the tree weight: 1 for the first round and the learning rate for later ones."""
    return float(learning_rate) if round_number else 1.0


def group_nodes_into_trees(
    nodes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect nodes into one ``tree`` array per ``group_cols`` key, ``tree_label`` and round.

    The root comes first, and ``left`` and ``right`` become indices into that array.
    """
    node_struct = struct("node", "feature", "threshold", "left", "right", "value")
    grouped = nodes_df.groupBy(*group_cols, col("label").alias("tree_label"), "round")

    def reindex_children(node: Column) -> Column:
        for child in ("left", "right"):
            node = node.withField(
                child, (array_position("tree.node", node[child]) - 1).cast("int")
            )
        return node

    trees_df = grouped.agg(sort_array(collect_list(node_struct)).alias("tree"))
    return trees_df.select(
        *group_cols, "tree_label", transform("tree", reindex_children).alias("tree")
    )


def traverse_trees(df: DataFrame, depth: int) -> tuple[DataFrame, list[Column]]:
    """Traverse each row's ``tree`` using its ``values``.

    Return the DataFrame with helper columns added, and an expression for the node reached at each
    level. Once a leaf is reached, it repeats for the remaining levels.
    """
    path = [col("tree")[0]]
    for level in range(depth):
        node = path[-1]
        child_index = when(
            get(VALUES, node.feature) <= node.threshold, node.left
        ).otherwise(node.right)
        current_index = col(f"_place_{level - 1}") if level else lit(0)
        df = df.withColumn(
            f"_place_{level}",
            when(node.feature == LEAF, current_index).otherwise(child_index),
        )
        path.append(get("tree", f"_place_{level}"))
    return df, path
