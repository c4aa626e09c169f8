"""Per-region gradient-boosted tree models, trained together from aggregates keyed by region.

The algorithm matches the single model: one one-vs-rest booster per label, with least-squares trees
on binned features. Rows are partitioned once into blocks of bounded size, and the partial trees are
joined to them. One aggregation grows a level of every tree in every region, so the job count is
independent of the number of regions, and no task holds all of a large region. Sums use fixed-point
arithmetic, so a region's model depends only on its own rows, regardless of partitioning.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_list,
    count_distinct,
    floor,
    get,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    zeroifnull,
)

from spotband.columns import ARRIVAL_ORDER_COLUMNS, REGION, TIME
from spotband.functions.regimes import Regimes, argmax_probability
from spotband.learning.blocks import (
    BLOCK_ROWS,
    CHECKPOINT_INTERVAL,
    Block,
    add_histograms,
    persist_blocks,
    get_nodes_to_aggregate,
    init_trees,
    split_nodes,
    estimate_num_partitions,
    add_sibling_histograms,
)
from spotband.learning.model import NODE_SCHEMA
from spotband.learning.settings import TrainerSettings
from spotband.learning.trees import (
    VALUES,
    group_nodes_into_trees,
    margin_to_probability,
    traverse_trees,
    step_size,
)
from spotband.operators import joins
from spotband.operators.intervals import TRAIN, TRAIN_RATIO, assign_split
from spotband.operators.ordering import assign_range_blocks, add_running_sums
from spotband.session import checkpoint, add_library_to_pythonpath
from spotband.sources.tables import create_local_dataframe

REGIONAL_NODE_SCHEMA = f"{REGION} string, {NODE_SCHEMA}"
# Maximum evenly spaced training rows sampled per region for bin edges; the trees use all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000
# Rows of a region per salt value, used when the other side of a join is too large to broadcast.
ROWS_PER_COPY = 100_000
NODE_BYTES = 100
FIXED_POINT_SCALE = 1 << 20
# Approximate number of blocks whose histograms one node-splitting task merges; more if they are small.
BLOCKS_PER_SPLIT_TASK = 32

_BLOCK_KEY = [REGION, "block"]
_GROWN_NODE_SCHEMA = f"{REGION} string, tree_label int, round int, node int, feature int, bin int, value double, gain double"


def split_by_region(rows: DataFrame, train_ratio: float = TRAIN_RATIO) -> DataFrame:
    """Split each region chronologically, adding ``position``, ``split`` and ``region_rows``."""
    if not 0 <= train_ratio < 1:
        raise ValueError(
            f"Every region needs validation rows; the train ratio cannot be {train_ratio}"
        )
    order_cols = [TIME, *ARRIVAL_ORDER_COLUMNS]
    numbered_df = add_running_sums(
        assign_range_blocks(rows, [REGION, *order_cols]),
        [REGION],
        order_cols,
        {"n": lit(1)},
    )
    return checkpoint(
        numbered_df.withColumns(
            {"position": col("n") - 1, "region_rows": col("n_total")}
        )
        .withColumn("split", assign_split(floor(col("region_rows") * train_ratio)))
        .drop("n", "n_total")
    )


def fit_regional_nodes(df: DataFrame, settings: TrainerSettings) -> DataFrame:
    """Fit a model per region with training rows and return its tree nodes up to its best round.

    ``df`` is the output of :func:`split_by_region`, with a ``label`` and an array of ``values``.
    Early stopping applies to each region independently.
    """
    spark = df.sparkSession
    if df.filter(col("split") == TRAIN).isEmpty():
        return create_local_dataframe(spark, [], REGIONAL_NODE_SCHEMA)
    add_library_to_pythonpath(spark)
    df = df.withColumn("block", floor(col("position") / BLOCK_ROWS))
    edges_df = checkpoint(_compute_bin_edges(df, settings.bins))
    block_info_df = checkpoint(_list_blocks(df, settings))
    row_count, block_count = block_info_df.agg(F.sum("count"), F.count("*")).first()
    num_partitions = estimate_num_partitions(spark, row_count)
    num_split_tasks = min(num_partitions, ceil(block_count / BLOCKS_PER_SPLIT_TASK))
    # The lineage of the blocks retains the trees of all rounds since their last checkpoint.
    max_lineage_nodes = (
        min(settings.rounds, CHECKPOINT_INTERVAL)
        * settings.regimes.count
        * (2 << settings.depth)
    )
    broadcast_trees = _Regions.of(block_info_df).fit_broadcast(
        NODE_BYTES * max_lineage_nodes
    )
    cached_rdds = [
        persist_blocks(
            _build_binned_blocks(df, block_info_df, edges_df).partitionBy(
                num_partitions
            ),
            0,
        )
    ]
    initial_state = _init_round_state(block_info_df, num_split_tasks)
    node_dfs = []
    best_rounds_df = None
    try:
        for round_number in range(settings.rounds):
            state = initial_state
            for level in range(settings.depth):
                state = _grow_level(
                    _join_blocks_with_trees(cached_rdds[0], state, broadcast_trees),
                    state,
                    round_number,
                    level,
                    settings,
                )
                cached_rdds.append(persist_blocks(state, 0))
            blocks, nodes_df = _finish_round(
                spark,
                _join_blocks_with_trees(cached_rdds[0], state, broadcast_trees),
                state,
                round_number,
                settings,
            )
            cached_rdds.append(persist_blocks(blocks, round_number + 1))
            node_dfs.append(checkpoint(nodes_df))
            best_rounds_df = checkpoint(
                _update_best_rounds(spark, blocks, round_number, best_rounds_df)
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if round_number >= settings.patience:
                active_regions_df = best_rounds_df.filter(
                    col("best.round") > round_number - settings.patience
                ).select(REGION)
                if active_regions_df.isEmpty():
                    break
                initial_state = _init_round_state(
                    block_info_df.join(active_regions_df, REGION), num_split_tasks
                )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()

    best_nodes_df = (
        reduce(DataFrame.union, node_dfs)
        .join(best_rounds_df, REGION)
        .filter("round <= best.round")
    )
    return best_nodes_df.join(edges_df, [REGION, "feature"], "left").select(
        REGION,
        col("tree_label").alias("label"),
        "round",
        "node",
        "feature",
        get("edges", "bin").alias("threshold"),
        (col("node") * 2).alias("left"),
        (col("node") * 2 + 1).alias("right"),
        "value",
        "gain",
    )


def predict_regional(df: DataFrame, nodes_df: DataFrame, regimes: Regimes) -> DataFrame:
    """Replace ``values`` with the ``prediction`` and ``probability`` from each row's regional model.

    Both are null for a region without a model. Each row is joined to every tree of its region, and
    the leaf values are partially aggregated before the next shuffle.
    """
    model_sizes_df = nodes_df.groupBy(REGION).agg(
        F.count("*").alias("nodes"), F.max("node").alias("last")
    )
    max_node_count, max_node_id = model_sizes_df.agg(
        F.max("nodes"), F.max("last")
    ).first()
    trees_df = group_nodes_into_trees(nodes_df, [REGION])
    model_bytes = NODE_BYTES * (max_node_count or 0)
    joined_df = _Regions.of(nodes_df).join(df, trees_df, [REGION], "left", model_bytes)
    traversed_df, path = traverse_trees(
        joined_df, depth=(max_node_id or 1).bit_length() - 1
    )

    margins = (
        F.sum(when(col("tree_label") == i, path[-1].value))
        for i in range(regimes.count)
    )
    raw_probs = [zeroifnull(margin_to_probability(margin)) for margin in margins]
    normalised_probs = array(*(try_divide(prob, sum(raw_probs)) for prob in raw_probs))
    probability = when(F.count("tree_label") > 0, normalised_probs).alias("probability")
    scored_df = traversed_df.groupBy(*df.drop(VALUES).columns).agg(probability)
    return scored_df.withColumn("prediction", argmax_probability("probability"))


@dataclass(frozen=True)
class _Regions:
    """Region count and maximum name length, used to bound the size of per-region tables."""

    count: int
    name_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "_Regions":
        count, name_bytes = rows.agg(
            count_distinct(REGION), F.max(octet_length(REGION))
        ).first()
        return cls(count, name_bytes or 0)

    def fit_broadcast(self, size: int) -> bool:
        """Check whether ``size`` bytes per region, plus the region names, fit the broadcast limit."""
        name_overhead = size // NODE_BYTES * self.name_bytes
        return self.count * (size + name_overhead) <= joins.BROADCAST_LIMIT_BYTES

    def join(
        self, rows: DataFrame, side: DataFrame, on: list[str], how: str, size: int
    ) -> DataFrame:
        """Broadcast-join ``side`` if it is small enough, otherwise use a salted join.

        ``size`` is the maximum number of bytes per region in ``side``, excluding region names.
        """
        if self.fit_broadcast(size):
            return rows.join(broadcast(side), on, how)
        return joins.join_salted(
            rows, side, on, how, floor(col("position") / ROWS_PER_COPY)
        )


def _compute_bin_edges(df: DataFrame, num_bins: int) -> DataFrame:
    """Compute ascending ``edges`` per region and feature, midway from each quantile to the next value."""
    is_sampled = (
        col("position") % F.ceil(col("region_rows") / BIN_EDGE_SAMPLE_ROWS) == 0
    )
    sorted_values = col("seen")
    distinct_values = col("distinct")

    def bin_edge(bin_index: Column) -> Column:
        quantile = get(
            sorted_values, (F.size(sorted_values) * bin_index / num_bins).cast("int")
        )
        return (
            quantile / 2
            + get(
                distinct_values, array_position(distinct_values, quantile).cast("int")
            )
            / 2
        )

    edges = array_distinct(
        array_compact(transform(lit(list(range(num_bins))), bin_edge))
    )
    return (
        df.filter((col("split") == TRAIN) & is_sampled)
        .select(REGION, posexplode(VALUES).alias("feature", "value"))
        .groupBy(REGION, "feature")
        .agg(sort_array(collect_list("value")).alias("seen"))
        .withColumn("distinct", array_distinct(sorted_values))
        .select(REGION, "feature", edges.alias("edges"))
    )


def _list_blocks(df: DataFrame, settings: TrainerSettings) -> DataFrame:
    """List the blocks of regions that have training rows, with row ``count`` and class ``weights``."""
    label_counts_df = df.filter(col("split") == TRAIN).groupBy(REGION, "label").count()
    class_sizes = map_from_entries(collect_list(struct("label", "count"))).alias(
        "sizes"
    )
    region_stats_df = label_counts_df.groupBy(REGION).agg(
        class_sizes, F.sum("count").alias("train_rows")
    )

    def class_weight(label: Column, size: Column) -> Column:
        multiplier = when(
            label == settings.regimes.top, settings.spike_weight
        ).otherwise(1.0)
        return multiplier * col("train_rows") / F.size("sizes") / size

    weights_df = region_stats_df.select(
        REGION, transform_values("sizes", class_weight).alias("weights")
    )
    return df.groupBy(*_BLOCK_KEY).count().join(weights_df, REGION)


def _build_binned_blocks(
    df: DataFrame, block_info_df: DataFrame, edges_df: DataFrame
) -> RDD:
    """Build the listed blocks, keyed by (region, block ID) and binned with their region's edges."""

    def bin_rows(rows: pa.Table, metadata: pa.Table) -> pa.Table:
        serialised = []
        for info in metadata.to_pylist():
            block = Block.of(rows, info["edges"], dict(sorted(info["weights"])))
            serialised.append(pickle.dumps(((info[REGION], info["block"]), block)))
        return pa.table({"packed": pa.array(serialised, pa.binary())})

    edges_by_feature = sort_array(collect_list(struct("feature", "edges"))).edges.alias(
        "edges"
    )
    metadata_df = block_info_df.join(
        edges_df.groupBy(REGION).agg(edges_by_feature), REGION
    )
    rows_df = df.select(*_BLOCK_KEY, "label", col("split") == TRAIN, VALUES)
    cogrouped = (
        rows_df.toDF(*_BLOCK_KEY, "label", "trains", VALUES)
        .groupBy(*_BLOCK_KEY)
        .cogroup(metadata_df.groupBy(*_BLOCK_KEY))
    )
    return cogrouped.applyInArrow(bin_rows, "packed binary").rdd.map(
        lambda row: pickle.loads(row.packed)
    )


def _init_round_state(block_info_df: DataFrame, num_partitions: int) -> RDD:
    """Build a round's initial state, keyed by region: (block IDs, trees, parent histograms)."""
    block_states = block_info_df.rdd.map(
        lambda row: (row[REGION], ([row.block], init_trees(row.weights), {}))
    )
    return block_states.reduceByKey(lambda a, b: (a[0] + b[0], *a[1:]), num_partitions)


def _grow_level(
    pairs: RDD, state: RDD, number: int, level: int, settings: TrainerSettings
) -> RDD:
    """Aggregate each region's histograms and split its nodes at the given level."""

    def compute_histograms(record: tuple) -> tuple:
        (region, _), (block, trees) = record
        return region, block.histograms(
            trees,
            get_nodes_to_aggregate(trees, level),
            number,
            settings.bins,
            FIXED_POINT_SCALE,
        )

    def apply_splits(joined: tuple) -> tuple:
        (block_ids, trees, parent_histograms), merged_histograms = joined
        histograms = add_sibling_histograms(merged_histograms, parent_histograms)
        updated_trees = split_nodes(
            trees, histograms, settings.min_leaf_rows, FIXED_POINT_SCALE
        )
        return (
            block_ids,
            updated_trees,
            histograms if level + 1 < settings.depth else {},
        )

    num_partitions = state.getNumPartitions()
    return state.join(
        pairs.map(compute_histograms).reduceByKey(add_histograms, num_partitions),
        num_partitions,
    ).mapValues(apply_splits)


def _finish_round(
    spark: SparkSession, pairs: RDD, grown: RDD, number: int, settings: TrainerSettings
) -> tuple[RDD, DataFrame]:
    """Return the blocks with updated margins and the tree nodes fitted in this round."""
    tree_weight = step_size(number, settings.rate)

    def to_node_rows(record: tuple) -> Iterator[tuple]:
        region, (_, trees, _) = record
        for label, tree in trees.items():
            for node_id, node in tree.items():
                gain = node.gain and node.gain * tree_weight
                yield region, label, number, node_id, node.feature, node.bin, node.mean * tree_weight, gain

    updated_blocks = pairs.mapValues(lambda pair: Block.advanced(*pair, tree_weight))
    return updated_blocks, spark.createDataFrame(
        grown.flatMap(to_node_rows), _GROWN_NODE_SCHEMA
    )


def _join_blocks_with_trees(blocks: RDD, state: RDD, broadcast_trees: bool) -> RDD:
    """Pair each block of an active region with that region's trees, without shuffling the blocks.

    With ``broadcast_trees``, all trees are collected and sent to every task for a map-side join.
    Otherwise they are shuffled to the partitions of their blocks.
    """
    if broadcast_trees:
        trees_by_region = state.mapValues(
            lambda region_state: region_state[1]
        ).collectAsMap()
        return blocks.mapPartitions(
            lambda partition: (
                (key, (block, trees_by_region[key[0]]))
                for key, block in partition
                if key[0] in trees_by_region
            ),
            True,
        )

    def replicate_per_block(record: tuple) -> list[tuple]:
        region, (block_ids, trees, _) = record
        return [((region, block_id), trees) for block_id in block_ids]

    num_partitions = blocks.getNumPartitions()
    return blocks.join(
        state.flatMap(replicate_per_block).partitionBy(num_partitions), num_partitions
    )


def _update_best_rounds(
    spark: SparkSession, blocks: RDD, number: int, so_far: DataFrame | None
) -> DataFrame:
    """Update each region's ``best.round``: the earliest round with the lowest total validation loss."""
    block_losses = blocks.map(
        lambda record: (record[0][0], record[1].losses(FIXED_POINT_SCALE)[1])
    )
    losses_df = spark.createDataFrame(block_losses, f"{REGION} string, loss bigint")
    round_loss = struct(F.sum("loss").alias("loss"), lit(number).alias("round"))
    current_df = losses_df.groupBy(REGION).agg(round_loss.alias("best"))
    if so_far is None:
        return current_df
    return current_df.union(so_far).groupBy(REGION).agg(F.min("best").alias("best"))
