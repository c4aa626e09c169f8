"""Per-feature contributions to a saved model's spike score.

Along a row's decision path, the change in value from each parent node to its child is attributed to
the split feature (Saabas, 2014). The contributions from all trees plus the values of their root nodes
sum exactly to the score.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, desc, get, lit, posexplode

from spotband.columns import ROW_KEY
from spotband.functions.values import constant
from spotband.learning.blocks import estimate_num_partitions
from spotband.learning.trees import LEAF, VALUES, group_nodes_into_trees
from spotband.operators.intervals import (
    TRAIN_RATIO,
    VALIDATION,
    chronological_split,
    train_size,
)
from spotband.plans.matrix import transform_market
from spotband.plans.training import Forecaster
from spotband.session import add_library_to_pythonpath
from spotband.sources.sinks import write_parquet, write_report
from spotband.sources.tables import Market

# A booster's margin is half the log odds of its label.
LOG_ODDS_PER_MARGIN = 2


def explain_spike_scores(
    market: Market, model_folder: str, output: str, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Write ``contributions``, with one row per validation row and feature, and the per-feature means.

    ``spike_score`` is the one-vs-rest log odds of the top regime: ``base_score`` plus the
    ``contribution`` of every feature. All are 0 if that regime was absent from the training data.
    """
    spark = market.prices.sparkSession
    forecaster = Forecaster.load(spark, model_folder)
    model = forecaster.model
    layout = forecaster.layout
    top_label = forecaster.model.regimes.top
    nodes = model.saved_nodes(spark, model_folder).filter(F.col("label") == top_label)
    base_score = LOG_ODDS_PER_MARGIN * (
        nodes.filter("node = 0").agg(F.sum("value")).first()[0] or 0.0
    )

    split_df, row_count = chronological_split(
        transform_market(market, layout), train_ratio
    )
    feature_values = (
        array(*layout.feature_columns()).cast("array<double>").alias(VALUES)
    )
    validation_df = split_df.filter(F.col("split") == VALIDATION).select(
        *ROW_KEY, feature_values
    )
    # Repartition to avoid skew: validation rows are in the last few partitions, and each explodes
    # into one row per feature.
    num_partitions = estimate_num_partitions(
        spark, (row_count - train_size(row_count, train_ratio)) * len(model.features)
    )
    contributions_df = (
        _add_feature_contributions(
            validation_df.repartition(max(num_partitions, 1)),
            group_nodes_into_trees(nodes),
        )
        .select("*", posexplode(VALUES).alias("number", "value"))
        .select(
            *ROW_KEY,
            get(constant(list(model.features), "array<string>"), "number").alias(
                "feature"
            ),
            "value",
            F.col("credits")[F.col("number")].alias("contribution"),
            lit(base_score).alias("base_score"),
            (base_score + F.col("total")).alias("spike_score"),
        )
    )
    saved_df = write_parquet(contributions_df, output, "contributions")
    mean_aggs = avg("contribution").alias("mean"), avg(F.abs("contribution")).alias(
        "mean_magnitude"
    )
    summary = saved_df.groupBy("feature").agg(*mean_aggs)
    write_report(
        summary, output, "mean_contributions", desc("mean_magnitude"), "feature"
    )
    return saved_df


def _add_feature_contributions(examples: DataFrame, trees: DataFrame) -> DataFrame:
    """Add each row's feature contributions as ``credits`` and their sum as ``total``, without a shuffle.

    The trees are broadcast to every task; their size is bounded by the trainer settings.
    """
    spark = examples.sparkSession
    fields = ("feature", "threshold", "left", "right", "value")
    add_library_to_pythonpath(spark)
    columns = (
        trees.select(*(F.col("tree")[name].alias(name) for name in fields))
        .toArrow()
        .columns
    )
    broadcast_trees = spark.sparkContext.broadcast(
        list(zip(*(col.to_numpy() for col in columns), strict=True))
    )

    def append_contributions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            feature_values = (
                pc.list_flatten(batch[VALUES]).to_numpy().reshape(len(batch), -1)
            )
            contributions = LOG_ODDS_PER_MARGIN * _compute_path_contributions(
                feature_values, broadcast_trees.value
            )
            list_array = pa.FixedSizeListArray.from_arrays(
                contributions.ravel(), contributions.shape[1]
            )
            output_batch = batch.append_column(
                "credits", list_array.cast(pa.list_(pa.float64()))
            )
            yield output_batch.append_column("total", pa.array(contributions.sum(1)))

    return examples.mapInArrow(
        append_contributions,
        f"{examples.schema.toDDL()}, credits array<double>, total double",
    )


def _compute_path_contributions(
    feature_values: np.ndarray, trees: Iterable[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Sum the changes in node value along each row's decision paths, by row and split feature."""
    contributions = np.zeros(feature_values.shape)
    for feature, threshold, left, right, value in trees:
        rows = np.arange(len(feature_values))
        nodes = np.zeros(len(feature_values), np.intp)
        while (is_internal := feature[nodes] != LEAF).any():
            rows = rows[is_internal]
            parents = nodes[is_internal]
            indices = rows, feature[parents]
            nodes = np.where(
                feature_values[indices] <= threshold[parents],
                left[parents],
                right[parents],
            )
            contributions[indices] += value[nodes] - value[parents]
    return contributions
