"""Regime classification model: scoring, persistence and feature importance.

MLlib's gradient-boosted trees only support binary classification, so the model holds one
one-vs-rest booster per regime and normalises their probabilities to sum to 1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    row_number,
    unwrap_udt,
)

from spotband.functions.regimes import Regimes, argmax_probability
from spotband.functions.values import ColumnLike, as_column, constant, safe_divide
from spotband.session import concurrently
from spotband.sources import files
from spotband.sources.sinks import prepare_result_folder
from spotband.sources.tables import InputError, create_local_dataframe

FEATURES = "features"
METADATA_FILE = "model.json"
BOOSTER_DIR_TEMPLATE = "booster-{}"

NODE_SCHEMA = (
    "label int, round int, node int, feature int, threshold double, "
    "left int, right int, value double, gain double"
)
# Subset of MLlib's saved ensemble schema needed to read the nodes back.
MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def feature_array(columns: Sequence[ColumnLike]) -> Column:
    """Assemble the features into an array for training, which does not need an MLlib vector."""
    return array(*map(as_column, columns)).cast("array<double>").alias(FEATURES)


def feature_vector(columns: Sequence[ColumnLike]) -> Column:
    """Assemble the model's input vector. Unlike ``VectorAssembler``, this accepts dotted column names."""
    return array_to_vector(feature_array(columns)).alias(FEATURES)


@dataclass(frozen=True)
class RegimeModel:
    """One-vs-rest regime classifier with an entry in ``boosters`` for each label seen in training."""

    regimes: Regimes
    features: tuple[str, ...]
    boosters: Mapping[int, GBTClassificationModel]

    @property
    def rounds(self) -> int:
        """The number of trees per booster."""
        return max(
            (booster.getNumTrees for booster in self.boosters.values()), default=0
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature vector with ``prediction`` and one ``probability`` per regime.

        A regime absent from the training data has probability 0. A model trained on no rows
        returns a uniform distribution.
        """
        passthrough_cols = [as_column(name) for name in df.columns if name != FEATURES]
        probs = [lit(0.0 if self.boosters else 1.0)] * self.regimes.count
        for label, booster in self.boosters.items():
            df = apply_booster(booster, df, probabilityCol=f"_against_rest_{label}")
            # A booster's probabilities are a dense vector, which can be read without converting it.
            probs[label] = unwrap_udt(f"_against_rest_{label}")["values"][1]
        raw_probs = {f"_chance_{label}": prob for label, prob in enumerate(probs)}
        total = sum(map(col, raw_probs))
        return (
            df.withColumns(raw_probs)
            .withColumn(
                "probability", array(*(col(name) / total for name in raw_probs))
            )
            .select(
                *passthrough_cols,
                argmax_probability("probability").alias("prediction"),
                "probability",
            )
        )

    def save(self, spark: SparkSession, folder: str, **extra: dict) -> None:
        """Save the boosters and a metadata file with the regime thresholds, features and ``extra``."""
        metadata = {
            **self.regimes.to_json(),
            "labels": list(self.boosters),
            "features": self.features,
            **extra,
        }

        def save_booster(label: int) -> None:
            path = prepare_result_folder(
                spark, folder, BOOSTER_DIR_TEMPLATE.format(label)
            )
            self.boosters[label].write().overwrite().save(path)

        with files.finishing(spark, f"{folder}/{METADATA_FILE}", metadata):
            concurrently(
                spark, (partial(save_booster, label) for label in self.boosters)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RegimeModel":
        metadata = read_model_metadata(spark, folder)
        paths = [
            f"{folder}/{BOOSTER_DIR_TEMPLATE.format(label)}"
            for label in metadata["labels"]
        ]
        boosters = concurrently(
            spark, (partial(GBTClassificationModel.load, p) for p in paths)
        )
        return cls(
            Regimes.from_json(metadata),
            tuple(metadata["features"]),
            dict(zip(metadata["labels"], boosters, strict=True)),
        )

    def saved_nodes(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all tree nodes of this model from the folder it was saved to.

        A leaf has ``feature`` -1 and adds its ``value`` to the label's margin. A split's ``gain``
        is its reduction in weighted squared error, scaled by the tree weight.
        """
        nodes_df = create_local_dataframe(spark, [], NODE_SCHEMA)
        for label, booster in self.boosters.items():
            booster_df = spark.read.schema(MLLIB_NODE_SCHEMA).parquet(
                f"{folder}/{BOOSTER_DIR_TEMPLATE.format(label)}/data"
            )
            node = col("nodeData")
            tree_weight = constant(booster.treeWeights, "array<double>")[col("treeID")]
            nodes_df = nodes_df.union(
                booster_df.select(
                    lit(label),
                    "treeID",
                    node.id,
                    node.split.featureIndex,
                    get(node.split.leftCategoriesOrThreshold, 0),
                    node.leftChild,
                    node.rightChild,
                    node.prediction * tree_weight,
                    node.gain * node.impurityStats[0] * tree_weight,
                )
            )
        return nodes_df


def read_model_metadata(spark: SparkSession, folder: str) -> dict:
    """Read a saved model's regimes, labels, feature list and any extra metadata."""
    metadata = files.read_completion_marker(spark, f"{folder}/{METADATA_FILE}")
    if metadata is None:
        raise InputError(f"No completely saved model in {folder}")
    return metadata


def apply_booster(
    booster: GBTClassificationModel, df: DataFrame, **output_cols: str
) -> DataFrame:
    """Add only the requested output columns of a booster, without mutating its params."""
    params = {
        "predictionCol": "",
        "rawPredictionCol": "",
        "probabilityCol": "",
        **output_cols,
    }
    return booster.transform(df, {booster.getParam(k): v for k, v in params.items()})


def feature_gains(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the split count, total gain and mean gain of every feature, ranked by mean gain."""
    feature_names = constant(list(features), "array<string>")
    splits_df = nodes_df.filter(col("feature") >= 0).select(
        feature_names[col("feature")], "gain"
    )
    all_features_df = nodes_df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(feature_names), lit(None)
    )
    return (
        splits_df.union(all_features_df)
        .toDF("feature", "gain")
        .groupBy("feature")
        .agg(
            count("gain").alias("splits"),
            coalesce(F.sum("gain"), lit(0.0)).alias("total_gain"),
        )
        .withColumn("gain", safe_divide("total_gain", "splits"))
        .withColumn("rank", row_number().over(Window.orderBy(desc("gain"), "feature")))
    )
