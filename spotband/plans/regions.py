"""Train, save and apply a separate model for each region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from spotband.columns import REGION, ROW_KEY
from spotband.functions.regimes import Regimes
from spotband.learning.model import METADATA_FILE, read_model_metadata
from spotband.learning.regional import (
    REGIONAL_NODE_SCHEMA,
    fit_regional_nodes,
    predict_regional,
    split_by_region,
)
from spotband.learning.settings import TrainerSettings
from spotband.learning.trees import VALUES
from spotband.operators.intervals import TRAIN_RATIO, VALIDATION
from spotband.operators.metrics import build_class_report_by_group
from spotband.plans.matrix import MatrixLayout, transform_market
from spotband.sources import files
from spotband.sources.sinks import prepare_result_folder, write_parquet
from spotband.sources.tables import Market

MODELS = "models"
# Partition by a copy of the region column, since partition paths cannot distinguish "" from null.
FOLDER_COLUMN = "region"


def train_per_region(
    matrix_df: DataFrame,
    layout: MatrixLayout,
    settings: TrainerSettings,
    output: str,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Split, weight, fit and evaluate each region of the keyed ``matrix_df`` independently.

    Writes ``models`` partitioned by region, the validation ``scores`` and a ``report``.
    """
    spark = matrix_df.sparkSession
    regimes = settings.regimes
    examples = _build_examples(matrix_df, layout, regimes, train_ratio)
    nodes = fit_regional_nodes(examples, settings).repartition(REGION)
    metadata = {
        **regimes.to_json(),
        "layout": layout.to_json(),
        "train_ratio": train_ratio,
    }
    with files.finishing(spark, f"{output}/{METADATA_FILE}", metadata):
        writer = nodes.withColumn(FOLDER_COLUMN, col(REGION)).write.partitionBy(
            FOLDER_COLUMN
        )
        writer.mode("overwrite").parquet(prepare_result_folder(spark, output, MODELS))

    scores = _write_scores(
        examples.filter(col("split") == VALIDATION), regimes, output, output
    )
    write_parquet(
        build_class_report_by_group(scores.dropna(), regimes, REGION), output, "report"
    )
    return scores


def score_per_region(market: Market, model_folder: str, output: str) -> DataFrame:
    """Score every matrix row of ``market`` with its region's saved model, and write ``scores``.

    Nothing is refitted. ``split`` marks the training rows of models fitted on this same history.
    """
    metadata = read_model_metadata(market.prices.sparkSession, model_folder)
    layout = MatrixLayout.from_json(metadata["layout"])
    regimes = Regimes.from_json(metadata)
    examples = _build_examples(
        transform_market(market, layout), layout, regimes, metadata["train_ratio"]
    )
    return _write_scores(examples, regimes, model_folder, output, "split")


def _build_examples(
    matrix_df: DataFrame, layout: MatrixLayout, regimes: Regimes, train_ratio: float
) -> DataFrame:
    label = regimes.label("target_rrp").alias("label")
    features = array(*layout.feature_columns()).cast("array<double>").alias(VALUES)
    return split_by_region(matrix_df.select(*ROW_KEY, label, features), train_ratio)


def _write_scores(
    examples: DataFrame,
    regimes: Regimes,
    model_folder: str,
    output: str,
    *extra_columns: str,
) -> DataFrame:
    nodes = examples.sparkSession.read.schema(REGIONAL_NODE_SCHEMA).parquet(
        f"{model_folder}/{MODELS}"
    )
    scored_df = predict_regional(examples, nodes.drop(FOLDER_COLUMN), regimes)
    output_df = scored_df.select(
        *ROW_KEY, *extra_columns, "label", "prediction", "probability"
    )
    return write_parquet(output_df, output, "scores")
