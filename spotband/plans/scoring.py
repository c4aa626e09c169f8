"""Apply a saved model or a previously fitted layout to raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spotband.columns import ROW_KEY, TIME
from spotband.functions.values import wall_clock
from spotband.operators.constraints import classify_records
from spotband.operators.intervals import (
    TRAIN_RATIO,
    chronological_split,
    find_split_boundary,
)
from spotband.plans.encoding import Variant, fit_encodings, fit_top_ids
from spotband.plans.matrix import (
    MatrixLayout,
    MatrixSettings,
    build_encoded_spine,
    get_measure_columns,
    transform_market,
)
from spotband.plans.training import Forecaster
from spotband.session import checkpoint, concurrently
from spotband.sources import files
from spotband.sources.sinks import write_parquet, write_report
from spotband.sources.tables import Market

LAYOUT_FILE = "layout.json"


def score_market(
    market: Market, model_folder: str, output: str, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Score every matrix row of ``market`` with a saved model and write the ``scores`` table.

    Nothing is refitted. ``split`` marks the training rows of a model fitted on this same history.
    """
    forecaster = Forecaster.load(market.prices.sparkSession, model_folder)
    # Score and checkpoint first, so the sort shuffles no features and its sampling recomputes nothing.
    scored_df = checkpoint(
        forecaster.score(transform_market(market, forecaster.layout))
    )
    split_df = chronological_split(scored_df, train_ratio).rows
    output_df = split_df.select(*ROW_KEY, "split", "label", "prediction", "probability")
    return write_parquet(output_df, output, "scores")


def freeze_and_transform(
    market: Market,
    output: str,
    variant: Variant,
    settings: MatrixSettings = MatrixSettings(),
) -> DataFrame:
    """Fit a layout on the training period only, save it, and build the later rows from the saved file.

    Unlike a regular matrix build, no record at or after the boundary leaks into thresholds or columns.
    """
    spark = market.prices.sparkSession
    spine = build_encoded_spine(market.prices, market.summaries)
    boundary = find_split_boundary(spine, settings.train_ratio)
    train_records = market.records.filter(col(TIME) < wall_clock(boundary))
    top_ids = fit_top_ids(spine, train_records, variant.top_k, settings.train_ratio)
    classified = classify_records(train_records, market.lookup)
    [encoding] = fit_encodings(classified, [variant], top_ids, settings.max_categories)
    layout = MatrixLayout(get_measure_columns(spine), encoding, settings.steps)
    files.write_json(spark, f"{output}/{LAYOUT_FILE}", layout.to_json())
    return transform_with_saved_layout(
        market, f"{output}/{LAYOUT_FILE}", output, boundary
    )


def transform_with_saved_layout(
    market: Market, layout_path: str, output: str, since: datetime | None = None
) -> DataFrame:
    """Write the wide ``matrix`` from ``since`` onward, and return its keyed rows.

    Records whose category is not in the layout are excluded and counted in ``unseen_categories``.
    """
    spark = market.prices.sparkSession
    layout = MatrixLayout.from_json(files.read_json(spark, layout_path))

    def write_matrix_rows() -> DataFrame:
        matrix_df = checkpoint(transform_market(market, layout, since))
        write_parquet(
            matrix_df.select(*ROW_KEY, *layout.wide_columns()), output, "matrix"
        )
        return matrix_df

    def write_unseen_categories() -> None:
        unseen_df = layout.encoding.unseen(
            classify_records(market.records, market.lookup)
        )
        write_report(unseen_df, output, "unseen_categories", "category")

    return concurrently(spark, [write_matrix_rows, write_unseen_categories])[0]
