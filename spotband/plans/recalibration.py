"""Fit calibration on external models' earlier forecasts and apply it to their later forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spotband.columns import INTERVAL_KEY, TIME
from spotband.operators.calibration import apply_calibration, fit_isotonic_calibration
from spotband.operators.forecasts import MODEL, get_labeled_forecasts
from spotband.operators.intervals import (
    TRAIN_RATIO,
    boundary_position,
    add_time_positions,
)
from spotband.operators.joins import join_with_auto_broadcast
from spotband.session import checkpoint
from spotband.sources.sinks import write_parquet

SCORED_COLUMNS = (
    "forecast_seq",
    "model_name",
    *INTERVAL_KEY,
    "classes",
    "label",
    "probability",
)


def recalibrate(
    forecasts: DataFrame,
    prices: DataFrame,
    output: str,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Write each model's ``corrections``, then its later ``forecasts`` calibrated from that saved table.

    Each model has its own split boundary, after ``train_ratio`` of its distinct forecast timestamps.
    Outcomes at or after the boundary never leak into the calibrated probabilities.
    """
    labeled_df = checkpoint(
        get_labeled_forecasts(forecasts, prices).select(*SCORED_COLUMNS)
    )
    forecast_times = add_time_positions(
        checkpoint(labeled_df.select(*MODEL, TIME).distinct()), MODEL
    )
    boundaries = forecast_times.filter(
        col("position") == boundary_position(train_ratio)
    )
    joined_df = join_with_auto_broadcast(
        labeled_df,
        boundaries.select(*MODEL, col(TIME).alias("boundary")),
        MODEL,
        "inner",
    )
    is_train = col(TIME) < col("boundary")
    calibration_df = write_parquet(
        fit_isotonic_calibration(joined_df.filter(is_train)), output, "corrections"
    )
    holdout_df = joined_df.filter(~is_train).select(*SCORED_COLUMNS)
    return write_parquet(
        apply_calibration(holdout_df, calibration_df), output, "forecasts"
    )
