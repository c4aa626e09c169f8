"""Queries for training, comparing and applying regime models.

Every query takes its trainer configuration as ``settings`` and uses all rows. The defaults finish in
about a minute on small data; pass a preset from :mod:`spotband.learning.settings` for a full run.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spotband.learning.boosting import Fit
from spotband.learning.settings import (
    AGGRESSIVE_PRESET,
    SIX_REGIMES_PRESET,
    STANDARD_PRESET,
    TrainerSettings,
)
from spotband.operators.intervals import VALIDATION
from spotband.plans import experiments, regions, training, tuning
from spotband.plans.csv_run import Extracts, run_csv_pipeline
from spotband.plans.encoding import VARIANTS
from spotband.plans.explanations import explain_spike_scores
from spotband.plans.matrix import (
    FeatureMatrix,
    build_matrices,
    build_matrix,
    read_matrix,
)
from spotband.plans.scoring import score_market
from spotband.queries.matrices import build_and_write
from spotband.session import make_scratch_path
from spotband.sources.tables import Market, load_market

QUICK_ROUNDS, QUICK_DEPTH = 20, 4
QUICK_STANDARD = STANDARD_PRESET.shortened(QUICK_ROUNDS, QUICK_DEPTH)
QUICK_AGGRESSIVE = AGGRESSIVE_PRESET.shortened(QUICK_ROUNDS, QUICK_DEPTH + 2)
QUICK_SIX_BANDS = SIX_REGIMES_PRESET.shortened(QUICK_ROUNDS, QUICK_DEPTH)
# Use fewer rounds for queries that fit one model per region or tuning candidate.
QUICK_MULTI_MODEL = STANDARD_PRESET.shortened(QUICK_ROUNDS // 2, QUICK_DEPTH)
CURVE_TRAINER = replace(STANDARD_PRESET.shortened(30, QUICK_DEPTH), patience=5)

COUNT_COLUMNS = ("support", "predicted", "hits")


def model_standard(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Train the class-balanced normal/high/spike model and score the validation split."""
    return _train_and_score(spark, folder, "basic", settings)


def model_aggressive(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_AGGRESSIVE
) -> DataFrame:
    """Train a deeper model with 5x spike weighting and score the validation split."""
    return _train_and_score(spark, folder, "basic", settings)


def model_six_regimes(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_SIX_BANDS
) -> DataFrame:
    """Train the six-regime model and score the validation split.

    Also writes alert threshold sweeps and feature gains.
    """
    return _train_and_score(spark, folder, "tiered", settings, diagnostics=True)


def learning_curve(
    spark: SparkSession, folder: str, settings: TrainerSettings = CURVE_TRAINER
) -> DataFrame:
    """Return the standard model's train and validation log loss per round, with early stopping."""
    fit = experiments.fit_on_matrix(_build_basic_matrix(spark, folder), settings)
    params = {"max_rounds": settings.rounds, "patience": settings.patience}
    return fit.curve_table(spark).withColumns(
        {name: lit(value) for name, value in params.items()}
    )


def feature_importance_gain(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_SIX_BANDS
) -> DataFrame:
    """Rank the six-regime model's features by split gain."""
    output_dir = make_scratch_path(spark, "gains")
    fit = fit_and_save(load_market(spark, folder), "tiered", settings, output_dir)
    return training.write_feature_gains(spark, fit.model, output_dir)


def score_with_saved_model(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Train, save and reload a model, then score the full history from the raw tables."""
    market = load_market(spark, folder)
    output_dir = make_scratch_path(spark, "scoring")
    fit_and_save(market, "top_k", settings, output_dir)
    return score_market(market, f"{output_dir}/{training.MODEL}", output_dir)


def explain_spike_forecasts(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Compute each feature's contribution to a saved model's spike score, per validation row."""
    market = load_market(spark, folder)
    output_dir = make_scratch_path(spark, "explanations")
    fit_and_save(market, "basic", settings, output_dir)
    return explain_spike_scores(market, f"{output_dir}/{training.MODEL}", output_dir)


def csv_to_report_run(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Run the standard model end to end, from raw CSV extracts to a classification report."""
    output_dir = make_scratch_path(spark, "csv-run")
    return run_csv_pipeline(spark, Extracts.in_folder(folder), output_dir, settings)


def compare_matrix_variants(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_SIX_BANDS
) -> DataFrame:
    """Evaluate the six-regime model on all four matrix variants using the same validation rows."""
    matrices = build_matrices(load_market(spark, folder), list(VARIANTS.values()))
    matrices_by_variant = dict(zip(VARIANTS, matrices, strict=True))
    scores = experiments.compare_variants(
        matrices_by_variant, settings, make_scratch_path(spark, "variants")
    )
    return scores.select("variant", "label", "features", *COUNT_COLUMNS, "f1")


def compare_trainers(
    spark: SparkSession,
    folder: str,
    settings: Sequence[TrainerSettings] = (QUICK_STANDARD, QUICK_AGGRESSIVE),
) -> DataFrame:
    """Compare the spike precision-recall trade-off of the standard and aggressive trainers."""
    output_dir = make_scratch_path(spark, "trainers")
    scores = experiments.compare_settings(
        _build_basic_matrix(spark, folder), settings, output_dir
    )
    return scores.select(
        "trainer", "label", "train_weight", *COUNT_COLUMNS, "precision", "recall"
    )


def compare_history_length(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Compare standard models fitted on all training rows and on the most recent 25%."""
    train_fractions = {"full": 1.0, "last_quarter": 0.25}
    scores = experiments.compare_histories(
        _build_basic_matrix(spark, folder), settings, train_fractions
    )
    return scores.select("history", "label", "train_rows", *COUNT_COLUMNS, "f1")


def model_per_region(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_MULTI_MODEL
) -> DataFrame:
    """Train one standard model per region and return the validation scores."""
    matrix = _build_basic_matrix(spark, folder)
    output_dir = make_scratch_path(spark, "regions")
    return regions.train_per_region(matrix.rows, matrix.layout, settings, output_dir)


def score_by_region(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_MULTI_MODEL
) -> DataFrame:
    """Train and save one model per region, then score the full history from the raw tables."""
    matrix = _build_basic_matrix(spark, folder)
    output_dir = make_scratch_path(spark, "regions")
    regions.train_per_region(
        matrix.rows, matrix.layout, settings, f"{output_dir}/training"
    )
    return regions.score_per_region(
        load_market(spark, folder), f"{output_dir}/training", output_dir
    )


def walk_forward_backtest(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Run an expanding-window backtest over five chronological folds.

    Each fold after the first is scored by a model trained on all earlier folds.
    """
    output_dir = make_scratch_path(spark, "backtest")
    return experiments.walk_forward(
        _build_basic_matrix(spark, folder), settings, output_dir
    )


def tune_trainer(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_MULTI_MODEL
) -> DataFrame:
    """Grid search tree depth, learning rate, spike weight and leaf size.

    Ranks the candidates on chronological folds and saves the best one.
    """
    grid = tuning.candidate_grid(settings, (2, 4), (0.03, 0.3), (1, 5), (1, 20))
    return tuning.tune(
        _build_basic_matrix(spark, folder), grid, make_scratch_path(spark, "tuning")
    )


def fit_and_save(
    market: Market, variant: str, settings: TrainerSettings, output_dir: str
) -> Fit:
    """Build a variant's matrix, fit a model, and save it with its layout in ``output_dir``."""
    matrix = build_matrix(market, VARIANTS[variant])
    fit = experiments.fit_on_matrix(matrix, settings)
    forecaster = training.Forecaster(fit.model, matrix.layout)
    forecaster.save(market.prices.sparkSession, f"{output_dir}/{training.MODEL}")
    return fit


def _build_basic_matrix(spark: SparkSession, folder: str) -> FeatureMatrix:
    return build_matrix(load_market(spark, folder))


def _train_and_score(
    spark: SparkSession,
    folder: str,
    variant: str,
    settings: TrainerSettings,
    diagnostics: bool = False,
) -> DataFrame:
    """Train on a variant's written matrix and score the validation split.

    The written splits have no key columns, so the keyed validation rows are scored separately.
    """
    matrix, output_dir = build_and_write(spark, folder, variant)
    fit = training.train_and_evaluate(
        read_matrix(spark, output_dir), output_dir, settings, diagnostics
    )
    return training.Forecaster(fit.model, matrix.layout).score(matrix.part(VALIDATION))
