"""Tests for the model queries: agreement with reference SQL, invariants and held-out accuracy."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from spotband.learning.settings import (
    AGGRESSIVE_PRESET,
    SIX_REGIMES_PRESET,
    STANDARD_PRESET,
)
from spotband.plans.encoding import VARIANTS
from spotband.plans.matrix import build_matrix
from spotband.plans.regions import train_per_region
from spotband.plans.scoring import score_market
from spotband.queries import matrices, models, series, streams
from spotband.sources.tables import PRICES, load_market
from spotband.streaming.runner import process_available_files
from spotband.streaming.tables import ForecastTable
from tests.compare import run_sql
from tests.markets import make_edge_case_rows, write_tables

KEY_COLUMNS = ["price_seq", "summary_seq"]
THREE, SIX = (117, 300), (-70, 0, 50, 100, 320)
BRIEF = STANDARD_PRESET.shortened(5, 4)
BRIEF_SIX = SIX_REGIMES_PRESET.shortened(5, 4)
BRIEF_AGGRESSIVE = AGGRESSIVE_PRESET.shortened(5, 6)
TINY = STANDARD_PRESET.shortened(2, 2)


def runs(query, dataset, settings):
    return pytest.mark.runs(partial(query, settings=settings), dataset)


def run_sql_to_pandas(query, data_dir):
    columns, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture
def table(result):
    columns, rows = result
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def rows(one_week):
    matrix = run_sql_to_pandas(matrices.BASIC_MATRIX_SQL, one_week)
    return matrix.sort_values(
        ["settlementdate", "regionid", *KEY_COLUMNS], ignore_index=True
    )


@pytest.fixture(scope="module")
def validation(rows):
    return rows[rows["split"] == "validation"]


def label_counts(rows, bin_edges):
    return np.bincount(
        np.digitize(rows["target_rrp"], bin_edges), minlength=len(bin_edges) + 1
    ).tolist()


def check_scores(scored, expected, bin_edges, accuracy, mean_recall):
    """Assert that ``scored`` has exactly the expected rows and valid probabilities.

    ``accuracy`` and ``mean_recall`` are lower bounds. Returns ``scored`` joined to ``expected``.
    """
    joined = scored.merge(
        expected, on=KEY_COLUMNS, suffixes=("", "_expected"), validate="1:1"
    )
    assert len(joined) == len(scored) == len(expected)
    assert (joined["label"] == np.digitize(joined["target_rrp"], bin_edges)).all()
    probability = np.stack(joined["probability"])
    assert probability.shape[1] == len(bin_edges) + 1 and probability.min() >= 0
    assert probability.sum(axis=1) == pytest.approx(1, abs=1e-9)
    assert (joined["prediction"] == probability.argmax(axis=1)).all()
    is_correct = joined["label"] == joined["prediction"]
    assert is_correct.mean() >= accuracy
    assert is_correct.groupby(joined["label"]).mean().mean() >= mean_recall
    return joined


def check_comparison(comparison, group_column, support, accuracy):
    groups = {
        name: group.sort_values("label")
        for name, group in comparison.groupby(group_column)
    }
    for group in groups.values():
        assert group["support"].tolist() == support
        assert group["predicted"].sum() == sum(support)
        assert (group["hits"] <= group[["support", "predicted"]].min(axis=1)).all()
        assert group["hits"].sum() >= accuracy * sum(support)
    return groups


@pytest.mark.runs(models.model_standard, "one_week")
def test_standard_model_predicts_held_out_regimes(table, validation):
    check_scores(table, validation, THREE, accuracy=0.9, mean_recall=0.55)


@runs(models.model_aggressive, "one_week", BRIEF_AGGRESSIVE)
def test_aggressive_model_predicts_held_out_regimes(table, validation):
    check_scores(table, validation, THREE, accuracy=0.85, mean_recall=0.55)


@runs(models.model_six_regimes, "one_week", BRIEF_SIX)
def test_six_regime_model_predicts_held_out_regimes(table, validation):
    check_scores(table, validation, SIX, accuracy=0.75, mean_recall=0.55)


@runs(models.learning_curve, "one_day", STANDARD_PRESET.shortened(10, 4))
def test_learning_curve_training_loss_decreases(table):
    curve = table.sort_values("round")
    assert curve["round"].tolist() == list(range(curve["max_rounds"][0]))
    assert curve["train_loss"].iloc[-1] < curve["train_loss"].iloc[0]
    assert curve.index[curve["is_best"]].tolist() == [curve["validation_loss"].idxmin()]


@runs(
    models.learning_curve,
    "awkward",
    replace(STANDARD_PRESET, depth=3, rate=0.5, patience=2),
)
def test_early_stopping_ends_training_before_max_rounds(table):
    curve = table.sort_values("round", ignore_index=True)
    assert curve["round"].tolist() == list(range(len(curve))) and set(
        curve["max_rounds"]
    ) == {1000}
    assert (
        curve.index[curve["is_best"]].tolist()
        == [curve["validation_loss"].idxmin()]
        == [len(curve) - 3]
    )


@runs(models.feature_importance_gain, "one_week", BRIEF_SIX)
def test_lagged_price_has_highest_total_gain(table, one_week):
    gains = table.set_index("feature")
    vocabulary = run_sql_to_pandas(matrices.VOCABULARY_SQL, one_week).query(
        "variant == 'tiered'"
    )
    assert len(gains) == len(vocabulary) + 9
    assert set(vocabulary["column_name"]) < set(gains.index)
    assert gains["total_gain"].idxmax() == "RRP_Lag1"
    ranked = gains.sort_values(["gain", "feature"], ascending=[False, True])
    assert ranked["rank"].tolist() == list(range(1, len(gains) + 1))


@runs(models.score_with_saved_model, "one_week", BRIEF)
def test_saved_model_scores_full_history(table, rows):
    joined = check_scores(table, rows, THREE, accuracy=0.9, mean_recall=0.7)
    assert (joined["split"] == joined["split_expected"]).all()


@runs(models.csv_to_report_run, "awkward", BRIEF)
def test_csv_pipeline_reports_on_validation_rows(table, awkward):
    report = table.set_index("class_name")
    held_out = run_sql_to_pandas(matrices.CSV_MATRIX_SQL, awkward).query(
        "split == 'validation'"
    )
    assert (
        report["support"].tolist()
        == label_counts(held_out, THREE) + [len(held_out)] * 3
    )
    assert report.loc["weighted avg", "recall"] == pytest.approx(
        report.loc["accuracy", "f1"]
    )


@runs(models.compare_matrix_variants, "one_week", BRIEF_SIX)
def test_variants_are_compared_on_same_rows(table, one_week, validation):
    variants = check_comparison(table, "variant", label_counts(validation, SIX), 0.75)
    category_counts = (
        run_sql_to_pandas(matrices.VOCABULARY_SQL, one_week).groupby("variant").size()
    )
    assert {
        name: group["features"].max() - 9 for name, group in variants.items()
    } == dict(category_counts)


@runs(models.compare_trainers, "one_week", [BRIEF, BRIEF_AGGRESSIVE])
def test_trainers_differ_in_spike_weight(table, rows, validation):
    trainers = check_comparison(table, "trainer", label_counts(validation, THREE), 0.85)
    balanced_weight = (len(rows) - len(validation)) / 3
    assert trainers["standard"]["train_weight"].tolist() == pytest.approx(
        [balanced_weight] * 3
    )
    assert trainers["aggressive"]["train_weight"].iloc[2] == pytest.approx(
        5 * balanced_weight
    )


@runs(models.compare_history_length, "one_week", BRIEF)
def test_short_history_uses_last_quarter_of_training_rows(table, rows, validation):
    histories = check_comparison(table, "history", label_counts(validation, THREE), 0.8)
    train = rows[rows["split"] == "train"]
    for name, subset in {
        "full": train,
        "last_quarter": train.tail(len(train) // 4),
    }.items():
        assert histories[name]["train_rows"].tolist() == label_counts(subset, THREE)


@runs(models.model_per_region, "one_week", STANDARD_PRESET.shortened(3, 3))
def test_train_validation_split_is_per_region(table, rows):
    by_region = rows.groupby("regionid")
    held_out = rows[
        by_region.cumcount() >= np.floor(0.8 * by_region["regionid"].transform("size"))
    ]
    check_scores(table, held_out, THREE, 0.85, 0.55)


@runs(models.score_by_region, "one_week", TINY)
def test_saved_regional_models_score_full_history(table, rows):
    by_region = rows.groupby("regionid")
    held_out = rows[
        by_region.cumcount() >= np.floor(0.8 * by_region["regionid"].transform("size"))
    ]
    assert len(table) == len(rows)
    check_scores(table[table["split"] == "validation"], held_out, THREE, 0.85, 0.55)


@runs(models.walk_forward_backtest, "one_week", BRIEF)
def test_backtest_predicts_each_fold_once(table, rows):
    expected = rows.assign(fold=5 * rows.index // len(rows)).query("fold > 0")
    joined = check_scores(table, expected, THREE, accuracy=0.85, mean_recall=0.55)
    assert (joined["fold"] == joined["fold_expected"]).all()


@runs(models.tune_trainer, "one_day", STANDARD_PRESET.shortened(1, 2))
def test_tuning_scores_every_candidate_on_every_fold(table):
    trials = table.sort_values("rank")
    assert (
        len(
            trials[["depth", "rate", "spike_weight", "min_leaf_rows"]].drop_duplicates()
        )
        == 16
    )
    assert trials["folds"].tolist() == [2] * 16
    assert trials["fold_macro_f1"].is_monotonic_decreasing
    assert trials["is_best"].tolist() == trials["validation_macro_f1"].notna().tolist()
    assert trials["is_best"].tolist() == [True] + [False] * 15


EMPTY_INPUT_ROW_COUNTS = {
    models.model_six_regimes: 0,
    models.score_by_region: 0,
    models.explain_spike_forecasts: 0,
    models.walk_forward_backtest: 0,
    models.compare_trainers: 6,
    models.csv_to_report_run: 6,
    streams.stream_regime_scoring: 0,
}


@pytest.mark.parametrize(
    "size",
    [
        pytest.param(size, marks=pytest.mark.runs(query, "empty"), id=query.__name__)
        for query, size in EMPTY_INPUT_ROW_COUNTS.items()
    ],
)
def test_queries_handle_empty_input(table, size):
    assert len(table) == size


@runs(streams.stream_regime_scoring, "one_week", BRIEF)
def test_streaming_forecasts_meet_minimum_accuracy(table, one_week, rows):
    assert len(table) == len(run_sql_to_pandas(series.SPINE_SQL, one_week))
    forecasts = table.rename(columns={"forecast_time": "settlementdate"})
    joined = forecasts.merge(rows, on=["regionid", "settlementdate"])
    assert (
        joined["prediction"] == np.digitize(joined["target_rrp"], THREE)
    ).mean() >= 0.9


def test_streaming_scoring_supports_extra_price_columns(spark, worked, tmp_path):
    market = load_market(spark, worked)
    market = replace(market, prices=market.prices.withColumn("eep", col("rrp") / 2))
    market.prices.write.parquet(PRICES.path_in(str(tmp_path)))
    fit = models.fit_and_save(market, "basic", TINY, str(tmp_path))
    store = ForecastTable(spark, f"{tmp_path}/store", f"{tmp_path}/model", market)
    process_available_files(store, str(tmp_path))
    assert "eep_Lag1" in fit.model.features and store.read("forecasts").count() == 7
