"""Queries for evaluating forecasts submitted by external models."""

from pyspark.sql import DataFrame, SparkSession

from spotband.functions.regimes import scheme_names
from spotband.operators import forecasts, metrics
from spotband.plans.recalibration import recalibrate
from spotband.queries import sql
from spotband.session import checkpoint, make_scratch_path
from spotband.sources.sinks import write_csv
from spotband.sources.tables import FORECASTS, PRICES, load_tables

BY_MODEL = ("model_name",)


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecast's actual and predicted class, or the reason it cannot be evaluated."""
    return forecasts.evaluate_forecasts(*load_tables(spark, folder, FORECASTS, PRICES))


FORECAST_VERDICTS_SQL = f"""WITH {sql.EVALUATED_FORECASTS}
SELECT forecast_seq, judged.model_name, judged.verdict, classes, label, prediction,
    settled.probability[label + 1] AS label_probability
FROM judged LEFT JOIN settled USING (forecast_seq)"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dense confusion matrix of actual and predicted regimes for each model."""
    return metrics.densify_confusion_counts(_counts(spark, folder), BY_MODEL)


CONFUSION_GRID_SQL = f"""WITH {sql.EVALUATED_FORECASTS},
cells AS (
    SELECT model_name, classes, label * classes + prediction AS own,
        unnest(range(classes * classes))::INT AS cell
    FROM settled)
SELECT model_name, classes, cell // classes AS label, cell % classes AS prediction,
    count(*) FILTER (own = cell) AS n
FROM cells GROUP BY model_name, classes, cell"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-regime precision, recall, F1 and support for each model.

    Also includes rows for accuracy and the macro and weighted averages.
    """
    class_names = scheme_names("classes")
    return metrics.build_class_report(
        _counts(spark, folder), class_names, BY_MODEL
    ).drop("line")


CLASS_REPORT_SQL = f"""WITH {sql.EVALUATED_FORECASTS},
per_class AS (
    SELECT model_name, classes, c, count(*) FILTER (label = c) AS support,
        count(*) FILTER (prediction = c) AS predicted,
        count(*) FILTER (label = c AND prediction = c) AS hits, {sql.scores("predicted")}
    FROM (SELECT *, unnest(range(classes)) AS c FROM settled) GROUP BY model_name, classes, c)
SELECT model_name, classes, if(classes = 3, ['Normal', 'High', 'Spike'],
        ['Floor', 'Discount', 'Low-Neutral', 'High-Neutral', 'High', 'Super-Spike'])[c + 1]
    AS class_name, "precision", recall, f1, support FROM per_class
UNION ALL SELECT model_name, classes, 'accuracy', NULL, NULL, sum(hits) / sum(support),
    sum(support)::BIGINT FROM per_class GROUP BY ALL
UNION ALL SELECT model_name, classes, 'macro avg', avg("precision"), avg(recall), avg(f1),
    sum(support)::BIGINT FROM per_class GROUP BY ALL
UNION ALL SELECT model_name, classes, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM per_class GROUP BY ALL"""


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank models by accuracy and report their multiclass log loss."""
    return forecasts.build_leaderboard(_load_labeled_forecasts(spark, folder))


LEADERBOARD_SQL = f"""WITH {sql.EVALUATED_FORECASTS}
SELECT model_name, classes, count(*) AS forecasts,
    count(*) FILTER (label = prediction) / count(*) AS accuracy,
    avg(-ln(greatest(probability[label + 1], 1e-16))) AS log_loss,
    row_number() OVER (PARTITION BY classes ORDER BY accuracy DESC, model_name)::INT AS rank
FROM settled GROUP BY model_name, classes"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and false positives per alert threshold and write them as CSV."""
    sweeps = checkpoint(
        metrics.sweep_thresholds(_load_labeled_forecasts(spark, folder), BY_MODEL)
    )
    sorted_sweeps = sweeps.orderBy(*forecasts.MODEL, "class_index", "threshold_pct")
    write_csv(
        metrics.round_scores(sorted_sweeps),
        make_scratch_path(spark, "thresholds"),
        "sweeps",
    )
    return sweeps


_ONE_VS_REST_CTES = f"""{sql.EVALUATED_FORECASTS},
against_rest AS (
    SELECT model_name, classes, label, unnest(range(classes))::INT AS class_index,
        unnest(probability) AS chance
    FROM settled)"""
THRESHOLD_SWEEP_SQL = f"""WITH {_ONE_VS_REST_CTES},
counted AS (
    SELECT model_name, classes, class_index, threshold_pct,
        count(*) FILTER (label = class_index) AS support,
        count(*) FILTER (chance >= threshold_pct / 100) AS flagged,
        count(*) FILTER (chance >= threshold_pct / 100 AND label = class_index) AS hits
    FROM (SELECT *, unnest(range(10, 100, 5))::INT AS threshold_pct FROM against_rest) GROUP BY ALL)
SELECT model_name, classes, class_index, threshold_pct, {sql.scores("flagged")},
    flagged, flagged - hits AS false_positives
FROM counted"""


def best_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the probability threshold that maximizes F1 for each model and regime."""
    return metrics.find_best_thresholds(
        _load_labeled_forecasts(spark, folder), BY_MODEL
    )


BEST_THRESHOLDS_SQL = f"""WITH {_ONE_VS_REST_CTES},
counted AS (
    SELECT model_name, classes, class_index, chance,
        count(*) FILTER (label = class_index) OVER regime AS support,
        count(*) OVER (regime ORDER BY chance DESC) AS flagged,
        count(*) FILTER (label = class_index) OVER (regime ORDER BY chance DESC) AS hits
    FROM against_rest WINDOW regime AS (PARTITION BY model_name, classes, class_index))
SELECT model_name, classes, class_index, support, chance AS threshold, flagged,
    {sql.scores("flagged")}
FROM counted WHERE support > 0
QUALIFY row_number() OVER (
    PARTITION BY model_name, classes, class_index ORDER BY f1 DESC, chance DESC) = 1"""


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probability with observed frequency per model, regime and 10% bin."""
    return metrics.compute_calibration(_load_labeled_forecasts(spark, folder), BY_MODEL)


CALIBRATION_SQL = f"""WITH {_ONE_VS_REST_CTES}
SELECT model_name, classes, class_index, least(floor(chance * 10), 9)::INT AS band,
    count(*) AS forecasts, avg(chance) AS mean_probability,
    avg((label = class_index)::INT) AS observed_share
FROM against_rest GROUP BY ALL"""


def recalibrate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate the last 20% of each model's forecasts using its earlier forecasts."""
    output_dir = make_scratch_path(spark, "recalibration")
    return recalibrate(*load_tables(spark, folder, FORECASTS, PRICES), output_dir)


def spike_onset_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's recall separately for spike onsets and continuing spikes."""
    return forecasts.recall_by_spike_phase(
        *load_tables(spark, folder, FORECASTS, PRICES)
    )


SPIKE_PHASE_RECALL_SQL = f"""WITH {sql.EVALUATED_FORECASTS}
SELECT model_name, classes,
    if({sql.scheme_label("classes", "lag_rrp")} = label, 'continuing', 'onset') AS phase,
    count(*) AS spikes, count(*) FILTER (prediction = label) AS hits, hits / spikes AS recall
FROM settled WHERE label = classes - 1 GROUP BY model_name, classes, phase"""


def paired_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of models on only the intervals that both forecast."""
    return forecasts.compare_model_pairs(*load_tables(spark, folder, FORECASTS, PRICES))


MODEL_PAIRS_SQL = f"""WITH {sql.EVALUATED_FORECASTS},
latest AS (
    SELECT *, label = prediction AS correct FROM settled QUALIFY row_number() OVER (
        PARTITION BY model_name, classes, regionid, settlementdate ORDER BY forecast_seq DESC) = 1)
SELECT classes, a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
    count(*) FILTER (a.prediction <> b.prediction) AS disagreements
FROM latest a JOIN latest b USING (classes, regionid, settlementdate)
WHERE a.model_name < b.model_name GROUP BY ALL"""


def daily_forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, missed spikes and false alarms by region and day."""
    return forecasts.compute_daily_metrics(_load_labeled_forecasts(spark, folder))


DAILY_SKILL_SQL = f"""WITH {sql.EVALUATED_FORECASTS}
SELECT model_name, classes, regionid, settlementdate::DATE AS day, count(*) AS forecasts,
    avg((label = prediction)::INT) AS accuracy,
    count(*) FILTER (label = classes - 1 AND prediction <> label) AS missed_spikes,
    count(*) FILTER (prediction = classes - 1 AND prediction <> label) AS false_alarms
FROM settled GROUP BY ALL"""


def _load_labeled_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.get_labeled_forecasts(
        *load_tables(spark, folder, FORECASTS, PRICES)
    )


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(_load_labeled_forecasts(spark, folder), BY_MODEL)
