"""Evaluate forecasts from external models against actual prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from spotband.columns import DAY, INTERVAL_KEY, REGION, TIME
from spotband.functions.regimes import (
    is_valid_probability,
    log_loss,
    argmax_probability,
    scheme_label,
)
from spotband.functions.times import day_of
from spotband.functions.values import safe_divide
from spotband.operators.intervals import (
    current_prices,
    deduplicate_latest,
    add_previous_interval,
)
from spotband.operators.joins import join_with_skew_handling
from spotband.operators.metrics import accuracy

MODEL = ("model_name", "classes")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with a valid probability array and add ``classes`` and ``prediction``."""
    return forecasts.filter(is_valid_probability("probability")).withColumns(
        {
            "classes": size("probability"),
            "prediction": argmax_probability("probability"),
        }
    )


def get_final_prices(prices: DataFrame) -> DataFrame:
    """Return the final price of each interval."""
    return current_prices(prices).select(*INTERVAL_KEY, "rrp")


def join_actual_labels(predictions: DataFrame, final_prices: DataFrame) -> DataFrame:
    """Inner-join predictions to their interval's price and add the actual ``label``."""
    joined = join_with_skew_handling(predictions, final_prices, INTERVAL_KEY, "inner")
    return joined.withColumn("label", scheme_label("classes", "rrp"))


def get_labeled_forecasts(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the valid forecasts that have a price, as scored rows. Duplicates are kept."""
    return join_actual_labels(
        filter_valid_forecasts(forecasts), get_final_prices(prices)
    )


def evaluate_forecasts(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each forecast with its actual and predicted class, or the reason it cannot be evaluated."""
    final_prices = get_final_prices(prices).withColumn("priced", lit(True))
    status = (
        when(~is_valid_probability("probability"), "bad_probability")
        .when(col("priced").isNull(), "no_price")
        .otherwise("ok")
    )
    joined = join_with_skew_handling(forecasts, final_prices, INTERVAL_KEY, "left")
    is_ok = col("verdict") == "ok"
    return (
        joined.withColumn("verdict", status)
        .withColumn("classes", when(is_ok, size("probability")))
        .withColumn("label", scheme_label("classes", "rrp"))
        .select(
            "forecast_seq",
            "model_name",
            "verdict",
            "classes",
            "label",
            when(is_ok, argmax_probability("probability")).alias("prediction"),
            get("probability", "label").alias("label_probability"),
        )
    )


def build_leaderboard(labeled_forecasts: DataFrame) -> DataFrame:
    """Compute accuracy and log loss per model, ranked by accuracy within each class scheme."""
    rank_window = Window.partitionBy("classes").orderBy(desc("accuracy"), "model_name")
    return (
        labeled_forecasts.groupBy(*MODEL)
        .agg(
            count("*").alias("forecasts"),
            accuracy().alias("accuracy"),
            avg(log_loss(get("probability", "label"))).alias("log_loss"),
        )
        .withColumn("rank", row_number().over(rank_window))
    )


def compute_daily_metrics(labeled_forecasts: DataFrame) -> DataFrame:
    """Compute accuracy, missed spikes and false alarms per model, region and day."""
    is_spike = _is_top_regime(col("label"))
    is_predicted_spike = _is_top_regime(col("prediction"))
    return labeled_forecasts.groupBy(*MODEL, REGION, day_of(TIME).alias(DAY)).agg(
        count("*").alias("forecasts"),
        accuracy().alias("accuracy"),
        count_if(is_spike & ~is_predicted_spike).alias("missed_spikes"),
        count_if(is_predicted_spike & ~is_spike).alias("false_alarms"),
    )


def recall_by_spike_phase(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute recall of the top regime separately for spike onsets and continuing spikes."""
    prices_with_previous = add_previous_interval(get_final_prices(prices), ["rrp"])
    was_spike = _is_top_regime(scheme_label("classes", col("previous.rrp")))
    return (
        join_actual_labels(filter_valid_forecasts(forecasts), prices_with_previous)
        .filter(_is_top_regime(col("label")))
        .groupBy(
            *MODEL, when(was_spike, "continuing").otherwise("onset").alias("phase")
        )
        .agg(
            count("*").alias("spikes"),
            count_if(_is_top_regime(col("prediction"))).alias("hits"),
        )
        .withColumn("recall", safe_divide("hits", "spikes"))
    )


def compare_model_pairs(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each pair of models in a scheme on their shared intervals, using their latest forecasts.

    Intervals are first counted by label and prediction set (``ballot``, what each model predicted).
    Model pairs are generated once per distinct combination rather than once per interval.
    """
    latest_predictions = deduplicate_latest(
        filter_valid_forecasts(forecasts),
        [*MODEL, *INTERVAL_KEY],
        "forecast_seq",
        ["prediction"],
    )
    prediction_set = sort_array(collect_list(struct("model_name", "prediction")))
    per_interval = latest_predictions.groupBy("classes", *INTERVAL_KEY).agg(
        prediction_set.alias("ballot")
    )
    counts = (
        join_actual_labels(per_interval, get_final_prices(prices))
        .groupBy("classes", "label", "ballot")
        .count()
    )
    pairs = counts.select("*", posexplode("ballot").alias("place", "a")).withColumn(
        "b", explode(F.slice("ballot", col("place") + 2, size("ballot")))
    )
    a_correct, b_correct = (col(side)["prediction"] == col("label") for side in "ab")
    conditions = {
        "shared": lit(True),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
        "disagreements": col("a.prediction") != col("b.prediction"),
    }
    return pairs.groupBy(
        "classes",
        col("a.model_name").alias("model_a"),
        col("b.model_name").alias("model_b"),
    ).agg(
        *(
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )


def _is_top_regime(label: Column) -> Column:
    return label == col("classes") - 1
