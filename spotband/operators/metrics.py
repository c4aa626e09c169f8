"""Classification metrics for any number of models at once.

*Scored* rows have ``classes``, ``label`` and ``prediction`` columns; the threshold metrics also need
``probability``. ``by`` lists the columns that identify a model. Every metric starts with a count
that is partially aggregated map-side, so a model that holds most of the rows shuffles no more data
than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from spotband.functions.regimes import Regimes
from spotband.functions.values import safe_divide
from spotband.operators.ordering import assign_range_blocks, add_running_sums

SWEEP_PERCENTAGES = tuple(range(10, 100, 5))
SCORES = ("precision", "recall", "f1")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return safe_divide(count_if(col("label") == col("prediction")), count("*"))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed pair of label and prediction."""
    return scored.groupBy(*by, "classes", "label", "prediction").agg(
        count("*").alias("n")
    )


def compute_model_confusion(scored: DataFrame, regimes: Regimes) -> DataFrame:
    """Compute :func:`confusion_counts` for one model. A zero-count cell is appended so that its
    classes appear in reports even when no rows were scored.
    """
    counts = confusion_counts(scored.withColumn("classes", lit(regimes.count)))
    empty_cell = [lit(regimes.count), lit(0), lit(0), lit(0)]
    return counts.union(
        scored.sparkSession.range(0, 1, numPartitions=1).select(*empty_cell)
    )


def densify_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per confusion matrix cell, including cells with a zero count."""
    in_cell = (col("label") == col("actual")) & (col("prediction") == col("predicted"))
    return (
        counts.withColumn("actual", _explode_class_indices())
        .withColumn("predicted", _explode_class_indices())
        .groupBy(*by, "classes", "actual", "predicted")
        .agg(_sum_counts_where(in_cell).alias("n"))
        .withColumnsRenamed({"actual": "label", "predicted": "prediction"})
    )


def compute_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, predicted, hits, precision, recall and F1 per class, including absent classes."""
    is_actual = col("label") == col("class")
    is_predicted = col("prediction") == col("class")
    return (
        counts.withColumn("class", _explode_class_indices())
        .groupBy(*by, "classes", "class")
        .agg(
            _sum_counts_where(is_actual).alias("support"),
            _sum_counts_where(is_predicted).alias("predicted"),
            _sum_counts_where(is_actual & is_predicted).alias("hits"),
        )
        .withColumnRenamed("class", "label")
        .select("*", *_metric_columns("predicted"))
    )


def build_class_report(
    counts: DataFrame, class_names: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build a report with one row per named class, plus ``accuracy``, ``macro avg`` and ``weighted avg``.

    The accuracy row stores its value in ``f1``. ``line`` gives the display order.
    """
    class_metrics = compute_class_metrics(counts, by)
    support = F.sum("support")
    null_score = lit(None).cast("double")
    summaries = {
        "accuracy": [null_score, null_score, safe_divide(F.sum("hits"), support)],
        "macro avg": [avg(name) for name in SCORES],
        "weighted avg": [
            safe_divide(F.sum(col(name) * col("support")), support) for name in SCORES
        ],
    }
    summary_rows = [
        struct(
            lit(title).alias("class_name"),
            *(value.alias(name) for value, name in zip(values, SCORES, strict=True)),
            support.alias("support"),
            (col("classes") + i).alias("line"),
        )
        for i, (title, values) in enumerate(summaries.items())
    ]
    overall = class_metrics.groupBy(*by, "classes").agg(
        array(*summary_rows).alias("lines")
    )
    per_class = class_metrics.select(
        *by,
        "classes",
        class_names[col("label")].alias("class_name"),
        *SCORES,
        "support",
        col("label").alias("line"),
    )
    return per_class.unionByName(overall.select(*by, "classes", inline("lines")))


def build_class_report_by_group(
    scored: DataFrame, regimes: Regimes, group_column: str
) -> DataFrame:
    """Run :func:`build_class_report` for each value of ``group_column``, using the same regimes."""
    counts = confusion_counts(
        scored.withColumn("classes", lit(regimes.count)), [group_column]
    )
    return build_class_report(counts, lit(list(regimes.names)), [group_column]).drop(
        "classes"
    )


def sweep_thresholds(
    scored: DataFrame,
    by: Sequence[str] = (),
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Compute one-vs-rest metrics per threshold, flagging rows whose probability is at or above it.

    Rows are first counted by the highest threshold they meet; only these counts are exploded across
    the thresholds.
    """
    percentages_desc = sorted(percentages, reverse=True)
    max_threshold_met = coalesce(
        *(when(col("value") >= pct / 100, pct) for pct in percentages_desc)
    )
    keys = [*by, "classes", "class_index"]
    is_flagged = col("reached") >= col("threshold_pct")
    return (
        _explode_one_vs_rest(scored, by)
        .groupBy(*keys, "positive", max_threshold_met.alias("reached"))
        .agg(count("*").alias("n"))
        .withColumn("threshold_pct", explode(lit(list(percentages))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            _sum_counts_where(col("positive")).alias("support"),
            _sum_counts_where(is_flagged).alias("flagged"),
            _sum_counts_where(is_flagged & col("positive")).alias("hits"),
        )
        .select(
            *keys,
            "threshold_pct",
            *_metric_columns("flagged"),
            "flagged",
            (col("flagged") - col("hits")).alias("false_positives"),
        )
    )


def find_best_thresholds(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the probability threshold that maximizes F1 for each class with non-zero support.

    Every distinct probability is a candidate, and ties go to the higher threshold.
    """
    keys = [*by, "classes", "class_index"]
    value_desc = desc("value")
    candidates = (
        _explode_one_vs_rest(scored, by)
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"), count_if("positive").alias("positives"))
    )
    sum_exprs = {"flagged": col("n"), "hits": col("positives")}
    curve = add_running_sums(
        assign_range_blocks(candidates, [*keys, value_desc]),
        keys,
        [value_desc],
        sum_exprs,
    )
    best = F.max(struct("f1", col("value").alias("threshold"), "flagged", "hits"))
    return (
        curve.withColumnRenamed("hits_total", "support")
        .filter(col("support") > 0)
        .select("*", *_metric_columns("flagged"))
        .groupBy(*keys, "support")
        .agg(best.alias("best"))
        .select(*keys, "support", "best.threshold", "best.flagged", "best.hits")
        .select("*", *_metric_columns("flagged"))
        .drop("hits")
    )


def compute_calibration(
    scored: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the observed frequency of each class per bin of predicted probability.

    Class weights inflate the probabilities of rare regimes; this shows by how much.
    """
    bin_index = least(floor(col("value") * num_bins), lit(num_bins - 1)).cast("int")
    return (
        _explode_one_vs_rest(scored, by)
        .groupBy(*by, "classes", "class_index", bin_index.alias("band"))
        .agg(
            count("*").alias("forecasts"),
            avg("value").alias("mean_probability"),
            (count_if("positive") / count("*")).alias("observed_share"),
        )
    )


def round_scores(rows: DataFrame, decimals: int = 4) -> DataFrame:
    """Round precision, recall and F1 for display."""
    return rows.withColumns({name: F.round(name, decimals) for name in SCORES})


def _explode_one_vs_rest(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    class_probabilities = posexplode("probability").alias("class_index", "value")
    is_positive = col("label") == col("class_index")
    return scored.select(*by, "classes", "label", class_probabilities).withColumn(
        "positive", is_positive
    )


def _metric_columns(predicted_column: str) -> list[Column]:
    """Return precision, recall and F1 from ``hits``, ``support`` and the predicted-positive count."""
    return [
        safe_divide("hits", predicted_column).alias("precision"),
        safe_divide("hits", "support").alias("recall"),
        safe_divide(2 * col("hits"), col(predicted_column) + col("support")).alias(
            "f1"
        ),
    ]


def _explode_class_indices() -> Column:
    return explode(sequence(lit(0), col("classes") - 1))


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))
