"""Price regime statistics: distributions, calendar profiles and transitions between intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    hour,
    lit,
    posexplode,
    weekday,
    when,
)

from spotband.columns import INTERVAL_KEY, REGION, TIME
from spotband.functions.regimes import THREE_REGIMES, Regimes
from spotband.functions.times import day_of, month_of
from spotband.functions.values import (
    constant,
    is_binding,
    nan_to_null,
    safe_divide,
    zero_fill,
)
from spotband.operators.intervals import (
    current_prices,
    has_interval_key,
    add_previous_interval,
)
from spotband.operators.joins import join_on_hash
from spotband.operators.metrics import confusion_counts, densify_confusion_counts
from spotband.operators.quantiles import approximate_quantiles, exact_quantiles
from spotband.session import checkpoint


def compute_price_distribution(prices: DataFrame) -> DataFrame:
    """Compute exact price quantiles and regime shares per region and overall (null region)."""
    non_null_prices = (
        current_prices(prices).filter(col("rrp").isNotNull()).select(REGION, "rrp")
    )
    group_cols = ["overall", "member"]
    region_key = when(col("overall"), "").otherwise(col(REGION))
    expanded_df = (
        checkpoint(non_null_prices)
        .withColumn("overall", explode(lit([False, True])))
        .withColumn("member", region_key)
    )
    quantiles = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    label = THREE_REGIMES.label("rrp")
    regime_shares = expanded_df.groupBy(*group_cols).agg(
        (count_if(label == 1) / count("*")).alias("high_share"),
        (count_if(label == 2) / count("*")).alias("spike_share"),
    )
    return (
        exact_quantiles(expanded_df, col("rrp"), quantiles, group_cols)
        .join(regime_shares, group_cols)
        .select(
            when(~col("overall"), col("member")).alias(REGION),
            col("n").alias("intervals"),
            *quantiles,
            "high_share",
            "spike_share",
        )
    )


def estimate_monthly_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate quantiles per region and month over all published prices, including revisions."""
    prices_with_month = prices.filter(has_interval_key()).withColumn(
        "month", month_of(TIME)
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approximate_quantiles(
        prices_with_month, nan_to_null("rrp"), quantiles, [REGION, "month"]
    )


def build_calendar_profile(
    prices: DataFrame, regimes: Regimes = THREE_REGIMES
) -> DataFrame:
    """Compute interval counts per regime and the maximum price by region, weekday and hour."""
    label = regimes.label("rrp")
    regime_counts = (
        count_if(label == i).alias(name.lower()) for i, name in enumerate(regimes.names)
    )
    return (
        current_prices(prices)
        .groupBy(
            REGION, weekday(day_of(TIME)).alias("weekday"), hour(TIME).alias("hour")
        )
        .agg(*regime_counts, F.max(zero_fill("rrp")).alias("max_rrp"))
    )


def build_transition_matrix(
    prices: DataFrame, regimes: Regimes = THREE_REGIMES
) -> DataFrame:
    """Compute the count and share of transitions between each pair of regimes, per region."""
    transitions = _get_price_transitions(prices).select(
        REGION,
        lit(regimes.count).alias("classes"),
        regimes.label(col("previous.rrp")).alias("label"),
        regimes.label("rrp").alias("prediction"),
    )
    outgoing_total = F.sum("n").over(Window.partitionBy(REGION, "label"))
    return densify_confusion_counts(
        confusion_counts(transitions, [REGION]), [REGION]
    ).select(
        REGION,
        col("label").alias("from_label"),
        col("prediction").alias("to_label"),
        col("n").alias("transitions"),
        safe_divide("n", outgoing_total).alias("share"),
    )


def compute_binding_rates_before_regimes(
    prices: DataFrame, classified_df: DataFrame, regimes: Regimes = THREE_REGIMES
) -> DataFrame:
    """Compute how often each category binds in the interval immediately before each regime."""
    next_labels = checkpoint(
        _get_price_transitions(prices).select(
            REGION,
            col("previous")[TIME].alias(TIME),
            regimes.label("rrp").alias("next_label"),
        )
    )
    interval_counts = dict(next_labels.groupBy("next_label").count().collect())
    # Null the join key of non-binding records, so they match nothing but their category is retained.
    masked_keys = (
        when(is_binding("marginalvalue"), col(name)).alias(name)
        for name in INTERVAL_KEY
    )
    binding_df = classified_df.select(*masked_keys, "category").distinct()
    binding_counts = array(
        *(count_if(col("next_label") == i) for i in range(regimes.count))
    )
    label_totals = constant(
        [interval_counts.get(i) for i in range(regimes.count)], "array<bigint>"
    )
    return (
        join_on_hash(binding_df, next_labels, INTERVAL_KEY, "left")
        .groupBy("category")
        .agg(binding_counts.alias("binding"))
        .select(
            "category",
            posexplode(label_totals).alias("next_label", "intervals"),
            "binding",
        )
        .filter(col("intervals").isNotNull())
        .withColumn("binding_intervals", get("binding", "next_label"))
        .withColumn("binding_share", safe_divide("binding_intervals", "intervals"))
        .drop("binding")
    )


def _get_price_transitions(prices: DataFrame) -> DataFrame:
    """Add the previous interval's time and price, dropping each region's first interval."""
    intervals = current_prices(prices).select(*INTERVAL_KEY, "rrp")
    return add_previous_interval(intervals, ["rrp"]).filter(col("previous").isNotNull())
