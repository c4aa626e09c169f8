"""Build, write and read the lagged feature matrix.

Each row holds an interval's price as the target, its calendar features, and the price, status, supply
and demand measures and constraint totals of an earlier row in the same region. Lags are computed on
the narrow spine; the wide constraint totals are joined afterwards on the lagged timestamp.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit
from pyspark.sql.types import NumericType

from spotband.columns import ARRIVAL_ORDER_COLUMNS, INTERVAL_KEY, REGION, ROW_KEY, TIME
from spotband.functions.categories import encode_status, feature_names
from spotband.functions.times import calendar_features
from spotband.functions.values import as_column, wall_clock, zero_fill
from spotband.operators.constraints import (
    MAX_CATEGORIES,
    classify_ids,
    classify_records,
)
from spotband.operators.intervals import (
    TRAIN,
    TRAIN_RATIO,
    VALIDATION,
    chronological_split,
    join_price_region,
    add_lag_features,
    train_size,
)
from spotband.operators.joins import broadcast_if_small, join_on_hash
from spotband.plans.encoding import (
    ConstraintEncoding,
    Variant,
    fit_encodings,
    fit_top_ids,
    compute_totals_per_encoding,
)
from spotband.session import checkpoint, concurrently
from spotband.sources import files
from spotband.sources.sinks import WRITERS
from spotband.sources.tables import CSV_DIALECT, InputError, Market, scan

TARGET = "Target_RRP"
CALENDAR = ("time_sin", "time_cos", "Weekday", "IsWeekend")
# These input columns are redundant with the timestamp, so they are never lagged.
CLOCK_COLUMNS = ("Hour", "Minute", "Month")
MANIFEST = "matrix.json"


@dataclass(frozen=True)
class MatrixSettings:
    """Matrix build settings, including the lag offset in rows and the train split ratio.

    ``ties_by_value`` breaks ties within a region and timestamp by value instead of arrival order, for
    inputs with arbitrary arrival order. Exceeding ``max_categories`` columns raises an error.
    """

    steps: int = 1
    train_ratio: float = TRAIN_RATIO
    ties_by_value: bool = False
    max_categories: int = MAX_CATEGORIES


@dataclass(frozen=True)
class MatrixLayout:
    """The columns of a matrix and the fitted state needed to compute them for new data.

    DataFrames hold the constraint totals in one array column, which keeps plans narrow and the schema
    independent of the data. Files have one column per category; see :meth:`wide_columns`.
    """

    measures: tuple[str, ...]
    encoding: ConstraintEncoding
    steps: int = 1

    def lagged(self, name: str) -> str:
        """Return the name of the DataFrame column that holds the lag of ``name``."""
        return f"{name}_lag{self.steps}"

    @property
    def feature_names(self) -> list[str]:
        """The output column names of the features, in order."""
        suffix = f"_Lag{self.steps}"
        return [
            *CALENDAR,
            *(name + suffix for name in self.measures),
            *feature_names(self.encoding.categories, suffix),
            "RRP" + suffix,
        ]

    def feature_columns(self) -> list[Column]:
        """Return the feature columns in the order of :attr:`feature_names`."""
        totals = col(self.lagged("constraints"))
        return [
            *(col(name.lower()) for name in CALENDAR),
            *(as_column(self.lagged(name)) for name in self.measures),
            *(totals[i] for i in range(len(self.encoding.categories))),
            col(self.lagged("rrp")),
        ]

    def wide_columns(self) -> list[Column]:
        """Return the target and feature columns, aliased to their output names."""
        named_columns = zip(self.feature_columns(), self.feature_names, strict=True)
        return [
            col("target_rrp").alias(TARGET),
            *(column.alias(name) for column, name in named_columns),
        ]

    def lag_columns(self, source: Column, totals: Column) -> list[Column]:
        """Build the lag columns from a struct of encoded spine values and that interval's totals."""
        zero_totals = array_repeat(lit(0.0), len(self.encoding.categories))
        return [
            *(source[name].alias(self.lagged(name)) for name in self.measures),
            coalesce(totals, zero_totals).alias(self.lagged("constraints")),
            source["rrp"].alias(self.lagged("rrp")),
        ]

    def to_json(self) -> dict:
        return {
            "measures": self.measures,
            "steps": self.steps,
            **self.encoding.to_json(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "MatrixLayout":
        return cls(
            tuple(data["measures"]), ConstraintEncoding.from_json(data), data["steps"]
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Checkpointed matrix rows in time order, with their keys, ``position`` and ``split``."""

    rows: DataFrame
    layout: MatrixLayout
    size: int
    train_size: int

    def part(self, split: str) -> DataFrame:
        """Return the rows of the train or validation split."""
        return self.rows.filter(col("split") == split)


@dataclass(frozen=True)
class WrittenMatrix:
    """The train and validation splits as stored on disk, with the target and named features.

    ``layout`` is ``None`` for externally produced files.
    """

    train: DataFrame
    validation: DataFrame
    layout: MatrixLayout | None = None

    @property
    def features(self) -> list[str]:
        return [name for name in self.train.columns if name != TARGET]


def build_encoded_spine(prices: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build the spine: keys, ``rrp`` and numeric measures, with missing values filled with 0."""
    spine = join_price_region(
        prices.drop(*CLOCK_COLUMNS), summaries.drop(*CLOCK_COLUMNS)
    )
    if "price_status" in spine.columns:
        spine = spine.withColumn("price_status", encode_status("price_status"))
    numeric_columns = [
        field.name for field in spine.schema if isinstance(field.dataType, NumericType)
    ]
    return spine.select(
        *ROW_KEY, *(zero_fill(n).alias(n) for n in numeric_columns if n not in ROW_KEY)
    )


def get_measure_columns(spine: DataFrame) -> tuple[str, ...]:
    """Return the columns of an encoded spine to lag, excluding the price."""
    return tuple(name for name in spine.columns if name not in (*ROW_KEY, "rrp"))


def lagged_spine(
    spine: DataFrame, steps: int = 1, tie_break: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Add the values from ``steps`` rows earlier as ``previous``, dropping rows that have no lag."""
    lagged_df = add_lag_features(
        spine, [*get_measure_columns(spine), "rrp"], {"previous": steps}, tie_break
    )
    return lagged_df.filter(col("previous").isNotNull())


def join_wide_features(lagged_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join the ``totals`` of each row's lagged interval; null if that interval has no records."""
    lag_totals = totals.select(REGION, col(TIME).alias("lag_time"), "totals")
    keyed_df = lagged_df.withColumn("lag_time", col("previous")[TIME])
    return join_on_hash(keyed_df, lag_totals, [REGION, "lag_time"], "left").drop(
        "lag_time"
    )


def select_features(layout: MatrixLayout) -> list[Column]:
    """Return the target, calendar and lag columns to select from :func:`join_wide_features` output."""
    return [
        col("rrp").alias("target_rrp"),
        *calendar_features(TIME),
        *layout.lag_columns(col("previous"), col("totals")),
    ]


def build_matrix(
    market: Market,
    variant: Variant = Variant(),
    settings: MatrixSettings = MatrixSettings(),
) -> FeatureMatrix:
    """Fit the variant's constraint columns on ``market`` and build its matrix."""
    return build_matrices(market, [variant], settings)[0]


def build_matrices(
    market: Market,
    variants: Sequence[Variant],
    settings: MatrixSettings = MatrixSettings(),
) -> list[FeatureMatrix]:
    """Build one matrix per variant, sharing the spine, its lags and all scans of the records."""
    spark = market.prices.sparkSession
    spine = build_encoded_spine(market.prices, market.summaries)
    classified = classify_records(market.records, market.lookup)
    tie_break = (
        ("rrp", *get_measure_columns(spine), *ARRIVAL_ORDER_COLUMNS)
        if settings.ties_by_value
        else ARRIVAL_ORDER_COLUMNS
    )

    def fit_variants() -> list[ConstraintEncoding]:
        top_k = max(variant.top_k for variant in variants)
        top_ids = fit_top_ids(spine, market.records, top_k, settings.train_ratio)
        # Without tiers, a record's feature column depends only on its id.
        has_tiers = any(variant.tiered for variant in variants)
        fit_df = (
            classified if has_tiers else classify_ids(market.records, market.lookup)
        )
        return fit_encodings(fit_df, variants, top_ids, settings.max_categories)

    compute_lags = partial(lagged_spine, spine, settings.steps, tie_break)
    lagged_df, encodings = concurrently(spark, [compute_lags, fit_variants])

    def assemble_matrix(
        encoding: ConstraintEncoding, totals: DataFrame
    ) -> FeatureMatrix:
        layout = MatrixLayout(get_measure_columns(spine), encoding, settings.steps)
        narrow_df = lagged_df.drop(
            *(name for name in layout.measures if name not in tie_break)
        )
        joined_df = join_wide_features(narrow_df, totals)
        ordered_df, row_count = chronological_split(
            joined_df, settings.train_ratio, tie_break
        )
        rows = ordered_df.select(
            *ROW_KEY, "split", *select_features(layout), "position"
        )
        return FeatureMatrix(
            rows, layout, row_count, train_size(row_count, settings.train_ratio)
        )

    encodings_with_totals = zip(
        encodings, compute_totals_per_encoding(classified, encodings), strict=True
    )
    return concurrently(
        spark, (partial(assemble_matrix, *pair) for pair in encodings_with_totals)
    )


def transform_market(
    market: Market, layout: MatrixLayout, since: datetime | None = None
) -> DataFrame:
    """Build keyed matrix rows using a previously fitted layout, without refitting.

    With ``since``, build only rows from that time onward and aggregate only the records they need.
    """
    spine = build_encoded_spine(market.prices, market.summaries)
    if missing_columns := [
        name for name in layout.measures if name not in spine.columns
    ]:
        raise InputError(
            f"The inputs lack columns of the fitted layout: {', '.join(missing_columns)}"
        )
    lagged_df = lagged_spine(spine, layout.steps)
    records = market.records
    if since:
        lagged_df = checkpoint(lagged_df.filter(col(TIME) >= wall_clock(since)))
        records = _filter_required_records(records, lagged_df, since)
    totals = layout.encoding.totals(classify_records(records, market.lookup))
    return join_wide_features(lagged_df, totals).select(
        *ROW_KEY, *select_features(layout)
    )


def write_matrix(
    matrix: FeatureMatrix, output: str, file_format: str = "parquet"
) -> None:
    """Write the ``train`` and ``validation`` folders: numeric columns only, in time order.

    The ``matrix.json`` manifest records the top ids, thresholds and categories. It is empty while
    the folders are overwritten, so a trainer cannot mix splits from different runs.
    """
    spark = matrix.rows.sparkSession
    columns = matrix.layout.wide_columns()
    splits = {
        split: matrix.part(split).select(*columns) for split in (TRAIN, VALIDATION)
    }
    manifest = {
        "format": file_format,
        "rows": {TRAIN: matrix.train_size, VALIDATION: matrix.size - matrix.train_size},
        "layout": matrix.layout.to_json(),
        "schema": splits[TRAIN].schema.toDDL(),
    }
    write = WRITERS[file_format]
    with files.finishing(spark, f"{output}/{MANIFEST}", manifest):
        concurrently(
            spark, (partial(write, df, output, split) for split, df in splits.items())
        )


def read_matrix(spark: SparkSession, folder: str) -> WrittenMatrix:
    """Read the splits written by :func:`write_matrix`, for any variant and file format."""
    manifest = files.read_completion_marker(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise InputError(f"No completely written feature matrix in {folder}")
    schema = manifest["schema"]
    has_multiline_header = len(schema.splitlines()) > 1
    reader = spark.read.format(manifest["format"]).schema(schema)
    reader = reader.options(header=True, multiLine=has_multiline_header, **CSV_DIALECT)
    train, validation = (
        reader.load(f"{folder}/{split}") for split in (TRAIN, VALIDATION)
    )
    return WrittenMatrix(train, validation, MatrixLayout.from_json(manifest["layout"]))


def read_matrix_files(
    spark: SparkSession, train: str, validation: str
) -> WrittenMatrix:
    """Read two numeric CSV or Parquet tables with a ``Target_RRP`` column as a matrix."""

    def read_split(path: str, name: str) -> DataFrame:
        reader = spark.read.format("csv" if path.endswith(".csv") else "parquet")
        df = scan(reader.options(header=True, **CSV_DIALECT), path, name)
        return df.select(*(zero_fill(column).alias(column) for column in df.columns))

    matrix = WrittenMatrix(read_split(train, TRAIN), read_split(validation, VALIDATION))
    if (
        TARGET not in matrix.train.columns
        or matrix.train.columns != matrix.validation.columns
    ):
        raise InputError(
            f"Both matrix parts need the same columns, {TARGET} among them"
        )
    return matrix


def _filter_required_records(
    records: DataFrame, lagged_df: DataFrame, since: datetime
) -> DataFrame:
    """Keep records from ``since`` onward, plus those of the few earlier intervals the lags reference."""
    is_in_range = col(TIME) >= wall_clock(since)
    lookback_intervals = lagged_df.select(
        REGION, col("previous")[TIME].alias(TIME)
    ).filter(~is_in_range)
    lookback_intervals = checkpoint(
        lookback_intervals.distinct().withColumn("is_reached", lit(True))
    )
    min_time = lookback_intervals.agg(F.min(TIME)).collect()[0][0] or since
    recent_records = records.filter(col(TIME) >= wall_clock(min_time))
    flagged_df = join_on_hash(
        recent_records, broadcast_if_small(lookback_intervals), INTERVAL_KEY, "left"
    )
    return flagged_df.filter(is_in_range | col("is_reached")).drop("is_reached")
