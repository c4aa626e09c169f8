"""Pipeline that builds CSV feature matrices from raw extracts, then trains and evaluates a model."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from spotband.learning.model import RegimeModel
from spotband.learning.settings import STANDARD_PRESET, TrainerSettings
from spotband.plans.encoding import Variant
from spotband.plans.matrix import (
    FeatureMatrix,
    MatrixSettings,
    build_matrix,
    read_matrix,
    write_matrix,
)
from spotband.plans.training import MODEL, evaluate, read_report, train
from spotband.session import checkpoint, concurrently
from spotband.sources import files
from spotband.sources.extracts import (
    FEEDS,
    PRICE_FEED,
    SUMMARY_FEED,
    Feed,
    select_valid_rows,
    read_feed_lines,
    filter_unknown_feed_lines,
    parse_feed,
    rejected_lines,
)
from spotband.sources.headers import read_headers
from spotband.sources.sinks import write_parquet
from spotband.sources.tables import (
    LINES,
    LOOKUP,
    RECORDS,
    Market,
    resolve_lookup_path,
    read_lookup,
    read_table,
    scan,
)

FALLBACK_SEQ_COLUMN = "_spare_seq"


@dataclass(frozen=True)
class Extracts:
    """Locations of the raw inputs.

    ``lines`` maps each feed name to a folder of CSV files, or is the path of a Parquet table of their
    lines. ``records`` is the path of a typed constraint records table, used instead of an extract.
    """

    lines: Mapping[str, str] | str
    lookup: str
    records: str | None = None

    @property
    def feeds(self) -> Sequence[Feed]:
        """The feed definitions for the inputs supplied as extracts."""
        return (PRICE_FEED, SUMMARY_FEED) if self.records else FEEDS

    @classmethod
    def in_folder(cls, folder: str) -> "Extracts":
        return cls(LINES.path_in(folder), LOOKUP.path_in(folder))

    def paths(self, spark: SparkSession) -> list[str]:
        line_paths = (
            [self.lines] if isinstance(self.lines, str) else self.lines.values()
        )
        return [
            *line_paths,
            *filter(None, [self.records]),
            resolve_lookup_path(spark, self.lookup),
        ]

    def read_lines(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.lines, str):
            return read_table(spark, self.lines, LINES)
        return read_feed_lines(
            spark.read, [(feed, self.lines[feed.name]) for feed in self.feeds]
        )


def build_csv_matrix(
    spark: SparkSession,
    extracts: Extracts,
    output: str,
    variant: Variant = Variant(),
    settings: MatrixSettings = MatrixSettings(),
) -> FeatureMatrix:
    """Write the ``train`` and ``validation`` CSV folders, and rejected lines to ``quarantine``.

    Extra columns in the files are also lagged. Rows within an interval are ordered by value, unless
    both the price and summary files include an arrival sequence column.
    """
    lines, feeds = read_headers(extracts.read_lines(spark), extracts.feeds)

    def parse(feed: Feed) -> DataFrame:
        # Any unique id works: it only serves as a salt to spread identical lines across tasks.
        return checkpoint(
            parse_feed(lines, feed).withColumn(
                FALLBACK_SEQ_COLUMN, -1 - monotonically_increasing_id()
            )
        )

    def select_feed_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
        valid_df = select_valid_rows(parsed_df, feed, FALLBACK_SEQ_COLUMN)
        if feed.sequence:
            source_seq_cols = [feed.sequence] if feed.sequence in feed.further else []
            valid_df = valid_df.withColumn(
                feed.sequence, coalesce(*source_seq_cols, FALLBACK_SEQ_COLUMN)
            )
        return valid_df.drop("line_seq", FALLBACK_SEQ_COLUMN)

    parsed_dfs = concurrently(spark, (partial(parse, feed) for feed in feeds))
    rejected_dfs = map(
        rejected_lines, [*parsed_dfs, filter_unknown_feed_lines(lines, feeds)]
    )
    typed_records = (
        [read_table(spark, extracts.records, RECORDS)] if extracts.records else []
    )
    market = Market(
        *map(select_feed_rows, parsed_dfs, feeds),
        *typed_records,
        read_lookup(spark, extracts.lookup),
    )
    is_sequence_missing = any(
        feed.sequence not in feed.further for feed in feeds if feed.sequence
    )
    run_build = partial(
        build_matrix,
        market,
        variant,
        replace(settings, ties_by_value=is_sequence_missing),
    )
    write_quarantine = partial(
        write_parquet, reduce(DataFrame.union, rejected_dfs), output, "quarantine"
    )
    matrix, _ = concurrently(spark, [run_build, write_quarantine])
    write_matrix(matrix, output, "csv")
    return matrix


def run_csv_pipeline(
    spark: SparkSession,
    extracts: Extracts,
    output: str,
    trainer: TrainerSettings = STANDARD_PRESET,
    variant: Variant = Variant(),
    settings: MatrixSettings = MatrixSettings(),
) -> DataFrame:
    """Run the ``matrix``, ``training`` and ``evaluation`` stages and return the classification report.

    Stages communicate only through files. A stage that already completed with the same inputs and
    settings is skipped; an interrupted stage is rerun.
    """
    matrix_path, training_path, evaluation_path = (
        f"{output}/{name}" for name in ("matrix", "training", "evaluation")
    )

    def run_training() -> None:
        train(read_matrix(spark, matrix_path), training_path, trainer)

    def run_evaluation() -> None:
        model = RegimeModel.load(spark, f"{training_path}/{MODEL}")
        evaluate(read_matrix(spark, matrix_path), model, evaluation_path)

    inputs = (
        _fingerprint_inputs(spark, extracts.paths(spark)),
        extracts,
        variant,
        settings,
    )
    run_build = partial(
        build_csv_matrix, spark, extracts, matrix_path, variant, settings
    )
    matrix_run_id = _run_stage_if_needed(spark, matrix_path, inputs, run_build)
    training_run_id = _run_stage_if_needed(
        spark, training_path, (matrix_run_id, trainer), run_training
    )
    _run_stage_if_needed(spark, evaluation_path, training_run_id, run_evaluation)
    return read_report(spark, evaluation_path)


def _run_stage_if_needed(
    spark: SparkSession, folder: str, inputs: object, work: Callable
) -> str:
    """Run the stage unless it is up to date, and return the run id that downstream stages depend on."""
    marker_path = f"{folder}/stage.json"
    marker = files.read_completion_marker(spark, marker_path)
    if marker is None or marker["inputs"] != repr(inputs):
        marker = {"inputs": repr(inputs), "run": uuid.uuid4().hex}
        with files.finishing(spark, marker_path, marker):
            work()
    return marker["run"]


def _fingerprint_inputs(spark: SparkSession, paths: list[str]) -> tuple[int, int]:
    """Return the file count and a hash of paths, sizes and modification times, without opening files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return tuple(scan(reader, paths, "file").agg(count("*"), digest).collect()[0])
