"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from spotband.functions.regimes import Regimes
from spotband.learning.settings import PRESETS, TrainerSettings
from spotband.plans import experiments, recalibration, regions, scoring, tuning
from spotband.plans.csv_run import Extracts, build_csv_matrix, run_csv_pipeline
from spotband.plans.encoding import VARIANTS
from spotband.plans.explanations import explain_spike_scores
from spotband.plans.ingest import ExtractStore, ingest_tables
from spotband.plans.matrix import (
    FeatureMatrix,
    MatrixSettings,
    build_matrix,
    read_matrix,
    read_matrix_files,
    write_matrix,
)
from spotband.plans.price_store import PriceStore
from spotband.plans.refresh import MatrixStore
from spotband.plans.restatement import TotalsStore
from spotband.plans.training import read_report, train_and_evaluate
from spotband.queries import catalogue
from spotband.session import build_session
from spotband.sources import tables
from spotband.sources.extracts import FEEDS, Feed, read_feed_lines
from spotband.sources.sinks import WRITERS, write_parquet
from spotband.streaming import tables as streamed
from spotband.streaming.runner import start_stream, stream_folder, create_stream_reader

log = logging.getLogger(__name__)


def matrix(spark: SparkSession, args: Namespace) -> None:
    """Build a feature matrix and write its train and validation splits."""
    write_matrix(_build_matrix_from_args(spark, args), args.output, args.format)


def csv_matrix(spark: SparkSession, args: Namespace) -> None:
    """Build a feature matrix from raw CSV extracts and write it as CSV."""
    build_csv_matrix(
        spark,
        _extracts(args),
        args.output,
        VARIANTS[args.variant],
        _get_matrix_settings(args),
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, save and evaluate a model on a saved feature matrix."""
    settings = _get_trainer_settings(args)
    if args.validation:
        feature_matrix = read_matrix_files(spark, args.matrix, args.validation)
    else:
        feature_matrix = read_matrix(spark, args.matrix)
    train_and_evaluate(feature_matrix, args.output, settings, diagnostics=True)
    read_report(spark, f"{args.output}/{settings.name}").show(truncate=False)


def csv_report(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from CSV extracts to the evaluation report, skipping completed stages."""
    settings = (
        _get_trainer_settings(args),
        VARIANTS[args.variant],
        _get_matrix_settings(args),
    )
    run_csv_pipeline(spark, _extracts(args), args.output, *settings).show(
        truncate=False
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score raw tables with a saved model."""
    scoring.score_market(_load_market(spark, args), args.model, args.output)


def explain(spark: SparkSession, args: Namespace) -> None:
    """Compute feature contributions to a saved model's spike score for each validation row."""
    explain_spike_scores(_load_market(spark, args), args.model, args.output)


def recalibrate(spark: SparkSession, args: Namespace) -> None:
    """Recalibrate external models' forecast probabilities using their earlier forecasts."""
    inputs = tables.load_tables(spark, args.inputs, tables.FORECASTS, tables.PRICES)
    recalibration.recalibrate(*inputs, args.output)


def freeze(spark: SparkSession, args: Namespace) -> None:
    """Fit tier thresholds and feature columns on the training period only, then transform later rows."""
    market = _load_market(spark, args)
    scoring.freeze_and_transform(
        market, args.output, VARIANTS[args.variant], _get_matrix_settings(args)
    )


def transform(spark: SparkSession, args: Namespace) -> None:
    """Build feature rows using a layout saved by the freeze command."""
    scoring.transform_with_saved_layout(
        _load_market(spark, args), args.layout, args.output
    )


def per_region(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate a separate model for each region."""
    feature_matrix = _build_matrix_from_args(spark, args)
    regions.train_per_region(
        feature_matrix.rows,
        feature_matrix.layout,
        _get_trainer_settings(args),
        args.output,
        args.train_ratio,
    )


def score_by_region(spark: SparkSession, args: Namespace) -> None:
    """Score raw tables with the saved model for each row's region."""
    regions.score_per_region(_load_market(spark, args), args.models, args.output)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Run a walk-forward backtest with an expanding training window."""
    experiments.walk_forward(
        _build_matrix_from_args(spark, args),
        _get_trainer_settings(args),
        args.output,
        args.folds,
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Grid-search depth, learning rate, spike weight and leaf size on time-series folds; keep the best."""
    search_space = args.depths, args.rates, args.spike_weights, args.leaf_sizes
    grid = tuning.candidate_grid(_get_trainer_settings(args), *search_space)
    tuning.tune(
        _build_matrix_from_args(spark, args), grid, args.output, args.folds
    ).show(len(grid))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new CSV extracts into the store."""
    ExtractStore(spark, args.output).load_files(
        read_feed_lines(spark.read, _get_feed_folders(args))
    )


def ingest_parquet(spark: SparkSession, args: Namespace) -> None:
    """Rewrite prices, summaries and constraint records with declared schemas and microsecond timestamps."""
    ingest_tables(
        spark,
        args.inputs,
        [tables.PRICES, tables.SUMMARIES, tables.RECORDS],
        args.output,
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the stored category totals after a revision of the constraint lookup table."""
    store = TotalsStore(spark, args.output)
    store.follow(
        args.delivery,
        *tables.load_tables(spark, args.inputs, tables.RECORDS, tables.LOOKUP),
    )
    store.write_wide(args.output, "wide")


def upsert_prices(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of prices into the price store."""
    prices_df = tables.read_table(spark, args.prices, tables.PRICES)
    PriceStore(spark, args.output).upsert(args.delivery, prices_df)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the stored feature matrix with a batch of input rows."""
    MatrixStore(spark, args.output).refresh(args.delivery, _load_market(spark, args))


def stream_extracts(spark: SparkSession, args: Namespace) -> None:
    """Stream CSV extracts into the store as they arrive."""
    lines = read_feed_lines(
        create_stream_reader(spark, args.files_per_batch), _get_feed_folders(args)
    )
    start_stream(lines, ExtractStore(spark, args.output), args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table as Parquet files arrive in the input tables."""
    if args.table == "totals":
        lookup_df = tables.load(spark, args.inputs, tables.LOOKUP)
        store = streamed.CategoryTotalsTable(spark, args.output, lookup_df)
    elif args.table == "forecasts":
        static_market = tables.load_market(spark, args.inputs)
        store = streamed.ForecastTable(spark, args.output, args.model, static_market)
    else:
        store = SELF_CONTAINED_STREAMS[args.table](spark, args.output)
    stream_df = stream_folder(spark, args.inputs, store.sources, args.files_per_batch)
    start_stream(stream_df, store, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    write_parquet(
        catalogue()[args.name](spark, args.inputs), args.output, args.name
    ).show()


SELF_CONTAINED_STREAMS = {
    "spine": streamed.SpineTable,
    "lags": streamed.PriceLagsTable,
    "confusion": streamed.ConfusionTable,
}

INPUT_ARGS = {
    "--inputs": {
        "required": True,
        "help": "folder with the tables under their usual names",
    }
}
MARKET_ARGS = {
    "--inputs": {
        "default": ".",
        "help": "folder with the tables under their usual names",
    },
    **{
        f"--{name}": {"help": "Parquet or CSV path, if it is not in --inputs"}
        for name in ("prices", "summaries", "records", "lookup")
    },
    "--region": {"help": "region of constraint records that have no region column"},
}
FEED_FOLDER_ARGS = {
    f"--{feed.name}-files": {"required": True, "metavar": "FOLDER"} for feed in FEEDS
}
EXTRACT_ARGS = {
    **FEED_FOLDER_ARGS,
    "--constraint-files": {"metavar": "FOLDER"},
    "--records": {
        "help": "Parquet or CSV table of constraint records, in place of --constraint-files"
    },
    "--lookup": {"required": True, "help": "CSV or Parquet path"},
}
MATRIX_SETTINGS_ARGS = {
    "--variant": {"choices": VARIANTS, "default": "basic"},
    "--steps": {"type": int, "default": MatrixSettings.steps, "help": "rows to lag by"},
    "--train-ratio": {"type": float, "default": MatrixSettings.train_ratio},
    "--max-categories": {"type": int, "default": MatrixSettings.max_categories},
}
MATRIX_INPUT_ARGS = {
    "--matrix": {
        "required": True,
        "help": "output of a matrix job, or a table of train rows",
    },
    "--validation": {
        "help": "the validation rows, if --matrix is a table made elsewhere"
    },
}
TRAINER_OVERRIDES = {
    "rounds": int,
    "rate": float,
    "depth": int,
    "patience": int,
    "seed": int,
}
TRAINER_ARGS = {
    "--preset": {"choices": PRESETS, "default": "standard"},
    **{f"--{name}": {"type": arg_type} for name, arg_type in TRAINER_OVERRIDES.items()},
    "--cuts": {
        "type": float,
        "nargs": "+",
        "help": "prices between the preset's regimes",
    },
}
GRID_SEARCH_ARGS = {
    "--depths": {"type": int, "nargs": "+", "default": [4, 8, 12]},
    "--rates": {"type": float, "nargs": "+", "default": [0.02, 0.1]},
    "--spike-weights": {"type": float, "nargs": "+", "default": [1.0, 5.0]},
    "--leaf-sizes": {"type": int, "nargs": "+", "default": [1, 20]},
}
SAVED_MODEL_ARGS = {"--model": {"required": True, "help": "folder of a saved model"}}
DELIVERY_ARGS = {
    "--delivery": {"required": True, "help": "a name that is applied only once"}
}
TRIGGER_ARGS = {
    "--every": {
        "help": "keep running with this trigger, such as '1 minute'; else just catch up"
    },
    "--files-per-batch": {"type": int},
}
STREAM_ARGS = {
    "table": {"choices": [*SELF_CONTAINED_STREAMS, "totals", "forecasts"]},
    "--model": {"help": "saved model, for forecasts"},
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per job."""
    commands = {
        matrix: {
            **MARKET_ARGS,
            **MATRIX_SETTINGS_ARGS,
            "--format": {"choices": WRITERS, "default": "parquet"},
        },
        csv_matrix: {**EXTRACT_ARGS, **MATRIX_SETTINGS_ARGS},
        train: {**MATRIX_INPUT_ARGS, **TRAINER_ARGS},
        csv_report: {**EXTRACT_ARGS, **MATRIX_SETTINGS_ARGS, **TRAINER_ARGS},
        score: {**MARKET_ARGS, **SAVED_MODEL_ARGS},
        explain: {**MARKET_ARGS, **SAVED_MODEL_ARGS},
        recalibrate: INPUT_ARGS,
        freeze: {**MARKET_ARGS, **MATRIX_SETTINGS_ARGS},
        transform: {
            **MARKET_ARGS,
            "--layout": {"required": True, "help": "path of a layout.json"},
        },
        per_region: {**MARKET_ARGS, **MATRIX_SETTINGS_ARGS, **TRAINER_ARGS},
        score_by_region: {
            **MARKET_ARGS,
            "--models": {"required": True, "help": "output of per-region"},
        },
        backtest: {
            **MARKET_ARGS,
            **MATRIX_SETTINGS_ARGS,
            **TRAINER_ARGS,
            "--folds": {"type": int, "default": 5},
        },
        tune: {
            **MARKET_ARGS,
            **MATRIX_SETTINGS_ARGS,
            **TRAINER_ARGS,
            **GRID_SEARCH_ARGS,
            "--folds": {"type": int, "default": 3},
        },
        ingest: FEED_FOLDER_ARGS,
        ingest_parquet: INPUT_ARGS,
        restate: {**INPUT_ARGS, **DELIVERY_ARGS},
        upsert_prices: {"--prices": {"required": True}, **DELIVERY_ARGS},
        refresh: {**MARKET_ARGS, **DELIVERY_ARGS},
        stream_extracts: {**FEED_FOLDER_ARGS, **TRIGGER_ARGS},
        stream: {**STREAM_ARGS, **INPUT_ARGS, **TRIGGER_ARGS},
        query: {"name": {"choices": sorted(catalogue())}, **INPUT_ARGS},
    }
    parser = ArgumentParser(prog="spotband")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_specs in commands.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in arg_specs.items():
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--output", required=True, help="folder for the results or the store"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Log a one-line error and return 1 if the input is invalid or the output exists."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spotband").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (tables.InputError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _load_market(spark: SparkSession, args: Namespace) -> tables.Market:
    overrides = _get_provided_args(
        args, "prices", "summaries", "records", "lookup", "region"
    )
    return tables.read_market(
        spark, replace(tables.MarketPaths.in_folder(args.inputs), **overrides)
    )


def _build_matrix_from_args(spark: SparkSession, args: Namespace) -> FeatureMatrix:
    return build_matrix(
        _load_market(spark, args), VARIANTS[args.variant], _get_matrix_settings(args)
    )


def _get_matrix_settings(args: Namespace) -> MatrixSettings:
    return MatrixSettings(
        args.steps, args.train_ratio, max_categories=args.max_categories
    )


def _get_trainer_settings(args: Namespace) -> TrainerSettings:
    preset = PRESETS[args.preset]
    regimes = (
        Regimes(tuple(args.cuts), preset.regimes.names) if args.cuts else preset.regimes
    )
    return replace(
        preset, regimes=regimes, **_get_provided_args(args, *TRAINER_OVERRIDES)
    )


def _get_feed_folders(args: Namespace) -> list[tuple[Feed, str]]:
    return [(feed, getattr(args, f"{feed.name}_files")) for feed in FEEDS]


def _extracts(args: Namespace) -> Extracts:
    if bool(args.constraint_files) == bool(args.records):
        raise tables.InputError("Give either --constraint-files or --records")
    folders = {feed.name: folder for feed, folder in _get_feed_folders(args) if folder}
    return Extracts(folders, args.lookup, args.records)


def _get_provided_args(args: Namespace, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
