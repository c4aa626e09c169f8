"""End-to-end tests for every CLI subcommand."""

import json

import pandas as pd
import pytest

from spotband.cli import main
from tests.markets import TABLES, export_csv

FAST_TRAINING_ARGS = "--rounds 2 --depth 2"
FEED_FOLDER_ARGS = " ".join(
    f"--{feed}-files {{csv}}/{feed}" for feed in ("price", "summary", "constraint")
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command, output_dir):
    assert main([*command.split(), "--output", str(output_dir)]) == 0
    return {path.name for path in output_dir.iterdir() if not path.name.startswith(".")}


def read_report(folder):
    [path] = folder.glob("*.csv")
    return pd.read_csv(path)


@pytest.fixture(scope="module")
def trained(spark, one_day, tmp_path_factory):
    folder = tmp_path_factory.mktemp("trained")
    run(f"matrix --inputs {one_day} --variant tiered", folder)
    run(f"train --matrix {folder} {FAST_TRAINING_ARGS}", folder)
    run(
        f"train --matrix {folder} {FAST_TRAINING_ARGS} --preset six_regimes --cuts -9 0 40 90 400",
        folder,
    )
    return folder


def test_presets_write_to_separate_directories(trained):
    assert read_report(trained / "standard" / "report")["class_name"].tolist() == [
        "Normal",
        "High",
        "Spike",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    six_regimes_dir = trained / "six_regimes"
    assert json.loads((six_regimes_dir / "model" / "model.json").read_text())[
        "cuts"
    ] == [-9, 0, 40, 90, 400]
    assert read_report(six_regimes_dir / "learning_curve")["round"].tolist() == [0, 1]
    assert len(read_report(six_regimes_dir / "confusion")) == 36
    assert read_report(six_regimes_dir / "feature_gains")[
        "gain"
    ].is_monotonic_decreasing
    for name in ("sweep_Floor", "sweep_Super-Spike"):
        assert read_report(six_regimes_dir / name)["threshold_pct"].tolist() == list(
            range(10, 100, 5)
        )


def test_builds_matrix_from_single_region_csv_files(worked, tmp_path):
    dropped_column_by_flag = {
        "prices": "price_seq",
        "summaries": "summary_seq",
        "records": "regionid",
    }
    dropped_column_by_flag["lookup"] = "lookup_seq"
    for (flag, dropped_column), table in zip(
        dropped_column_by_flag.items(), TABLES.values(), strict=False
    ):
        pdf = pd.read_parquet(table.path_in(worked)).drop(columns=dropped_column)
        pdf.rename(columns=str.upper).to_csv(tmp_path / f"{flag}.csv", index=False)
    path_args = " ".join(
        f"--{flag} {tmp_path}/{flag}.csv" for flag in dropped_column_by_flag
    )
    run(f"matrix {path_args} --region R1", tmp_path)
    train_pdf = pd.read_parquet(tmp_path / "train")
    assert train_pdf["Target_RRP"].tolist() == [300, 117, 0, -40]
    assert train_pdf["Constraint_Voltage_Stability_Lag1"].tolist() == [-3, 0, 0, 0]


def test_trains_on_external_csv_files(trained, tmp_path):
    for split in ("train", "validation"):
        pd.read_parquet(trained / split).to_csv(tmp_path / f"{split}.csv", index=False)
    split_args = f"--matrix {tmp_path}/train.csv --validation {tmp_path}/validation.csv"
    run(f"train {split_args} {FAST_TRAINING_ARGS}", tmp_path)
    actual, expected = (
        read_report(folder / "standard" / "report") for folder in (tmp_path, trained)
    )
    assert actual["support"].tolist() == expected["support"].tolist()


def test_saved_regional_models_reproduce_training_scores(one_day, tmp_path):
    run(f"per-region --inputs {one_day} {FAST_TRAINING_ARGS}", tmp_path)
    run(f"score-by-region --inputs {one_day} --models {tmp_path}", tmp_path / "again")
    original, rescored = (
        pd.read_parquet(folder / "scores") for folder in (tmp_path, tmp_path / "again")
    )
    joined = original.merge(rescored, on=["price_seq", "summary_seq"])
    assert len(rescored) > len(joined) == len(original)
    assert list(map(list, joined["probability_x"])) == list(
        map(list, joined["probability_y"])
    )


def test_missing_input_returns_exit_code_one(tmp_path, caplog):
    assert main(["matrix", "--inputs", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert "dispatch_price is missing" in caplog.text


def test_transform_reuses_frozen_layout(one_day, tmp_path):
    run(f"freeze --inputs {one_day} --variant top_k", tmp_path / "frozen")
    command = f"transform --inputs {one_day} --layout {tmp_path}/frozen/layout.json"
    assert run(command, tmp_path / "again") == {"matrix", "unseen_categories"}


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("score --inputs {tables} --model {model}", "scores"),
        ("backtest --inputs {tables} --folds 2 " + FAST_TRAINING_ARGS, "report"),
        (
            "tune --inputs {tables} --depths 1 2 --rates 0.1 --spike-weights 1 --folds 2 "
            + FAST_TRAINING_ARGS,
            "trials",
        ),
        ("csv-matrix --lookup {csv}/lookup.csv " + FEED_FOLDER_ARGS, "quarantine"),
        (
            "csv-report --lookup {csv}/lookup.csv "
            + f"{FEED_FOLDER_ARGS} {FAST_TRAINING_ARGS}",
            "evaluation",
        ),
        ("explain --inputs {tables} --model {model}", "mean_contributions"),
        ("recalibrate --inputs {tables}", "corrections"),
        ("ingest " + FEED_FOLDER_ARGS, "audit"),
        ("ingest-parquet --inputs {tables}", "dispatch_price.parquet"),
        ("restate --inputs {tables} --delivery first", "wide"),
        ("stream-extracts " + FEED_FOLDER_ARGS, "audit"),
        (
            "upsert-prices --prices {tables}/dispatch_price.parquet --delivery monday",
            "prices",
        ),
        ("refresh --inputs {tables} --delivery monday", "matrix"),
        ("stream lags --inputs {tables}", "intervals"),
        ("stream totals --inputs {tables}", "totals"),
        ("stream forecasts --inputs {tables} --model {model}", "forecasts"),
        ("query interval_gaps --inputs {tables}", "interval_gaps"),
    ],
    ids=lambda value: value.partition(" --")[0],
)
def test_command_writes_expected_output(one_day, trained, tmp_path, command, expected):
    model_dir = trained / "standard" / "model"
    formatted_command = command.format(
        tables=one_day, csv=export_csv(one_day, tmp_path), model=model_dir
    )
    assert expected in run(formatted_command, tmp_path / "out")
