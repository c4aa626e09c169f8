"""Locate input tables and tokenizer files for the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_SETTING = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_SETTING)):
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_SETTING} to the folder that holds {name}"
        )
    return os.path.join(folder, name)
