"""Corpus pipeline stages that wrap the operators, and a runner that persists each stage's output.

A stage takes a SparkSession, the documents output by the previous stage, and the input table directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, nullif, size

from spotband.llm.batches import TEXT_COLUMN, unique_column_name
from spotband.llm.decontamination import remove_leaks
from spotband.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
)
from spotband.llm.quality import filter_quality
from spotband.llm.secret_scan import redact_secrets
from spotband.llm.sentence_pieces import encode_pieces
from spotband.llm.simhash import drop_near_duplicates
from spotband.sources import files
from spotband.sources.sinks import write_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

LENGTH = "n_chars"


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out short or repetitive documents, including null and empty ones."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate exact duplicates, near-duplicates and repeated rows, keeping the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages that match the ``benchmark`` table, and drop mostly contaminated documents.

    ``n_chars`` is updated for modified texts. All other rows, including null texts, are unchanged.
    """
    return _apply_text_edit(
        docs, lambda df: remove_leaks(df, read_table(spark, folder, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for modified texts. No rows are dropped."""
    return _apply_text_edit(docs, redact_secrets)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add SentencePiece ``ids`` and their count, ``n_tokens``. Null and empty texts have no tokens."""
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``folder``.

    Each stage's output is written to ``output_dir`` and read back. With ``resume``, stages completed
    by a previous run on the same input directory are skipped.
    """
    docs = read_table(spark, folder, "documents")
    stage_names = []
    for name, stage in stages:
        stage_names.append(name)
        marker_path = f"{output_dir}/{name}.json"
        lineage = {"input": folder, "stages": stage_names}
        resume = resume and files.read_completion_marker(spark, marker_path) == lineage
        if resume:
            docs = spark.read.parquet(f"{output_dir}/{name}")
            continue
        for downstream_name, _ in stages[len(stage_names) :]:
            files.write_json(spark, f"{output_dir}/{downstream_name}.json", None)
        with files.finishing(spark, marker_path, lineage):
            docs = write_parquet(stage(spark, docs, folder), output_dir, name)
    return docs


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if LENGTH not in docs.columns:
        return edit_fn(docs)
    old_length_col = unique_column_name(docs, "_length")
    edited_df = edit_fn(docs.withColumn(old_length_col, length(TEXT_COLUMN)))
    new_length = nullif(length(TEXT_COLUMN), col(old_length_col)).cast(
        docs.schema[LENGTH].dataType
    )
    return edited_df.withColumn(LENGTH, coalesce(new_length, LENGTH)).drop(
        old_length_col
    )
