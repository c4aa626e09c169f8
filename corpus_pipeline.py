"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    python corpus_pipeline.py INPUTS OUTPUT [--resume]

``INPUTS`` holds the Parquet tables ``documents`` and ``benchmark``. Every stage is written to a folder
of its name in ``OUTPUT`` and read again by the next, so each can be inspected and a run resumed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spotband.llm import stages
from spotband.session import build_session, make_scratch_path

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_of_each),
    ("benchmark_decontamination", stages.cut_benchmark_passages),
    ("secret_scans", stages.mask_secrets),
    ("sentencepiece_encoding", stages.encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize the documents in ``sf_dir``, writing stage outputs under ``spark.checkpoint.dir``."""
    return stages.run_stages(spark, STAGES, sf_dir, make_scratch_path(spark, "corpus"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of every stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep stages that are finished"
    )
    args = parser.parse_args()
    stages.run_stages(build_session(), STAGES, args.inputs, args.output, args.resume)


if __name__ == "__main__":
    main()
