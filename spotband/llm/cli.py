"""CLI for the corpus operators: one subcommand per job, from Parquet input to an output folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotband.llm import warc
from spotband.llm.context_tree import DEFAULT_DEPTH, ContextTree, fit_context_tree
from spotband.llm.decontamination import Limits, remove_leaks
from spotband.llm.languages import LanguageModel, fit_language_model, identify_languages
from spotband.llm.quality import filter_quality
from spotband.llm.secret_scan import redact_secrets
from spotband.llm.sentence_pieces import encode_pieces
from spotband.llm.sharding import DEFAULT_SLOTS, ShardSet
from spotband.llm.simhash import SimHash, drop_near_duplicates
from spotband.llm.token_files import write_token_files
from spotband.session import build_session
from spotband.sources.sinks import write_parquet


def quality(spark: SparkSession, args: Namespace) -> None:
    """Filter out short or repetitive documents."""
    _write(filter_quality(_read_documents(spark, args)), args)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    _write(
        drop_near_duplicates(
            _read_documents(spark, args), SimHash(max_distance=args.max_distance)
        ),
        args,
    )


def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Remove passages that match benchmark items from the documents."""
    benchmark_df = spark.read.parquet(args.benchmark)
    _write(
        remove_leaks(
            _read_documents(spark, args), benchmark_df, Limits(args.match_words)
        ),
        args,
    )


def redact(spark: SparkSession, args: Namespace) -> None:
    """Replace credentials with a placeholder."""
    _write(redact_secrets(_read_documents(spark, args)), args)


def encode(spark: SparkSession, args: Namespace) -> None:
    """Add the SentencePiece token IDs of each document."""
    _write(encode_pieces(_read_documents(spark, args), args.tokenizer), args)


def token_files(spark: SparkSession, args: Namespace) -> None:
    """Write the token IDs of all documents as flat binary files."""
    write_token_files(
        _read_documents(spark, args), args.output, args.tokenizer, args.end_id
    )


def train_languages(spark: SparkSession, args: Namespace) -> None:
    """Train and save a language identification model on the documents with a lang label."""
    fit_language_model(_read_documents(spark, args)).save(spark, args.output)


def identify(spark: SparkSession, args: Namespace) -> None:
    """Add each document's languages and their proportions using a saved model."""
    _write(
        identify_languages(
            _read_documents(spark, args), LanguageModel.load(spark, args.model)
        ),
        args,
    )


def train_tree(spark: SparkSession, args: Namespace) -> None:
    """Train and save a context tree."""
    fit_context_tree(_read_documents(spark, args), args.depth).save(args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Write each document's code length under a saved context tree."""
    write_parquet(
        ContextTree.load(spark, args.model).score(_read_documents(spark, args)),
        args.output,
        "scores",
    )


def shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents into shards of roughly equal size in bytes."""
    ShardSet(spark, args.output).write(
        _read_documents(spark, args), args.shards, args.slots
    )


def rebalance(spark: SparkSession, args: Namespace) -> None:
    """Change the number of shards in the output folder, copying only the reassigned slots."""
    ShardSet(spark, args.output).rebalance(args.shards)


def normalise_warc(spark: SparkSession, args: Namespace) -> None:
    """Rewrite WARC archives with one gzip member per record, and index them."""
    warc.normalise_archives(warc.find_archives(spark, args.archives), args.output)


DOCUMENT_ARGS = {
    "--documents": {"required": True, "help": "Parquet table with doc_id and text"}
}
TOKENIZER_ARGS = {
    "--tokenizer": {"required": True, "help": "path of the vocabulary file"}
}
MODEL = {"--model": {"required": True, "help": "folder of the saved model"}}
SHARD_ARGS = {"--shards": {"type": int, "required": True}}
BENCHMARK_ARGS = {
    "--benchmark": {"required": True, "help": "Parquet table with item_id and text"},
    "--match-words": {"type": int, "default": Limits.match_words},
}
COMMANDS = {
    quality: DOCUMENT_ARGS,
    deduplicate: {
        **DOCUMENT_ARGS,
        "--max-distance": {"type": int, "default": SimHash.max_distance},
    },
    decontaminate: {**DOCUMENT_ARGS, **BENCHMARK_ARGS},
    redact: DOCUMENT_ARGS,
    encode: {**DOCUMENT_ARGS, **TOKENIZER_ARGS},
    token_files: {
        **DOCUMENT_ARGS,
        **TOKENIZER_ARGS,
        "--end-id": {"type": int, "required": True},
    },
    train_languages: DOCUMENT_ARGS,
    identify: {**DOCUMENT_ARGS, **MODEL},
    train_tree: {**DOCUMENT_ARGS, "--depth": {"type": int, "default": DEFAULT_DEPTH}},
    score: {**DOCUMENT_ARGS, **MODEL},
    shard: {
        **DOCUMENT_ARGS,
        **SHARD_ARGS,
        "--slots": {"type": int, "default": DEFAULT_SLOTS},
    },
    rebalance: SHARD_ARGS,
    normalise_warc: {
        "--archives": {"required": True, "help": "folder of .warc or .warc.gz files"}
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="spotband.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(SparkSession.getActiveSession() or build_session(), args)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.documents)


def _write(docs_df: DataFrame, args: Namespace) -> None:
    write_parquet(docs_df, args.output, "documents.parquet")
