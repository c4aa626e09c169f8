"""Built-in corpus queries. Each takes a session and an input folder, and returns per-document results.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``, ``text``) and
``pages`` (``page_id``, ``url``, ``html``). Large outputs are returned as digests, so that two runs can
be compared cheaply. Output files are written to a new folder under ``spark.checkpoint.dir``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from spotband.llm import warc
from spotband.llm.batches import ID_COLUMN, TEXT_COLUMN
from spotband.llm.context_tree import bits_per_token, fit_context_tree
from spotband.llm.decontamination import find_leaks
from spotband.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    resolve_tokenizer_path,
)
from spotband.llm.languages import fit_language_model, identify_languages
from spotband.llm.quality import evaluate_quality
from spotband.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from spotband.llm.sentence_pieces import encode_pieces
from spotband.llm.sharding import ShardSet, record_size
from spotband.llm.simhash import near_duplicate_groups
from spotband.llm.token_files import read_token_files, write_token_files
from spotband.llm.token_scores import score_documents
from spotband.llm.unigrams import fit_unigrams
from spotband.session import make_scratch_path

EOS_TOKEN_ID = 2
NUM_SHARDS = 16


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-gram matches with the benchmark, and summarise the matched items."""
    leaks = find_leaks(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        keep=[ID_COLUMN],
    )
    return leaks.select(
        ID_COLUMN,
        "n_words",
        "n_hit",
        _array_size(col("items")).alias("n_items"),
        _sha256_digest(col("items")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the generic kinds.

    Generic kinds span the whole match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    return find_secrets(_read_documents(spark, folder), rules, keep=[ID_COLUMN]).select(
        ID_COLUMN,
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        _sha256_digest(format_spans(filter_by_kind(*generic_kinds))).alias(
            "base_sha256"
        ),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to binary token files and read back each one's location and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, folder),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with context-tree and unigram models trained on a 90% split."""
    docs = _read_documents(spark, folder)
    is_held_out = _in_fold(0, of=10)
    training = docs.filter(~is_held_out)
    unigrams = fit_unigrams(training)
    ngram_table = fit_context_tree(training).table_for(
        docs.filter(is_held_out), with_training=True
    )
    return score_documents(
        docs, {"words": unigrams.table, "bytes": ngram_table}
    ).select(
        ID_COLUMN,
        is_held_out.alias("held_out"),
        col("words.n_tokens"),
        col("words.n_listed").alias("n_known"),
        lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("bytes.log10_p").alias("score"),
        bits_per_token(col("bytes")).alias("bits_per_byte"),
    )


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to whole-file gzip WARCs, make them seekable, and read them back via the index."""
    output_dir = make_scratch_path(spark, "archives")
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), f"{output_dir}/monolithic"
    )
    index = warc.normalise_archives(archives, f"{output_dir}/seekable")
    return warc.extract_pages(warc.read_records(index)).drop("url", "html")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write 16 shards balanced by byte size and read back each document's shard and position."""
    shards = ShardSet(spark, make_scratch_path(spark, "shards"))
    shards.write(_read_documents(spark, folder), NUM_SHARDS)
    return shards.read().select(
        ID_COLUMN,
        record_size().alias("size"),
        crc32(coalesce(TEXT_COLUMN, lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language with a model trained on two thirds of the corpus."""
    docs = _read_documents(spark, folder)
    is_held_out = _in_fold(1, of=3)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out)), keep=[ID_COLUMN]
    ).select(
        ID_COLUMN,
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        _array_size(col("languages")).alias("n_languages"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return evaluate_quality(_read_documents(spark, folder), keep=[ID_COLUMN]).select(
        ID_COLUMN,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_passage_words",
        "longest_repeat",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    # to_json is twice as fast as casting each id to a string and joining them.
    ids_csv = btrim(to_json("ids"), lit("[]"))
    return encode_pieces(
        _read_documents(spark, folder), model_file, keep=[ID_COLUMN], round_trip=True
    ).select(
        ID_COLUMN,
        _array_size(col("ids")).alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id hashes to ``fold``. The split is deterministic; null ids are in no fold."""
    return (crc32(col(ID_COLUMN).cast("string").cast("binary")) % of).eqNullSafe(fold)


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")


def _sha256_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
