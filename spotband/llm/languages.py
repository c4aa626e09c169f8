"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed byte n-grams. A text is modelled as a sequence of short
segments, each drawn from one language and scored by the likelihood of its n-grams.
Expectation-maximisation estimates the language proportions. Starting from the top language, further
languages are added greedily if they improve the log likelihood by more than a penalty.

Fitting is a single count aggregation over all labelled texts. The model has a fixed size per language,
so it is broadcast and inference needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotband.functions.values import as_column
from spotband.llm.batches import (
    TEXT_COLUMN,
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    slice_batches,
    to_utf8_bytes,
    sanitize_utf8,
)
from spotband.sources.sinks import write_parquet

UNDETERMINED = "und"
BUCKET_BITS = 18
# An odd multiplier for each n-gram length, for multiplicative hashing.
HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
SEGMENT_BYTES = 16
SEGMENTS_PER_BATCH = 2048
# Weight of the uniform component in each distribution, so that unseen n-grams favour no language.
SMOOTHING = 0.01
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-3

# Non-letter ASCII characters map to 0, and all-zero n-grams hash to bucket 0.
LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a matrix of log probabilities by n-gram bucket and language."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> "LanguageModel":
        """Build a model by collecting ``lang`` and ``log_probabilities`` rows (1 MB each) to the driver."""
        table = df.toArrow().sort_by("lang")
        by_language = pc.list_flatten(table["log_probabilities"]).to_numpy()
        by_bucket = by_language.reshape(len(table), 1 << BUCKET_BITS).T
        return cls(table["lang"].to_pylist(), np.ascontiguousarray(by_bucket))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        return cls.from_table(spark.read.parquet(f"{folder}/languages"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as the Parquet table ``languages``."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_probabilities": pa.array(
                list(self.log_probabilities.T), pa.list_(pa.float32())
            ),
        }
        write_parquet(spark.createDataFrame(pa.table(columns)), folder, "languages")


def fit_language_model(
    training: DataFrame,
    label: str = "lang",
    text: str = TEXT_COLUMN,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on all texts with a non-null label, skipping labels whose texts contain no letters.

    ``max_languages`` caps the model size at 1 MB per language. More labels raise a ``ValueError``.
    """
    labelled = training.select(
        as_column(label).cast("string").alias("lang"), sanitize_utf8(text)
    )
    labelled = labelled.filter("lang IS NOT NULL")
    if (num_labels := labelled.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"There are {num_labels} labels; raise max_languages to learn them all"
        )

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch, texts in slice_batches(batches, 1):
            for lang in batch.column(0).unique():
                segments, _ = _segment_texts(
                    texts.filter(pc.equal(batch.column(0), lang))
                )
                for buckets in _ngram_buckets(segments):
                    np.add.at(counts[lang.as_py()], buckets, 1)
        for lang, bucket_counts in counts.items():
            seen_buckets = np.flatnonzero(bucket_counts[1:]) + 1
            yield pa.repeat(lang, len(seen_buckets)), seen_buckets, bucket_counts[
                seen_buckets
            ]

    partial_counts = map_batches(
        labelled, count_ngrams, "lang string, bucket int, n bigint"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    schema = "lang string, log_probabilities array<float>"
    return LanguageModel.from_table(
        totals.groupBy("lang").applyInArrow(_counts_to_log_probabilities, schema)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 3.0,
    text: str = TEXT_COLUMN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``languages`` sorted by descending share, the top language ``lang_pred``, and its ``score``.

    Each additional language must improve the log likelihood by ``penalty`` times the log of the text
    length. The score is the top language's share times the posterior probability that its segments are
    in that language. Ties go to the first language in sorted order. If the text is null or has no
    letters, or the model has no languages, the result is ``und``, score 0 and an empty list.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def infer_mixtures(texts: pa.StringArray) -> Columns:
        return zip(*_identify_batch(texts, broadcast_model.value, penalty), strict=True)

    added_schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return add_computed_columns(docs, text, infer_mixtures, added_schema, keep)


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the EM mixture weights and log likelihood for a segment-by-language likelihood matrix."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_ITERATIONS):
        prev_shares = shares
        shares = shares * (1 / (likelihoods @ shares) @ likelihoods) / len(likelihoods)
        if abs(shares - prev_shares).max() < CONVERGENCE_TOLERANCE:
            break
    return shares, np.log(likelihoods @ shares).sum()


def select_languages(
    likelihoods: np.ndarray, min_gain: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select languages and return their indices and proportions.

    Each language after the first must improve the log likelihood by more than ``min_gain``.
    """
    full_shares, max_loglik = estimate_proportions(likelihoods)
    top_language, *candidates = np.argsort(-full_shares, kind="stable").tolist()
    selected = [top_language]
    shares = np.ones(1)
    loglik = np.log(likelihoods[:, top_language]).sum()
    for language in candidates:
        if max_loglik - loglik <= min_gain:
            break
        new_shares, new_loglik = estimate_proportions(
            likelihoods[:, [*selected, language]]
        )
        if new_loglik - loglik > min_gain:
            selected = [*selected, language]
            shares = new_shares
            loglik = new_loglik
    return selected, shares


def _segment_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as a matrix with one segment per row, and each text's row offsets.

    Each text is zero-padded so that no n-gram spans two texts.
    """
    min_padding = max(HASH_MULTIPLIERS) - 1
    encoded = to_utf8_bytes(pc.utf8_lower(texts))
    segment_counts = [
        math.ceil((len(text) + min_padding) / SEGMENT_BYTES) for text in encoded
    ]
    padded = (
        text.ljust(n * SEGMENT_BYTES)
        for text, n in zip(encoded, segment_counts, strict=True)
    )
    letters = np.frombuffer(
        b"".join(padded).translate(LETTER_TRANSLATION_TABLE), np.uint8
    )
    return letters.reshape(-1, SEGMENT_BYTES), np.cumsum([0, *segment_counts])


def _ngram_buckets(segments: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram ending at each byte."""
    data = np.concatenate([np.zeros(3, np.uint8), segments.ravel()])
    windows = np.ndarray(segments.size, ">u4", data, strides=(1,)).astype(np.uint32)
    for length, multiplier in HASH_MULTIPLIERS.items():
        yield (windows & (1 << 8 * length) - 1) * multiplier >> 32 - BUCKET_BITS


def _counts_to_log_probabilities(counts: pa.Table) -> pa.Table:
    frequencies = np.bincount(counts["bucket"], counts["n"], 1 << BUCKET_BITS)
    log_probs = np.log(
        (1 - SMOOTHING) * frequencies / frequencies.sum() + SMOOTHING / len(frequencies)
    )
    log_probs[0] = 0
    return pa.table(
        {
            "lang": counts["lang"][:1],
            "log_probabilities": [log_probs.astype(np.float32)],
        }
    )


def _segment_log_likelihoods(segments: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return log likelihoods by segment and language, relative to each segment's best language.
    Each byte occurs in several overlapping n-grams, so the sum is divided by their count.
    """
    logliks = np.zeros((len(segments), len(model.languages)))
    for buckets in _ngram_buckets(segments):
        for start in range(0, len(segments), SEGMENTS_PER_BATCH):
            rows = slice(start, start + SEGMENTS_PER_BATCH)
            buckets_by_byte = buckets.reshape(segments.shape)[rows].T
            logliks[rows] += model.log_probabilities.take(buckets_by_byte, axis=0).sum(
                axis=0
            )
    return (logliks - logliks.max(axis=1, keepdims=True)) / sum(HASH_MULTIPLIERS)


def _identify_batch(
    texts: pa.StringArray, model: LanguageModel, penalty: float
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return predictions
    segments, offsets = _segment_texts(texts)
    logliks = _segment_log_likelihoods(segments, model)
    is_nonempty = segments.any(axis=1)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, r"\pL")
    ).to_pylist():
        rows = slice(offsets[index], offsets[index + 1])
        predictions[index] = _predict_languages(
            logliks[rows][is_nonempty[rows]], model.languages, penalty
        )
    return predictions


def _predict_languages(
    logliks: np.ndarray, labels: list[str], penalty: float
) -> tuple[str, float, list]:
    likelihoods = np.exp(logliks)
    selected, shares = select_languages(
        likelihoods, penalty * math.log(len(logliks) * SEGMENT_BYTES)
    )
    ranked = sorted(
        zip(selected, shares.tolist(), strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )
    top_language, top_share = ranked[0]
    log_evidence = (
        top_share * likelihoods[:, top_language] / (likelihoods[:, selected] @ shares)
    ) @ logliks
    odds = np.exp(log_evidence - log_evidence.max())
    languages = [(labels[language], share) for language, share in ranked]
    return (
        labels[top_language],
        min(1.0, top_share * odds[top_language] / odds.sum()),
        languages,
    )
