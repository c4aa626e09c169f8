"""A unigram language model with additive smoothing, used as a baseline for other scores."""

import math
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, zeroifnull

from spotband.llm.batches import TEXT_COLUMN
from spotband.llm.token_scores import TokenizerSpec, TokenTable, count_tokens
from spotband.llm.words import split_words_with_end_token
from spotband.session import checkpoint


def _tokenize_lowercase(texts: pa.StringArray) -> pa.ListArray:
    return split_words_with_end_token(pc.ascii_lower(texts))


WORD_TOKENIZER_SPEC = TokenizerSpec(_tokenize_lowercase, "string")


class UnigramModel(NamedTuple):
    """Word log probabilities and the number of training tokens they were estimated from."""

    table: TokenTable
    n_tokens: int


def fit_unigrams(
    train_df: DataFrame, smoothing: float = 0.1, text: str = TEXT_COLUMN
) -> UnigramModel:
    """Fit a model on ASCII-lowercased words plus one end token per text, even a null or empty one.

    ``smoothing`` is added to the count of every token, including a single out-of-vocabulary token.
    """
    counts_df = checkpoint(count_tokens(train_df, WORD_TOKENIZER_SPEC, text))
    n_tokens, vocab_size = counts_df.agg(zeroifnull(F.sum("n")), count("*")).first()
    total = n_tokens + smoothing * (vocab_size + 1)
    log_probs_df = counts_df.select(
        "token", log10((col("n") + smoothing) / total).alias("log10_p")
    )
    return UnigramModel(
        TokenTable(WORD_TOKENIZER_SPEC, log_probs_df, math.log10(smoothing / total)),
        n_tokens,
    )
