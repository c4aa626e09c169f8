"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. A *node* is one decision, identified by the preceding
bits of its byte and a context of the previous 0 to ``depth`` bytes. Each node has a Krichevsky-Trofimov
(KT) estimate from its counts of zeros and ones, and its weighted probability is half that estimate plus
half the product of its children's. The probability of the next bit, given the training texts, is then a
mixture of the estimates at all depths, weighted by their posteriors.

The estimates depend only on counts, not on order, so fitting takes one byte n-gram count followed by
one aggregation and one join per depth. A node has at most 256 children, so none of these steps has a
hot key. The tree is kept as a distributed table.

Texts are normalised by lowercasing A-Z, joining words with a single space and appending an end byte.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    log,
    map_from_entries,
    sequence,
    shiftright,
)

from spotband.functions.values import as_column
from spotband.llm.batches import ID_COLUMN, TEXT_COLUMN, to_utf8_bytes
from spotband.llm.token_scores import (
    TokenizerSpec,
    TokenTable,
    count_tokens,
    score_documents,
)
from spotband.session import checkpoint
from spotband.sources import files
from spotband.sources.sinks import write_parquet

DEFAULT_DEPTH = 4
# A byte and its context are packed into one signed 64-bit integer, with the most recent byte lowest.
MAX_DEPTH = 6
# Marks the end of a text and left-pads the context at its start. It never occurs in UTF-8.
BOUNDARY_BYTE = b"\xff"
# Levels up to this depth are safe to broadcast: at most 256 contexts of 255 nodes for any corpus.
BROADCAST_DEPTH = 1
NODE_SCHEMA = "node bigint, p_zero double, p_one double"


@dataclass(frozen=True)
class ContextTree:
    """One node table per depth, with the next-bit probabilities to use when no deeper node matches."""

    levels: list[DataFrame]

    @property
    def depth(self) -> int:
        """The maximum context length in bytes."""
        return len(self.levels) - 1

    def score(
        self, docs: DataFrame, key: str = ID_COLUMN, text: str = TEXT_COLUMN
    ) -> DataFrame:
        """Return the key, encoded ``n_bytes``, ``log10_p`` and ``bits_per_byte`` for each input row.

        Scoring does not update the model. A null or empty text is scored as just the end byte.
        """
        scores = score_documents(
            docs, {"_coded": self.table_for(docs, text)}, key, text
        )
        byte_scores = col("_coded")
        return scores.select(
            as_column(key),
            byte_scores.n_tokens.alias("n_bytes"),
            byte_scores.log10_p.alias("log10_p"),
            bits_per_token(byte_scores).alias("bits_per_byte"),
        )

    def table_for(
        self, docs: DataFrame, text: str = TEXT_COLUMN, with_training: bool = False
    ) -> TokenTable:
        """Build a lookup table of the last byte's log probability for each distinct n-gram in ``docs``.

        Each bit takes its probability from the deepest matching node in the tree.
        ``with_training`` also includes the training n-grams, without rereading the training texts.
        """
        tokenizer = _byte_ngram_tokenizer(self.depth)
        bit_columns = [f"bit_{position}" for position in range(8)]
        ngrams = count_tokens(docs, tokenizer, text).select("token")
        if with_training:
            last_bit_nodes = self.levels[-1].filter("(node & 128) != 0")
            even_token = expr("(node & -256) | shiftleft(node & 127, 1)")
            ngrams = ngrams.union(
                last_bit_nodes.select(explode(array(even_token, even_token + 1)))
            ).distinct()
        ngrams = ngrams.select("token", *(lit(None).alias(bit) for bit in bit_columns))
        backoff_exprs = [
            expr(
                f"coalesce({bit}, chances[shiftright((token & 255) | 256, {position})]) AS {bit}"
            )
            for position, bit in enumerate(bit_columns)
        ]
        for depth in reversed(range(len(self.levels))):
            contexts = _group_by_context(self.levels[depth])
            if depth <= BROADCAST_DEPTH:
                contexts = broadcast(contexts)
            ngrams = ngrams.withColumn(
                "context", shiftright("token", 8).bitwiseAND(_low_bytes_mask(depth))
            )
            ngrams = ngrams.join(contexts, "context", "left").select(
                "token", *backoff_exprs
            )
        log_prob_sql = " + ".join(
            f"log10(coalesce({bit}, 0.5D))" for bit in bit_columns
        )
        return TokenTable(
            tokenizer,
            checkpoint(ngrams.select("token", expr(log_prob_sql).alias("log10_p"))),
        )

    def save(self, folder: str) -> None:
        """Write each level as a Parquet table, overwriting any existing tree in ``folder``."""
        with files.finishing(
            self.levels[0].sparkSession, f"{folder}/tree.json", {"depth": self.depth}
        ):
            for depth, level in enumerate(self.levels):
                write_parquet(level, folder, f"depth_{depth}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ContextTree":
        """Load a tree written by :meth:`save`."""
        if not (metadata := files.read_completion_marker(spark, f"{folder}/tree.json")):
            raise FileNotFoundError(f"{folder} holds no finished context tree")
        paths = [f"{folder}/depth_{depth}" for depth in range(metadata["depth"] + 1)]
        return cls([spark.read.schema(NODE_SCHEMA).parquet(path) for path in paths])


def fit_context_tree(
    training: DataFrame, depth: int = DEFAULT_DEPTH, text: str = TEXT_COLUMN
) -> ContextTree:
    """Fit a tree on all texts, including duplicates. With no training data, each byte costs 8 bits."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes")
    mixture_levels: list[DataFrame] = []
    for level, nodes in enumerate(
        _compute_weights_bottom_up(
            count_tokens(training, _byte_ngram_tokenizer(depth), text), depth
        )
    ):
        if mixture_levels:
            nodes = nodes.withColumn("parent", _ancestor_node(level - 1))
            nodes = nodes.join(
                mixture_levels[-1].withColumnRenamed("node", "parent"), "parent"
            )
        else:
            nodes = nodes.withColumns(
                {"zero": lit(0.0), "one": lit(0.0), "rest": lit(1.0)}
            )
        mixture_levels.append(checkpoint(_add_weighted_estimate(nodes)))
    # The remaining weight goes to unseen deeper nodes, which predict each bit with probability 0.5.
    probabilities = [
        (col(bit) + col("rest") / 2).alias(f"p_{bit}") for bit in ("zero", "one")
    ]
    return ContextTree(
        [level.select("node", *probabilities) for level in mixture_levels]
    )


def bits_per_token(scores: Column) -> Column:
    """Return the mean code length in bits for a score struct from :func:`score_documents`."""
    return -scores.log10_p * math.log2(10) / scores.n_tokens


def byte_grams(texts: pa.StringArray, depth: int) -> pa.ListArray:
    """Pack each byte of each normalised text, including the end byte, with ``depth`` bytes of context."""
    padded = [
        BOUNDARY_BYTE * depth + b" ".join(text.lower().split()) + BOUNDARY_BYTE
        for text in to_utf8_bytes(texts)
    ]
    data = np.frombuffer(bytes(7) + b"".join(padded), np.uint8)
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    sizes = np.array([len(text) for text in padded])
    padding_indices = (np.cumsum(sizes) - sizes)[:, None] + np.arange(depth)
    ngrams = np.delete(
        (windows & _low_bytes_mask(depth + 1)).view(np.int64), padding_indices.ravel()
    )
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes - depth)), ngrams)


def _byte_ngram_tokenizer(depth: int) -> TokenizerSpec:
    return TokenizerSpec(partial(byte_grams, depth=depth), "bigint")


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _ancestor_node(depth: int) -> Column:
    return col("node").bitwiseAND(_low_bytes_mask(depth + 1))


def _group_by_context(level: DataFrame) -> DataFrame:
    """Collect each context's bit probabilities into the map column ``chances``.

    Each map key is a leading 1, the preceding bits of the byte, and then the predicted bit.
    """
    entries = expr(
        "map_entries(map((node & 255) * 2, p_zero, (node & 255) * 2 + 1, p_one))"
    )
    probability_map = map_from_entries(flatten(collect_list(entries))).alias("chances")
    nodes = level.withColumn("context", shiftright("node", 8))
    return nodes.repartition("context").groupBy("context").agg(probability_map)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per bit of its last byte.

    In ``node``, the last byte is replaced by a leading 1 and the bits that precede ``bit``.
    """
    return (
        ngrams.withColumn("place", explode(sequence(lit(0), lit(7))))
        .withColumn(
            "node", expr("(token & -256) | shiftright((token & 255) | 256, place + 1)")
        )
        .withColumn("bit", bit_get("token", "place") == 1)
    )


def _compute_weights_bottom_up(counts: DataFrame, depth: int) -> list[DataFrame]:
    """Return, per depth, each node's counts and the log ``odds`` of its estimate versus its children's."""
    leaves = checkpoint(
        _explode_bit_decisions(counts)
        .groupBy("node")
        .agg(expr("sum(if(bit, 0, n)) AS zeros"), expr("sum(if(bit, n, 0)) AS ones"))
    )
    log_kt = _log_kt_estimate(col("zeros"), col("ones"))
    log_children = col("deeper")
    levels = [leaves.withColumns({"weighted": log_kt, "odds": lit(math.inf)})]
    for level in reversed(range(depth)):
        sums = [F.sum(name).alias(name) for name in ("zeros", "ones")]
        parents = levels[0].groupBy(_ancestor_node(level).alias("node"))
        parents = parents.agg(*sums, F.sum("weighted").alias("deeper")).withColumn(
            "odds", log_kt - log_children
        )
        # Average the two probabilities in log space (log-sum-exp).
        weighted = log_children + expr(
            "greatest(odds, 0D) + log1p(exp(-abs(odds))) - ln(2)"
        )
        levels.insert(0, checkpoint(parents).withColumn("weighted", weighted))
    return levels


def _add_weighted_estimate(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to the mixture, scaled by its share of the remaining weight (``rest``)."""
    weight_per_count = expr("rest / (1 + exp(-odds)) / (zeros + ones + 1)")
    return nodes.select(
        "node",
        (col("zero") + weight_per_count * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight_per_count * (col("ones") + 0.5)).alias("one"),
        expr("rest / (1 + exp(odds)) AS rest"),
    )


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a bit sequence with these counts."""
    log_gamma_ratio = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_gamma_ratio - math.log(math.pi)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by 8 for about ten decimals of accuracy."""
    rising_factorial = reduce(lambda acc, i: acc * (value + i), range(1, 8), value)
    x = value + 8
    correction = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    return (
        (x - 0.5) * log(x)
        - x
        + math.log(2 * math.pi) / 2
        + correction
        - log(rising_factorial)
    )
