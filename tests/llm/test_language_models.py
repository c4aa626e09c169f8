import math
from collections import Counter, defaultdict

import pytest

from spotband.llm.context_tree import ContextTree, fit_context_tree
from spotband.llm.token_scores import score_documents
from spotband.llm.unigrams import fit_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_docs_df,
    get_physical_plan,
    random_text,
    add_extra_columns,
)

DEPTH = 2
TRAINING_TEXTS = [
    "The cat sat on the mat",
    "the  CAT ate\nthe rat",
    None,
    "abababab é",
    "abababab é",
]


def get_bit_contexts(text):
    """Yield (preceding bits in the byte, context bytes with the most recent first, bit) for each bit."""
    data = b"\xff" * DEPTH + b" ".join((text or "").encode().lower().split()) + b"\xff"
    for offset in range(DEPTH, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - DEPTH : offset][::-1], int(
                bits[bit_index]
            )


def weighted_probability(events, depth=0):
    """Compute the context tree weighting (CTW) probability recursively, updating the KT estimator per bit."""
    estimate = 1.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        children[context[depth : depth + 1]].append((context, bit))
    if depth == DEPTH:
        return estimate
    return (
        estimate
        + math.prod(weighted_probability(c, depth + 1) for c in children.values())
    ) / 2


def textbook_score(text):
    history = defaultdict(list)
    for prefix, context, bit in (
        entry for train_text in TRAINING_TEXTS for entry in get_bit_contexts(train_text)
    ):
        history[prefix].append((context, bit))
    return sum(
        math.log10(
            weighted_probability([*history[prefix], event])
            / weighted_probability(history[prefix])
        )
        for prefix, *event in get_bit_contexts(text)
    )


def test_saved_context_tree_matches_reference_probabilities(spark, tmp_path):
    fit_context_tree(documents(spark, TRAINING_TEXTS), DEPTH).save(str(tmp_path))
    texts = [*TRAINING_TEXTS, "the cat sat", "tas tac eht", *EDGE_CASE_TEXTS[:9]]
    docs = add_extra_columns(documents(spark, texts), "block", "key", "token")
    scores = index_by_id(ContextTree.load(spark, str(tmp_path)).score(docs))
    assert [scores[i].log10_p for i in range(len(texts))] == pytest.approx(
        [*map(textbook_score, texts)]
    )
    fluent_score = scores[len(TRAINING_TEXTS)]
    reversed_score = scores[len(TRAINING_TEXTS) + 1]
    assert (
        fluent_score.n_bytes == 12
        and fluent_score.bits_per_byte < reversed_score.bits_per_byte
    )


def test_context_tree_table_contains_all_training_ngrams(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    table = fit_context_tree(docs, depth=1).table_for(docs.limit(0), with_training=True)
    assert all(
        s.n_listed == s.n_tokens
        for _, s in score_documents(docs, {"bytes": table}).collect()
    )


def test_untrained_context_tree_scores_eight_bits_per_byte(spark):
    tree = fit_context_tree(documents(spark, []), depth=0)
    assert tree.score(
        documents(spark, ["any text"])
    ).first().bits_per_byte == pytest.approx(8)
    assert tree.score(documents(spark, [])).collect() == []


def test_unigram_scores_match_reference_and_reuse_shuffle(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    train_texts = [*EDGE_CASE_TEXTS, random_text(30_000, seed=1)]
    rows = [
        *enumerate([*train_texts, random_text(500, seed=2)]),
        (-1, "one"),
        (-1, "one"),
        (None, "unseen"),
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = fit_unigrams(documents(spark, train_texts))
    scores_df = score_documents(
        make_docs_df(spark, rows), {"words": model.table}, block_bytes=10_000
    )
    actual = scores_df.collect()
    assert model.n_tokens == counts.total() and len(actual) == len(rows)
    for doc_id, score in actual:
        tokens = tokenize(dict(rows)[doc_id])
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert tuple(score) == (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(expected),
        )
    assert "ReusedExchange" in get_physical_plan(scores_df)
