import os.path
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from spotband.llm.quality import METRIC_COLUMNS, filter_quality, evaluate_quality
from spotband.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    get_physical_plan,
    random_text,
    add_extra_columns,
)


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(find_repeated_ngram_positions(words, 3)),
        len(find_repeated_ngram_positions(words, 20)),
        next(
            n
            for n in range(len(words) + 1)
            if not find_repeated_ngram_positions(words, n + 1)
        ),
    )


def make_text_with_repeat(n_words, repeat_len):
    return f"{random_text(repeat_len, seed=1)} {random_text(n_words - 2 * repeat_len, seed=2)} {random_text(repeat_len, seed=1)}"


@given(st.lists(st.sampled_from([0, 2, 4]), max_size=50), st.sampled_from([1, 5]))
def test_suffix_array_lcp_and_repeats_match_brute_force(body, sentinel):
    symbols = [*body, sentinel]
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[i:] for i in suffix_array]
    assert suffixes == sorted(symbols[i:] for i in range(len(symbols)))
    expected_lcp = [
        len(os.path.commonprefix(suffixes[i - 1 : i + 1]))
        for i in range(1, len(symbols))
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]
    repeats = find_maximal_repeats(np.array(symbols))
    assert (np.diff(repeats.starts + repeats.lengths) > 0).all()
    for n in (1, 3, 6):
        assert {
            *np.flatnonzero(repeats.cover(len(symbols), n))
        } == find_repeated_ngram_positions(symbols, n)


def test_metrics_match_reference_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text_with_repeat(300, 25),
        random_text(400, 3, "ab"),
        random_text(70_000, seed=4),
    ]
    metrics_df = evaluate_quality(
        add_extra_columns(documents(spark, texts), "kept", "_measures")
    )
    assert [tuple(row[c] for c in METRIC_COLUMNS) for row in metrics_df.collect()] == [
        *map(plain_measures, texts)
    ]
    assert "Exchange" not in get_physical_plan(metrics_df)


def test_rejects_long_run_of_single_word(spark):
    row = evaluate_quality(documents(spark, ["spam " * 300_000])).first()
    assert (row.longest_repeat, row.n_repeat_words, row.kept) == (
        299_999,
        300_000,
        False,
    )


def test_quality_thresholds_are_inclusive(spark):
    at_threshold = [
        random_text(50, 6),
        make_text_with_repeat(60, 15),
        make_text_with_repeat(200, 20),
        make_text_with_repeat(2000, 100),
    ]
    past_threshold = [
        random_text(49, 6),
        make_text_with_repeat(59, 15),
        make_text_with_repeat(199, 20),
        make_text_with_repeat(2000, 101),
    ]
    rows = [
        (None, text)
        for text in [*at_threshold, None, "", *past_threshold, *at_threshold]
    ]
    docs = add_extra_columns(make_docs_df(spark, rows), "kept", "n_words")
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.text, row.kept) for row in filtered_df.collect()] == [
        (text, "kept") for text in at_threshold * 2
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
