import re
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spotband.llm.decontamination import Limits, find_leaks, remove_leaks
from spotband.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_docs_df,
    get_physical_plan,
    random_text,
    table,
    add_extra_columns,
)

LONG = random_text(30, seed=1)
OTHER = random_text(12, seed=2)
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, LONG),
    (2, OTHER),
    (3, "Two, words!"),
    (4, None),
    (5, "?!"),
    (None, "straße"),
]
short_word_lists = st.lists(
    st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=12
)


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, "item_id bigint, text string")


def part(text, start, stop):
    return " ".join(text.split()[start:stop])


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_ngram_matches(words, item_words, ngram_size):
    ngrams = [
        item_words[i : i + ngram_size] for i in range(len(item_words) - ngram_size + 1)
    ]
    return [
        i
        for i in range(len(words) - ngram_size + 1)
        if words[i : i + ngram_size] in ngrams
    ]


def brute_force_matches(words, items):
    matched_positions, matched_ids = set(), set()
    for item_id, item_words, ngram_size in items:
        for start in find_ngram_matches(words, item_words, ngram_size):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return matched_positions, matched_ids - {None}


@given(
    st.lists(short_word_lists, max_size=5),
    st.lists(st.sampled_from([b"a", b"b", b"c", b"x"])),
)
def test_suffix_automaton_matches_brute_force(sequences, words):
    items = [
        BenchmarkItem(str(n), item, min(4, len(item)))
        for n, item in enumerate(sequences)
    ]
    automaton = SuffixAutomaton(items)
    spans, matched_ids, longest_match = automaton.match(words)
    assert (
        {i for span in spans for i in range(*span)},
        matched_ids,
    ) == brute_force_matches(words, items)
    match_lengths = [
        n
        for item in sequences
        for n in range(1, len(item) + 1)
        if find_ngram_matches(words, item, n)
    ]
    assert longest_match == max(match_lengths, default=0)
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


@pytest.fixture(scope="module")
def texts():
    return [
        *EDGE_CASE_TEXTS,
        f"é {part(LONG, 3, 12)} é",
        f"é {part(LONG, 3, 13).upper().replace(' ', ', ')} é",
        f"{random_text(20_000, seed=3)} {OTHER} two-words {LONG}",
    ]


def test_find_leaks_matches_brute_force_without_shuffle(spark, texts):
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark))
    leaks_by_id = index_by_id(leaks_df)
    tokenized_items = [
        (item_id and str(item_id), tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ]
    items = [
        (item_id, words, min(10, len(words)))
        for item_id, words in tokenized_items
        if words
    ]
    for doc_id, text in enumerate(texts):
        positions, item_ids = brute_force_matches(tokenize(text), items)
        row = leaks_by_id[doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(tokenize(text)),
            len(positions),
            sorted(item_ids),
        )
    assert leaks_by_id[len(EDGE_CASE_TEXTS)].longest_match == 9
    assert leaks_by_id[len(EDGE_CASE_TEXTS) + 1].remainder == "é \n é"
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_chunked_benchmark_gives_same_result(spark, texts):
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark)
    chunked_leaks_df = find_leaks(docs_df, benchmark_df, Limits(automaton_words=35))
    assert index_by_id(chunked_leaks_df) == index_by_id(
        find_leaks(docs_df, benchmark_df)
    )


def test_flags_match_that_meets_item_coverage_threshold(spark):
    docs_df = documents(spark, [part(OTHER, 0, 5), part(OTHER, 0, 6)])
    leaks_by_id = index_by_id(
        find_leaks(docs_df, benchmark(spark), replace(Limits(), item_coverage=0.5))
    )
    assert [leaks_by_id[0].n_hit, leaks_by_id[1].n_hit] == [0, 6]


@pytest.mark.parametrize("automaton_words", [1000, 72])
def test_remove_leaks_strips_spans_and_drops_unrecoverable_documents(
    spark, automaton_words
):
    clean_text = random_text(60, seed=4)
    nested_leak_text = f"{clean_text} {part(OTHER, 0, 6)} {LONG} {part(OTHER, 6, 12)}"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, None),
        (2, f"{clean_text}. {LONG}."),
        (3, LONG),
        (4, nested_leak_text),
    ]
    docs_df = add_extra_columns(
        make_docs_df(spark, rows), "_leaks", "_remainder", "n_hit"
    )
    cleaned_df = remove_leaks(
        docs_df, benchmark(spark), Limits(automaton_words=automaton_words)
    )
    assert cleaned_df.columns == docs_df.columns
    extra_values = tuple(docs_df.columns[2:])
    expected = [
        (1, clean_text),
        (1, clean_text),
        (None, None),
        (2, f"{clean_text}. \n."),
    ]
    assert list(map(tuple, cleaned_df.collect())) == [
        row + extra_values for row in expected
    ]


def test_handles_empty_inputs_and_column_name_collision(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).collect() == []
    docs_df = add_extra_columns(documents(spark, [LONG]), "n_hit")
    assert find_leaks(docs_df, benchmark(spark, [])).select(
        "n_words", "n_hit"
    ).collect() == [(30, 0)]
