from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spotband.llm.inputs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from spotband.llm.pair_agenda import BpeMerger
from spotband.llm.sentence_pieces import (
    LibraryMismatchError,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    random_text,
    table,
    add_extra_columns,
)

symbol = st.integers(0, 4)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(Path(model_file).read_bytes(), verify=False)


def reference_bpe_merge(word, merges):
    while candidates := [
        (merges[pair][0], i) for i, pair in enumerate(pairwise(word)) if pair in merges
    ]:
        i = min(candidates)[1]
        word = [*word[:i], merges[word[i], word[i + 1]][1], *word[i + 2 :]]
    return word


@given(
    st.dictionaries(st.tuples(symbol, symbol), st.tuples(st.integers(0, 2), symbol)),
    st.lists(st.lists(symbol, max_size=70), min_size=1),
)
def test_batch_and_single_word_bpe_merge_lowest_rank_leftmost_pair_first(merges, words):
    merger = BpeMerger(merges)
    expected = [reference_bpe_merge(word, merges) for word in words]
    symbols = np.array(sum(words, []), int)
    lengths = np.array([len(word) for word in words])
    assert merger.merge_words(symbols, lengths).to_pylist() == expected
    assert [merger.merge_word(word) for word in words] == expected


@given(st.lists(st.text() | st.text(" ▁\nabe=-", max_size=80), min_size=1, max_size=8))
def test_encode_matches_sentencepiece(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        codec.library.encode(text) for text in texts
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 198, 172, 28705, 31999])),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(codec, rows):
    decoded = codec.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == codec.library.decode(rows, num_threads=1)


def test_verification_raises_on_incorrect_merges(model_file):
    verifying_codec = PieceCodec(Path(model_file).read_bytes())
    verifying_codec.agenda = BpeMerger({})
    with pytest.raises(LibraryMismatchError):
        verifying_codec.encode(pa.array(["hello"]))


def test_round_trips_edge_case_rows(spark, codec, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(250_000, seed=1),
        random_text(20_000, seed=2).replace(" ", ""),
    ]
    docs = add_extra_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    actual = decode_pieces(encode_pieces(docs, model_file), model_file).collect()
    assert [row.ids for row in actual] == [
        codec.library.encode(text or "") for text in texts
    ]
    assert [row.decoded for row in actual] == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_handles_null_ids_and_empty_input(spark, model_file):
    ids_df = table(spark, [(None,), ([],), ([None, 264],)], "ids array<bigint>")
    assert [row.decoded for row in decode_pieces(ids_df, model_file).collect()] == [
        "",
        "",
        "a",
    ]
    assert (
        encode_pieces(documents(spark, []), model_file, round_trip=True).collect() == []
    )
