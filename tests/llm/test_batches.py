from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from spotband.llm.batches import add_computed_columns, chunk_by_size
from spotband.llm.words import WordCache


def add_lengths(docs_df):
    return add_computed_columns(
        docs_df, "text", lambda texts: [pc.utf8_length(texts)], "length bigint"
    )


@given(st.lists(st.integers(1, 30)), st.integers(1, 40))
def test_chunks_cover_all_items_and_respect_target_size(sizes, target_size):
    chunks = list(chunk_by_size(np.array(sizes, int), target_size))
    assert [i for chunk in chunks for i in range(*chunk)] == list(range(len(sizes)))
    assert all(sum(sizes[start : stop - 1]) < target_size for start, stop in chunks)


def test_passes_through_any_column_type_and_replaces_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr(
        "cast(X'61FF62' AS string) AS text",
        "map('a', array(named_struct('b', 1.5))) AS nested",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS wall_clock",
        "timestamp_seconds(0) AS instant",
        "'replaced' AS LENGTH",
    )
    row = add_lengths(docs_df).first()
    assert row.asDict() == docs_df.drop("LENGTH").first().asDict() | {
        "text": "a\ufffdb",
        "length": 3,
    }
    assert row.wall_clock == datetime(2024, 3, 10, 2, 30)


def test_handles_null_type_text_column(spark):
    assert add_lengths(spark.range(1).selectExpr("NULL AS text")).collect() == [
        (None, 0)
    ]


@given(st.lists(st.lists(st.text("ab", max_size=3))), st.integers(1, 20))
def test_word_cache_returns_correct_values_at_any_capacity(word_batches, capacity):
    cache = WordCache(pc.utf8_upper, capacity)
    for words in word_batches:
        assert cache.look_up(pa.array(words, pa.string())).to_pylist() == [
            *map(str.upper, words)
        ]
        assert len(cache.words) <= capacity
