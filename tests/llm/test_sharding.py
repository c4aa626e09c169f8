from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spotband.llm.sharding import ShardSet
from spotband.llm.slot_maps import balance_slots
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    random_text,
    add_extra_columns,
)

DUPLICATED_TEXT = random_text(20, seed=0)
ROWS = [
    *(
        (doc_id, random_text(5 + doc_id % 40, seed=doc_id % 900))
        for doc_id in range(1, 1200)
    ),
    *((doc_id, DUPLICATED_TEXT) for doc_id in range(2000, 2600)),
    *enumerate(EDGE_CASE_TEXTS, 3000),
    *[(None, "no id"), (4000, "twice"), (4000, "twice")],
]


def assert_valid_sharding(rows, layout):
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    sizes = Counter()
    positions = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sorted(
        rows, key=lambda row: (row.virtual_slot, row.doc_id or 0, row.position)
    ):
        assert row.shard == layout.owners[row.virtual_slot]
        sizes[row.shard] += len((row.text or "").encode()) + 1
        positions[row.shard].append(row.position)
        shards_by_text[row.text].add(row.shard)
    assert [sizes[shard] for shard in range(layout.shards)] == layout.shard_bytes()
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(
        shard_positions == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        DUPLICATED_TEXT
    ]


def test_rebalance_copies_only_reassigned_slots(spark, tmp_path):
    shard_set = ShardSet(spark, str(tmp_path))
    old_layout = shard_set.write(
        add_extra_columns(
            make_docs_df(spark, ROWS), "shard", "position", "_file", "_metadata"
        ),
        4,
    )
    rows_before = shard_set.read().collect()
    assert_valid_sharding(rows_before, old_layout)

    new_layout = shard_set.rebalance(5)
    rows_after = shard_set.read().collect()
    assert_valid_sharding(rows_after, new_layout)
    moved_rows = [
        row for row in rows_after if row.shard != old_layout.owners[row.virtual_slot]
    ]
    (new_dir,) = set(new_layout.folders) - set(old_layout.folders)
    assert (
        spark.read.parquet(str(tmp_path / new_dir)).count()
        == len(moved_rows)
        < len(ROWS) / 4
    )
    assert shard_set.versions() == [1, 2] and Counter(
        shard_set.read(1).collect()
    ) == Counter(rows_before)
    assert {row._file for row in rows_after} == {"_file"}


@given(
    st.lists(st.integers(0, 100), min_size=1, max_size=60),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_balance_slots_limits_skew_to_one_slot_and_is_idempotent(
    sizes, old_n_shards, new_n_shards
):
    owners = balance_slots(
        sizes, new_n_shards, balance_slots(sizes, old_n_shards), tolerance=0
    )
    loads = [
        sum(n for n, owner in zip(sizes, owners, strict=True) if owner == s)
        for s in range(new_n_shards)
    ]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= max(sizes)
    assert balance_slots(sizes, new_n_shards, owners, tolerance=0) == owners


def test_handles_empty_input_and_rejects_invalid_usage(spark, tmp_path):
    shard_set = ShardSet(spark, str(tmp_path))
    empty_df = documents(spark, [])
    with pytest.raises(FileNotFoundError):
        shard_set.read()
    with pytest.raises(ValueError):
        shard_set.write(empty_df, 0)
    assert shard_set.write(empty_df, 3).shard_bytes() == [0, 0, 0]
    assert shard_set.read().collect() == []
    with pytest.raises(FileExistsError):
        shard_set.write(empty_df, 3)
