import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from spotband.llm import simhash
from spotband.llm.components import connected_components
from spotband.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from spotband.session import checkpoint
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

ORIGINAL = random_text(3000, seed=1)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


@pytest.fixture
def signature_plans(monkeypatch):
    """Capture the physical plans of checkpointed DataFrames that have a signature column."""
    plans = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        if "signature" in df.columns:
            plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(simhash, "checkpoint", checkpoint_spy)
    return plans


def test_grouping_does_not_broadcast_signatures(spark, signature_plans):
    groups_df = near_duplicate_groups(documents(spark, ["one", "ONE", "two"]))
    assert sorted(row.component_id for row in groups_df.collect()) == [0, 0, 2]
    assert signature_plans and not any("Broadcast" in plan for plan in signature_plans)


def test_deduplication_does_not_broadcast_signatures(spark, signature_plans):
    deduped_df = drop_near_duplicates(documents(spark, ["one", "ONE", "two"]))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]
    assert signature_plans and not any("Broadcast" in plan for plan in signature_plans)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint("É A\tb".encode(), 3)
        == spark.range(1).select(xxhash64(lit("É a b"))).first()[0]
    )


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 64), (1, 1), (2, 1), (2, 4), (2, 999), (3, 4)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, crowded):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(150):
        bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    signed_values = {value - 2**63 for value in values}
    fingerprints_df = table(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = find_fingerprint_edges(
        fingerprints_df, SimHash(3, distance, crowded)
    ).collect()
    expected = find_near_duplicate_pairs(signed_values, distance)
    assert {tuple(sorted(edge)) for edge in edges} <= expected
    assert find_connected_components(signed_values, edges) == find_connected_components(
        signed_values, expected
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 140)),
        (-1, -2),
        (-2, -1),
    ]
    components = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert find_connected_components(
        components, components.items()
    ) == find_connected_components({n for edge in edges for n in edge}, edges)


def test_near_duplicate_groups_match_brute_force(spark):
    near_duplicates = [f"{ORIGINAL} {random_text(3 * n, n)}" for n in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        random_text(40_000, seed=2),
        *["two words"] * 30,
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    rows_by_id = index_by_id(
        near_duplicate_groups(
            add_extra_columns(documents(spark, texts), "fingerprint", "key")
        )
    )
    assert max(map(len, components.values())) > 1
    for doc_id, value in enumerate(fingerprints):
        min_doc_id = min(fingerprints.index(member) for member in components[value])
        assert (
            rows_by_id[doc_id].fingerprint % 2**64,
            rows_by_id[doc_id].component_id,
        ) == (value, min_doc_id)


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (3, ORIGINAL.upper()),
        (5, "twice"),
        (5, "same id"),
        (None, "no id"),
        (8, None),
    ]
    duplicates = [(4, ORIGINAL), (None, ORIGINAL), (5, "twice"), (9, " ")]
    docs = add_extra_columns(make_docs_df(spark, duplicates + expected), "_row", "key")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_deduplication_avoids_shuffle_and_sort_with_few_duplicates(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [random_text(40, seed=n % 5) for n in range(7)])
    )
    plan = get_physical_plan(deduped_df)
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2, 3, 4]


def test_deduplication_respects_disabled_broadcast_joins(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = [(1, "once"), (2, "twice"), (None, "no id")]
    deduped_df = drop_near_duplicates(
        make_docs_df(
            no_broadcast_session,
            [*expected, *expected[1:], (3, "once"), (None, "once")],
        )
    )
    assert "Broadcast" not in get_physical_plan(deduped_df)
    assert (
        sorted(((row.doc_id, row.text) for row in deduped_df.collect()), key=str)
        == expected
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
