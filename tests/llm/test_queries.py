"""Test the built-in queries on the sample tables against SQL, Python references or held-out labels."""

import hashlib
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spotband.llm import queries, query_sql
from spotband.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from tests.compare import assert_same_rows
from tests.llm.test_quality import plain_measures
from tests.llm.test_secret_scan import reference_scan
from tests.llm.test_simhash import (
    find_connected_components,
    find_near_duplicate_pairs,
    reference_simhash,
)


@pytest.fixture(scope="module")
def docs(one_week):
    return pq.read_table(f"{one_week}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def pairs(result, docs):
    """Return (document, result row) pairs ordered by doc_id."""
    rows = sorted(result[1], key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
    return list(zip(docs, rows, strict=True))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc, n_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


def assert_equals_sql(result, sql, input_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        expected = conn.sql(sql)
        assert result[0] == expected.columns
        assert_same_rows(result[1], expected.fetchall())


@pytest.mark.runs(queries.benchmark_overlap, "one_week")
def test_benchmark_overlap(result, one_week):
    assert_equals_sql(result, query_sql.BENCHMARK_OVERLAP_SQL, one_week)
    assert any(row.contaminated for row in result[1])


@pytest.mark.runs(queries.web_archive_round_trip, "one_week")
def test_web_archive_round_trip(result, one_week):
    assert_equals_sql(result, query_sql.ARCHIVED_PAGES_SQL, one_week)


@pytest.mark.runs(queries.secret_findings, "one_week")
def test_secret_findings(pairs):
    for doc, row in pairs:
        secrets = reference_scan(doc["text"], whole=["assign"])
        kind_counts = Counter(kind for kind, *_ in secrets)
        spans = ",".join("{}:{}:{}".format(*s) for s in secrets)
        assert row[1:] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(spans),
            spans,
        )
    assert any(row.spans for _, row in pairs)


@pytest.mark.runs(queries.token_stream, "one_week")
def test_token_stream(pairs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    offset = 0
    for doc, row in pairs:
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        assert row[1:] == (offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        offset += len(ids)


@pytest.mark.runs(queries.language_model_scores, "one_week")
def test_language_model_scores(pairs):
    assert all(row.held_out == (fold(doc, 10) == 0) for doc, row in pairs)
    train_rows, held_out_rows = (
        [row for _, row in pairs if row.held_out == flag] for flag in (False, True)
    )
    assert {row.train_tokens for _, row in pairs} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in held_out_rows)
    assert fmean(row.bits_per_byte for row in held_out_rows) < 3.2


@pytest.mark.runs(queries.balanced_shards, "one_week")
def test_balanced_shards(pairs):
    for doc, row in pairs:
        text_bytes = doc["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
        )
    counts = Counter(row.shard for _, row in pairs)
    expected_slots = [
        (shard, slot) for shard in range(16) for slot in range(counts[shard])
    ]
    assert (
        len(counts) == 16
        and sorted((row.shard, row.slot) for _, row in pairs) == expected_slots
    )


@pytest.mark.runs(queries.language_predictions, "one_week")
def test_language_predictions(pairs):
    assert all(row.held_out == (fold(doc, 3) == 1) for doc, row in pairs)
    assert (
        fmean(row.lang_pred == doc["lang"] for doc, row in pairs if row.held_out) > 0.97
    )


@pytest.mark.runs(queries.near_duplicates, "one_week")
def test_near_duplicates(pairs):
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc, _ in pairs}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 2)
    )
    for _, row in pairs:
        min_doc_id = min(
            doc_id
            for doc_id, value in fingerprints.items()
            if value in components[fingerprints[row.doc_id]]
        )
        assert row[1:] == (f"{fingerprints[row.doc_id]:016x}", min_doc_id)


@pytest.mark.runs(queries.quality_verdicts, "one_week")
def test_quality_verdicts(pairs):
    for doc, row in pairs:
        assert row[1:6] == plain_measures(doc["text"])[:5]
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


@pytest.mark.runs(queries.piece_round_trip, "one_week")
def test_piece_round_trip(pairs):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    for doc, row in pairs:
        ids = tokenizer.encode(doc["text"])
        assert row[1:] == (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
