import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from spotband.llm.inputs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from spotband.llm.stages import run_stages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    random_text,
    table,
    add_extra_columns,
)

ITEM = random_text(60, seed=1)
CLEAN = random_text(200, seed=2)
LONG = random_text(60_000, seed=3)
LEAKY = random_text(150, seed=4)
CARELESS = random_text(150, seed=5)


def write_inputs(spark, input_dir, rows):
    docs = [(doc_id, text, None, "src", len(text or "")) for doc_id, text in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = add_extra_columns(
        table(spark, docs, schema), "kept", "fingerprint", "spans", "_length"
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return docs.columns


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    # The password is a dummy test value.
    rows = [
        *[
            (1, CLEAN),
            (1, CLEAN),
            (2, CLEAN.upper()),
            (3, LONG),
            (4, f"{LONG} more"),
            (5, ITEM),
        ],
        *[
            (6, f"{LEAKY} {ITEM}"),
            (None, f"{CARELESS} password=made-up"),
            (7, "again and " * 100),
        ],
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    columns = write_inputs(spark, tmp_path, rows)
    rows_by_id = index_by_id(
        run_stages(spark, corpus_pipeline.STAGES, str(tmp_path), f"{tmp_path}/out")
    )
    expected = {
        1: CLEAN,
        3: LONG,
        6: f"{LEAKY} \n",
        None: f"{CARELESS} password=<SECRET>",
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    for row in rows_by_id.values():
        assert (row.n_chars, row.ids, row.n_tokens) == (
            len(row.text),
            tokenizer.encode(row.text),
            len(row.ids),
        )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [(df.columns, df.count()) for df in stage_dfs] == [
        (columns, n) for n in (8, 5, 4, 4)
    ]


def test_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    write_inputs(spark, tmp_path, [(1, CLEAN)])
    calls = []

    def flaky_stage(spark, docs, input_dir):
        calls.append(input_dir)
        if len(calls) == 2:
            raise InterruptedError
        return docs

    args = (
        spark,
        [("first", flaky_stage), ("second", flaky_stage)],
        str(tmp_path),
        f"{tmp_path}/out",
    )
    with pytest.raises(InterruptedError):
        run_stages(*args)
    assert run_stages(*args, resume=True).count() == 1 and len(calls) == 3
