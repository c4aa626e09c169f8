import gzip
import shlex

from spotband.llm.cli import COMMANDS, main
from spotband.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from spotband.llm.warc_records import format_record
from tests.llm.corpora import random_text, table


def test_every_command_writes_its_output(spark, tmp_path):
    schema = "doc_id bigint, item_id bigint, text string, lang string"
    table(spark, [(1, 1, random_text(80, seed=1), "aa")], schema, 1).write.parquet(
        f"{tmp_path}/in"
    )
    (tmp_path / "made-up.warc.gz").write_bytes(
        gzip.compress(format_record({}, b"block"))
    )
    docs_arg = f"--documents {tmp_path}/in"
    output_dir = tmp_path / "out"
    expected_outputs = {
        f"normalise-warc --archives {tmp_path}": "warc/index",
        f"quality {docs_arg}": "good/documents.parquet",
        f"deduplicate {docs_arg} --max-distance 3": "distinct/documents.parquet",
        f"decontaminate {docs_arg} --benchmark {tmp_path}/in": "clean/documents.parquet",
        f"redact {docs_arg}": "safe/documents.parquet",
        f"encode {docs_arg} --tokenizer {resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)}": "encoded/documents.parquet",
        f"token-files {docs_arg} --tokenizer {resolve_tokenizer_path(WORD_TOKENIZER_FILE)} --end-id 2": "ids/manifest.json",
        f"train-languages {docs_arg}": "model/languages",
        f"identify {docs_arg} --model {output_dir}/model": "identified/documents.parquet",
        f"train-tree {docs_arg} --depth 0": "tree/tree.json",
        f"score {docs_arg} --model {output_dir}/tree": "scored/scores",
        f"shard {docs_arg} --shards 2 --slots 8": "shards/maps/000001.json",
        "rebalance --shards 1": "shards/maps/000002.json",
    }
    assert len(expected_outputs) == len(COMMANDS)
    for command, expected_path in expected_outputs.items():
        main(
            [
                *shlex.split(command),
                "--output",
                str(output_dir / expected_path.partition("/")[0]),
            ]
        )
        assert (output_dir / expected_path).exists()
