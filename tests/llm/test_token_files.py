import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotband.llm.inputs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from spotband.llm.text_encoder import TextEncoder
from spotband.llm.token_files import PartReader, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    random_text,
    add_extra_columns,
)

fragments = (
    st.text()
    | st.text(st.characters(max_codepoint=0x540), max_size=3)
    | st.sampled_from(
        [*EDGE_CASE_TEXTS[1:], " ", "'s", "?! ", ". ", "\N{COMBINING CARON}", "J", "Σ "]
    )
)


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(
        Path(resolve_tokenizer_path(WORD_TOKENIZER_FILE)).read_text(encoding="utf-8"),
        "<u2",
        2,
    )


@settings(max_examples=500)
@given(st.lists(fragments).map("".join))
def test_per_word_encoding_matches_full_text_encoding(word_encoder, text):
    assert word_encoder.by_word
    expected = word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
    packed = word_encoder.encode(pa.array([text]))[0].as_py()
    assert np.frombuffer(packed, "<u2").tolist() == [*expected, 2]


@pytest.mark.parametrize(
    ("name", "end_id", "token_type"),
    [(WORD_TOKENIZER_FILE, 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, name, end_id, token_type
):
    rows = [
        (None, "no id"),
        (-7, random_text(60_000, seed=1)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "b"),
        (50, "b"),
    ]
    output_dir = tmp_path / "two wörds"
    docs = add_extra_columns(make_docs_df(spark, rows[::-1]), "key", "start")
    manifest = write_token_files(
        docs, str(output_dir), resolve_tokenizer_path(name), end_id
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected, token_stream = [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append(
            (doc_id, len(token_stream), len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        token_stream += ids

    (output_dir / "part-0000000-lost-attempt.bin").write_bytes(b"half written")
    assert (
        list(map(tuple, read_token_files(spark, str(output_dir)).collect())) == expected
    )
    assert manifest.token_type == token_type and len(manifest.parts) > 1
    memmaps = [
        np.memmap(output_dir / f"{part.name}.bin", token_type, "r")
        for part in manifest.parts
    ]
    assert np.concatenate(memmaps).tolist() == token_stream
    reader = PartReader(output_dir.as_uri(), manifest.parts[0].name, token_type)
    assert reader.ids(0, 1).tolist() == expected[0][-1]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    assert write_token_files(*args).parts == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
