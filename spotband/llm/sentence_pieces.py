"""Encoding and decoding with SentencePiece BPE vocabularies, in Arrow batches.

Words missing from a worker's cache are merged by :mod:`spotband.llm.pair_agenda`. The
``sentencepiece`` library provides the vocabulary and normalisation. By default, every text in every
batch is verified against the library's output, and a mismatch fails the job. Texts are encoded
without a shuffle; only the model file is broadcast.
"""

import codecs
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from spotband.functions.values import as_column
from spotband.llm.batches import (
    TEXT_COLUMN,
    Columns,
    add_computed_columns,
    chunk_by_size,
)
from spotband.llm.pair_agenda import BpeMerger
from spotband.llm.words import WordCache, concat_byte_ranges, concat_lists_by_group
from spotband.session import add_library_to_pythonpath

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
ENCODE_BATCH_BYTES = 4 << 20
WORD_CACHE_SIZE = 800_000
DECODE_BATCH_IDS = 1 << 20

# Match sentencepiece, which emits one replacement character per invalid UTF-8 byte.
codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class LibraryMismatchError(ValueError):
    """Raised when the output differs from sentencepiece's, for example with a non-BPE vocabulary."""


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text: str = TEXT_COLUMN,
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids, without BOS or EOS tokens.

    A null or empty text yields an empty array. With ``round_trip``, the ids are also decoded into a
    ``decoded`` column in the same pass.
    """
    model = _broadcast_model(docs, model_file)

    def encode_batch(texts: pa.StringArray) -> Columns:
        codec = _get_codec(model.value, verify)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    added_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return add_computed_columns(
        docs, text, encode_batch, added_schema, keep, slice_bytes=ENCODE_BATCH_BYTES
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "ids", verify: bool = True
) -> DataFrame:
    """Decode arrays of piece ids into a ``decoded`` text column.

    Null arrays are treated as empty, null ids are skipped, and out-of-vocabulary ids raise an error.
    """
    add_library_to_pythonpath(df.sparkSession)
    model = _broadcast_model(df, model_file)

    @arrow_udf("string")
    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            pc.list_value_length(id_arrays).to_numpy() + 1, DECODE_BATCH_IDS
        )
        codec = _get_codec(model.value, verify)
        return pa.concat_arrays(
            [codec.decode(id_arrays[start:stop]) for start, stop in chunks]
        )

    non_null_ids = coalesce(array_compact(as_column(ids)), array()).cast("array<int>")
    return df.withColumn("decoded", decode_batch(non_null_ids))


class PieceCodec:
    """Encodes and decodes text using lookup tables built from a SentencePiece vocabulary.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus the
    character's code point.
    """

    def __init__(self, model: bytes, verify: bool = True):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.verify = verify
        self.size = processor.get_piece_size()
        vocab = processor.id_to_piece(list(range(self.size)))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        self.pieces = {
            piece: id_
            for id_, piece in enumerate(vocab)
            if not any(check(id_) for check in special_checks)
        }
        byte_values = {
            id_: int(piece[1:-1], 16)
            for id_, piece in enumerate(vocab)
            if processor.is_byte(id_)
        }
        self.byte_ids = {value: id_ for id_, value in byte_values.items()}

        self.symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, id_ in self.pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = id_
        self.agenda = BpeMerger(self._merges())
        self.pieces_span_words = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}| ", piece)
            for piece in self.pieces
        )

        surfaces = {
            id_: piece.replace(SPACE_MARKER, " ").encode()
            for piece, id_ in self.pieces.items()
        }
        surfaces |= {id_: bytes([value]) for id_, value in byte_values.items()}
        self.surfaces = pa.array(
            surfaces.get(id_) or processor.decode([id_]).encode()
            for id_ in range(self.size)
        )
        self.is_control = np.array(
            [processor.is_control(id_) for id_ in range(self.size)]
        )
        adds_prefix_space = processor.normalize("a").startswith(SPACE_MARKER)
        self.opening = {
            id_
            for piece, id_ in self.pieces.items()
            if adds_prefix_space and piece[0] == SPACE_MARKER
        }
        self.memory = WordCache(self._encode_words, WORD_CACHE_SIZE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the piece ids of each text."""
        raw_texts = texts.to_pylist()
        words = self._words([self.library.normalize(text) for text in raw_texts])
        ids = concat_lists_by_group(words, self.memory.look_up(words.values))
        if self.verify:
            expected = self.library.encode(raw_texts, out_type="numpy", num_threads=1)
            _check_matches_library(ids, pa.array(expected, ids.type), "encoding")
        return ids

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, stripping the prefix space added during encoding."""
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        # Control ids produce no output, but the bytes on either side must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(self.is_control[flat_ids]))
        byte_chunks = concat_byte_ranges(self.surfaces.take(flat_ids), boundaries)
        text_chunks = [
            chunk.decode(errors="replace_each_byte")
            for chunk in byte_chunks.to_pylist()
        ]
        rows = np.split(flat_ids, offsets[1:-1])
        texts = []
        for row, (start, stop) in zip(
            rows, pairwise(np.searchsorted(boundaries, offsets)), strict=True
        ):
            first_id = next((id_ for id_ in row if not self.is_control[id_]), None)
            texts.append("".join(text_chunks[start:stop])[first_id in self.opening :])
        decoded = pa.array(texts, pa.string())
        if self.verify:
            expected = self.library.decode(rows, out_type=bytes, num_threads=1)
            _check_matches_library(
                decoded.cast(pa.binary()), pa.array(expected, pa.binary()), "decoding"
            )
        return decoded

    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each symbol pair that forms a piece to its rank and id. Equal scores share a rank."""
        scores = {id_: self.library.get_score(id_) for id_ in self.pieces.values()}
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        char_symbols = {
            char: int(self.symbols[ord(char)]) for char in set("".join(self.pieces))
        }
        symbols = char_symbols | self.pieces
        return {
            (symbols[piece[:split]], symbols[piece[split:]]): (ranks[scores[id_]], id_)
            for piece, id_ in self.pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }

    def _words(self, normalised_texts: list[str]) -> pa.ListArray:
        """Split texts before each run of spaces, unless a piece could span such a word boundary."""
        if self.pieces_span_words:
            return pa.array(
                [[text] for text in normalised_texts], pa.list_(pa.string())
            )
        delimited = [
            text.replace(SPACE_MARKER, f" {SPACE_MARKER}").replace(
                f"{SPACE_MARKER} ", SPACE_MARKER
            )
            for text in normalised_texts
        ]
        return pc.split_pattern(pa.array(delimited, pa.string()), " ")

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        return self._piece_ids(
            self.agenda.merge_words(self.symbols[code_points], lengths)
        )

    def _piece_ids(self, merged: pa.ListArray) -> pa.ListArray:
        """Convert symbols to piece ids, using byte fallback for out-of-vocabulary (OOV) characters.

        If the vocabulary has no byte pieces, each run of OOV characters becomes a single unknown id.
        """
        symbols = merged.values.to_numpy()
        symbol_ids = pa.ListArray.from_arrays(
            np.arange(len(symbols) + 1), symbols.astype(np.int32)
        )
        oov_positions = np.flatnonzero(symbols >= self.size)
        take_indices = np.arange(len(symbols))
        unique_oov, inverse_indices = np.unique(
            symbols[oov_positions], return_inverse=True
        )
        take_indices[oov_positions] = len(symbols) + inverse_indices
        if not self.byte_ids:
            continues_run = np.isin(oov_positions - 1, oov_positions) & ~np.isin(
                oov_positions, merged.offsets
            )
            take_indices[oov_positions[continues_run]] = len(symbols) + len(unique_oov)
        fallback_ids = pa.array([*map(self._spelling, unique_oov), []], symbol_ids.type)
        return concat_lists_by_group(
            merged, pa.concat_arrays([symbol_ids, fallback_ids]).take(take_indices)
        )

    def _spelling(self, symbol: int) -> list[int]:
        if not self.byte_ids:
            return [self.library.unk_id()]
        return [self.byte_ids[value] for value in chr(symbol - self.size).encode()]


@lru_cache(maxsize=1)
def _get_codec(model: bytes, verify: bool) -> PieceCodec:
    return PieceCodec(model, verify)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def _check_matches_library(
    actual: pa.Array, expected: pa.Array, operation: str
) -> None:
    if not actual.equals(expected):
        raise LibraryMismatchError(
            f"The {operation} differs from that of the sentencepiece library"
        )
