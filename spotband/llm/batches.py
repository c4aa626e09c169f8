"""Running Python over the texts of a table, in Arrow slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotband.functions.values import ColumnLike, as_column
from spotband.session import add_library_to_pythonpath

ID_COLUMN = "doc_id"
TEXT_COLUMN = "text"

# Small enough for the arrays made from a slice to stay in the processor's cache.
SLICE_BYTES = 256 << 10
# What a row counts for besides its text, so that a slice of empty texts is bounded too.
ROW_OVERHEAD_BYTES = 64

Batches = Iterable[pa.RecordBatch]
# The values of a batch, column by column: Arrow arrays, NumPy arrays or Python sequences.
Columns = Iterable[Sequence]


def sanitize_utf8(text: ColumnLike) -> Column:
    """The column as well-formed UTF-8; null stays null."""
    return make_valid_utf8(as_column(text).cast("string"))


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that clashes with no column of ``rows``."""
    taken = {name.lower() for name in rows.columns}
    while stem in taken:
        stem += "_"
    return stem


def slice_batches(
    batches: Batches, text: int | str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Non-empty slices of at most ``slice_bytes`` plus one text, and their texts with null as ''."""
    for batch in batches:
        texts = batch.column(text).fill_null("")
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
        for start, stop in chunk_by_size(sizes, slice_bytes):
            yield batch[start:stop], texts[start:stop]


def chunk_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into runs whose sizes sum to at most ``budget`` plus their last element."""
    windows = (np.cumsum(sizes) - sizes) // budget
    return pairwise(
        [*np.flatnonzero(np.diff(windows, prepend=-1)).tolist(), len(sizes)]
    )


def to_utf8_bytes(texts: pa.StringArray) -> list[bytes]:
    """The texts as bytes, whose ``lower`` and ``split`` know only ASCII letters and white space."""
    return texts.cast(pa.binary()).to_pylist()


def map_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    add_library_to_pythonpath(rows.sparkSession)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(fields).types
    names = fields.names

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            arrays = [
                _to_arrow_array(*pair) for pair in zip(columns, types, strict=True)
            ]
            yield pa.record_batch(arrays, names=names)

    run.__name__ = compute.__name__
    # Positional names, because Spark would take a dot in a name for a struct field.
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))).mapInArrow(
        run, fields
    )


def add_computed_columns(
    docs: DataFrame,
    text: str,
    compute: Callable[..., Columns],
    added: str,
    keep: Sequence[str] | None = None,
    arguments: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``added`` declares, from ``compute(texts, *arguments)`` on each slice."""
    fields = StructType.fromDDL(added).fields
    replaced = {field.name.lower() for field in fields}
    kept = [
        n for n in (docs.columns if keep is None else keep) if n.lower() not in replaced
    ]
    sent = kept if text in kept else [*kept, text]
    inputs = docs.select(
        *(
            sanitize_utf8(name).alias(name) if name == text else as_column(name)
            for name in sent
        ),
        *arguments,
    )

    def run(batches: Batches) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches, sent.index(text), slice_bytes):
            yield *batch.columns[: len(kept)], *compute(
                texts, *batch.columns[len(sent) :]
            )

    run.__name__ = compute.__name__
    return map_batches(
        inputs, run, StructType([*inputs.schema.fields[: len(kept)], *fields])
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, data_type)
    return values if values.type == data_type else values.cast(data_type)
