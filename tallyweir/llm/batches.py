"""Helpers that run NumPy code on a column in chunks sized independently of Spark's batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tallyweir.llm.arrays import bounded_slices, lengths_to_offsets

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 << 20

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_SIZE = 1 << 18

# Fixed overhead added to each row's size, which also caps the number of rows per chunk.
ROW_SIZE = 64


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with low memory use, as workers share an executor with a full JVM heap.

    Spark sends batches of up to 10,000 rows, so a default byte limit is set if the session has
    none. Arrow uses the same allocator as NumPy, and unused memory is released after every task.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)

    def run_with_system_pool(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from task(batches)
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(run_with_system_pool, schema)


def with_computed_columns(
    rows: DataFrame,
    input_col: str,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``compute`` to ``input_col`` and append the ``output_ddl`` columns, without a shuffle.

    Existing columns with the same name as a new column are replaced. All others pass through.
    """
    new_fields = StructType.fromDDL(output_ddl)
    new_names = {name.lower() for name in new_fields.names}
    input_names = [name.lower() for name in rows.columns]
    passthrough_indices = [
        index for index, name in enumerate(input_names) if name not in new_names
    ]
    output_fields = [
        *(rows.schema[index] for index in passthrough_indices),
        *new_fields,
    ]

    # Use positional column names, since mapInArrow does not support arbitrary names.
    input_col, temp_names = str(
        input_names.index(input_col.lower())
    ), _positional_names(output_fields)
    schema = StructType(
        [StructField(n, field.dataType) for n, field in zip(temp_names, output_fields)]
    )

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, input_col, chunk_size):
            yield pa.record_batch(
                [
                    *chunk.select(passthrough_indices).columns,
                    *compute(chunk[input_col]),
                ],
                temp_names,
            )

    result_df = map_batches(
        rows.toDF(*_positional_names(input_names)), append_columns, schema
    )
    return result_df.toDF(*(field.name for field in output_fields))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with at most ``max_size`` bytes or elements in ``column``.

    An oversized row gets its own slice. A struct column is measured by its first field.
    """
    for batch in batches:
        values = batch[column]
        if pa.types.is_struct(values.type):
            values = values.field(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in bounded_slices(
            length_fn(values).fill_null(0).to_numpy() + ROW_SIZE, max_size
        ):
            yield batch[row_slice]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in raw_texts])
    return texts.cast(pa.string())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat code points and row offsets of valid UTF-8 strings."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and row offsets of a list array, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``flatten_bytes``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _positional_names(columns: Sequence) -> list[str]:
    return list(map(str, range(len(columns))))
