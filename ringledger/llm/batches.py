"""Utilities for applying NumPy kernels to a text column in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Intermediate arrays use about 30x the memory of the input text, so slice batches to this size.
SLICE_BYTES = 1 << 20

TextKernel = Callable[[pa.Array], pa.Array]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, replacing nulls with empty strings.

    Texts are never split, so a slice may exceed ``max_bytes`` by up to one text.
    """
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, kernel_factory: Callable[[], TextKernel], return_type: str
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF, returning one value per text.

    The kernel is created once per task, so it can cache state across batches.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, iter_text_slices(batch))

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(apply_kernel, return_type)(column.cast("string"))


def apply_text_kernel(
    batches: Iterable[pa.RecordBatch], output_col: str, kernel: TextKernel
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with the kernel's output for further processing in the task."""
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in iter_text_slices(batch["text"]):
            yield remaining[: len(texts)].append_column(output_col, kernel(texts))
            remaining = remaining[len(texts) :]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of a string or binary array and the value offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array without copying ``data``. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by a numeric ``key``, buffering only one group at a time."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if buffered and buffered[0][key][0].as_py() != keys[start]:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[start:end])
    if buffered:
        yield pa.concat_batches(buffered)
