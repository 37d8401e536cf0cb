"""Conversions between Arrow batches and NumPy arrays within a task, in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PACKED_TYPE = "struct<kind: tinyint, numbers: binary>"

_PACKED_DTYPES = tuple(map(np.dtype, ("uint8", "uint16", "uint32", "int64", "float64")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about ``limit`` bytes. The texts must not be null."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace; return all words in order and each text's word count."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    word_offsets = sizes_to_offsets(is_nonempty)[sizes_to_offsets(list_sizes(parts))]
    return words.filter(is_nonempty), np.diff(word_offsets)


def map_characters(texts: list[str], mapper: Callable[[str], int]) -> list[np.ndarray]:
    """Convert each text to an integer array, calling ``mapper`` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        mapper(chr(code_point)) for code_point in distinct_code_points
    ]
    return np.split(
        lookup[code_points], np.cumsum([len(text) for text in texts], dtype=np.int64)
    )[:-1]


def lists(values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast values to the smallest dtype in ``_PACKED_DTYPES`` that represents them exactly."""
    if values.dtype.kind == "f":
        return values.astype(np.float64, copy=False)
    max_value = int(values.max(initial=0))
    fits_uint32 = values.min(initial=0) >= 0 and max_value < 2**32
    return values.astype(
        np.min_scalar_type(max_value) if fits_uint32 else np.int64, copy=False
    )


def to_bytes(integers: np.ndarray) -> bytes:
    """Serialize integers to one Spark binary value, split into byte planes to compress well."""
    downcast = _downcast(integers)
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([_PACKED_DTYPES.index(downcast.dtype)]) + byte_planes.tobytes()


def from_bytes(scalar: pa.Scalar) -> np.ndarray:
    """Deserialize the output of ``to_bytes`` to 64-bit integers."""
    data = np.frombuffer(scalar.as_buffer(), np.uint8)
    dtype = _PACKED_DTYPES[data[0]]
    return (
        np.column_stack(np.split(data[1:], dtype.itemsize))
        .view(dtype)
        .ravel()
        .astype(np.int64)
    )


def packed(column: pa.ListArray) -> pa.StructArray:
    """Pack numeric lists into ``PACKED_TYPE`` structs, using the smallest dtype that fits.

    Spark copies a packed value in bulk, whereas it converts an array element by element.
    """
    downcast = _downcast(flatten_lists(column))
    offsets = pa.array(
        sizes_to_offsets(list_sizes(column)) * downcast.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(downcast)]
    dtype_codes = np.full(len(column), _PACKED_DTYPES.index(downcast.dtype), np.int8)
    payloads = pa.Array.from_buffers(pa.binary(), len(column), buffers)
    return pa.StructArray.from_arrays([dtype_codes, payloads], ["kind", "numbers"])


def packed_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each ``PACKED_TYPE`` value."""
    item_sizes = np.array([dtype.itemsize for dtype in _PACKED_DTYPES])
    byte_lengths = pc.binary_length(pc.struct_field(column, "numbers")).to_numpy()
    return byte_lengths // item_sizes[pc.struct_field(column, "kind").to_numpy()]


def unpack_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a ``PACKED_TYPE`` column into a flat array of 64-bit values."""
    dtype_codes = pc.struct_field(column, "kind").to_numpy()
    sizes = packed_sizes(column)
    dtypes_by_code = {code: _PACKED_DTYPES[code] for code in np.unique(dtype_codes)}
    values = np.empty(sizes.sum(), np.result_type(np.int64, *dtypes_by_code.values()))
    for code, dtype in dtypes_by_code.items():
        payloads = pc.struct_field(column, "numbers").filter(dtype_codes == code)
        buffer = b"".join(payloads.to_numpy(zero_copy_only=False))
        values[np.repeat(dtype_codes == code, sizes)] = np.frombuffer(buffer, dtype)
    return values


def make_single_row_batch(**cells: object) -> pa.RecordBatch:
    """Build a single-row batch, converting NumPy arrays to list columns."""
    return pa.record_batch(
        {
            name: (
                lists(value.ravel(), [value.size])
                if isinstance(value, np.ndarray)
                else [value]
            )
            for name, value in cells.items()
        }
    )


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as a separate batch, for inputs where each row holds a block of data."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield batch.slice(row_idx, 1)
