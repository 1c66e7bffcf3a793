"""Conversions between Arrow list columns and NumPy matrices for numerical computation on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(list_array))
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def serialise_table(table: pa.Table, compression: str | None = None) -> bytes:
    """Serialise a table to Arrow IPC bytes so Spark can transfer it as one opaque binary value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialise a table written by ``serialise_table``."""
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def select_struct_fields(
    list_array: pa.ListArray, field_names: list[str]
) -> pa.ListArray:
    """Select the named fields from lists of structs. The input must not contain nulls."""
    fields = [list_array.values.field(name) for name in field_names]
    return pa.ListArray.from_arrays(
        list_array.offsets, pa.StructArray.from_arrays(fields, field_names)
    )
