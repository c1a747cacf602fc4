"""Pack rows of small integers so that Spark can shuffle and store many rows as one binary value.

A packed n-gram takes about two bytes per word, compared with about thirty as its own Spark row. A
*cell* holds all rows that one task sends to one address. Matrices are column-major, with one array
per table column, and all values are non-negative 64-bit integers.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfcast.llm.words import (
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    find_run_starts,
)

CELL_DDL = "address bigint, sender bigint, n_rows bigint, cell binary"

Matrix = np.ndarray | Sequence[np.ndarray]

# Rows are encoded and decoded in chunks that fit in the CPU cache.
_CHUNK_ROWS = 1 << 13
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def pack_cells(matrix: Matrix, bounds: Sequence[int] | None = None) -> pa.Array:
    """Pack the rows between consecutive ``bounds`` into cells, or all rows into one by default."""
    n_rows = len(matrix[0])
    chunks = [np.empty(0, np.uint8)]
    row_ends = [np.zeros(1, np.int64)]
    for start in range(0, n_rows, _CHUNK_ROWS):
        values = np.column_stack(
            [column[start : start + _CHUNK_ROWS] for column in matrix]
        )
        data, offsets = _encode_varints(values.ravel())
        chunks.append(data)
        row_ends.append(row_ends[-1][-1] + offsets[len(matrix) :: len(matrix)])
    offsets = np.concatenate(row_ends)[[0, n_rows] if bounds is None else bounds]
    return from_flat_bytes(np.concatenate(chunks), offsets)


def unpack_cells(
    cells: pa.Scalar | pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Unpack one or more cells into a matrix, preserving row order."""
    if isinstance(cells, pa.Scalar):
        data = np.frombuffer(cells.as_buffer(), np.uint8)
    else:
        data, _ = to_flat_bytes(pa.chunked_array(cells).combine_chunks())
    ends = np.flatnonzero(data < 0x80)
    matrix = np.empty((width, len(ends) // width), np.int64)
    for start in range(0, matrix.shape[1], _CHUNK_ROWS):
        values = _decode_varints(
            data, ends[start * width : (start + _CHUNK_ROWS) * width]
        )
        matrix[:, start : start + _CHUNK_ROWS] = values.reshape(-1, width).T
    return matrix


def to_cells(matrix: Matrix, addresses: np.ndarray, sender: int) -> pa.Table:
    """Return a table with one cell per run of consecutive equal addresses."""
    bounds = np.append(find_run_starts(addresses), len(addresses))
    return pa.table(
        {
            "address": addresses[bounds[:-1]],
            "sender": np.full(len(bounds) - 1, sender),
            "n_rows": np.diff(bounds),
            "cell": pack_cells(matrix, bounds),
        }
    )


def hash_rows(keys: Matrix) -> np.ndarray:
    """Hash each row to 64 bits. Collision-free for one value, or for two values below 2 ** 32."""
    hashes = keys[0].view(np.uint64)
    for column in keys[1:]:
        hashes = (
            (hashes << 32 | hashes >> 32) ^ column.view(np.uint64)
        ) * _GOLDEN_RATIO
    return hashes * _GOLDEN_RATIO


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode as LEB128: seven bits per byte, lowest first, high bit set on all but the last byte."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(
            0x80
        )
        pending = np.flatnonzero(has_more)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return data, offsets


def _decode_varints(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode LEB128 backwards from each value's last byte. Index -1 wraps to the final byte."""
    values = data.take(ends).astype(np.int64)
    pending = np.flatnonzero(data.take(ends - 1) > 0x7F)
    positions = ends.take(pending) - 1
    while len(pending):
        values[pending] = values.take(pending) << 7 | data.take(positions) & 0x7F
        still_pending = np.flatnonzero(data.take(positions - 1) > 0x7F)
        pending = pending.take(still_pending)
        positions = positions.take(still_pending) - 1
    return values
