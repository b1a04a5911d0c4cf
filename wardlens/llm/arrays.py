"""NumPy and Arrow helpers for hashing and for variable-length lists, stored as flat values plus `offsets`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def list_element_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position in that list, given the list sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists. The values must be sorted by `parent_indices`."""
    return to_list_array(
        values, np.searchsorted(parent_indices, np.arange(num_lists + 1))
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of `data` split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lookup_indices(
    values: np.ndarray | pa.Array, table: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in `table`, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def lookup_sorted_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Like `lookup_indices`, but binary-searches a sorted table, so there is no setup cost however large it is."""
    if not len(table):
        return np.full(len(values), -1)
    # Search in sorted order for better cache locality.
    order = np.argsort(values)
    indices = np.empty(len(values), np.int64)
    indices[order] = np.searchsorted(table, values[order]).clip(max=len(table) - 1)
    return np.where(table[indices] == values, indices, -1)
