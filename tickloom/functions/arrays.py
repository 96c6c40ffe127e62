"""Conversions between Arrow list columns and the NumPy arrays used by numeric kernels."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_NEGLIGIBLE_WEIGHT = 1e-150


def split_lists(
    list_array: pa.ListArray, fields: Sequence[str] = ()
) -> list[np.ndarray]:
    """Return one array per list, or for lists of structs, a matrix with one column per field."""
    flattened = list_array.flatten()
    if fields:
        values = np.column_stack(
            [flattened.field(f).to_numpy(zero_copy_only=False) for f in fields]
        )
    else:
        values = flattened.to_numpy(zero_copy_only=False)
    offsets = list_array.offsets.to_numpy()
    return [values[start:end] for start, end in pairwise(offsets - offsets[0])]


def iter_matrices(
    list_array: pa.ListArray, fields: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield the same matrices as :func:`split_lists`, copying each out of Arrow lazily."""
    flattened = list_array.flatten()
    offsets = list_array.offsets.to_numpy()
    columns = [flattened.field(name).to_numpy(zero_copy_only=False) for name in fields]
    for start, end in pairwise(offsets - offsets[0]):
        yield np.column_stack([column[start:end] for column in columns])


def build_list_array(
    tables: Sequence[Mapping[str, np.ndarray | pa.Array]],
) -> pa.ListArray:
    """Build one list of structs per table. Each table maps field names to equal-length arrays."""
    field_names = list(tables[0])
    offsets = np.cumsum(
        [0, *(len(table[field_names[0]]) for table in tables)], dtype=np.int32
    )
    field_arrays = [
        _concatenate([table[name] for table in tables]) for name in field_names
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, field_names)
    )


def compute_decayed_sums(values: np.ndarray, decay: np.ndarray | float) -> np.ndarray:
    """Solve ``y[t] = decay * y[t - 1] + values[t]`` along the last axis, starting from zero.

    Uses a prefix scan that doubles its stride each pass, so ``n`` values take ``log2(n)``
    vectorized steps. ``decay`` broadcasts against ``values`` to solve for several decays at once.
    """
    weight = np.asarray(decay, dtype=float)
    sums = values * np.ones_like(weight)
    stride = 1
    while stride < sums.shape[-1] and weight.any():
        sums[..., stride:] += weight * sums[..., :-stride]
        weight = np.where(weight > _NEGLIGIBLE_WEIGHT, weight * weight, 0.0)
        stride *= 2
    return sums


def _concatenate(chunks: list) -> pa.Array:
    if isinstance(chunks[0], pa.Array):
        return pa.concat_arrays(chunks)
    return pa.array(np.concatenate(chunks))
