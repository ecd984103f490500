"""Helpers for vectorised processing inside tasks: size-bounded batches and ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target batch size within a task. Values are never split, so a single large value can exceed it.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 1 << 14
# Larger batch size for operations that benefit from duplicate values within a batch.
WIDE_BATCH_BYTES = 8 << 20


def bounded_slices(values: pa.Array, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Split an array of strings or lists into consecutive slices of about ``max_size`` bytes or items."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    total_size = int(ends.max(initial=0))
    target_size = total_size // max(round(total_size / max_size), 1) + 1
    split_points = (
        np.flatnonzero(
            np.diff(ends // target_size + np.arange(len(ends)) // BATCH_ROWS)
        )
        + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), len(values)]):
        yield slice(start, stop)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_size: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded batches of values."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(values[batch_slice])
                for batch_slice in bounded_slices(values, max_size)
            ]
        )

    return arrow_udf(apply, return_type)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        return cls.of_sizes(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from string or binary values. Nulls become empty lists."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype=None) -> np.ndarray:
        """Reduce ``values`` per list, using this array's offsets. Empty lists reduce to 0."""
        is_nonempty = self.sizes > 0
        result = np.zeros(len(is_nonempty), dtype or values.dtype)
        result[is_nonempty] = ufunc.reduceat(
            values, self.bounds[:-1][is_nonempty], dtype=result.dtype
        )
        return result

    def distinct(self, min_frequency: float = 0.0) -> "Ragged":
        """Sort and deduplicate each list, dropping values whose relative frequency in it is below ``min_frequency``."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first = run_starts(values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        if min_frequency:
            first_indices = np.flatnonzero(is_first)
            sizes = self.sizes[
                np.searchsorted(self.bounds, first_indices, side="right") - 1
            ]
            is_first[first_indices] = (
                np.diff(first_indices, append=len(values)) >= min_frequency * sizes
            )
        return Ragged.of_sizes(
            values[is_first], self.reduce(np.add, is_first, np.int64)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert each list to a binary value holding its raw bytes."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, offsets, data]
        )
