"""NumPy kernels that compute ``history`` features on one block of packed series. All computed columns are doubles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillcast.operators.packed import SERIES_COL


def lag(target: str, offset: int, block: pa.RecordBatch) -> pa.Array:
    """Return the target lagged by ``offset`` rows within each series."""
    return _from_values_and_mask(*_shift_values(target, offset, block))


def rolling(
    target: str,
    statistic: str,
    size: int,
    min_values: int,
    shift: int,
    block: pa.RecordBatch,
) -> pa.Array:
    """Compute a rolling statistic. Values are accumulated oldest first, as in a Spark window frame."""
    values, is_valid = _shift_values(target, shift, block)
    # Pad between series so that no window frame crosses a series boundary.
    positions = np.arange(len(block)) + (size - 1) * block[SERIES_COL].to_numpy()
    width, valid_positions, values = (
        positions.max(initial=0) + 1,
        positions[is_valid] + (size - 1),
        values[is_valid],
    )

    def build_frames(column: np.ndarray | float, fill_value: float) -> list[np.ndarray]:
        padded = np.full(width + size - 1, fill_value)
        padded[valid_positions] = column
        return [padded[start : start + width] for start in range(size)]

    count = _reduce_frames(np.add, build_frames(1, np.min_scalar_type(size).type(0)))
    aggregators = {
        "mean": lambda: _reduce_frames(np.add, build_frames(values, 0.0)) / count,
        "std": lambda: np.sqrt(
            _sum_squared_deviations(build_frames(values, 0.0), build_frames(1.0, 0.0))
            / (count - 1.0)
        ),
        "min": lambda: _reduce_frames(np.fmin, build_frames(values, np.nan)),
        "max": lambda: _reduce_frames(np.maximum, build_frames(values, -np.inf)),
    }
    with np.errstate(all="ignore"):
        result = aggregators[statistic]()
    return _from_values_and_mask(
        result[positions],
        count[positions] >= max(min_values, 2 if statistic == "std" else 1),
    )


def ewma(
    target: str, span: int, shift: int, fade_over_nulls: bool, block: pa.RecordBatch
) -> pa.Array:
    """Compute the exponentially weighted moving average with a prefix scan that doubles its lookback on each pass."""
    values, is_valid = _shift_values(target, shift, block)
    series_ids = block[SERIES_COL].to_numpy()
    valid_indices = np.flatnonzero(is_valid)
    alpha = 2 / (span + 1)
    is_first = np.diff(series_ids[valid_indices], prepend=-1) != 0
    gain = np.where(
        is_first,
        1.0,
        (
            alpha / (alpha + (1 - alpha) ** np.diff(valid_indices, prepend=-1))
            if fade_over_nulls
            else alpha
        ),
    )
    means = gain * values[valid_indices]
    decay = 1 - gain
    stride = 1
    while decay.any():
        means[stride:] += decay[stride:] * np.where(
            decay[stride:] > 0, means[:-stride], 0.0
        )
        decay[stride:] *= decay[:-stride]
        stride *= 2
    last_valid = np.cumsum(is_valid)
    return _from_values_and_mask(
        np.append(0.0, means)[last_valid],
        np.append(-1, series_ids[valid_indices])[last_valid] == series_ids,
    )


def fill_nearest(
    keys: Sequence[str], columns: Sequence[str], block: pa.RecordBatch
) -> pa.RecordBatch:
    """Backward-fill nulls within each series and ``keys`` group, then forward-fill any that remain."""
    group_ids = block[SERIES_COL].to_numpy()
    for key in keys:
        encoded = block[key].dictionary_encode(null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    for name in columns:
        if block[name].null_count in (0, len(block)):
            continue
        values, is_valid = (array.copy() for array in _to_values_and_mask(block[name]))
        is_valid_sorted = is_valid[order]
        valid_indices = order[is_valid_sorted]
        null_positions = np.flatnonzero(~is_valid_sorted)
        null_indices = order[null_positions]
        num_valid_before = null_positions - np.arange(len(null_positions))
        for nearest in (
            valid_indices.take(num_valid_before - 1, mode="clip"),
            valid_indices.take(num_valid_before, mode="clip"),
        ):
            same_group = group_ids[nearest] == group_ids[null_indices]
            values[null_indices[same_group]], is_valid[null_indices[same_group]] = (
                values[nearest[same_group]],
                True,
            )
        block = block.set_column(
            block.schema.get_field_index(name),
            name,
            _from_values_and_mask(values, is_valid),
        )
    return block


def _shift_values(
    target: str, offset: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    (values, is_valid), series_ids = (
        _to_values_and_mask(block[target]),
        block[SERIES_COL].to_numpy(),
    )
    is_valid = np.roll(is_valid, offset) & (np.roll(series_ids, offset) == series_ids)
    is_valid[slice(offset) if offset >= 0 else slice(offset, None)] = False
    return np.roll(values, offset), is_valid


def _to_values_and_mask(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's values (undefined where null) and its validity mask. Zero-copy for double values."""
    doubles = (
        column if column.type == pa.float64() else column.cast(pa.float64(), safe=False)
    )
    values = np.frombuffer(
        doubles.buffers()[1], float, len(doubles), 8 * doubles.offset
    )
    return values, doubles.is_valid().to_numpy(zero_copy_only=False)


def _from_values_and_mask(values: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Build an Arrow array from values and a validity mask; the inverse of :func:`_to_values_and_mask`."""
    buffers = [
        pa.py_buffer(np.packbits(is_valid, bitorder="little")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.float64(), len(values), buffers)


def _reduce_frames(ufunc: np.ufunc, frames: list[np.ndarray]) -> np.ndarray:
    result = frames[0].copy()
    for values in frames[1:]:
        ufunc(result, values, out=result)
    return result


def _sum_squared_deviations(
    frames: list[np.ndarray], masks: list[np.ndarray]
) -> np.ndarray:
    """Compute the sum of squared deviations with Welford's algorithm, which gives exactly 0 for constant values."""
    # Starting just above 0 avoids a zero check before each division; the epsilon rounds away on the first value.
    count = np.full(len(frames[0]), 1e-300)
    mean, scatter, delta, step = np.zeros((4, len(count)))
    for values, mask in zip(frames, masks):
        count += mask
        np.subtract(values, mean, out=delta)
        delta *= mask
        mean += np.divide(delta, count, out=step)
        delta *= np.subtract(delta, step, out=step)
        scatter += delta
    return scatter
