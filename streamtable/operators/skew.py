"""Detect data skew: hot keys with too many rows for one task.

A slice is the target share of the input for one task. Hot keys are detected from a sample of
bounded size. Detection only affects how work is distributed, never the result.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from streamtable.operators.sizes import estimate_input_bytes
from streamtable.session import materialize

# A group with fewer rows than this is not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.streamtable.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000

# Approximate on-disk row size. Inputs smaller than two slices are not sampled.
_STORED_ROW_BYTES = 32

# Bounds the sample and everything derived from it, regardless of input size.
_MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


class SliceSample(NamedTuple):
    """A random sample in which ``per_slice`` rows represent one slice of the input."""

    rows: DataFrame
    per_slice: int


def sample_slices(df: DataFrame) -> SliceSample | None:
    """Sample ``df``, or return None if it is too small for skew to matter.

    ``df`` is scanned once, using the sampling fraction required for the minimum slice size. That
    sample also estimates the row count, and is then downsampled to a bounded size.
    """
    min_slice_rows, max_slices = _get_slice_limits(df)
    if estimate_input_bytes(df) < 2 * min_slice_rows * _STORED_ROW_BYTES:
        return None
    samples_per_min_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    initial_sample = materialize(
        df.sample(fraction=samples_per_min_slice / min_slice_rows, seed=0)
    )
    n_sampled = initial_sample.count()
    if n_sampled < 2 * samples_per_min_slice:
        return None
    initial_per_slice = max(samples_per_min_slice, math.ceil(n_sampled / max_slices))
    per_slice = min(_SAMPLES_PER_SLICE, initial_per_slice)
    return SliceSample(
        initial_sample.sample(fraction=per_slice / initial_per_slice, seed=1), per_slice
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys larger than one slice with their size in ``_slices``, or None if there are none.

    There is at most one hot key per slice, so the result is safe to broadcast.
    """
    sample = sample_slices(df.select(*keys))
    if sample is None:
        return None
    return _filter_hot_keys(sample.rows.groupBy(*keys).count(), keys, sample.per_slice)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Like ``find_hot_keys``, but use a precomputed row ``count`` per key."""
    min_slice_rows, max_slices = _get_slice_limits(counts)
    n_rows = counts.agg(F.sum("count")).first()[0] or 0
    return _filter_hot_keys(counts, keys, max(min_slice_rows, n_rows / max_slices))


def _filter_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_slice: float
) -> DataFrame | None:
    slice_counts = counts.select(
        *keys, ceil(col("count") / rows_per_slice).alias("_slices")
    )
    hot_keys = materialize(slice_counts.filter(col("_slices") > 1))
    return None if hot_keys.isEmpty() else hot_keys


def _get_slice_limits(df: DataFrame) -> tuple[int, int]:
    """Return the minimum rows per slice and the maximum number of slices."""
    conf = df.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    return min_slice_rows, min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)
