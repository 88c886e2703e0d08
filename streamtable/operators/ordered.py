"""Skew-resistant window functions over groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions
oversized groups into slices by sort key. The window runs within each slice, and a one-row summary
per slice propagates the result across slice boundaries.

Boundaries are estimated from a sample. They affect only the distribution of work, never the
result. Their number is bounded, so they and the summaries are safe to broadcast. Input with no
oversized group uses a plain window. The input is read at most twice: to sample and to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    named_struct,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from streamtable.operators.joins import join_on
from streamtable.operators.search import with_rank_in
from streamtable.operators.skew import sample_slices
from streamtable.session import materialize


@dataclass(frozen=True)
class Scan:
    """A window computation over preceding or following rows that can be merged across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def previous(value: Column | str) -> Scan:
    """Build a scan that lags ``value`` by one row; null for a group's first row."""
    return Scan(
        value=named_struct(lit("value"), value),
        over=lambda value_struct, window: lag(value_struct).over(window),
        summarise=max_by,
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def differs_from_previous(column: str) -> Scan:
    """Build a scan that flags changes in ``column`` from the previous row; false for duplicates."""
    scan = previous(column)
    return replace(
        scan, combine=lambda *args: ~scan.combine(*args).eqNullSafe(col(column))
    )


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over all preceding rows; 0 if there are none."""
    return _aggregate_scan(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def sum_after(value: Column) -> Scan:
    """Build a scan that sums ``value`` over all following rows; 0 if there are none."""
    return replace(sum_before(value), backwards=True)


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` over all preceding rows; null if there are none."""
    return _aggregate_scan(value, F.max, greatest)


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum ``value`` over all preceding rows; null if there are none."""
    return _aggregate_scan(value, F.min, least)


def min_after(value: Column) -> Scan:
    """Build a scan for the minimum ``value`` over all following rows; null if there are none."""
    return replace(min_before(value), backwards=True)


@dataclass(frozen=True)
class _SliceBoundaries:
    per_group: DataFrame
    most: int
    has_ties: bool


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Chained scans share one shuffle."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect and slice the oversized groups of ``df``. ``order`` should be unique per group.

        Detection reads the input. If ``df`` is expensive to compute, pass as ``like`` a cheaper
        DataFrame with similar keys and order values, such as the input before deduplication.
        """
        boundaries = _find_slice_boundaries(df if like is None else like, keys, order)
        return cls(df, keys, order, boundaries).with_rows(df)

    @classmethod
    def of_copies(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Build groups like ``of``, allowing exact duplicates that the caller must tolerate.

        Duplicates are adjacent after sorting, so they need no separate shuffle. They are removed
        up front only if the duplicates of one row would fill a slice.
        """
        groups = cls.of(df, keys, order)
        return (
            groups.with_rows(df.distinct())
            if groups.cuts and groups.cuts.has_ties
            else groups
        )

    def with_rows(self, df: DataFrame) -> "OrderedGroups":
        """Apply the existing slice boundaries to another DataFrame with the same groups."""
        if self.cuts is not None:
            joined = join_on(df, broadcast(self.cuts.per_group), self.keys).withColumns(
                {"_is_cut": isnotnull("_cuts"), "_position": struct(*self.order)}
            )
            ranked = with_rank_in(
                joined, "_cuts", "_position", self.cuts.most, "_slice"
            )
            df = _repartition_for_reuse(ranked.drop("_cuts", "_position"), self._unit)
        return replace(self, sliced=df)

    @property
    def rows(self) -> DataFrame:
        """The rows with all scan results so far, without the internal slice columns."""
        return self.sliced.drop("_is_cut", "_slice")

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan. A later call may use the columns of an earlier one."""
        partition_cols = self._unit
        df = self.sliced.withColumns(
            {
                c: scan.over(
                    scan.value, _build_window(partition_cols, self.order, scan)
                )
                for c, scan in scans.items()
            }
        )
        carries = dict.fromkeys(scans, lit(None))
        if self.cuts is not None:
            df = join_on(df, broadcast(self._carried(scans)), [*self.keys, "_slice"])
            carries = {name: col("_carried")[name] for name in scans}
        combined = {c: scan.combine(col(c), carries[c]) for c, scan in scans.items()}
        return replace(self, sliced=df.withColumns(combined).drop("_carried"))

    @property
    def _unit(self) -> Sequence[str]:
        return self.keys if self.cuts is None else [*self.keys, "_is_cut", "_slice"]

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per slice with each scan's carry-in from the group's other slices."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.filter("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    scan.summarise(scan.value, sort_key).alias(c)
                    for c, scan in scans.items()
                ]
            )
        )
        carry_cols = [
            scan.over(col(name), _build_window(self.keys, ["_slice"], scan)).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            *self.keys, "_slice", struct(*carry_cols).alias("_carried")
        )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_no``, a consecutive 1-based row number within each group."""
    counted = OrderedGroups.of(df, keys, order, like).scan(row_no=sum_before(lit(1)))
    return counted.rows.withColumn("row_no", col("row_no") + 1)


def _aggregate_scan(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> Scan:
    def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Scan(
        value, aggregate_preceding, lambda column, _sort_key: aggregate(column), combine
    )


def _build_window(keys: Sequence[str], order: Sequence[str], scan: Scan) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if scan.backwards else asc, order)
    )


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` so that the summaries and windows reuse a single shuffle exchange.

    Spark reuses an exchange only if it is identical in each branch, which predicate pushdown and
    column pruning would prevent. The always-true filter acts as an optimizer barrier: Spark treats
    it as nondeterministic, and it references every column.
    """
    partition_id = spark_partition_id()
    return df.repartition(*keys).filter(
        (partition_id >= 0) | get(array(struct("*")), partition_id).isNull()
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Return the sorted slice boundaries of each oversized group, or None if there are none."""
    sample = sample_slices(df.select(*keys, struct(*order).alias("_cut")))
    if sample is None:
        return None
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    boundaries = materialize(
        sample.rows.withColumn("_ends_slice", rank % sample.per_slice == 0)
        .filter("_ends_slice")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )
    n_bounds = size("_cuts")
    n_distinct = size(array_distinct("_cuts"))
    max_bounds, has_ties = (
        boundaries.coalesce(1)
        .agg(F.max(n_bounds), bool_or(n_distinct < n_bounds))
        .first()
    )
    return _SliceBoundaries(boundaries, max_bounds, has_ties) if max_bounds else None
