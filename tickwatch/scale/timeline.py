"""Skew-safe running aggregates over each key's ordered rows, without sorting a hot key in one task.

A window partitioned by instrument sends every quote for the busiest instrument to a single task.
`Timeline` salts such keys by range instead:

1. Sample the input to find the hot keys and the range boundaries that split their rows evenly.
2. Evaluate the window within each (key, slice), so the rows are still shuffled only once.
3. Compute one small aggregate per slice to carry values across slice boundaries.

Boundaries follow the data distribution rather than fixed time intervals, so even a burst within one second
or a billion duplicates of one row can be split. They only affect load balancing; the results are exact.
If there are no hot keys, the plan is an ordinary window.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickwatch.functions.numbers import as_column
from tickwatch.scale.ranges import with_range_index
from tickwatch.scale.scratch import cached, materialize
from tickwatch.scale.sizes import (
    SLICES_PER_PARTITION,
    is_small,
    get_max_slices,
    get_min_slice_rows,
)

_SAMPLES_PER_SLICE = 32

_SALT, _CUTS, _SLICE = "_salt", "_cuts", "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row. Evaluates to null if there are none."""

    value: Column
    # The aggregate function; None selects the nearest non-null value.
    aggregate: Callable[[Column], Column] | None
    # Merges the result from a row's own slice with the carry-over from other slices.
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression that applies this aggregate to `value`."""
        window = Window.partitionBy(*keys)
        if self.looks_ahead and self.aggregate is None:
            # F.lead does not expose IGNORE NULLS, which is the SQL function's last argument.
            return F.call_function(
                "lead", value, F.lit(1), F.lit(None), F.lit(True)
            ).over(window.orderBy(*order_by))
        # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort to look ahead.
        window = window.orderBy(*map(F.desc if self.looks_ahead else F.asc, order_by))
        agg_expr = (
            self.aggregate(value) if self.aggregate else F.last(value, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Build the expression that computes this aggregate over an entire slice."""
        if self.aggregate:
            return self.aggregate(self.value)
        select_nearest = F.min_by if self.looks_ahead else F.max_by
        return select_nearest(
            self.value, F.when(self.value.isNotNull(), F.struct(*order_by))
        )


def last_before(value: Column | str) -> RunningAggregate:
    """Return a running aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(as_column(value), None, F.coalesce)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over the preceding rows."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return a running maximum over the preceding rows."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Return a running minimum over the preceding rows."""
    return RunningAggregate(as_column(value), F.min, F.least)


def over_following_rows(agg: RunningAggregate) -> RunningAggregate:
    """Return a copy of the aggregate that covers the following rows instead of the preceding ones."""
    return replace(agg, looks_ahead=True)


class Timeline:
    """Computes running aggregates per key, with rows sorted by `order_by` ascending, nulls first.

    Ties in `order_by` are broken arbitrarily, so tied rows should be interchangeable. A null key is never
    split unless it is wrapped in a struct. Large inputs are scanned more than once; materialize them first if
    they are expensive to compute. `num_tasks` sets the number of sort tasks; by default the session decides.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_tasks: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._tasks = num_tasks
        # `_hot_rows` is the subset of `_rows` whose keys are split into slices, or None if no key is split.
        self._rows, self._hot_rows = df, None
        boundaries = (
            None
            if is_small(df)
            else _plan_slice_boundaries(df, self._keys, self._order, num_tasks)
        )
        if boundaries is None:
            return
        if boundaries.divide_ties:
            # Break ties with a random salt, materialized so that it cannot change on recomputation.
            df = materialize(df.withColumn(_SALT, F.rand(seed=3)))
            self._order.append(_SALT)
        self._rows = _with_slice_index(df, self._keys, self._order, boundaries, "left")
        self._hot_rows = _with_slice_index(
            df, self._keys, self._order, boundaries, "inner"
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self._rows.drop(_SALT, _SLICE)

    def add(self, **columns: RunningAggregate) -> Self:
        """Return a timeline with one new column per argument. Later calls may reference these columns."""
        result = copy.copy(self)
        # Later windows reuse the partitioning, so they do not need to repartition.
        result._tasks = None
        if self._hot_rows is None:
            result._rows = self._within(self._rows, self._keys, columns)
        else:
            # Safe to broadcast: one row per slice, so roughly `get_max_slices` rows at most.
            carryover_df = F.broadcast(self._carried(columns))
            result._rows = self._across_cuts(self._rows, carryover_df, columns)
            result._hot_rows = self._across_cuts(self._hot_rows, carryover_df, columns)
        return result

    def numbered(self, name: str) -> DataFrame:
        """Return the rows with a 1-based row number per key in column `name`."""
        counted_df = self.add(**{name: sum_before(F.lit(1))}).rows
        return counted_df.withColumn(name, F.coalesce(name, F.lit(0)) + 1)

    def _within(
        self, df: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        if self._tasks:
            df = df.repartition(self._tasks, *keys)
        return df.withColumns(
            {
                name: agg.over(agg.value, keys, self._order)
                for name, agg in columns.items()
            }
        )

    def _across_cuts(
        self,
        df: DataFrame,
        carryover_df: DataFrame,
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        slice_keys = [*self._keys, _SLICE]
        combined = {
            name: agg.combine(F.col(name), F.col("_carried")[name])
            for name, agg in columns.items()
        }
        return (
            self._within(df, slice_keys, columns)
            .join(carryover_df, slice_keys, "left")
            .withColumns(combined)
            .drop("_carried")
        )

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per hot key slice, with the values carried over from the key's other slices."""
        slices = self._hot_rows.groupBy(_SLICE, *self._keys)
        slice_aggs_df = slices.agg(
            *(agg.of_slice(self._order).alias(name) for name, agg in columns.items())
        )
        carryover_cols = (
            agg.over(F.col(name), self._keys, [_SLICE]).alias(name)
            for name, agg in columns.items()
        )
        return slice_aggs_df.select(
            *self._keys, _SLICE, F.struct(*carryover_cols).alias("_carried")
        )


class _SliceBoundaries(NamedTuple):
    """The sorted slice boundaries of each hot key."""

    by_key: DataFrame
    most_per_key: int
    # True if one value of the first sort column fills a slice, so that column alone cannot define the boundaries.
    divide_ties: bool


def _plan_slice_boundaries(
    df: DataFrame, keys: list[str], order_by: list[str], num_tasks: int | None
) -> _SliceBoundaries | None:
    """Choose boundaries for every key large enough for two slices. Return None if no key overfills a partition.

    There are roughly `get_max_slices` boundaries at most, which also caps the number of carry-over values.
    """
    max_slices = get_max_slices(df.sparkSession, num_tasks)
    min_slice_rows = get_min_slice_rows(df)
    sample_rate = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)

    with cached(df.select(*keys, *order_by).sample(sample_rate, seed=0)) as sample_df:
        n_sampled, max_key_count = (
            sample_df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        if n_sampled is None:
            return None
        samples_per_slice = max(min_slice_rows * sample_rate, n_sampled / max_slices)
        if max_key_count < max(
            2 * samples_per_slice, n_sampled * SLICES_PER_PARTITION / max_slices
        ):
            return None
        step = min(_SAMPLES_PER_SLICE, int(samples_per_slice))
        subsample_df = sample_df.sample(step / samples_per_slice, seed=1).withColumn(
            _SALT, F.rand(seed=2)
        )
        observation = Observation()
        boundaries_df = _select_sample_boundaries(
            subsample_df, keys, order_by, step
        ).observe(
            observation,
            F.max(F.size(_CUTS)).alias("most_per_key"),
            F.bool_or("long_tie").alias("divide_ties"),
        )
        boundaries_df = materialize(boundaries_df.drop("long_tie"))
    return (
        _SliceBoundaries(boundaries_df, **observation.get)
        if observation.get["most_per_key"]
        else None
    )


def _select_sample_boundaries(
    sample_df: DataFrame, keys: list[str], order_by: list[str], step: int
) -> DataFrame:
    """Select every `step`-th sampled row of each key as a boundary.

    Also flag the keys where a tie in the first sort column spans a whole slice.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by, _SALT)
    first_sort_key = F.struct(order_by[0])
    is_slice_end = F.pmod(F.row_number().over(window), F.lit(step)) == 0
    flagged_df = sample_df.select(
        *keys,
        F.struct(*order_by, _SALT).alias("position"),
        (is_slice_end & F.lead(_SALT, step).over(window).isNotNull()).alias("is_cut"),
        (F.lag(first_sort_key, step).over(window) == first_sort_key).alias("long_tie"),
    )
    return (
        flagged_df.filter("is_cut")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("position")).alias(_CUTS),
            F.bool_or("long_tie").alias("long_tie"),
        )
    )


def _with_slice_index(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    boundaries: _SliceBoundaries,
    how: str,
) -> DataFrame:
    """Assign each row a slice index from its key's boundaries. Keys without boundaries get slice 0."""
    if boundaries.divide_ties:
        sort_key = F.struct(*order_by)
        boundaries_df = boundaries.by_key
    else:
        sort_key = F.col(order_by[0])
        boundaries_df = boundaries.by_key.withColumn(_CUTS, F.col(_CUTS)[order_by[0]])
    # Safe to broadcast: roughly `get_max_slices` boundaries at most across all keys.
    df = df.join(F.broadcast(boundaries_df), keys, how)
    return with_range_index(
        df, _SLICE, sort_key, F.col(_CUTS), boundaries.most_per_key
    ).drop(_CUTS)
