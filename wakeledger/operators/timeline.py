"""Skew-aware window functions that avoid sorting a hot key in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    expr,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from wakeledger.functions.values import nulls_last_key
from wakeledger.operators.sizes import get_shuffle_partitions
from wakeledger.operators.skew import ROWS_PER_WINDOW_TASK, HotKeys, find_hot_keys
from wakeledger.sources.scratch import materialize
from wakeledger.sources.tables import BULK_OPTIONS

SLICE, RANK = "_slice", "_rank"
_ENDS_SLICE = "_ends_slice"
_ROW_ID = "_row_id"
_SAMPLES_PER_SLICE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class _RunningAggregate(NamedTuple):
    """A running aggregate, and how to merge a slice's partial result with the preceding slices'."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted in ascending order, nulls last.

    A hot key is range-partitioned into slices of similar size; any other key is a single slice.
    Window functions run within slices, and slice boundaries are handled in two ways:

    * the last rows of a slice are copied to the next one, as predecessors of its first row;
    * running aggregates are merged with a summary of one row per hot slice. The summary has at
      most a few rows per task, so it is broadcast.

    The steps up to a running aggregate share one shuffle, and none recomputes its input::

        Timeline.of(reports, ["imono"], ["reporttime", "eventid"])
            .previous(last_type="spantype")
            .running_sum(total=F.col("seconds"))
            .rows()

    Rows that tie on ``order`` share a slice, so each step can break ties with its own ``then_by``.
    If the tied rows overflow one slice, as with heavily duplicated data, ``crowded`` is set: rows
    get unique IDs, and each step recomputes the slices with the ties broken.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys
    crowded: bool = False

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Detect hot keys and split them into slices. The boundaries never affect results."""
        hot_keys = find_hot_keys(rows, keys)
        if not hot_keys:
            return cls(rows.withColumn(SLICE, lit(0)), keys, order, hot_keys)
        sliced_df, has_tie_overflow = _split_into_slices(rows, hot_keys, order)
        if has_tie_overflow:
            sliced_df = materialize(
                sliced_df.withColumn(_ROW_ID, monotonically_increasing_id())
            )
        return cls(sliced_df, keys, order, hot_keys, has_tie_overflow)

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far, without the internal ones."""
        return self.sliced.drop(SLICE, _ENDS_SLICE, _ROW_ID)

    def in_order(self) -> DataFrame:
        """Return the rows with their `SLICE` and `RANK`, each slice sorted within one partition."""
        rank = row_number().over(self._within_slice(()))
        ranked_df = self._spread(self.sliced).withColumn(RANK, rank)
        order = map(asc_nulls_last, self._full_order(()))
        return ranked_df.sortWithinPartitions(*self._slice_key, *order)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def tie_breaker(self, name: str, then_by: Sequence[str]) -> Timeline:
        """Add a tie-breaker column so that later steps order duplicate rows consistently."""
        if self.crowded:
            return self.running_sum(then_by, **{name: lit(1)})
        rank = row_number().over(self._within_slice(then_by))
        return replace(self, sliced=self._spread(self.sliced).withColumn(name, rank))

    def previous(self, then_by: Sequence[str] = (), **columns: str) -> Timeline:
        """Add lag columns, given as ``new_name="column"``. Null values are not skipped.

        Call this before any other window step, or it costs a second shuffle.
        """
        window = self._within_slice(then_by)
        lag_cols = {name: lag(source).over(window) for name, source in columns.items()}
        if not self.hot:
            return replace(self, sliced=self._spread(self.sliced).withColumns(lag_cols))
        df = (
            self._sliced_for(then_by)
            .withColumn(
                "_copy", expr(f"explode(if({_ENDS_SLICE}, array(0, 1), array(0)))")
            )
            .withColumn(SLICE, col(SLICE) + col("_copy"))
        )
        df = self._spread(df).withColumns(lag_cols)
        return replace(self, sliced=df.filter("_copy = 0").drop("_copy"))

    def running_sum(self, then_by: Sequence[str] = (), **values: Column) -> Timeline:
        """Add the cumulative sum of each value, including the current row; nulls count as 0."""
        aggs = {
            name: _RunningAggregate(coalesce(value, lit(0)), F.sum, _add_carry_over)
            for name, value in values.items()
        }
        return self._running(aggs, then_by)

    def extremes(
        self, value: Column, greatest_so_far: str, least_to_come: str
    ) -> Timeline:
        """Add the running maximum and the reverse running minimum of ``value``.

        ``greatest_so_far`` and ``least_to_come`` name the output columns. Both include the
        current row and ignore nulls.
        """
        return self._running(
            {
                greatest_so_far: _RunningAggregate(value, F.max, greatest),
                least_to_come: _RunningAggregate(value, F.min, least, backwards=True),
            }
        )

    @property
    def _slice_key(self) -> Sequence[str]:
        """The partition columns. Without hot keys, just the key, to avoid later shuffles by key."""
        return [*self.keys, SLICE] if self.hot else self.keys

    def _running(
        self, aggs: dict[str, _RunningAggregate], then_by: Sequence[str] = ()
    ) -> Timeline:
        """Aggregate within slices, then merge in the carry-over from the key's preceding slices.

        With hot keys the rows are read twice, so they are materialized to avoid recomputation.
        """

        def aggregate_within_slice(agg: _RunningAggregate) -> Column:
            window = self._within_slice(then_by, agg.backwards)
            return agg.aggregate(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        def aggregate_preceding(name: str, agg: _RunningAggregate) -> Column:
            order = desc(SLICE) if agg.backwards else SLICE
            window = Window.partitionBy(*self.keys).rowsBetween(
                Window.unboundedPreceding, -1
            )
            return agg.aggregate(col(name)).over(window.orderBy(order))

        partials = {
            f"_own_{name}": aggregate_within_slice(agg) for name, agg in aggs.items()
        }
        df = self._spread(self._sliced_for(then_by)).withColumns(partials)
        if not self.hot:
            return replace(
                self, sliced=df.withColumns(dict(zip(aggs, partials))).drop(*partials)
            )

        df = materialize(df, **BULK_OPTIONS)
        join_key = struct(*self.keys, SLICE)
        carry = struct(
            *(aggregate_preceding(name, agg).alias(name) for name, agg in aggs.items())
        )
        carry_df = (
            df.filter(self.hot.holds_row())
            .groupBy(*self.keys, SLICE)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(join_key.alias("_place"), carry.alias("_carry"))
        )
        merged = {
            name: agg.merge(col(f"_own_{name}"), col(f"_carry.{name}"))
            for name, agg in aggs.items()
        }
        joined = df.join(broadcast(carry_df), join_key == col("_place"), "left")
        return replace(
            self, sliced=joined.withColumns(merged).drop("_place", "_carry", *partials)
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a large table by slice to bound the task size.

        Spark skips the shuffle if the rows are already partitioned this way.
        """
        spark = rows.sparkSession
        num_tasks = math.ceil(self.hot.all_rows / ROWS_PER_WINDOW_TASK)
        num_cores = spark.sparkContext.defaultParallelism
        if num_tasks <= min(num_cores, get_shuffle_partitions(spark)):
            return rows
        return rows.repartition(max(num_tasks, num_cores), *self._slice_key)

    def _full_order(self, then_by: Sequence[str]) -> list[str]:
        return [*self.order, *then_by, *([_ROW_ID] if self.crowded else [])]

    def _sliced_for(self, then_by: Sequence[str]) -> DataFrame:
        if not self.crowded:
            return self.sliced
        sliced_df, _ = _split_into_slices(
            materialize(self.sliced), self.hot, self._full_order(then_by)
        )
        return sliced_df

    def _within_slice(
        self, then_by: Sequence[str], backwards: bool = False
    ) -> WindowSpec:
        direction = desc_nulls_first if backwards else asc_nulls_last
        order = map(direction, self._full_order(then_by))
        return Window.partitionBy(*self._slice_key).orderBy(*order)


def _add_carry_over(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _split_into_slices(
    rows: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Assign hot rows to slices, and also return whether tied rows overflow a slice.

    A row's slice index is the number of boundaries before it. The boundaries are sampled once and
    embedded as a literal, so a task retried after executor loss assigns every row to the same
    slice. The binary search over them is unrolled to keep it within whole-stage codegen.
    """
    df = rows.withColumns(
        {
            "_position": when(
                hot_keys.holds_row(), nulls_last_key(*hot_keys.keys, *order)
            ),
            SLICE: lit(0),
        }
    )
    json_bounds = _choose_slice_boundaries(df.filter(hot_keys.holds_row()), hot_keys)
    bounds_type = ArrayType(df.schema["_position"].dataType)
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"), bounds_type, _LOSSLESS_JSON_OPTIONS
    )

    sort_key = col("_position")
    slice_no = col(SLICE)
    for step in (2**bit for bit in reversed(range(len(json_bounds).bit_length()))):
        is_past_bound = sort_key > get(bounds, slice_no + (step - 1))
        df = df.withColumn(SLICE, slice_no + when(is_past_bound, step).otherwise(0))
    sliced_df = df.withColumn(_ENDS_SLICE, sort_key == get(bounds, slice_no)).drop(
        "_position"
    )
    return sliced_df, len(set(json_bounds)) < len(json_bounds)


def _choose_slice_boundaries(hot_df: DataFrame, hot_keys: HotKeys) -> list[str]:
    """Sample evenly spaced sort keys, a few per task, and return them in order as JSON strings."""
    stride = min(_SAMPLES_PER_SLICE, hot_keys.piece_rows)
    window = Window.partitionBy(*hot_keys.keys).orderBy("_position")
    as_json = to_json("_position", _LOSSLESS_JSON_OPTIONS)
    round_trip = from_json(
        as_json, hot_df.schema["_position"].dataType, _LOSSLESS_JSON_OPTIONS
    )
    (bounds,) = (
        hot_df.select(*hot_keys.keys, "_position")
        .sample(stride / hot_keys.piece_rows, seed=0)
        .withColumn(RANK, row_number().over(window))
        .filter((col(RANK) % stride == 0) & (round_trip == col("_position")))
        .agg(
            sort_array(collect_list(struct("_position", as_json.alias("json"))))["json"]
        )
        .first()
    )
    return bounds
