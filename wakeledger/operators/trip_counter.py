"""A cumulative sum that resets to zero ("trips") whenever it reaches a limit.

Each trip depends on the previous one, which a window function cannot express. Each timeline
slice is therefore scanned sequentially, starting from the counter's entry state. For a hot key,
the entry states are computed without a sequential scan of the whole key: each slice builds, in
parallel, a transition table from entry state to exit state, and only those tables are chained.
A transition table has one entry for each row that could be the slice's first trip.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when
from pyspark.sql.types import StructType

from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.timeline import RANK, SLICE, Timeline
from wakeledger.schemas import BIGINT, build_schema

TRIP_SCHEMA = build_schema(trip_no=BIGINT, trip_amount=BIGINT, trip_rows=BIGINT)


def find_counter_trips(timeline: Timeline, amount: Column, limit: int) -> DataFrame:
    """Return the rows at which a key's counter reaches ``limit``; any excess is not carried over.

    ``amount`` must be a non-negative integer, and the timeline must have a single non-null
    ``bigint`` key. The result has the key and order columns, ``trip_no`` (1-based per key), and
    the ``trip_amount`` and ``trip_rows`` accumulated since the previous trip.
    """
    (key,) = timeline.keys
    schema = timeline.rows().select(key, *timeline.order).schema
    df = timeline.with_columns(_amount=amount).in_order()
    entry_state = lit([0, 0, 0]).cast("array<bigint>")
    if timeline.hot:
        states_df = _compute_slice_entry_states(
            df.where(timeline.hot.holds_row()), key, limit
        )
        df = df.join(broadcast(states_df), [key, SLICE], "left")
        entry_state = coalesce("_entry", entry_state)
    scan_df = df.select(
        *schema.names, "_amount", when(col(RANK) == 1, entry_state).alias("_entry")
    )
    return scan_df.mapInArrow(
        partial(_scan_trips, limit=limit), StructType([*schema, *TRIP_SCHEMA])
    )


def _compute_slice_entry_states(hot_df: DataFrame, key: str, limit: int) -> DataFrame:
    """Compute each hot slice's entry state: counter, rows since the last trip and trip count."""
    key_schema = f"key bigint, {SLICE} int"
    transition_schema = (
        f"{key_schema}, least_entry bigint, counter bigint, rows bigint, trips bigint"
    )
    return (
        hot_df.select(col(key).alias("key"), SLICE, RANK, "_amount")
        .groupBy("key", SLICE)
        .applyInPandas(
            lambda pdf: _tabulate_slice_transitions(pdf, limit), transition_schema
        )
        .groupBy("key")
        .applyInPandas(_chain_slice_transitions, f"{key_schema}, _entry array<bigint>")
        .withColumnRenamed("key", key)
    )


@runs_in_task
def _scan_trips(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Find each batch's trips by binary search on prefix sums, vectorized across its slices."""
    carry_state = np.zeros((1, 3), np.int64)
    for batch in batches:
        totals = np.append(0, batch["_amount"].to_numpy().cumsum())
        slice_offsets = np.flatnonzero(
            batch["_entry"].is_valid().to_numpy(zero_copy_only=False)
        )
        entry_states = batch["_entry"].flatten().to_numpy().reshape(-1, 3)
        counter, rows_since_trip, trip_counts = np.vstack([carry_state, entry_states]).T
        # The first segment continues the previous batch's last slice, and may be empty.
        starts = np.append(0, slice_offsets)
        ends = np.append(slice_offsets, len(batch))
        reset_totals = totals[starts] - counter
        last_trip = starts - rows_since_trip

        results, active = [], np.arange(len(starts))
        while len(active):
            next_trip = np.searchsorted(totals, reset_totals[active] + limit)
            in_slice = next_trip <= ends[active]
            active = active[in_slice]
            next_trip = next_trip[in_slice]
            trip_counts[active] += 1
            amount = totals[next_trip] - reset_totals[active]
            num_rows = next_trip - last_trip[active]
            results.append([next_trip - 1, trip_counts[active], amount, num_rows])
            reset_totals[active], last_trip[active] = totals[next_trip], next_trip
        carry_state = [
            [totals[-1] - reset_totals[-1], len(batch) - last_trip[-1], trip_counts[-1]]
        ]

        indexes, *metrics = map(pa.array, np.hstack(results))
        tripped = batch.drop_columns(["_amount", "_entry"]).take(indexes)
        yield pa.record_batch(
            tripped.columns + metrics, tripped.column_names + TRIP_SCHEMA.names
        )


@runs_in_task
def _tabulate_slice_transitions(slice_rows: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Tabulate a slice's exit state for each minimum entry value (``least_entry``) of the counter."""
    amounts = slice_rows.sort_values(RANK)["_amount"].to_numpy()
    totals, num_rows = amounts.cumsum(), len(amounts)
    next_trip = np.searchsorted(totals, totals + limit)
    later_trips = (next_trip < num_rows).astype(np.int64)
    last_trip = np.where(later_trips, next_trip, np.arange(num_rows))
    while not np.array_equal(last_trip[last_trip], last_trip):
        later_trips = later_trips + later_trips[last_trip]
        last_trip = last_trip[last_trip]

    first_trip = np.flatnonzero((amounts > 0) & (totals - amounts < limit))
    transitions = pd.DataFrame(
        {
            "least_entry": limit - totals[first_trip],
            "counter": totals[-1] - totals[last_trip[first_trip]],
            "rows": num_rows - 1 - last_trip[first_trip],
            "trips": 1 + later_trips[first_trip],
        }
    )
    if totals[-1] < limit:
        transitions.loc[len(transitions)] = (0, totals[-1], num_rows, 0)
    return transitions.assign(
        **{name: slice_rows[name].iloc[0] for name in ("key", SLICE)}
    )


@runs_in_task
def _chain_slice_transitions(tables: pd.DataFrame) -> pd.DataFrame:
    counter = rows_since_trip = trip_count = 0
    entry_states = []
    for (key, slice_no), table in tables.sort_values("least_entry").groupby(
        ["key", SLICE]
    ):
        entry_states.append((key, slice_no, [counter, rows_since_trip, trip_count]))
        transition = table[table["least_entry"] <= counter].iloc[-1]
        if transition["trips"]:
            counter = rows_since_trip = 0
        counter += transition["counter"]
        rows_since_trip += transition["rows"]
        trip_count += transition["trips"]
    return pd.DataFrame(entry_states, columns=["key", SLICE, "_entry"])
