"""Check sketch-based estimates against exact values."""

import math

import pytest
from tests.builders import table, values
from wakeledger.plans.volumes import (
    count_activity_by_period,
    daily_activity,
    find_heavy_hitters,
)
from wakeledger.queries.consumption import fleet_activity_distinct_counts
from wakeledger.queries.feed_rates import feed_rate_percentiles


def test_all_null_column_has_zero_distinct_count(spark):
    consumption = table(spark, "consumption", {"voyage_id": None, "event_id": ""})
    counts_df = count_activity_by_period(daily_activity(consumption))
    assert values(counts_df, "period", "voyages", "events") == [
        ("2024-01", 0, 1),
        ("all", 0, 1),
    ]


def test_heavy_hitters_exceed_one_percent_of_rows_with_imo_number(spark):
    def make_feed_rates(*imo_numbers):
        return table(spark, "feed_rate", *({"imono": imono} for imono in imo_numbers))

    skewed_df = make_feed_rates(
        *[9] * 95, *[1] * 3, *[2] * 2, *range(100, 200), *[None] * 500
    )
    result_df = find_heavy_hitters(
        {
            "flooded": skewed_df,
            "single": make_feed_rates(7),
            "blank": make_feed_rates(None),
        }
    )
    assert values(
        result_df, "source_name", "imono", "estimated_rows", "total_rows"
    ) == [
        ("flooded", 1, 3, 200),
        ("flooded", 9, 95, 200),
        ("single", 7, 1, 1),
    ]
