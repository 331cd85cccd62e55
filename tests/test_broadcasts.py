"""A table whose files are small only because they compress well must not be broadcast."""

import pytest

from tests.builders import values
from tests.test_physical_plans import capture_explain
from wakeledger.operators.sizes import is_within_broadcast_threshold
from wakeledger.operators.skew import lookup_join
from wakeledger.plans.roster import find_roster_exceptions
from wakeledger.sources.scratch import materialize


@pytest.fixture(scope="module")
def roster(spark):
    """Return a materialized roster with 1,000 vessels on each of 400 days."""
    roster_df = spark.range(400_000).selectExpr(
        "id % 1000 AS imono",
        "'ALBA' AS vessel_name",
        "date_add(DATE '2024-01-01', int(id div 1000)) AS batch_date",
    )
    return materialize(roster_df)


def test_large_highly_compressed_roster_is_not_broadcast(roster, capsys):
    reported_df = roster.filter("imono < 2").replace("ALBA", "Alba ")
    exceptions_df = find_roster_exceptions(reported_df, roster)
    assert is_within_broadcast_threshold(roster)
    assert "Broadcast" not in capture_explain(exceptions_df, capsys)
    assert values(exceptions_df, "issue", "batches") == [("name_variant", 400)] * 2


def test_lookup_is_broadcast_only_when_row_count_is_small(spark, roster, capsys):
    facts_df = spark.range(10).toDF("imono")
    assert "Broadcast" not in capture_explain(
        lookup_join(facts_df, roster, ["imono"]), capsys
    )
    small_lookup_df = roster.filter("imono < 2")
    assert "Broadcast" in capture_explain(
        lookup_join(facts_df, small_lookup_df, ["imono"]), capsys
    )
