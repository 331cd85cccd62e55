"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.builders import day
from wakeledger.operators import timeline
from wakeledger.operators.ranking import get_top_n_per_group
from wakeledger.plans.boiler import boiler_history, boiler_report
from wakeledger.plans.consumption import get_invalid_rows, get_valid_rows
from wakeledger.plans.feed_rates import nearest_readings
from wakeledger.plans.hours import propelling_hours
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.scratch import materialize
from wakeledger.sources.tables import read_table

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
HUGE_METHOD_LIMIT = 8000


def capture_explain(df: DataFrame, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: .*", plan))


def test_hours_and_totals_share_one_shuffle_and_one_sort(spark, tiny_tables, capsys):
    reports_df = filter_by_event_type(read_table(spark, tiny_tables, "noon_reports"))
    plan = capture_explain(propelling_hours(reports_df), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert "In(eventtype" in pushed_filters(plan)
    assert "entered_at" not in plan


@pytest.mark.parametrize(
    "plan", [lambda reports_df, _: propelling_hours(reports_df), nearest_readings]
)
def test_timeline_does_not_recompute_input_for_hot_keys(
    spark, large, tiny_tables, capsys, monkeypatch, plan
):
    def spy_materialize(df: DataFrame, **options: str) -> DataFrame:
        materialized_dfs.append(df)
        return materialize(df, **options)

    materialized_dfs = []
    monkeypatch.setattr(timeline, "materialize", spy_materialize)
    reports_df = read_table(spark, tiny_tables, "noon_reports").withColumn(
        "imono", col("imono") % 2
    )
    downstream_plan = capture_explain(
        plan(reports_df, read_table(spark, tiny_tables, "feed_rate")), capsys
    )
    (window_plan,) = (capture_explain(df, capsys) for df in materialized_dfs)
    assert window_plan.count("noon_reports.parquet") == 1
    assert window_plan.count("hashpartitioning(imono") <= 2
    assert (
        "noon_reports" not in downstream_plan
        and "feed_rate.parquet" not in downstream_plan
    )
    assert (
        len(re.findall(r"^\(\d+\) BroadcastExchange", downstream_plan, re.MULTILINE))
        == 1
    )


def test_boiler_filters_are_pushed_down_to_scan(spark, tiny_tables, capsys):
    report_df = boiler_report(
        boiler_history(read_table(spark, tiny_tables, "consumption"))
    )
    plan = capture_explain(report_df, capsys)
    assert "EqualTo(span_name,Propelling), EqualTo(machine_id,6)" in pushed_filters(
        plan
    )
    assert "remarks" not in plan and "Exchange" not in plan


def test_validation_is_single_codegen_stage_within_jit_limit(
    spark, tiny_tables, capsys
):
    consumption_df = read_table(spark, tiny_tables, "consumption")
    for df in (
        get_valid_rows(consumption_df),
        get_invalid_rows(consumption_df),
        boiler_history(consumption_df),
    ):
        (method_size,) = re.findall(
            r"maxMethodCodeSize:(\d+)", capture_explain(df, capsys, "codegen")
        )
        assert int(method_size) < HUGE_METHOD_LIMIT


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    ranked_df = get_top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    )
    assert re.search(
        r"WindowGroupLimit .* Partial", capture_explain(ranked_df, capsys, "simple")
    )
