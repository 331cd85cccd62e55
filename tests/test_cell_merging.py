"""A run that only adds new days must not reprocess every stored compliance matrix cell."""

from pyspark.sql.functions import inline

from tests.builders import day, values
from tests.test_physical_plans import capture_explain
from wakeledger.plans.compliance import merge_cells, build_reported_cells
from wakeledger.schemas import LEDGER
from wakeledger.sources.scratch import materialize
from wakeledger.sources.tables import create_literal_df


def test_cells_are_merged_by_day_only_for_vessels_with_overlapping_days(spark, capsys):
    def make_cells(*reports: tuple[int, int, str]):
        rows = (
            (day(9), imono, "A", "Bulk", "A", day(n), 1, state)
            for imono, n, state in reports
        )
        return materialize(build_reported_cells(create_literal_df(spark, rows, LEDGER)))

    stored_df = make_cells((1, 1, "ok"), (2, 1, "ok"), (3, 1, "ok"))
    new_df = make_cells((1, 2, "ok"), (2, 1, "missing"), (2, 2, "ok"), (4, 2, "ok"))
    merged_df = merge_cells(stored_df, new_df)
    _, _, all_vessels_plan = capture_explain(merged_df, capsys, "simple").partition(
        "FullOuter"
    )
    assert "FileScan" in all_vessels_plan and "map_from_arrays" not in all_vessels_plan
    exploded_df = merged_df.select("imono", inline("cells"))
    assert values(exploded_df, *exploded_df.columns) == [
        (1, day(1), 1, True),
        (1, day(2), 1, True),
        (2, day(1), 2, False),
        (2, day(2), 1, True),
        (3, day(1), 1, True),
        (4, day(2), 1, True),
    ]
