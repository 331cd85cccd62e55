"""Job names and helpers for recording row counts in the run log."""

from datetime import date

from wakeledger.plans.history import IncrementSummary
from wakeledger.sources.run_log import FAILED, WARNING, Attempt

EXTRACT_JOB = "cylinder_oil_extract"
HOURS_JOB = "propelling_hours"
GENERATOR_BOILER_JOB = "generator_boiler"
RESTATEMENT_JOB = "boiler_restatement"
ADOPTION_JOB = "adoption"
DAILY_JOBS = (GENERATOR_BOILER_JOB, EXTRACT_JOB, HOURS_JOB)


def record_delivery_counts(
    attempt: Attempt,
    run_date: date,
    total_rows: int,
    rejected_rows: int,
    boiler_rows: int,
) -> None:
    """Record how many consumption rows a run read, validated and appended to the boiler history."""
    attempt.note(run_date, "read", total_rows)
    if rejected_rows:
        attempt.note(
            run_date,
            "validate",
            total_rows - rejected_rows,
            WARNING,
            f"invalid rows: {rejected_rows}",
        )
    else:
        attempt.note(run_date, "validate", total_rows)
    attempt.note(run_date, "append", boiler_rows)


def record_increment_counts(
    attempt: Attempt, run_date: date, summary: IncrementSummary
) -> None:
    """Record how many increment rows a run read and merged into the history."""
    attempt.note(run_date, "read", summary.row_count)
    if summary.cutoff:
        attempt.note(run_date, "splice", summary.vessel_rows)
    else:
        attempt.note(
            run_date,
            "splice",
            0,
            FAILED,
            "no row has both a vessel and a readable time",
        )
