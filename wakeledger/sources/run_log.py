"""A queryable log of each run's steps, row counts and errors."""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from wakeledger.concurrency import run_concurrently
from wakeledger.schemas import BIGINT, DATE, INSTANT, TEXT, build_schema
from wakeledger.sources.daily_table import DailyTable, distinct_days
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.run_queue import RunQueue

OK, WARNING, FAILED = "ok", "warning", "failed"
# Outcome for runs that failed as a batch and are retried in smaller batches.
RETRIED = "retried"
FINAL_STEP = "finish"
ENTRY_SCHEMA = build_schema(
    job=TEXT,
    run_date=DATE,
    step=TEXT,
    row_count=BIGINT,
    outcome=TEXT,
    message=TEXT,
    attempt=TEXT,
    logged_at=INSTANT,
)


class Attempt:
    """Collects the log entries for a single attempt at one or more runs of a job."""

    def __init__(self, job: str, runs: Collection[date]):
        self.job = job
        self.runs = runs
        self.id = uuid.uuid4().hex
        self.entries: dict[date, list[dict]] = {run_date: [] for run_date in runs}
        self.errors: dict[date, Exception] = {}

    def note(
        self,
        run_date: date,
        step: str,
        row_count: int | None = None,
        outcome: str = OK,
        message: str | None = None,
    ) -> None:
        """Add a log entry for one run."""
        self.entries[run_date].append(
            {
                "job": self.job,
                "step": step,
                "row_count": row_count,
                "outcome": outcome,
                "message": message,
                "attempt": self.id,
                "logged_at": datetime.now(UTC).isoformat(),
            }
        )

    def give_up(self, run_date: date, step: str, error: Exception) -> None:
        """Fail one run without stopping the others. `RunLog.carry_out` raises the error later."""
        self.note(run_date, step, outcome=FAILED, message=_format_error(error))
        self.errors[run_date] = error

    def going(self) -> list[date]:
        """Return the runs that have not failed so far."""
        return [run_date for run_date in self.runs if not self.failure(run_date)]

    def failure(self, run_date: date) -> str | None:
        """Return the name and error message of the run's first failed step, if any."""
        failed_entries = (
            entry for entry in self.entries[run_date] if entry["outcome"] == FAILED
        )
        return next(
            (f"{entry['step']}: {entry['message']}" for entry in failed_entries), None
        )

    @contextmanager
    def step(self, name: str, runs: Collection[date] | None = None) -> Iterator[None]:
        """Log the outcome of the enclosed block for ``runs`` (default: all). Errors propagate."""
        runs = self.runs if runs is None else runs
        try:
            yield
        except BaseException as error:
            for run_date in runs:
                self.note(run_date, name, outcome=FAILED, message=_format_error(error))
            raise
        for run_date in runs:
            self.note(run_date, name)


class RunLog:
    """A JSON Lines table stored as ``<path>/run_date=yyyy-MM-dd/<job>-<attempt>.json``.

    Files are written directly rather than by Spark tasks, so failures are logged even when tasks
    can no longer run, and jobs that finish at the same time do not conflict.

    Each attempt also updates its job's `queue` of pending runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._table = DailyTable(
            spark, path, ENTRY_SCHEMA, "run_date", file_format="json"
        )

    def queue(self, job: str) -> RunQueue:
        """Return the job's queue of runs that were enqueued or started but have yet to succeed."""
        return RunQueue(self.spark, self._folder.child(f"_open/{job}"))

    @contextmanager
    def attempt(
        self, job: str, runs: Collection[date], error_outcome: str = FAILED
    ) -> Iterator[Attempt]:
        """Log an attempt at ``runs``, even if it fails. A run with a failed step stays unfinished.

        If an exception aborts the attempt, its failures are logged with ``error_outcome``. Raises
        `RunInProgress` without logging anything if another attempt holds a lease on any of the runs.
        """
        attempt, queue, fatal_error, failure_outcome = (
            Attempt(job, runs),
            self.queue(job),
            None,
            FAILED,
        )
        with queue.leased(runs):
            try:
                yield attempt
            except BaseException as error:
                fatal_error = _format_error(error)
                failure_outcome = (
                    error_outcome if isinstance(error, Exception) else FAILED
                )
                raise
            finally:
                errors = {
                    run_date: fatal_error or attempt.failure(run_date)
                    for run_date in runs
                }
                self._conclude(attempt, errors, failure_outcome)
                queue.settle(errors)

    def carry_out(
        self, job: str, runs: Collection[date], job_fn: Callable[[Attempt], None]
    ) -> None:
        """Execute ``runs`` as one batch, bisecting on failure to isolate the failing runs.

        All other runs complete, and none is logged as failed because of another run's error. The
        error of the earliest failed run is raised at the end.
        """
        pending_batches = [sorted(runs)] if runs else []
        errors = {}
        while pending_batches:
            batch = pending_batches.pop()
            midpoint = len(batch) // 2
            try:
                with self.attempt(
                    job, batch, RETRIED if midpoint else FAILED
                ) as attempt:
                    job_fn(attempt)
                errors |= attempt.errors
            except Exception as error:
                if midpoint:
                    pending_batches += [batch[midpoint:], batch[:midpoint]]
                else:
                    errors[batch[0]] = error
        if errors:
            raise errors[min(errors)]

    def read(self, runs: Collection[date] | None = None) -> DataFrame:
        """Read the log entries for ``runs`` (default: all)."""
        return self._table.read(runs)

    def finished(self, job: str, runs: Collection[date] | None = None) -> DataFrame:
        """Return the ``run_date`` of each run of ``job`` whose latest attempt succeeded."""
        final_steps_df = self.read(runs).filter(
            (col("job") == job) & (col("step") == FINAL_STEP)
        )
        latest_df = final_steps_df.groupBy("run_date").agg(
            max_by("outcome", "logged_at").alias("outcome")
        )
        return latest_df.filter(col("outcome") == OK).select("run_date")

    def unfinished(self, job: str, runs: Collection[date]) -> list[date]:
        """Return the ``runs`` that have not finished successfully, in date order."""
        return sorted(
            set(runs) - set(distinct_days(self.finished(job, runs), "run_date"))
        )

    def _conclude(
        self, attempt: Attempt, errors: dict[date, str | None], failure_outcome: str
    ) -> None:
        for run_date, error in errors.items():
            attempt.note(
                run_date, FINAL_STEP, outcome=FAILED if error else OK, message=error
            )
        run_concurrently(
            self.spark,
            *(
                partial(self._store, attempt, run_date, failure_outcome)
                for run_date in errors
            ),
        )

    def _store(self, attempt: Attempt, run_date: date, failure_outcome: str) -> None:
        entries = (
            (
                entry | {"outcome": failure_outcome}
                if entry["outcome"] == FAILED
                else entry
            )
            for entry in attempt.entries[run_date]
        )
        lines = "".join(json.dumps(entry) + "\n" for entry in entries)
        self._folder.write_text(
            f"run_date={run_date}/{attempt.job}-{attempt.id}.json", lines
        )


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
