"""A persistent queue of job runs that are due and have not yet succeeded."""

import logging
import threading
import time
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from wakeledger.sources.filesystem import Journal

MAX_INTERRUPTIONS = 3
# Caps the exponential backoff between scheduled retries, which grows from 15 minutes to 8 hours.
MAX_BACKOFF_EXPONENT = 5
# Well above any expected clock skew between machines or pause in a live process.
LEASE_SECONDS = 120

_logger = logging.getLogger(__name__)


class RunInProgress(RuntimeError):
    """Raised when another attempt at a run is already in progress."""


class PendingRun(NamedTuple):
    """The state of a pending run, including its failure count since it became due and last error.

    ``interruptions`` counts the most recent consecutive attempts that started but never finished,
    e.g. because the process ran out of memory. It includes any attempt in progress, which keeps
    extending ``leased_until`` (in seconds since the epoch).
    """

    failures: int = 0
    error: str | None = None
    interruptions: int = 0
    leased_until: float = 0

    @property
    def busy(self) -> bool:
        """Whether a process holds an unexpired lease on the run."""
        return self.leased_until > time.time()

    @property
    def parked(self) -> bool:
        """Whether the run has crashed so many processes that watchers should stop retrying it."""
        return self.interruptions >= MAX_INTERRUPTIONS

    def is_due(self, tick: int) -> bool:
        """Return whether to retry the run at this retry timer tick. Every run is due at tick 0.

        Exponential backoff keeps a persistently failing run from monopolizing the cluster.
        """
        return tick % 2 ** min(max(self.failures - 1, 0), MAX_BACKOFF_EXPONENT) == 0


class RunQueue:
    """A persistent queue of pending runs.

    Each journal record holds the entire queue, so only the latest is read. A run is enqueued before
    processing starts and dequeued only on success, so if the process is killed in between, the run
    stays queued with an interruption recorded. A command and a watcher can update the queue
    concurrently without lost updates, but only the lease holder can process a given run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def waiting(self) -> dict[date, PendingRun]:
        """Return the pending runs, oldest first."""
        return _parse_pending_runs(self._journal.last())

    def add(self, runs: Collection[date]) -> None:
        """Enqueue any of ``runs`` that are not already pending."""
        if set(runs) - self.waiting().keys():
            self._change(runs, lambda _run_date, state: state)

    @contextmanager
    def leased(self, runs: Collection[date]) -> Iterator[None]:
        """Enqueue and lease ``runs``. The attempt counts as an interruption until `settle` is called.

        Raises `RunInProgress` without changing any run if one is already leased. A heartbeat thread
        renews the leases while the enclosed block runs, so they expire only if the process dies.
        """

        def acquire_lease(run_date: date, state: PendingRun) -> PendingRun:
            if state.busy:
                raise RunInProgress(
                    f"another process is working on the run of {run_date}"
                )
            return _renew_lease(state._replace(interruptions=state.interruptions + 1))

        self._change(runs, acquire_lease)
        stop_event = threading.Event()
        heartbeat = threading.Thread(
            target=self._renew, args=(runs, stop_event), daemon=True
        )
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()

    def await_leases(self) -> None:
        """Block until every current lease has expired or been renewed or released by its holder."""
        initial_states = self.waiting()
        while any(
            state.busy and state == initial_states.get(run_date)
            for run_date, state in self.waiting().items()
        ):
            time.sleep(LEASE_SECONDS / 100)

    def settle(self, errors: Mapping[date, str | None]) -> None:
        """Dequeue the runs whose error is None and record a failure for the rest."""

        def apply_outcome(run_date: date, state: PendingRun) -> PendingRun | None:
            error = errors[run_date]
            return (
                PendingRun(state.failures + 1, error.partition("\n")[0])
                if error
                else None
            )

        self._change(errors, apply_outcome)

    def _renew(self, runs: Collection[date], stop_event: threading.Event) -> None:
        """Renew leases until stopped, skipping runs that have since been released or dequeued."""

        def renew_leases(record: dict | None) -> dict:
            return {
                str(run_date): (
                    _renew_lease(state)
                    if run_date in runs and state.leased_until
                    else state
                )
                for run_date, state in _parse_pending_runs(record).items()
            }

        while not stop_event.wait(LEASE_SECONDS / 4):
            try:
                self._journal.update(renew_leases)
            except Exception as error:
                _logger.warning(
                    "a lease was not renewed, and will be tried again: %s", error
                )

    def _change(
        self,
        runs: Collection[date],
        update_state: Callable[[date, PendingRun], PendingRun | None],
    ) -> None:
        def update_record(record: dict | None) -> dict:
            pending = _parse_pending_runs(record)
            pending |= {
                run_date: update_state(run_date, pending.get(run_date, PendingRun()))
                for run_date in runs
            }
            return {
                str(run_date): state
                for run_date, state in pending.items()
                if state is not None
            }

        self._journal.update(update_record)


def _renew_lease(state: PendingRun) -> PendingRun:
    return state._replace(leased_until=time.time() + LEASE_SECONDS)


def _parse_pending_runs(record: dict | None) -> dict[date, PendingRun]:
    sorted_items = sorted((record or {}).items())
    return {
        date.fromisoformat(run_date): PendingRun(*state)
        for run_date, state in sorted_items
    }
