"""A lease gives one process exclusive access to a run and expires if that process dies."""

import time

import pytest

from tests.builders import day, fail, values
from wakeledger.sources import run_queue
from wakeledger.sources.filesystem import Journal
from wakeledger.sources.run_queue import RunInProgress, RunQueue

SHORT_LEASE_SECONDS = 3


@pytest.fixture
def queue(spark, tmp_path, monkeypatch) -> RunQueue:
    monkeypatch.setattr(run_queue, "LEASE_SECONDS", SHORT_LEASE_SECONDS)
    return RunQueue(spark, tmp_path)


def test_leased_run_is_rejected_without_side_effects_and_other_runs_proceed(warehouse):
    log, completed_runs = warehouse.log, []
    with log.attempt("job", [day(3)]):
        with pytest.raises(RunInProgress, match="2024-01-03"):
            log.carry_out(
                "job",
                [day(2), day(3), day(4)],
                lambda attempt: completed_runs.extend(attempt.runs),
            )
        assert log.queue("job").waiting()[day(3)][:3] == (0, None, 1)
    assert completed_runs == [day(2), day(4)]
    assert values(log.read(), "run_date", "outcome") == [
        (day(n), "ok") for n in (2, 3, 4)
    ]


def test_lease_is_renewed_while_held_and_expires_afterwards(queue):
    with queue.leased([day(2)]):
        time.sleep(SHORT_LEASE_SECONDS)
        queue.await_leases()
        assert queue.waiting()[day(2)].busy
    queue.await_leases()
    with queue.leased([day(2)]):
        assert queue.waiting()[day(2)].interruptions == 2


def test_failed_lease_renewal_is_retried(queue, monkeypatch):
    def fail_once(*_args) -> None:
        patch.undo()
        fail()

    with queue.leased([day(2)]), monkeypatch.context() as patch:
        patch.setattr(Journal, "update", fail_once)
        queue.await_leases()
        assert queue.waiting()[day(2)].busy


def test_lease_renewal_does_not_requeue_dismissed_run(queue):
    with queue.leased([day(2), day(3)]):
        queue.settle({day(2): None})
        queue.await_leases()
        assert list(queue.waiting()) == [day(3)]
