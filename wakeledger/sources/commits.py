"""Atomic multi-table commits: files are staged first, then published by a single log record."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from wakeledger.sources.filesystem import Folder, Journal

MAX_COMMIT_ATTEMPTS = 5


class CommitConflict(RuntimeError):
    """Raised when a commit would overwrite changes committed by a concurrent writer."""


def redone_if_overtaken(work: Callable) -> Callable:
    """Decorate a read-modify-commit function so that it is retried on `CommitConflict`.

    Every conflict means that another writer has made progress. A conflict on the final attempt is
    propagated.
    """

    @wraps(work)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        for _ in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(CommitConflict):
                return work(*args, **kwargs)
        return work(*args, **kwargs)

    return wrapper


class TableChange(NamedTuple):
    """A commit log entry for one table, with the metadata needed to locate its new folders.

    ``overtaken`` is the conflict check: it returns whether the entry would overwrite a concurrent
    change to the table.
    """

    table: str
    entry: dict[str, Any]
    overtaken: Callable[[], bool] = lambda: False


class Transaction:
    """Staged folders not yet visible to readers. Tables are identified by their folder name."""

    def __init__(self, journal: Journal):
        self._journal = journal
        self._uncommitted: list[tuple[str, Callable[[], Any]]] = []

    def new_folder(self, table: Folder, label: str) -> str:
        """Reserve a new staging subfolder for a table and return its name."""
        name, cleanup = table.reserve(label)
        self._uncommitted.append((table.name, cleanup))
        return name

    def commit(self, *changes: TableChange) -> None:
        """Atomically commit the changes, at most one per table, or raise `CommitConflict`.

        The conflict check is repeated whenever another writer claims the next log position first,
        so no other commit can land between the check and the write.
        """
        record = {change.table: change.entry for change in changes}
        staged = self._uncommitted

        def check_conflicts(_last_record: Any) -> dict[str, Any]:
            if stale_tables := [
                change.table for change in changes if change.overtaken()
            ]:
                self._uncommitted = staged
                raise CommitConflict(
                    f"another writer has changed {', '.join(stale_tables)}"
                )
            return record

        # The record may be persisted even if the write fails, so exclude its folders from cleanup.
        self._uncommitted = [folder for folder in staged if folder[0] not in record]
        self._journal.update(check_conflicts)

    def discard(self) -> None:
        """Delete the folders that this transaction staged but did not commit."""
        for _, cleanup in self._uncommitted:
            cleanup()


class CommitLog:
    """Ordered commit log shared by several tables. Uses optimistic concurrency: see `TableChange`."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction for staging new folders. Uncommitted folders are deleted on exit."""
        transaction = Transaction(self._journal)
        try:
            yield transaction
        finally:
            transaction.discard()

    def entries(self, table: str) -> list[dict[str, Any]]:
        """Return the committed entries of one table, oldest first."""
        return [record[table] for record in self._journal.records() if table in record]
