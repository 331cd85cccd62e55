"""Table maintenance: small-file compaction and expiry of old versions."""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from functools import partial

from wakeledger.concurrency import run_concurrently
from wakeledger.sources.commits import CommitConflict
from wakeledger.sources.history_table import HistoryTable
from wakeledger.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 2**27


def compact_stores(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES, hours_versions: int = 1
) -> list[str]:
    """Compact small files in the ledger and boiler history, and expire old hours versions.

    Each month is compacted into files of about ``target_bytes``. The new files are committed only
    after they are fully written and their row count is verified, so compaction can be interrupted
    at any point and the next run handles the remainder. The archive and the opening history are
    retained so that late-arriving increments can still be applied.

    Returns the paths superseded by this call. They are no longer referenced but are not deleted,
    since in-flight queries may still be reading them.
    """
    if target_bytes < 1 or hours_versions < 1:
        raise ValueError(
            "the file size and the number of hours versions must be at least 1"
        )
    already_superseded = set(warehouse.superseded())
    tasks = (
        partial(_compact_month, warehouse, history, runs, files)
        for history in (warehouse.ledger, warehouse.boiler_history)
        for runs, files in _find_fragmented_months(history, target_bytes)
    )
    run_concurrently(warehouse.spark, *tasks)
    warehouse.hours_history.retain(hours_versions)
    warehouse.closing_rows.retain(hours_versions)
    return [path for path in warehouse.superseded() if path not in already_superseded]


def _find_fragmented_months(
    history: HistoryTable, target_bytes: int
) -> Iterator[tuple[list[date], int]]:
    """Yield (runs to compact, output file count) for months with several small-file folders."""
    runs_by_month = defaultdict(lambda: defaultdict(list))
    for run_date, folder in history.folders().items():
        if run_date and folder:
            runs_by_month[run_date.replace(day=1)][folder].append(run_date)
    for runs_by_folder in runs_by_month.values():
        file_sizes = {
            name: history.folder.subfolder(name).file_sizes() for name in runs_by_folder
        }
        small_folders = [
            name
            for name, sizes in file_sizes.items()
            if 2 * sum(sizes) < target_bytes * len(sizes)
        ]
        if len(small_folders) > 1:
            num_files = math.ceil(
                sum(sum(file_sizes[name]) for name in small_folders) / target_bytes
            )
            yield [
                run_date for name in small_folders for run_date in runs_by_folder[name]
            ], num_files


def _compact_month(
    warehouse: Warehouse, history: HistoryTable, runs: list[date], files: int
) -> None:
    """Compact one month, deferring it to the next compaction if a concurrent rerun conflicts."""
    with suppress(CommitConflict), warehouse.commits.transaction() as transaction:
        staged = history.combine(transaction, runs, files)
        counts_match = staged.read().count() == history.read(runs).count()
        if not counts_match and not staged.overtaken():
            raise OSError(
                f"{history.path}: the combined files of {min(runs):%Y-%m} are incomplete"
            )
        transaction.commit(staged.change())
