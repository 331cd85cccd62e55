"""Tests for the journal of sequentially numbered records behind commit logs, manifests and queues."""

import os
from functools import partial

import pytest

from tests.builders import day, fail
from wakeledger.concurrency import run_concurrently
from wakeledger.sources.filesystem import Folder, Journal
from wakeledger.sources.run_queue import PendingRun, RunQueue


def test_bundling_reduces_file_reads_for_long_journal(spark, tmp_path, monkeypatch):
    def spy_read_text(folder: Folder, name: str) -> str:
        opened_files.append(name)
        return original_read_text(folder, name)

    writer = Journal(spark, tmp_path, bundle=8)
    opened_files = []
    original_read_text = Folder.read_text
    for number in range(35):
        writer.append({"number": number})
    monkeypatch.setattr(Folder, "read_text", spy_read_text)
    assert Journal(spark, tmp_path, bundle=8).records() == [
        {"number": n} for n in range(35)
    ]
    assert len(opened_files) == 4 + 3


@pytest.mark.parametrize("length", [0, 3, 4, 9])
def test_unbundled_records_are_read_individually(spark, tmp_path, length):
    for number in range(length):
        Journal(spark, tmp_path).append(number)
    journal = Journal(spark, tmp_path, bundle=4)
    assert journal.records() == list(range(length))
    journal.append(length)
    assert Journal(spark, tmp_path, bundle=4).records() == list(range(length + 1))


def test_concurrent_writers_lose_no_updates_and_leave_no_temp_files(spark, tmp_path):
    def increment_counter(journal: Journal) -> None:
        for _ in range(12):
            journal.update(lambda last: (last or 0) + 1)

    run_concurrently(
        spark,
        *(
            partial(increment_counter, Journal(spark, tmp_path, bundle=8))
            for _ in range(6)
        ),
    )
    assert Journal(spark, tmp_path, bundle=8).records() == list(range(1, 73))
    assert not list(tmp_path.rglob("*draft*"))


@pytest.mark.parametrize("link", [os.link, fail])
def test_write_text_never_overwrites_with_or_without_hard_links(
    spark, tmp_path, monkeypatch, link
):
    monkeypatch.setattr(os, "link", link)
    folder = Folder(spark, f"{tmp_path}/a b%20")
    folder.write_text("record", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("record", "second")
    assert folder.read_text("record") == "first"
    assert sorted(os.listdir(folder.path)) == [".record.crc", "record"]


def test_run_dismissed_during_watcher_write_stays_dismissed(
    spark, tmp_path, monkeypatch
):
    def dismiss_then_write(folder: Folder, name: str, text: str) -> None:
        monkeypatch.undo()
        RunQueue(spark, tmp_path).settle({day(2): None})
        folder.write_text(name, text)

    watcher_queue = RunQueue(spark, tmp_path)
    watcher_queue.add([day(2), day(3)])
    monkeypatch.setattr(Folder, "write_text", dismiss_then_write)
    watcher_queue.settle({day(3): "unreadable"})
    assert watcher_queue.waiting() == {day(3): PendingRun(1, "unreadable")}
