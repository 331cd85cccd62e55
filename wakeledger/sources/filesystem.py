"""Small-file I/O and folder listings on any file system that Spark supports."""

from __future__ import annotations

import json
import os
import posixpath
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = posixpath.basename(self.path)

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> Folder:
        """Return the subfolder with the given name."""
        return Folder(self.spark, self.child(name))

    def parent(self) -> Folder:
        """Return the parent folder."""
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path(path))
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it on exit."""
        temp_path = self.create_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._files.delete(self._hadoop_path(temp_path), True)

    def reserve(self, prefix: str) -> tuple[str, Callable[[], Any]]:
        """Return a unique name for a new subfolder and a callback that deletes that subfolder."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return name, lambda: self._files.delete(
            self._hadoop_path(self.child(name)), True
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(self._visible())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each non-hidden entry."""
        return [status.getLen() for status in self._visible().values()]

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._root)

    def depth(self) -> int:
        """Return the number of slash-separated segments in the fully qualified URI."""
        return len(
            [
                segment
                for segment in str(self._files.makeQualified(self._root)).split("/")
                if segment
            ]
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file in this folder or a subfolder.

        If several writers use the same name, all but the first get `FileExistsError`.
        """
        temp_name = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._hadoop_path(self.child(temp_name)), False)
        try:
            with closing(stream):
                stream.write(text.encode())
            if not self._link(temp_name, name):
                self.move(temp_name, self.child(name))
        finally:
            self._files.delete(self._hadoop_path(self.child(temp_name)), False)

    def move(self, name: str, target: str) -> None:
        """Rename an entry to a path on the same file system, without overwriting."""
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._hadoop_path(self.child(name)), destination):
            raise OSError(f"could not rename {self.child(name)} to {target}")

    def _link(self, source_name: str, link_name: str) -> bool:
        """Create a hard link to a file. Return False if the file system does not support it.

        On a local or mounted disk, a rename overwrites a concurrently created file; a link fails.
        """
        if self._files.getUri().getScheme() != "file":
            return False
        local_dir = Path(self._files.makeQualified(self._root).toUri().getPath())
        paths = local_dir / source_name, local_dir / link_name
        try:
            os.link(*paths)
        except FileExistsError:
            raise
        except OSError:
            return False
        # Hadoop stores each file's checksum in a sidecar file, unless checksums are disabled.
        with suppress(FileNotFoundError):
            os.replace(*(path.with_name(f".{path.name}.crc") for path in paths))
        return True

    def _visible(self) -> dict[str, Any]:
        statuses = self._files.listStatus(self._root) if self.exists() else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith((".", "_"))
        }

    @cached_property
    def _hadoop_path(self) -> Callable[[str], Any]:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _root(self) -> Any:
        return self._hadoop_path(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._root.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class Journal:
    """An append-only log of small JSON records, stored one per file.

    Every ``bundle`` records are also copied into a single file, so reading years of history takes
    few requests. If another process takes a sequence number first, the writer retries with the
    next one. This is safe on file systems with hard links or non-overwriting renames, such as HDFS.
    """

    def __init__(self, spark: SparkSession, path: str, bundle: int = 64):
        self._folder = Folder(spark, path)
        self._bundle = bundle
        self._lock = threading.RLock()
        self._known = 0
        self._seen: dict[int, Any] = {}

    def append(self, record: Any) -> None:
        """Append a record. Dates are serialized as ISO strings."""
        self._add(lambda: record)

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Append the result of ``update_fn`` on the `last` record, retrying on a write conflict."""
        self._add(lambda: update_fn(self.last()))

    def records(self) -> list[Any]:
        """Return all records, oldest first."""
        length = self._length()
        for start in range(0, length - self._bundle + 1, self._bundle):
            if start not in self._seen and self._folder.holds(self._bundle_name(start)):
                bundle_records = json.loads(
                    self._folder.read_text(self._bundle_name(start))
                )
                self._seen.update(enumerate(bundle_records, start))
        return [self._record(index) for index in range(length)]

    def last(self) -> Any:
        """Return the latest record, or None if the journal is empty."""
        length = self._length()
        return self._record(length - 1) if length else None

    def _add(self, make_record: Callable[[], Any]) -> None:
        with self._lock:
            while True:
                index = self._length()
                payload = json.dumps(make_record(), default=str)
                with suppress(FileExistsError):
                    self._close_bundle(index)
                    self._folder.write_text(self._name(index), payload)
                    return

    def _close_bundle(self, length: int) -> None:
        """Write a full bundle. Runs before the next append so nothing can fail after that commits."""
        start = length - self._bundle
        is_full = length > 0 and length % self._bundle == 0
        if is_full and not self._folder.holds(self._bundle_name(start)):
            bundle_records = [self._record(index) for index in range(start, length)]
            self._folder.write_text(
                self._bundle_name(start), json.dumps(bundle_records)
            )

    def _bundle_name(self, start: int) -> str:
        return f"bundles/{start:010d}-{start + self._bundle - 1:010d}.json"

    def _record(self, index: int) -> Any:
        if index not in self._seen:
            self._seen[index] = json.loads(self._folder.read_text(self._name(index)))
        return self._seen[index]

    def _length(self) -> int:
        """Count records by exponential search. Numbering has no gaps, so no listing is needed."""
        with self._lock:
            stride = 1
            while stride:
                if self._folder.holds(self._name(self._known + stride - 1)):
                    self._known += stride
                    stride *= 2
                else:
                    stride //= 2
            return self._known

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"
