"""Durable job state stored as a directory of numbered JSON entries. The latest entry is the current state."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tillstar.sources.files import FileSystem


class Journal:
    """Append-only log of job state that persists across restarts. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = FileSystem(spark, folder)
        self.folder = folder
        self._number = 0
        self._entry: dict = {}

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        version, step = self._number, 1
        while step:
            if self.files.exists(self._entry_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._number:
            self._number, self._entry = version, json.loads(
                self.files.read_text(self._entry_path(version))
            )
        return self._entry

    def record(self, entry: dict) -> None:
        """Append an entry after the last version read or written. Fails if another writer has appended since."""
        self.files.write_text(self._entry_path(self._number + 1), json.dumps(entry))
        self._number, self._entry = self._number + 1, entry

    def _entry_path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
