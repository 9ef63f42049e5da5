"""Numbered manifest files that list the data folders in each version of a table."""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from meterbook.errors import ConcurrentWriteError
from meterbook.sources.filesystem import Location

# Maps each month to its write IDs, ordered from oldest to newest.
WritesByMonth = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Version:
    """A table snapshot and the last `batch` appended to it. Version 0 is the state before the first write."""

    number: int = 0
    months: WritesByMonth = field(default_factory=dict)
    batch: str | None = None


@dataclass(frozen=True)
class VersionFiles:
    spark: SparkSession
    folder: str

    def exist(self) -> bool:
        return self._file(1).exists()

    def latest(self) -> Version:
        """Return the latest version. Numbers are consecutive, so exponential search finds it in O(log n) lookups."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        latest_number = upper_bound // 2 + bisect_left(
            candidates, True, key=lambda number: not self._file(number).exists()
        )
        return (
            Version(**json.loads(self._file(latest_number).read_text()))
            if latest_number
            else Version()
        )

    def add(self, version: Version) -> None:
        """Commit a version. Only one writer is supported at a time; conflict detection is best-effort."""
        if not self._file(version.number).create_text(
            json.dumps(asdict(version), sort_keys=True)
        ):
            raise ConcurrentWriteError(
                f"Another job added version {version.number} to {self.folder} first."
            )

    def _file(self, number: int) -> Location:
        return Location(self.spark, f"{self.folder}/{number:010d}.json")
