"""Marker files that track whether a warehouse's Gold layer is up to date with Silver.

A job writes a marker before modifying Silver, further markers for pending work, and a completion marker once Gold is
up to date again. Any markers after the latest completion marker indicate work that was started but not finished.
"""

from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import SparkSession

from clickmill.sources.files import HadoopFileSystem

# Indicates that a full build has started overwriting Silver.
BUILD_MARKER = "build"
# Records the Bronze partitions that have been loaded into Silver.
CLEANED_LOADS_MARKER = "cleaned_loads"
_FINISHED = "finished"


@dataclass(frozen=True)
class MarkerStore:
    spark: SparkSession
    folder: str

    def leave(self, marker_type: str, payload: Any = None) -> None:
        fs = HadoopFileSystem(self.spark, self.folder)
        last_sequence_number = max(
            (int(name.partition(".")[0]) for name in fs.names(self.folder)), default=0
        )
        fs.commit_json(
            f"{self.folder}/{last_sequence_number + 1:08d}.{marker_type}", payload
        )

    def finish(self) -> None:
        self.leave(_FINISHED)

    def unfinished(self, marker_type: str) -> list[Any]:
        """Return the payloads of all markers of this type written since the latest completion marker."""
        fs = HadoopFileSystem(self.spark, self.folder)
        pending_names = takewhile(
            lambda name: not name.endswith(f".{_FINISHED}"),
            reversed(fs.names(self.folder)),
        )
        return [
            fs.read_json(f"{self.folder}/{name}")
            for name in pending_names
            if name.endswith(f".{marker_type}")
        ]

    def latest(self, marker_type: str) -> Any:
        """Return the payload of the latest marker of this type, or None if there is no such marker."""
        fs = HadoopFileSystem(self.spark, self.folder)
        names = [
            name for name in fs.names(self.folder) if name.endswith(f".{marker_type}")
        ]
        return fs.read_json(f"{self.folder}/{names[-1]}") if names else None

    def exist(self) -> bool:
        return bool(HadoopFileSystem(self.spark, self.folder).names(self.folder))
