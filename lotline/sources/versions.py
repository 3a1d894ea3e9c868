"""Versioned output directories with atomic publishing.

Spark writes each result to a new subdirectory. Only then does a small numbered marker file commit
it as the latest version. If a job fails midway, the previous version stays current until a rerun
supersedes it. Nothing is overwritten or deleted, so concurrent readers are unaffected.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lotline.sources import files


@dataclass(frozen=True)
class Version:
    """A published snapshot: its data directories (oldest first) and writer-supplied metadata."""

    number: int
    paths: list[str]
    notes: dict[str, Any]


class VersionedFolder:
    """A directory of published versions, numbered from 0. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Version | None:
        """Return the latest published version, or None if nothing has been published."""
        # Version numbers are contiguous, so use exponential search instead of listing all markers.
        low, high = -1, 0
        while files.exists(self.spark, self._marker(high)):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._marker(mid)):
                low = mid
            else:
                high = mid
        return self.version(low) if low >= 0 else None

    def current(self) -> Version:
        """Return the latest published version; raise `FileNotFoundError` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return latest

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        marker = json.loads(files.read_text(self.spark, self._marker(number)))
        return Version(
            number, [f"{self.root}/{name}" for name in marker["data"]], marker["notes"]
        )

    def draft(self) -> str:
        """Return a unique staging path, which readers ignore until it is published."""
        return f"{self.root}/data-{uuid.uuid4().hex[:12]}"

    def publish(
        self, paths: Sequence[str], parent_version: Version | None, **notes: Any
    ) -> Version:
        """Publish `paths` as the version after `parent_version`.

        Raises `FileExistsError` if another writer has published in the meantime.
        """
        number = 0 if parent_version is None else parent_version.number + 1
        marker = {
            "data": [path.removeprefix(f"{self.root}/") for path in paths],
            "notes": notes,
        }
        files.create_text_atomically(
            self.spark, self._marker(number), json.dumps(marker, indent=2)
        )
        return Version(number, list(paths), notes)

    def replace(self, write: Callable[[str], None], **notes: Any) -> str:
        """Call `write` on a new staging path and, if it succeeds, publish and return that path."""
        parent_version, path = self.latest(), self.draft()
        write(path)
        self.publish([path], parent_version, **notes)
        return path

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned data directories for a retention job to handle between runs."""
        latest = self.latest()
        active_prefixes = [f"{path}/" for path in latest.paths] if latest else []
        names = files.list_names(self.spark, self.root)
        data_dirs = (
            f"{self.root}/{name}" for name in names if name.startswith("data-")
        )
        return [
            path
            for path in data_dirs
            if not any(p.startswith(f"{path}/") for p in active_prefixes)
        ]

    def _marker(self, number: int) -> str:
        return f"{self.root}/_versions/{number:08d}.json"
