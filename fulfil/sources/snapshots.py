"""Atomic publishing of a job's tables and reports.

Each run writes a new version to its own folder, which supersedes the previous version once its
commit marker is written. A failed job leaves an uncommitted folder that readers ignore, and
published files are never overwritten. Concurrent writers are not supported.
"""

from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from fulfil.sources.storage import (
    ManagedFolder,
    Location,
    job_scope,
    resolve_output_folder,
)

_COMMIT_MARKER = "_PUBLISHED"


class Snapshots:
    """The published versions of the dataset under ``root``.

    A writer that publishes repeatedly, such as a stream, can set ``keep`` to retain only its latest
    versions. Versions from earlier runs are never removed.
    """

    def __init__(self, root: Location, keep: int | None = None):
        self.root = root
        self._keep = keep
        self._own: deque[ManagedFolder] = deque()

    def history(self) -> Iterator[Location]:
        """Iterate over the published version folders, newest first."""
        return (
            folder
            for folder in self.root.glob_backwards("v*")
            if (folder / _COMMIT_MARKER).exists()
        )

    def latest(self) -> Location | None:
        return next(self.history(), None)

    def current(self) -> Location:
        """Return the latest version, or raise ``FileNotFoundError`` if none is published."""
        if (latest := self.latest()) is None:
            raise FileNotFoundError(
                f"nothing has been published under {self.root.path}"
            )
        return latest

    def next_version(self) -> int:
        latest = self.latest()
        return int(latest.name.removeprefix("v").partition("-")[0]) + 1 if latest else 0

    @contextmanager
    def publish(self) -> Iterator[Location]:
        """Yield an empty folder and commit it as the next version if the block succeeds.

        Intermediate tables created in the block are deleted on exit, so use only the published
        output afterwards.
        """
        version_folder = self.root.fresh(f"v{self.next_version():09d}")
        with job_scope(self.root.spark):
            yield version_folder
        (version_folder / _COMMIT_MARKER).touch()
        if self._keep:
            self._own.append(version_folder)
            if len(self._own) > self._keep:
                self._own.popleft().remove()


def publish_snapshot(
    spark: SparkSession, output_dir: str | None, name: str
) -> AbstractContextManager[Location]:
    """Return a context manager that publishes the next version of the output ``name``."""
    return Snapshots(resolve_output_folder(spark, output_dir) / name).publish()
