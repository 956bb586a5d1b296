"""Folders on any file system Spark can reach: HDFS, an object store or a local disk."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

# A Spark local property, so that a job's threads inherit it.
_JOB_SCRATCH = "fulfil.jobScratch"


@dataclass(frozen=True)
class Location:
    """A path and the Spark session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> Location:
        return Location(self.spark, posixpath.dirname(self.path.rstrip("/")))

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def fresh(self, prefix: str) -> ManagedFolder:
        """Return a unique child path with the given prefix."""
        return ManagedFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex[-16:]}").path
        )

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def glob(self, pattern: str) -> list[Location]:
        """Return the paths under this one that match ``pattern``, sorted by name."""
        return list(self.glob_backwards(pattern))[::-1]

    def glob_backwards(self, pattern: str) -> Iterator[Location]:
        """Yield matching paths in reverse name order, fetching each from the JVM lazily."""
        fs, path = (self / pattern)._resolve()
        for status in reversed(fs.globStatus(path) or ()):
            yield Location(self.spark, status.getPath().toString())

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def signature(self) -> str:
        """Return a fingerprint of size, file count and modification time for change detection."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"

    def touch(self) -> None:
        """Create an empty marker file. This is atomic because there is no content to write."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        """Create a small file, which must not exist yet."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A folder created and owned by this run. Only managed folders may be deleted."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


@cache
def _get_local_temp_folder() -> str:
    path = tempfile.mkdtemp(prefix="fulfil-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return f"file:{path}"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session, whose tasks share one disk, falls back to a temporary folder, which goes
    when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, _get_local_temp_folder())


def allocate_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a unique path under this application's subfolder of the shared folder."""
    return (
        get_shared_folder(spark) / f"fulfil-{spark.sparkContext.applicationId}"
    ).fresh(purpose)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary folder that is deleted when the block exits."""
    folder = allocate_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_JOB_SCRATCH)
    with scratch_folder(spark, "job") as scratch:
        sc.setLocalProperty(_JOB_SCRATCH, scratch.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_SCRATCH, previous_path)


def allocate_intermediate_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a unique path that is cleaned up only if there is an enclosing ``job_scope``."""
    job_dir = spark.sparkContext.getLocalProperty(_JOB_SCRATCH)
    return (
        Location(spark, job_dir).fresh(purpose)
        if job_dir
        else allocate_folder(spark, purpose)
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir`` if given, otherwise a newly allocated folder."""
    return (
        Location(spark, str(output_dir))
        if output_dir
        else allocate_folder(spark, "output")
    )
