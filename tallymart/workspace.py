"""Scratch storage that is shared by all executors and survives executor loss.

All data is stored under the directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymart.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return ``label`` with a unique random suffix."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/tallymart/{unique_name(label)}"


class ScratchFolder(Location):
    """A temporary directory on shared storage, deleted on context exit or at Spark shutdown."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, new_scratch_path(spark, label))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and read it back.

    Parquet suits repeated scans better than a checkpoint: it supports column pruning and gives
    the optimizer accurate size statistics.
    """
    return _write_and_reload(frame, ScratchFolder(frame.sparkSession, "rows"))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit, e.g. after a micro-batch."""
    with ScratchFolder(frame.sparkSession, "rows") as scratch_dir:
        yield _write_and_reload(frame, scratch_dir)


class WorkingTables(ExitStack):
    """The intermediate tables of a multi-step job, all deleted on context exit."""

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` in the shared directory and read it back."""
        return self.enter_context(materialized(frame))


def _write_and_reload(frame: DataFrame, scratch_dir: ScratchFolder) -> DataFrame:
    with _enable_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(scratch_dir.path, mode="append")
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch_dir.path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    The files are unused once the output is written, but would remain until garbage collection.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        yield
