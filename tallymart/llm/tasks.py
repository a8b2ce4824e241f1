"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import tallymart
from tallymart.workspace import ScratchFolder, unique_name

Batches = Iterator[pa.RecordBatch]

TEXT_BATCH_BYTES = 4 << 20

_OUTPUT_BATCH_BYTES = 1 << 20
_OUTPUT_BATCH_PARTS = 1000

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package so that executors do not need it installed."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of a DataFrame that is already partitioned by ``keys``.

    Keys must be non-null integers, and the caller must bound the group size. Unlike with
    ``applyInArrow``, small groups are batched into one transfer between the JVM and Python.
    """

    def process_partition(batches: Batches) -> Batches:
        return _coalesce_batches(
            batch for group in _iter_groups(batches, keys) for batch in func(group)
        )

    return map_batches(
        partitioned_df.sortWithinPartitions(*keys), process_partition, schema
    )


def slice_text_batches(
    batches: Batches, target_bytes: int = TEXT_BATCH_BYTES
) -> Batches:
    """Slice batches to about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_run_bounds(
            np.cumsum(sizes, dtype=np.int64) // target_bytes
        ):
            yield batch.slice(start, stop - start)


def iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for each run of consecutive rows that are equal in all columns."""
    return pairwise(
        [*np.flatnonzero(mark_run_starts(*columns)).tolist(), len(columns[0])]
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flattened values of an Arrow list array without nulls."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the zero-based offsets and concatenated UTF-8 bytes. Nulls are treated as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()


def estimate_task_count(df: DataFrame, num_items: int, items_per_task: int) -> int:
    """Return the task count needed for ``num_items``, at least ``spark.sql.shuffle.partitions``."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, -(-num_items // items_per_task))


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in iter_run_bounds(*key_columns):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, stop - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _OUTPUT_BATCH_BYTES or len(buffer) >= _OUTPUT_BATCH_PARTS:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _ship_package(spark: SparkSession) -> None:
    """Zip the package sources to shared storage and add them to the executors' Python path."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(tallymart.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    zip_path = ScratchFolder(spark, "package") / f"{unique_name('tallymart')}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute())
    _contexts_with_package.add(spark.sparkContext)
