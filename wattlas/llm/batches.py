"""Limit Arrow batch sizes to keep per-task memory usage low during NumPy processing."""

import gc
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def with_small_batches(df: DataFrame, max_bytes: int = 8 << 20) -> DataFrame:
    """Rebind ``df`` to a cloned session whose Arrow batch size limit is ``max_bytes``.

    An executor holds several off-heap copies of each task's batch, totalling hundreds of megabytes
    at Spark's default size. The limit is read from the session that executes the plan, so cloning
    the session applies it whenever this DataFrame is evaluated, without affecting other jobs.
    """
    spark = df.sparkSession
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(name, value)
    cloned_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)

    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    rebound_df = cloned_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
    )
    spark.catalog.dropGlobalTempView(view)
    return rebound_df


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``max_bytes`` of ``column``, excluding its last row.

    Intermediate arrays derived from a text are many times larger than the text itself. Rows keep
    their order and are never split, so a task needs memory for one slice plus its longest document.

    Spark reuses Python workers, whose allocators retain memory freed by earlier jobs. That memory
    is released before each batch so that usage does not accumulate across jobs.
    """
    for batch_idx, batch in enumerate(batches):
        if batch_idx == 0:
            gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of ``texts`` and its ``len(texts) + 1`` offsets. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
