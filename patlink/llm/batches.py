"""Columns computed from texts in Arrow batches, and hashes of byte windows as array operations."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that one step works on: its arrays of 64-bit numbers then stay in the processor's cache.
STEP_BYTES = 1 << 18

MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 61, 8, dtype=np.uint64) * np.uint64(8) + np.uint64(3)
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def add_columns(df: DataFrame, column: str, schema: str, compute: Callable[[list], dict]) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` makes from a list of the texts in ``column``.

    All other columns stay as they are; a column that has a new one's name is replaced.
    """
    added = StructType.fromDDL(schema)
    rest = df.drop(*added.fieldNames())
    if column not in rest.columns:  # the texts stand in a column that is replaced
        raise ValueError(f"{column} is both the input and an output")
    fields = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(column).to_pylist())
            arrays = [pa.array(made[field.name], field.type) for field in fields]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *fields.names])

    return rest.mapInArrow(run, StructType(rest.schema.fields + added.fields))


def forget_others(own: Callable | None = None) -> None:
    """Empty what the corpus operators remember in this worker process, but for the function ``own``.

    Spark hands a worker from job to job, so what one operator no longer needs would take the room of the next.
    """
    package = __name__.rpartition(".")[0]
    for name, module in list(sys.modules.items()):
        if name.startswith(package):
            for value in list(vars(module).values()):
                if value is not own and hasattr(value, "cache_clear"):
                    value.cache_clear()


def text_frame(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and text of every row; a missing text counts as empty."""
    return df.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column without nulls, end to end, and where each begins and the last ends."""
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def steps(offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about ``size`` bytes; a longer text stands alone."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def window_hashes(data: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, a 64-bit hash of every window of so many entries of ``data`` (bytes or 64-bit codes).

    Hashes of windows of 1, 2, 4, ... entries are combined, so the work grows with the logarithm of the width.
    """
    level = BYTE_CODES[data] if data.dtype == np.uint8 else data
    found: list[np.ndarray | None] = [None] * len(widths)
    done = [0] * len(widths)
    size, power = 1, 0
    while size <= max(widths):
        for i, width in enumerate(widths):
            if width & size:
                count = max(0, len(data) - done[i] - size + 1)
                part = level[done[i]:done[i] + count]
                found[i] = part if found[i] is None else found[i][:count] * MULTIPLIERS[7] + part
                done[i] += size
        count = max(0, len(data) - 2 * size + 1)
        level = level[:count] * MULTIPLIERS[power % 7] + level[size:size + count]
        size, power = 2 * size, power + 1
    return [mix(x) for x in found]
