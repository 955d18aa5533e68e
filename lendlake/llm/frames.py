"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import work_dir

BLOCK_BYTES = 1 << 20
# A matrix is summed in strips of so many rows, from so many tasks at most: a
# strip's parts, 8 KB each for 64 columns, then fit in one task.
STRIP_ROWS = 32
MATRIX_TASKS = 4096


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)  # local sessions get a checkpoint folder here
    return df.checkpoint()


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches that hold about ``most`` bytes of ``column``, one
    row at least, so that the Python objects made from them stay small."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(length.to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(block: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column as Python strings, NULL as empty."""
    return [t or "" for t in block.column(column).to_pylist()]


def map_texts(docs: DataFrame, keep: list[str], text: str, schema: str,
              function: Callable[[list[str]], dict[str, object]]) -> DataFrame:
    """One row per document: the columns ``keep`` and what ``function`` returns
    for a list of whole texts (a sequence per new column named in ``schema``)."""
    kept = docs.select(*keep).schema
    out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [schema])

    def run(batches):
        for block in blocks(batches):
            made = function(texts_of(block))
            columns = [block.column(name) for name in keep] + [pa.array(v) for v in made.values()]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *made])

    return docs.select(*keep, F.col(text).alias("text")).mapInArrow(run, out_schema)


def summed_matrix(docs: DataFrame, rows: int, columns: int,
                  function: Callable[[Iterable[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Sum of the matrices that ``function`` makes of each task's Arrow batches.

    Spark adds them up in strips of rows; only the sum comes to the caller, so
    what moves at once depends on the matrix's size, not on the data's.
    """
    def strips(batches):
        matrix = function(batches).astype(np.float32)
        for k in range(0, rows, STRIP_ROWS):
            if matrix[k:k + STRIP_ROWS].any():
                yield pa.RecordBatch.from_pydict({"strip": pa.array([k], pa.int32()),
                                                  "part": [matrix[k:k + STRIP_ROWS].tobytes()]})

    def add(table):
        total = sum(np.frombuffer(p.as_py(), np.float32).astype(np.float64) for p in table["part"])
        return pa.table({"strip": table["strip"][:1], "part": [total.tobytes()]})

    schema = "strip int, part binary"
    found = (docs.coalesce(MATRIX_TASKS).mapInArrow(strips, schema)
             .groupBy("strip").applyInArrow(add, schema).collect())
    total = np.zeros((rows, columns))
    for r in found:
        part = np.frombuffer(r.part, np.float64).reshape(-1, columns)
        total[r.strip:r.strip + len(part)] = part
    return total
