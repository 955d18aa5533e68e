"""Fill-in-the-middle rearrangement of documents.

Cuts are drawn in code points, but texts are cut as UTF-8 bytes.  An index of the
multibyte characters alone, with the bytes that each has beyond one, turns code
points into byte places: between them the difference is constant.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
# Of a hundred documents, so many stay plain and so many of the others put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20


class Exceptions(NamedTuple):
    """Multibyte characters of a buffer: places in code points and in bytes, and the
    excess bytes before each (one entry more, for all of them)."""

    chars: np.ndarray
    starts: np.ndarray
    excess: np.ndarray

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Byte places of cuts given in code points."""
        return cuts + self.excess[np.searchsorted(self.chars, cuts)]

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """Code points before the given byte places, which must be between characters."""
        return cuts - self.excess[np.searchsorted(self.starts, cuts)]


def exceptions(data: np.ndarray) -> Exceptions:
    """Index of the multibyte characters of a UTF-8 buffer."""
    starts = np.flatnonzero(data >= 0xC0)
    lead = data[starts]
    more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
    excess = np.concatenate([[0], np.cumsum(more)])
    return Exceptions(starts - excess[:-1], starts, excess)


def draws(doc_id: str, seed: int) -> Column:
    """Four numbers of 32 bits that depend on the document's id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the place where each row begins (and the last ends)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def _rearrange(block: pa.RecordBatch) -> dict[str, list]:
    data, ends = _buffer(block.column("text"))
    index = exceptions(data)
    first = index.to_chars(ends)
    n = np.diff(first)
    h = np.array(block.column("draws").to_pylist(), np.int64).reshape(-1, 4)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    places = index.to_bytes(first[:-1, None] + cuts)
    whole = data.tobytes()
    out = {"n": n, "form": [], "prefix_chars": [], "middle_chars": [], "output": []}
    for k, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        text = whole[start:end]
        if not text or h[k, 2] % 100 >= 100 - PLAIN or any(m in text for m in MARKS):
            made = ("plain", None, None, text)
        else:
            a, b = places[k] - start
            parts = [MARKS[0] + text[:a], MARKS[1] + text[b:]]
            spm = h[k, 3] % 100 < SUFFIX_FIRST
            made = ("spm" if spm else "psm", cuts[k, 0], cuts[k, 1] - cuts[k, 0],
                    b"".join([*(parts[::-1] if spm else parts), MARKS[2], text[a:b]]))
        for name, value in zip(list(out)[1:], made):
            out[name].append(value)
    return out


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: id, ``n`` code points, ``form``, ``prefix_chars``,
    ``middle_chars`` and the rearranged text, ``output``.

    Both cuts, the form and the order depend on the id and ``seed`` only, so a text is
    rearranged alike wherever it is read.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain`` for texts left as they are: a tenth of all,
    empty ones and those that hold one of the marks.  A NULL text counts as empty and
    a NULL id as empty text; rows that share an id are cut by the same draws, and other
    columns are ignored.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), draws(doc_id, seed).alias("draws"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for block in blocks(batches):
            made = _rearrange(block)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(made["n"], pa.int64()), pa.array(made["form"], pa.string()),
                 pa.array(made["prefix_chars"], pa.int64()), pa.array(made["middle_chars"], pa.int64()),
                 pa.array(made["output"], pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return source.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, "
                                  "output string")


def _parts(made: Column, second: str) -> tuple[Column, Column, Column]:
    """What follows the first mark, the mark ``second`` and the middle's mark."""
    after_first = F.substring(made, F.lit(len(PREFIX) + 1), F.length(made))
    one = F.substring_index(after_first, second, 1)
    after_second = F.substring(after_first, F.length(one) + len(second) + 1, F.length(made))
    two = F.substring_index(after_second, MIDDLE, 1)
    return one, two, F.substring(after_second, F.length(two) + len(MIDDLE) + 1, F.length(made))


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from, by its marks and form alone."""
    prefix, suffix, middle = _parts(F.col(output), SUFFIX)
    last, first, between = _parts(F.col(output), PREFIX)
    return (F.when(F.col(form) == "psm", F.concat(prefix, middle, suffix))
            .when(F.col(form) == "spm", F.concat(first, between, last)).otherwise(F.col(output)))
