"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised whole, cut only where they exceed a sequence, and
packed by best fit followed by a local search that trades documents between
underfull sequences until some of them are empty.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks, texts_of
from lendlake.operators.batch import materialize

SEQUENCE = 1024
END_ID = 2
# Pieces that one task packs: 48 bytes each.  More pieces mean more tasks.
GROUP_PIECES = 200_000
# Underfull sequences that trade with each other.
TRADING_BINS = 1024
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = (r"'(?:[smtd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
SPECIAL = {"<|endoftext|>": 50256}

PIECE_SCHEMA = "doc_id {0}, piece int, start long, length long, ids_crc32 long"


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def cut(ids: np.ndarray, sequence: int) -> list[tuple[int, int, int, int]]:
    """Piece number, start, length and CRC-32 of the pieces of one document; a
    remainder comes first, all later pieces fill a sequence."""
    bounds = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
    raw = ids.astype("<u4").tobytes()
    return [(k, a, b - a, zlib.crc32(raw[4 * a:4 * b]))
            for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def document_pieces(docs: DataFrame, ranks: bytes, sequence: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of every piece."""
    def run(batches):
        encoding = _encoding(ranks)
        for block in blocks(batches):
            rows, made = [], []
            for i, text in enumerate(texts_of(block)):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_ID)
                pieces = cut(ids, sequence)
                rows += [i] * len(pieces)
                made += pieces
            piece, start, length, crc = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, PIECE_SCHEMA.format(kind))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that
    still has room.  ``rooms`` is a bit set of the free spaces that occur."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > n:
            by_room[room - n].append(target)
            rooms |= 1 << (room - n)
    return bins


def trade(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> None:
    """Empty as many of ``bins`` as exchanges allow, in place.

    The emptiest bin gives one or two items to another bin for nothing, one or
    two items in return.  Only exchanges that fill the other bin further are
    made, the fullest gain first; each raises the sum of squared fills, so the
    search ends.  A bin without such an exchange is left alone.
    """
    room = np.array([capacity - int(lengths[b].sum()) for b in bins])

    def offers(b: int) -> list[tuple[int, ...]]:
        alike: dict[int, list[int]] = {}
        for i in bins[b]:
            alike.setdefault(int(lengths[i]), []).append(i)
        # Lengths differ at most some 44 times in a full bin of 1,024, however many items it has.
        twos = {m + n: (alike[m][0], alike[n][-1]) for m, n in combinations_with_replacement(alike, 2)
                if m != n or len(alike[m]) > 1}
        return [*((items[0],) for items in alike.values()), *twos.values()]

    given = [[(), *offers(b)] for b in range(len(bins))]
    sums = [np.array([sum(int(lengths[i]) for i in o) for o in g]) for g in given]
    live = np.ones(len(bins), bool)
    stuck = np.zeros(len(bins), bool)
    while room[live].sum() >= capacity and (live & ~stuck).any():
        source = int(np.argmax(np.where(live & ~stuck, room, -1)))
        owner = np.repeat(np.arange(len(bins)), [len(s) for s in sums])
        returned = np.concatenate(sums)
        free = np.where(live[owner] & (owner != source), room[owner], -1)
        best = (0, None, None)
        for offer in given[source][1:]:
            gain = sum(int(lengths[i]) for i in offer) - returned
            gain[(gain > free) | (gain <= 0)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (int(gain[k]), offer, k)
        gain, offer, k = best
        if not gain:
            stuck[source] = True
            continue
        target = int(owner[k])
        back = given[target][k - int(np.searchsorted(owner, target))]
        bins[source] = [i for i in bins[source] if i not in offer] + list(back)
        bins[target] = [i for i in bins[target] if i not in back] + list(offer)
        room[source] += gain
        room[target] -= gain
        live[source] = bool(bins[source])
        for b in (source, target):
            given[b] = [(), *offers(b)]
            sums[b] = np.array([sum(int(lengths[i]) for i in o) for o in given[b]])


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers, none over ``capacity``."""
    bins = best_fit(lengths, capacity)
    full = [b for b in bins if lengths[b].sum() == capacity]
    open_bins = sorted((b for b in bins if lengths[b].sum() < capacity), key=lambda b: lengths[b].sum())
    parts = max(1, -(-len(open_bins) // TRADING_BINS))
    for part in range(parts):
        group = open_bins[part::parts]
        if group:
            trade(group, lengths, capacity)
        full += [b for b in group if b]
    return full


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` in that sequence.

    A document is the byte-level BPE ids of its whole text (NULL: no ids) and
    one end id.  Repeated rows and rows without an id are packed like any
    other; other columns are ignored; an empty table gives no rows.  Pieces are
    dealt to tasks of about ``GROUP_PIECES`` each, which pack them on their own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = f.read()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces = materialize(document_pieces(source, ranks, sequence))
    tasks = max(1, round(pieces.count() / GROUP_PIECES))

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        lengths = table["length"].to_numpy()
        first = _partition() << 33
        bins = pack(lengths, sequence)
        order = np.concatenate(bins)
        ids = np.repeat(np.arange(len(bins)), [len(b) for b in bins]) + first
        offsets = np.concatenate([np.cumsum(lengths[b]) - lengths[b] for b in bins])
        table = table.take(pa.array(order)).append_column("sequence_id", pa.array(ids))
        yield from table.append_column("offset", pa.array(offsets)).to_batches(max_chunksize=50_000)

    schema = PIECE_SCHEMA.format(pieces.schema["doc_id"].dataType.simpleString())
    return (pieces.repartition(tasks, "doc_id", "piece", "ids_crc32")
            .mapInArrow(run, schema + ", sequence_id long, offset long"))


def _partition() -> int:
    """Number of the partition that the calling task works on."""
    from pyspark import TaskContext

    return TaskContext.get().partitionId()
