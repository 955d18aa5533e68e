"""Near-duplicate vectors by nearest-neighbour descent.

Neighbour lists start from random orderings in which similar vectors stand close,
and are refined through the neighbours of neighbours.  Links join groups before the
lists are cut, and a group's members take no places from the vectors outside it, so
a list is never full of links; whole groups are compared in blocks.  An audit
compares up to ``AUDIT_SHARES`` shares of the vectors with all others, until it has
seen enough groups.  While too many of them are incomplete, more orderings are added,
and at last all vectors are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import checkpointed
from lendlake.operators.components import connected_components

ORDERS = 10
AHEAD = 4
LIST = 12
ROUNDS = 4
BLOCK = 1000
# Vectors that are compared with all others at once, and groups an audit has to see.
SHARE = 4096
AUDITED = 400
# Shares an audit takes at most: its work then grows with the table, not with its square.
AUDIT_SHARES = 16
RECALL = 0.995
ATTEMPTS = 4
# Vectors with more copies than one in so many rows are looked up in every task.
HOT_SHARE = 1000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``key`` (equal for equal vectors of a label) and ``unit``;
    the last two are NULL for vectors that link with nothing."""
    def prepare(batches):
        for batch in batches:
            keys, units = [], []
            for label, v in zip(batch.column("label").to_pylist(), batch.column("embedding").to_pylist()):
                x = np.array(v or [np.nan], np.float64)
                size = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if np.isfinite(x).all() and x.any() else 0
                good = label is not None and 0 < size < np.inf
                x = x / size + 0.0 if good else None
                keys.append(xxhash.xxh3_128_digest(x.tobytes(), seed=xxhash.xxh32_intdigest(str(label))) if good else None)
                units.append(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.binary()),
                 pa.array(units, pa.list_(pa.float64()))], names=["vec_id", "label", "key", "unit"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        prepare, f"vec_id {kinds['vec_id']}, label {kinds['label']}, key binary, unit array<double>")


def _matrix(column) -> np.ndarray:
    """Vectors of an Arrow list column; shorter ones are filled up with zeros."""
    rows = [np.asarray(v.values) for v in column]
    width = max(map(len, rows), default=0)
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows]) if rows else np.zeros((0, 0))


def ordered_neighbours(classes: DataFrame, orders: range) -> DataFrame:
    """Pairs ``a``, ``b``, ``cosine`` of vectors that stand close in one of the orderings: by
    the signs of random projections, so that the first bits part distant vectors."""
    def signatures(batches):
        for batch in batches:
            x = _matrix(batch.column("unit"))
            for order in orders:
                planes = np.random.default_rng(order).standard_normal((x.shape[1], 62))
                signs = (x @ planes > 0) @ (1 << np.arange(62, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), order, np.int32)), *(batch.column(c) for c in ("label", "key", "unit")),
                     pa.array(signs)], names=["order", "label", "key", "unit", "signs"])

    def close(batches):
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]) if kept else table
            x, n = _matrix(table["unit"].combine_chunks()), table.num_rows
            place = table["order"].to_pylist(), table["label"].to_pylist()
            group = np.unique([f"{o}/{v}" for o, v in zip(*place)], return_inverse=True)[1]
            for step in range(1, min(AHEAD, n - 1) + 1):
                cosine = np.einsum("ij,ij->i", x[:-step], x[step:])
                at = np.flatnonzero(group[:-step] == group[step:])
                yield pa.RecordBatch.from_arrays(
                    [table["key"].take(pa.array(at)).combine_chunks(),
                     table["key"].take(pa.array(at + step)).combine_chunks(), pa.array(cosine[at])],
                    names=["a", "b", "cosine"])
            kept = table.slice(max(0, n - AHEAD))

    kind = classes.schema["label"].dataType.simpleString()
    spread = classes.select("label", "key", "unit").mapInArrow(
        signatures, f"order int, label {kind}, key binary, unit array<double>, signs long")
    sort = ["order", "label", "signs", "key"]
    return (spread.repartitionByRange(*sort).sortWithinPartitions(*sort)
            .mapInArrow(close, "a binary, b binary, cosine double").where("a <> b"))


def joined(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """``key`` and ``component`` of all linked vectors after ``links`` joined ``components``."""
    links = links.union(components) if components else links
    return checkpointed(connected_components(links).toDF("key", "component"))


def best_neighbours(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """``a``, ``b``, ``cosine``, ``inside``: the ``LIST`` nearest neighbours of every vector inside
    its component, and as many outside."""
    both = (pairs.select("a", "b", "cosine").union(pairs.select("b", "a", "cosine"))
            .groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .join(components.toDF("a", "of_a"), "a", "left").join(components.toDF("b", "of_b"), "b", "left"))
    inside = F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).alias("inside")
    entry = F.struct((-F.col("cosine")).alias("far"), "b")
    lists = both.groupBy("a", inside).agg(F.slice(F.sort_array(F.collect_list(entry)), 1, LIST).alias("near"))
    return lists.select("a", "inside", F.inline("near")).select("a", "b", (-F.col("far")).alias("cosine"), "inside")


def shared_neighbours(classes: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b``, ``cosine`` of vectors in one neighbour list that are linked, or nearer to
    each other than the last neighbour that one of them has.  ``joins`` marks links enough to
    connect what the list connects."""
    last = (graph.where("not inside").groupBy("a")
            .agg(F.when(F.count("b") == LIST, F.min("cosine")).alias("last")).withColumnRenamed("a", "key"))
    known = classes.join(last, "key", "left").select("key", "unit", F.coalesce("last", F.lit(-2.0)).alias("last"))
    lists = (graph.select("a", F.col("b").alias("key")).join(known, "key")
             .groupBy("a").agg(F.collect_list(F.struct("key", "unit", "last")).alias("near")))

    def compare(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                near = batch.column("near").slice(k, BLOCK)
                keys, units, last = near.flatten().flatten()
                x, last, pairs = _matrix(units), last.to_numpy(), []
                ends = np.cumsum(near.value_lengths().to_numpy())
                for start, end in zip(np.append(0, ends), ends):
                    cosine, own = x[start:end] @ x[start:end].T, last[start:end]
                    i, j = np.nonzero(np.triu((cosine >= threshold) | (cosine > np.minimum(own[:, None], own)), 1))
                    joins = spanning_links(cosine >= threshold)
                    pairs.append((i + start, j + start, cosine[i, j], joins[i, j]))
                i, j, cosine, joins = map(np.concatenate, zip(*pairs))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(i)), keys.take(pa.array(j)), pa.array(cosine), pa.array(joins)],
                    names=["a", "b", "cosine", "joins"])

    return lists.select("near").mapInArrow(compare, "a binary, b binary, cosine double, joins boolean")


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """Of a symmetric matrix of links, one link less than members for each connected part."""
    kept = np.zeros_like(linked)
    linked = linked & ~np.eye(len(linked), dtype=bool)
    waiting = linked.any(axis=1)
    while waiting.any():
        reached = [int(waiting.argmax())]
        waiting[reached[0]] = False
        for member in reached:
            new = np.flatnonzero(linked[member] & waiting)
            kept[member, new] = kept[new, member] = True
            waiting[new] = False
            reached.extend(new.tolist())
            if not waiting.any():
                break
    return kept


def descend(classes: DataFrame, graph: DataFrame, components: DataFrame,
            threshold: float) -> tuple[DataFrame, DataFrame]:
    """The neighbour lists ``graph`` and the ``components`` after rounds of comparing
    neighbours of neighbours, until few lists change."""
    entries = graph.count()
    for _ in range(ROUNDS):
        scored = checkpointed(shared_neighbours(classes, graph, threshold).distinct())
        components = joined(components, scored.where("joins").select("a", "b"))
        better = checkpointed(best_neighbours(
            graph.select("a", "b", "cosine").union(scored.select("a", "b", "cosine")), components))
        change = better.join(graph, ["a", "b"], "left_anti").count()
        graph = better
        if change <= entries // 100:
            break
    return graph, components


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``key`` and ``links`` (vectors linked, copies included) for the vectors ``key``,
    ``unit``, ``copies`` of each ``component``.

    Components are cut into blocks, and each pair of blocks is one group of work;
    small components share groups.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    groups = max(1, members.count() // BLOCK)
    cuts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), cuts).cast("int")
    small = F.col("size") <= BLOCK
    tiles = F.transform(F.sequence(F.lit(0), cuts - 1), lambda o: F.struct(
        F.least(own, o).alias("low"), F.greatest(own, o).alias("high")))
    dealt = (members.join(sizes, "component")
             .select("component", "key", "unit", "copies", own.alias("own"), F.inline(tiles),
                     F.when(small, F.pmod(F.xxhash64("component"), F.lit(groups)).cast("string"))
                     .otherwise(F.hex("component")).alias("share")))

    def compare(table):
        x, copies = _matrix(table["unit"].combine_chunks()), table["copies"].to_numpy()
        own = table["own"].to_numpy()
        group = np.unique(np.array(table["component"].to_pylist(), object), return_inverse=True)[1]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        links = np.zeros(len(x), np.int64)
        for k in range(0, len(x), BLOCK):
            part = slice(k, k + BLOCK)
            linked = (x[part] @ x.T >= threshold) & (group[part, None] == group)
            linked &= (own[part, None] != own) if low != high else ~np.eye(len(x), dtype=bool)[part]
            links[part] = linked @ copies
        return pa.table({"key": table["key"], "links": links})

    return (dealt.groupBy("share", "low", "high").applyInArrow(compare, "key binary, links long")
            .groupBy("key").agg(F.sum("links").alias("links")))


def links_of_share(placed: DataFrame, share: int, threshold: float) -> DataFrame:
    """``a``, ``own`` (its component), ``component`` and ``links``: how many other vectors of each
    component the vectors of a ``share`` link with, found by comparing them with all."""
    asked = placed.where(F.col("share") == share).toArrow()
    wanted = _matrix(asked["unit"].combine_chunks())
    names = [np.array(asked[c].to_pylist(), object) for c in ("label", "key", "component")]

    def compare(batches):
        for batch in batches:
            x = _matrix(batch.column("unit"))
            width = min(x.shape[1], wanted.shape[1])
            label, key, component = (np.array(batch.column(c).to_pylist(), object) for c in ("label", "key", "component"))
            for k in range(0, len(x), BLOCK):
                i, j = np.nonzero(x[k:k + BLOCK, :width] @ wanted[:, :width].T >= threshold)
                i += k
                other = (label[i] == names[0][j]) & (key[i] != names[1][j])
                i, j = i[other], j[other]
                table = pa.table({"a": pa.array(names[1][j], pa.binary()), "own": pa.array(names[2][j], pa.binary()),
                                  "component": pa.array(component[i], pa.binary())})
                yield from (table.group_by(table.column_names).aggregate([([], "count_all")])
                            .select([*table.column_names, "count_all"])
                            .rename_columns([*table.column_names, "links"]).to_batches())

    return (placed.mapInArrow(compare, "a binary, own binary, component binary, links long")
            .groupBy("a", "own", "component").agg(F.sum("links").alias("links")))


def audit(classes: DataFrame, components: DataFrame, threshold: float, last: bool) -> tuple[bool, DataFrame]:
    """Whether the ``components`` are complete enough, and the components after links that were
    missed have joined them.

    Shares of the vectors, ``AUDIT_SHARES`` at most, are compared with all others until ``AUDITED``
    groups were seen.  A vector counts as its part of a group, so that large groups don't hide
    small ones.  The ``last`` audit goes on through all vectors unless enough of the groups are complete.
    """
    shares = -(-classes.count() // SHARE)
    placed = checkpointed(classes.join(components, "key", "left").select(
        "label", "key", "unit", F.coalesce("component", "key").alias("component"),
        F.pmod(F.xxhash64("key"), F.lit(max(1, shares))).alias("share")))
    seen = complete = 0.0
    missed = None
    for share in range(shares):
        if share >= AUDIT_SHARES and (complete >= RECALL * seen or not last):
            break
        links = checkpointed(links_of_share(placed, share, threshold))
        lost = F.col("own") != F.col("component")
        part = 1 / (F.sum("links") + 1)
        parts = links.groupBy("a").agg(part.alias("part"), F.max(lost).alias("lost"))
        total = parts.agg(F.sum("part"), F.sum(F.when(~F.col("lost"), F.col("part")))).first()
        seen, complete = seen + (total[0] or 0), complete + (total[1] or 0)
        if (total[0] or 0) > (total[1] or 0):
            # A component is named by one of its vectors.
            found = links.where(lost).select("a", "component")
            missed = missed.union(found) if missed else found
        if seen >= AUDITED and (complete >= RECALL * seen or not last):
            break
    else:
        complete = seen
    return complete >= RECALL * seen, joined(components, missed) if missed else components


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors of its label with a cosine of
    at least ``threshold``), ``component_id`` (smallest ``vec_id`` reachable) and ``kept``
    (whether it is its own component's id).

    Vectors without a label, and those that are NULL, empty, zero or hold NULL or
    non-finite numbers, link with nothing.  Repeated rows link with each other;
    other columns are ignored; an empty table gives no rows.
    """
    rows = checkpointed(unit_vectors(vectors))
    classes = checkpointed(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.min("label").alias("label"), F.min("unit").alias("unit")))
    graph = components = None
    for attempt in range(ATTEMPTS):
        scored = checkpointed(ordered_neighbours(classes, range(attempt * ORDERS, (attempt + 1) * ORDERS)))
        components = joined(components, scored.where(F.col("cosine") >= threshold).select("a", "b"))
        scored = graph.select("a", "b", "cosine").union(scored) if graph else scored
        graph, components = descend(classes, checkpointed(best_neighbours(scored, components)), components, threshold)
        complete, components = audit(classes, components, threshold, attempt == ATTEMPTS - 1)
        if complete:
            break
    members = checkpointed(classes.join(components, "key"))
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = (members.select("key", "component").join(names, "component")
              .join(count_links(members, threshold), "key").select("key", "component_id", "links"))
    found = checkpointed(classes.join(linked, "key", "left").select(
        "key", "copies", F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Copies share a key.  Fewer than HOT_SHARE keys can be this frequent, so they fit in every task.
    hot = F.broadcast(found.where(F.col("copies") * HOT_SHARE > rows.count()))
    good = rows.select("vec_id", "key").where("key is not null")
    columns = ["vec_id", "n_links", "component_id"]
    placed = (good.join(hot, "key").select(columns)
              .union(good.join(hot, "key", "left_anti").join(found, "key").select(columns))
              .union(rows.where("key is null").select("vec_id", F.lit(0), "vec_id")))
    return placed.select("vec_id", F.col("n_links").cast("long").alias("n_links"), "component_id",
                         (F.col("vec_id") == F.col("component_id")).alias("kept"))
