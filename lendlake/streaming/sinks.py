"""Restart-safe sinks for streaming aggregates.

Aggregates run in update mode: each micro-batch emits the new totals of the
groups it touched.  ``ChangelogSink`` writes every micro-batch to its own
folder ``batch=<id>/run=<uuid>``; Spark's ``_SUCCESS`` file marks a fully
written one.  A micro-batch that is re-run after a failure (same id, same
rows, because the source offsets and state come from the checkpoint) is
written again under a new run and the reader keeps one committed run per
batch id.  The serving table is the last value per key over all committed
batches, so nothing is lost or counted twice across restarts, and no file
is ever deleted or overwritten.

``compact`` bounds what a read scans on a long-running stream: it writes the
current serving view as a base ``compacted/upto=<id>`` (marked complete by
``_SUCCESS``), and later reads combine the newest complete base with the
batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.store import _Fs


class ChangelogSink:
    """``additive``: batches hold amounts that add up per key, not new totals."""

    def __init__(self, root: str, additive: bool = False):
        self.root = root.rstrip("/")
        self.additive = additive

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch={batch_id}/run={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)

    def _base(self, spark: SparkSession) -> tuple[str | None, int]:
        """Newest complete compacted base and the last batch id it covers."""
        fs = _Fs(spark, self.root)
        bases = [int(n.split("=", 1)[1]) for n in fs.list_names(f"{self.root}/compacted")
                 if n.startswith("upto=")
                 and fs.exists(f"{self.root}/compacted/{n}/_SUCCESS")]
        if not bases:
            return None, -1
        upto = max(bases)
        return f"{self.root}/compacted/upto={upto}", upto

    def committed_paths(self, spark: SparkSession, after: int = -1) -> list[str]:
        fs = _Fs(spark, self.root)
        paths = []
        for b in sorted(fs.list_names(self.root)):
            if not b.startswith("batch=") or int(b.split("=", 1)[1]) <= after:
                continue
            runs = sorted(r for r in fs.list_names(f"{self.root}/{b}") if r.startswith("run=")
                          and fs.exists(f"{self.root}/{b}/{r}/_SUCCESS"))
            if runs:
                paths.append(f"{self.root}/{b}/{runs[0]}")
        return paths

    def latest(self, spark: SparkSession, keys: list[str], schema: str) -> DataFrame:
        """Serving view: the last emitted row per key, or the sums per key."""
        cols = [c.split(" ")[0] for c in schema.split(", ")]
        base, upto = self._base(spark)
        paths = self.committed_paths(spark, after=upto)
        parts = []
        if base is not None:
            parts.append(spark.read.schema(schema).parquet(base).select(*cols)
                         .withColumn("_batch", F.lit(upto).cast("long")))
        if paths:
            parts.append(spark.read.option("basePath", self.root).parquet(*paths)
                         .withColumn("_batch", F.col("batch").cast("long"))
                         .select(*cols, "_batch"))
        if not parts:
            return spark.createDataFrame([], schema)
        changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in cols if c not in keys]
        if self.additive:
            return changes.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).select(*cols)
        # max_by combines map-side, so a key changed in many batches is
        # reduced per task before the shuffle.
        latest = changes.groupBy(*keys).agg(
            F.max_by(F.struct(*values), "_batch").alias("_v"))
        return latest.select(*[F.col(k) for k in keys], *[F.col(f"_v.{v}").alias(v)
                                                          for v in values]).select(*cols)

    def compact(self, spark: SparkSession, keys: list[str], schema: str) -> str | None:
        """Write the serving view as a new base covering every committed
        batch so far; returns its folder (None when there is nothing new)."""
        paths = self.committed_paths(spark)
        if not paths:
            return None
        upto = max(int(p.rsplit("/batch=", 1)[1].split("/", 1)[0]) for p in paths)
        if self._base(spark)[1] >= upto:
            return None
        folder = f"{self.root}/compacted/upto={upto}"
        view = self.latest(spark, keys, schema)
        view.write.mode("errorifexists").parquet(folder)
        return folder


class UniqueRowSink(ChangelogSink):
    """An append-only table with one row per key, however late a copy arrives.

    A micro-batch is compared with the rows of earlier batch ids only, so running
    it again gives the same rows.  Copies share their ``time``, so only rows
    from the batch's own span of time are read.
    """

    def __init__(self, root: str, key: str, time: str):
        super().__init__(root)
        self.key, self.time = key, time

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [p for p in self.committed_paths(spark) if self._batch_of(p) < batch_id]
        fresh = batch.dropDuplicates([self.key])
        if earlier:
            low, high = batch.agg(F.min(self.time), F.max(self.time)).first()
            near = F.col(self.time).isNull()
            if low is not None:
                near = near | F.col(self.time).between(F.lit(low), F.lit(high))
            stored = spark.read.schema(batch.schema).parquet(*earlier).where(near).select(self.key)
            fresh = fresh.join(stored, self.key, "left_anti").select(*batch.columns)
        super().write_batch(fresh, batch_id)

    @staticmethod
    def _batch_of(path: str) -> int:
        return int(path.rsplit("/batch=", 1)[1].split("/", 1)[0])

    def rows(self, spark: SparkSession, schema, batch_id: int | None = None) -> DataFrame:
        """All rows, or those that one micro-batch added."""
        paths = [p for p in self.committed_paths(spark) if batch_id in (None, self._batch_of(p))]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
