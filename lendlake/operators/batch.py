"""Building blocks for batch state changes.

A batch of requests carries a unique ``seq``; its result must equal applying
the requests one at a time in ``seq`` order.  The helpers here express that
with set operations that stay balanced when one key (one book, one member)
holds a large share of the requests:

* ``first_per_key`` finds the winning request per key with a partial
  (map-side combined) ``min`` aggregate and marks it by an equi-join on the
  unique pair (key, seq), so no task ever has to hold a whole hot group.
* ``running`` gives each row what the earlier rows of its key add up to, and
  ``rank_within`` numbers rows within a key in order, both without sending a
  hot key to one task; ``assign_ids`` uses it to allocate fresh dense ids above
  the stored maximum in ``seq`` order.
* ``split_large`` sets the rows of hot keys apart, so that all others can go
  through plain windows, which shuffle rows once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_GROUPS = 1 << 16
LARGE_GROUP = 1_000_000


def first_per_key(requests: DataFrame, keys: list[str], seq: str = "seq",
                  flag: str = "is_first") -> DataFrame:
    """Add a boolean column that is true for the lowest ``seq`` of each key."""
    firsts = (requests.groupBy(*keys).agg(F.min(seq).alias(seq))
              .withColumn(flag, F.lit(True)))
    return (requests.join(firsts, on=[*keys, seq], how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def last_per_key(requests: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """Keep only the request with the highest ``seq`` per key."""
    lasts = requests.groupBy(*keys).agg(F.max(seq).alias(seq))
    return requests.join(lasts, on=[*keys, seq], how="left_semi")


def max_id(table: DataFrame, key: str) -> Column:
    """Scalar column: the stored maximum id, 0 for an empty table."""
    return F.coalesce(F.max(key), F.lit(0)).cast("long")


def rank_within(df: DataFrame, keys: list[str], order: str, out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row by ``order`` within its key
    (``order`` must be unique within a key).

    Rows are range partitioned on (keys, order), so one hot key is spread
    over many partitions instead of one task, and sorted inside each
    partition.  Partition number and position are written with the rows, as
    Spark would cut the ranges anew for a second use of the same frame.  One
    small aggregate per (partition, key) slice gives the slice's first
    position and size; a key's rank adds the sizes of its slices in earlier
    partitions.  Only that slice table is joined back.
    """
    ranged = materialize(df.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order)
                         .withColumn("_rw_part", F.spark_partition_id())
                         .withColumn("_rw_pos", F.monotonically_increasing_id()))
    slices = ranged.groupBy("_rw_part", *keys).agg(F.min("_rw_pos").alias("_rw_first"),
                                                F.count(F.lit(1)).alias("_rw_n"))
    before = Window.partitionBy(*keys).orderBy("_rw_part").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.select("_rw_part", *keys, "_rw_first",
                           F.coalesce(F.sum("_rw_n").over(before), F.lit(0)).alias("_rw_offset"))
    return (join_on_keys(ranged, slices, ["_rw_part"], keys)
            .withColumn(out, (F.col("_rw_pos") - F.col("_rw_first") + 1 + F.col("_rw_offset"))
                        .cast("long"))
            .drop("_rw_part", "_rw_pos", "_rw_first", "_rw_offset"))


def join_on_keys(left: DataFrame, right: DataFrame, exact: list[str], keys: list[str]) -> DataFrame:
    """Inner join on ``exact`` and ``keys``, of which ``keys`` may be NULL on both sides."""
    right = right.select([F.col(c).alias(f"_k_{c}") if c in exact + keys else F.col(c)
                          for c in right.columns])
    on = [F.col(c) == F.col(f"_k_{c}") for c in exact] + [F.col(c).eqNullSafe(F.col(f"_k_{c}"))
                                                          for c in keys]
    return left.join(right, on).drop(*[f"_k_{c}" for c in exact + keys])


def running(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
            lasts: dict[str, Column] | None = None) -> DataFrame:
    """Add running values over the earlier rows of the same key in ``order``, which must be
    unique within a key: for ``sums`` the sum so far (0 at first), for ``lasts`` the latest
    value so far that is not NULL.

    Rows are range partitioned on (keys, order) and written once.  Windows run
    inside one key's rows of one range, and what a key's earlier ranges add up to
    is joined on, so a key with a large share of all rows is spread over many tasks.
    """
    sums, at = sums or {}, F.struct(*order)
    lasts = {name: F.when(value.isNotNull(), F.struct(at.alias("at"), value.alias("value")))
             for name, value in (lasts or {}).items()}
    values = {**sums, **lasts}
    ranged = materialize(df.select("*", *[v.alias(f"_run_{name}") for name, v in values.items()])
                         .repartitionByRange(*keys, *order)
                         .withColumn("_run_part", F.spark_partition_id()))

    def total(name, column):
        return F.sum(column) if name in sums else F.max(column)

    slices = ranged.groupBy("_run_part", *keys).agg(
        *[total(name, f"_run_{name}").alias(f"_all_{name}") for name in values])
    earlier = (Window.partitionBy(*keys).orderBy("_run_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("_run_part", *keys, *[total(name, f"_all_{name}").over(earlier)
                                                 .alias(f"_before_{name}") for name in values])
    inside = (Window.partitionBy("_run_part", *keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = join_on_keys(ranged.select("*", *[total(name, f"_run_{name}").over(inside)
                                            .alias(f"_here_{name}") for name in values]),
                       slices, ["_run_part"], keys)
    zero = F.lit(0)
    return out.select(*df.columns, *[
        (F.coalesce(f"_here_{name}", zero) + F.coalesce(f"_before_{name}", zero)).alias(name)
        if name in sums else F.greatest(f"_here_{name}", f"_before_{name}")["value"].alias(name)
        for name in values])


def split_large(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """(rows of keys that one task can take whole, rows of the other keys or None).

    Rows are counted by groups of keys, which keeps the counts small however many
    keys there are; the keys of a group with over ``LARGE_GROUP`` rows stay together.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    large = [row["_group"] for row in df.groupBy(group.alias("_group")).count()
             .filter(F.col("count") > LARGE_GROUP).collect()]
    if not large:
        return df, None
    return df.filter(~group.isin(large)), df.filter(group.isin(large))


def assign_ids(requests: DataFrame, seq: str, base: DataFrame, base_key: str,
               out: str) -> DataFrame:
    """Give each request ``max(base[base_key]) + rank of seq``: fresh, dense,
    reproducible ids in request order, allocated without a global window."""
    top = base.agg(max_id(base, base_key).alias("_ids_base"))
    return (rank_within(requests, [], seq, "_ids_rank")
            .crossJoin(F.broadcast(top))
            .withColumn(out, F.col("_ids_base") + F.col("_ids_rank"))
            .drop("_ids_rank", "_ids_base"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a batch's decided requests once and continue from the copy.

    A batch feeds several outputs (outcomes, new rows, updated tables) and
    each id allocation scans its input twice (range sampling, then the
    shuffle); reading one written copy keeps that from recomputing the
    upstream join plan each time.  The copy is a Parquet table under the
    session's shared work folder (``spark.checkpoint.dir``), computed in a
    single pass, and it survives executor loss.
    """
    from lendlake.session import work_dir

    spark = df.sparkSession
    path = f"{work_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
