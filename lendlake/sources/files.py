"""File sinks: table snapshots and CSV exports.

Both refuse to overwrite: a snapshot or export folder that already exists
makes the job fail before anything is written.  A snapshot is complete only
when its marker file exists, and the marker is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.store import exists, write_marker
from lendlake.sources.tables import CORE_TABLES, Library, table_path

SNAPSHOT_MARKER = "_SNAPSHOT_COMPLETE"


def snapshot_tables(lib: Library, dest_root: str, name: str,
                    tables=CORE_TABLES) -> DataFrame:
    """Copy every table into ``dest_root/name/`` before a destructive job.

    Rows are copied exactly (repeats included) with their schemas.  Returns
    (table_name, rows), counted from the written copies' Parquet footers.
    """
    spark = lib.spark
    folder = f"{dest_root.rstrip('/')}/{name}"
    if exists(spark, folder):
        raise FileExistsError(f"snapshot {folder} already exists")
    counts = []
    for t in tables:
        loc = table_path(folder, t)
        lib.table(t).write.mode("errorifexists").parquet(loc)
        counts.append((t, spark.read.parquet(loc).count()))
    write_marker(spark, f"{folder}/{SNAPSHOT_MARKER}", "\n".join(tables))
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")


def is_complete_snapshot(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{SNAPSHOT_MARKER}")


def read_snapshot(spark: SparkSession, dest_root: str, name: str) -> Library:
    """The tables of a completed snapshot; an unfinished one is refused."""
    folder = f"{dest_root.rstrip('/')}/{name}"
    if not is_complete_snapshot(spark, folder):
        raise FileNotFoundError(f"no completed snapshot at {folder}")
    return Library.read(spark, folder)


# Stands for NULL in exported files, so that empty text stays apart from it.
NULL_TEXT = "\\N"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as a CSV folder with a header line.  Text with commas,
    quotes or line breaks is quoted so that reading it back with
    ``read_exported_csv`` gives the same rows.  Fails if ``path`` exists."""
    (df.write.mode("errorifexists").option("header", True).option("quoteAll", True)
     .option("escape", '"').option("nullValue", NULL_TEXT).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", NULL_TEXT).option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd").csv(path))
