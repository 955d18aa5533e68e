"""Versioned library folders with atomic multi-table publishes.

Parquet has no transactions, and a batch job often changes several tables
at once (a return touches loans, books and messages).  A ``TableStore``
keeps every version immutable:

    <root>/data/<version>/<table>.parquet   table files written by a version
    <root>/manifests/<version>.json         table -> list of locations, written last

A version becomes visible only when its manifest exists, so a reader never
sees half a commit and a job that dies before the manifest leaves nothing
behind that anyone reads; re-running it writes a fresh version.  A table is
a list of locations: unchanged tables keep their previous list, appends
write only the new rows and add one location, and only a table whose rows
change is written anew.
Manifests are created with overwrite disabled, so two writers racing for one
version number cannot both win.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.tables import CORE_TABLES, SCHEMAS, Library, table_path


class _Fs:
    """Minimal Hadoop FileSystem access (works for local paths and URIs)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._spark = spark
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def is_file(self, p: str) -> bool:
        return self.exists(p) and self.fs.getFileStatus(self.path(p)).isFile()

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def write_new(self, p: str, text: str) -> None:
        """Create a file that must not exist yet.  It is written under another name
        and renamed when complete, so no reader finds half of it."""
        part = f"{p}.{uuid.uuid4().hex}.part"
        out = self.fs.create(self.path(part), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf())
        target = self.fs.makeQualified(self.path(p))
        files.rename(self.fs.makeQualified(self.path(part)), target, self._no_options())

    def _no_options(self):
        """Rename options that refuse to replace an existing file."""
        gateway = self._spark.sparkContext._gateway
        return gateway.new_array(getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)

    def read(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def versions(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/manifests")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        versions = self.versions()
        if not versions:
            return {}
        v = versions[-1] if version is None else version
        tables = json.loads(self._fs.read(f"{self.root}/manifests/{v}.json"))["tables"]
        return {k: ([loc] if isinstance(loc, str) else list(loc)) for k, loc in tables.items()}

    def library(self, version: int | None = None) -> Library:
        """The tables of one committed version (the latest by default)."""
        tables = {
            name: self.spark.read.schema(SCHEMAS[name]).parquet(*locs)
            for name, locs in self.manifest(version).items() if name in SCHEMAS
        }
        return Library(self.spark, tables=tables)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Any table of a version, including a batch job's outcome rows."""
        return self.spark.read.parquet(*self.manifest(version)[name])

    def publish(self, changed: dict[str, DataFrame], note: str = "",
                appended: dict[str, DataFrame] | None = None) -> int:
        """Write the changed tables in full and the appended rows on their
        own, then commit a manifest naming them and every unchanged table of
        the previous version.  Returns the version."""
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 1
        previous = self.manifest(versions[-1]) if versions else {}
        run = f"{version}-{uuid.uuid4().hex[:8]}"
        tables = dict(previous)
        for name, df in changed.items():
            loc = table_path(f"{self.root}/data/{run}", name)
            df.write.mode("errorifexists").parquet(loc)
            tables[name] = [loc]
        for name, df in (appended or {}).items():
            if name in changed:
                raise ValueError(f"{name} is both rewritten and appended to")
            loc = table_path(f"{self.root}/data/{run}", f"{name}-added")
            df.write.mode("errorifexists").parquet(loc)
            tables[name] = previous.get(name, []) + [loc]
        body = json.dumps({"version": version, "note": note, "tables": tables}, sort_keys=True)
        self._fs.write_new(f"{self.root}/manifests/{version}.json", body)
        return version

    def keep(self, name: str) -> int:
        """Keep the latest version under a name, which must be new.  Versions are never
        overwritten, so this is a snapshot of all tables that copies nothing."""
        path, version = f"{self.root}/kept/{name}.json", self.versions()[-1]
        if self._fs.exists(path):
            raise FileExistsError(f"snapshot {name} already exists")
        self._fs.write_new(path, json.dumps({"version": version}))
        return version

    def kept(self, name: str) -> Library:
        """The tables as they were when kept under a name."""
        return self.library(json.loads(self._fs.read(f"{self.root}/kept/{name}.json"))["version"])

    def compact(self, name: str) -> int:
        """Rewrite one table from its locations as a single location (a new
        version), after many appends have left it in many small pieces."""
        return self.publish({name: self.library().table(name)}, note=f"compact {name}")

    def initialise_from(self, folder: str, names=CORE_TABLES) -> int:
        """First version: point at an existing library folder, copying nothing."""
        if self.versions():
            raise FileExistsError(f"store at {self.root} already has versions")
        tables = {n: [table_path(folder, n)] for n in names
                  if self._fs.exists(table_path(folder, n))}
        body = json.dumps({"version": 1, "note": f"initial: {folder}", "tables": tables},
                          sort_keys=True)
        self._fs.write_new(f"{self.root}/manifests/1.json", body)
        return 1


def exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists(path)


def is_file(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).is_file(path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    _Fs(spark, path).write_new(path, text)
