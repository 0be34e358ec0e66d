"""Stored tables that a batch changes only where it has rows.

The rows of every table are dealt over buckets by a hash of their key.  A change
reads and writes only the buckets of the keys it touches, into a fresh folder; a
versioned manifest then names, for every bucket of every table, the folder with
its current rows.  Committing the manifest switches all tables at once.  Files
of other buckets stay as they are, and nothing already stored is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.sinks.storage import VersionedTable, list_children

DEFAULT_BUCKETS = 8
BUCKET = "_bucket"
MANIFEST_SCHEMA = "name string, bucket int, buckets int, folder string"


class BucketedTables:
    """Tables given by schema and key columns, kept in buckets and committed together.

    ``buckets`` should leave a few hundred megabytes in each; a state that exists
    keeps the number it was begun with.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: dict[str, tuple[str, list[str]]], buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.buckets = buckets
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")
        self.folders(self.manifest.latest())

    def folders(self, version: int | None) -> dict[tuple[str, int], str]:
        """The folder of every bucket that has rows, by table and bucket."""
        if version is None:
            return {}
        rows = self.manifest.read(version, schema=MANIFEST_SCHEMA).collect()
        if rows:
            self.buckets = rows[0]["buckets"]
        return {(r["name"], r["bucket"]): r["folder"] for r in rows}

    def bucket_of(self, name: str) -> Column:
        """The bucket of a row of table ``name``, from its key columns."""
        return F.pmod(F.xxhash64(*self.tables[name][1]), F.lit(self.buckets)).cast("int")

    def rows(self, name: str, folders: dict[tuple[str, int], str], only: list[int] | None = None) -> DataFrame:
        """The rows of a table in the buckets ``only``, or in all of them."""
        paths = [f"{f}/{BUCKET}={b}" for (n, b), f in sorted(folders.items()) if n == name and (only is None or b in only)]
        schema = self.tables[name][0]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A whole table as last committed, or as of ``version``."""
        return self.rows(name, self.folders(self.manifest.latest() if version is None else version))

    def committed(self, version: int) -> bool:
        return self.manifest.path(version) is not None

    def change(self, version: int | None = None) -> "Change":
        """Begin a change of the tables, to be committed as ``version`` (by default the next one)."""
        return Change(self, self.manifest.next_version() if version is None else version)


class Change:
    """New buckets of some tables, seen by nobody else until ``commit``."""

    def __init__(self, state: BucketedTables, version: int):
        self.state = state
        self.version = version
        self.folders = state.folders(state.manifest.latest(before=version))
        self.changed = False

    def _buckets(self, name: str, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self.state.bucket_of(name)).distinct().collect()]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """A table with the changes so far; with ``near``, only the buckets that hold its keys."""
        return self.state.rows(name, self.folders, None if near is None else self._buckets(name, near))

    def merge(self, name: str, keys: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets that hold ``keys`` by what ``merged`` makes of their rows.

        The first rows of an empty table are stored straight from where they are computed.
        """
        first = self.empty(name)
        touched = list(range(self.state.buckets)) if first else self._buckets(name, keys)
        if not touched:
            return
        folder = f"{self.state.root}/data/{name}-{uuid.uuid4().hex}"
        rows = merged(self.state.rows(name, self.folders, touched)).withColumn(BUCKET, self.state.bucket_of(name))
        (rows if first else rows.hint("rebalance", BUCKET)).write.partitionBy(BUCKET).parquet(folder)
        written = {child.removeprefix(f"{BUCKET}=") for child in list_children(self.state.spark, folder)}
        for b in touched:
            self.folders.pop((name, b), None)
            if str(b) in written:
                self.folders[name, b] = folder
        self.changed = True

    def empty(self, name: str) -> bool:
        """Whether a table has no rows yet."""
        return all(n != name for n, _ in list(self.folders))

    def fill(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the first rows of an empty table; returns them as stored."""
        self.merge(name, rows, lambda _: rows)
        return self.read(name)

    def commit(self) -> None:
        rows = [(name, b, self.state.buckets, folder) for (name, b), folder in self.folders.items()]
        self.state.manifest.commit(self.state.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), self.version)
