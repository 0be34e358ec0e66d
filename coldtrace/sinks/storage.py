"""Small file-system helpers and versioned tables on any Hadoop file system.

A ``VersionedTable`` keeps each committed state of a table in its own
folder ``v=<version>-<attempt>`` and marks it committed with an empty
marker file written only after the data files are complete.  Readers
take the newest committed version, so a failed or partial write never
replaces a good state, and earlier versions stay readable as backups.

Every write attempt goes to a fresh folder, so nothing already on disk is
overwritten or removed.  Committing a version that is already committed
does nothing: a batch replayed after a failure finds its result in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes in all files under a path."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder, or [] when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class VersionedTable:
    """A table kept as committed versions, each in a fresh folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in sorted(list_children(self.spark, self.root)):
            if not name.startswith("v="):
                continue
            version = int(name[2:].split("-", 1)[0])
            folder = f"{self.root}/{name}"
            if version not in out and exists(self.spark, f"{folder}/{COMMIT_MARKER}"):
                out[version] = folder
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def path(self, version: int) -> str | None:
        """Folder of a committed version, or None."""
        return self._committed().get(version)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def next_version(self) -> int:
        return (self.latest() or 0) + 1

    def begin(self, version: int) -> str:
        """A fresh folder for one write attempt of ``version``."""
        return f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:12]}"

    def finish(self, folder: str) -> str:
        touch(self.spark, f"{folder}/{COMMIT_MARKER}")
        return folder

    def read(self, version: int | None = None, schema: StructType | str | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        folder = self.path(v) if v is not None else None
        if folder is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(folder)

    def commit(self, df: DataFrame, version: int) -> str:
        done = self.path(version)
        if done is not None:
            return done
        folder = self.begin(version)
        df.write.parquet(folder)
        return self.finish(folder)
