"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# splits skewed partitions at run time; a UTC session keeps wall-clock
# timestamps printable without daylight-saving shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", **conf: str) -> SparkSession:
    """A session with the settings the jobs are planned for (adaptive execution, UTC, UI off).

    The number of shuffle partitions is the cluster's to set.
    """
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).
    Only a local-mode session, whose executors share the driver's disk,
    gets a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coldtrace-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call sparkContext.setCheckpointDir"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/coldtrace/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str = "materialized"):
    """Compute ``df`` once into a table in the shared checkpoint folder and read it back.

    Used where one result feeds several branches of a plan (a per-key count
    joined back onto its rows): without it each branch would recompute the
    whole upstream plan, because Spark cannot reuse an exchange between
    branches that read different columns.  The written table also cuts the
    lineage, so a lost executor costs a re-read, not a re-run.  (An eager
    ``checkpoint()`` would compute the plan twice: once to count, once to
    save.)
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def together(*jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs at the same time, so that small ones share the cores; returns their results."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]
