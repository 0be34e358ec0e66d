"""Jobs that maintain stored tables: the dashboard snapshot and the monthly stage store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import dashboard as db
from coldtrace.operators import sla as sl
from coldtrace.plans.context import Context
from coldtrace.plans.dashboard import header_of, sla_rows_of
from coldtrace.session import together, work_dir
from coldtrace.sinks.storage import VersionedTable

HEADER_SCHEMA = (
    "generated_at string, data_min string, sla_data_min string, sla_prazo_dias int, dsn string, "
    "pedidos_excluidos_sla long, only_order long, stage_records long, sla_records long"
)


class SnapshotStore:
    """Snapshots as versions: ``stage``, ``sla`` and ``header`` folders per version.

    The header is written last and the commit marker after it, so readers
    that take the newest committed version never see a partial snapshot;
    earlier versions are left in place as backups.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTable(spark, root)

    def write(self, ctx: Context, stage: DataFrame, sla: DataFrame, header_args: dict) -> int:
        version = self.versions.next_version()
        path = self.versions.begin(version)

        def write_counted(records: DataFrame, part: str) -> Column:
            """Write records and count the lines stored; an observed count would keep later models of the session from being sent to tasks."""
            records.write.json(f"{path}/{part}")
            return F.lit(self.spark.read.text(f"{path}/{part}").count())

        counts = together(lambda: write_counted(stage, "stage"), lambda: write_counted(sla, "sla"))
        header = header_of(ctx, *counts, **header_args)
        header.write.json(f"{path}/header")
        self.versions.finish(path)
        return version

    def read(self, part: str = "header", version: int | None = None) -> DataFrame:
        v = self.versions.latest() if version is None else version
        if v is None:
            raise FileNotFoundError("no committed snapshot")
        schema = {
            "header": HEADER_SCHEMA,
            "stage": ", ".join(f"{f} string" for f in db.STAGE_RECORD_FIELDS),
            "sla": ", ".join(f"{f} {'int' if f == 'dias' else 'string'}" for f in db.SLA_RECORD_FIELDS),
        }[part]
        return self.spark.read.schema(schema).json(f"{self.versions.path(v)}/{part}")


def dashboard_snapshot_refresh(
    spark: SparkSession,
    base: str,
    now: _dt.datetime | None = None,
    data_min=None,
    sla_data_min=None,
    deadline_days: int = sl.DEFAULT_DEADLINE_DAYS,
    dsn: str = "",
    root: str | None = None,
) -> DataFrame:
    """Rebuild and store the snapshot; returns its header row."""
    root = root or work_dir(spark, "dashboard_snapshot")
    ctx = Context(spark, base)
    store = SnapshotStore(spark, root)
    stage = db.delivered_first(db.stage_records(ctx.classified, data_min))
    sla = db.sla_records(sla_rows_of(ctx, deadline_days, sla_data_min))
    args = dict(now=now, dsn=dsn, data_min=data_min, sla_data_min=sla_data_min, deadline_days=deadline_days)
    version = store.write(ctx, stage, sla, args)
    return store.read("header", version)


MONTH_COLUMN = "mes_entrega_cls"
MANIFEST_SCHEMA = "mes string, run string"


class MonthStore:
    """Rows stored by delivery month; a run replaces only the months it holds.

    Each run writes its rows, partitioned by month, into a fresh folder
    ``runs/<run>``; a versioned manifest then maps every month to the run
    folder holding its current rows.  Committing the manifest is the
    switch: readers see either the old or the new months, never a mix, and
    nothing already stored is deleted.  The '' month is stored in Spark's
    default partition and read back as ''.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest = VersionedTable(spark, f"{self.path}/manifest")

    def write(self, df: DataFrame) -> None:
        import uuid

        run = uuid.uuid4().hex
        folder = f"{self.path}/runs/{run}"
        # Rows are dealt by month in portions of even size, so the number of files follows the data.
        df.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(folder)
        # The declared type keeps a month such as '05' as it was written.
        months = self.spark.read.schema(df.schema).parquet(folder).select(
            F.coalesce(F.col(MONTH_COLUMN).cast("string"), F.lit("")).alias("mes")
        ).distinct()
        prev = self.manifest.read(schema=MANIFEST_SCHEMA)
        current = prev.join(months, "mes", "left_anti").unionByName(months.withColumn("run", F.lit(run)))
        self.manifest.commit(current, self.manifest.next_version())

    def read(self, schema) -> DataFrame:
        entries = self.manifest.read(schema=MANIFEST_SCHEMA).collect()
        empty = self.spark.createDataFrame([], schema)
        by_run: dict[str, list[str]] = {}
        for e in entries:
            by_run.setdefault(e["run"], []).append(e["mes"])
        out = empty
        for run, months in by_run.items():
            folder = f"{self.path}/runs/{run}"
            part = self.spark.read.schema(schema).parquet(folder).withColumn(
                MONTH_COLUMN, F.coalesce(F.col(MONTH_COLUMN), F.lit(""))
            )
            out = out.unionByName(part.filter(F.col(MONTH_COLUMN).isin(months)))
        return out


def month_counts(stored: DataFrame) -> DataFrame:
    """Rows stored per delivery month."""
    return stored.groupBy(F.col(MONTH_COLUMN).alias("mes_entrega")).agg(F.count(F.lit(1)).alias("linhas")).orderBy(
        "mes_entrega"
    )


def stage_partitioned_write(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write classified stage rows by delivery month; returns rows per stored month."""
    path = path or work_dir(spark, "stage_by_month")
    rows = Context(spark, base).classified
    store = MonthStore(spark, path)
    store.write(rows)
    return month_counts(store.read(rows.schema))
