"""Streaming and incremental jobs as runnable entry points.

Each function drains the feed available under ``base`` into state kept in
``root`` (by default a fresh folder under the session's shared
checkpoint folder) and returns the resulting table.  Running it again on
the same ``root`` resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.plans.context import Context
from coldtrace.session import work_dir
from coldtrace.streaming import feed as fd
from coldtrace.streaming.incremental import REGISTRY, CurrentRows, PendingStatus, RegistryUpsert, run_incremental

QUARANTINE_COLUMNS = [
    "pedido", "logger", "uf", "embalagem", "faixa_termica", "equipamento", "modal", "tipo_termico", "entregue",
    "coleta", "entrega", "mes_entrega", "loaded_at", "reason",
]


def stage_stream_quarantine(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate the feed as a stream; returns the quarantine of rejected rows."""
    root = root or work_dir(spark, "stage_stream_quarantine")
    _, quarantine = fd.run_quarantine(spark, fd.read_feed_stream(spark, base), root)
    return spark.read.parquet(quarantine).select(*QUARANTINE_COLUMNS)


def stage_stream_pending_by_equipment(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Pending and in-transit counts per equipment, kept current from the feed stream."""
    root = root or work_dir(spark, "stage_stream_pending_by_equipment")
    ctx = Context(spark, base)
    table = fd.run_complete_to_versions(fd.pending_counts_stream(ctx, fd.read_feed_stream(spark, base)), root)
    return table.read(schema="equipamento string, pendentes long, transito long")


def stage_stream_deliveries_by_month(
    spark: SparkSession, base: str, root: str | None = None, lateness_days: int = fd.DEFAULT_LATENESS_DAYS
) -> DataFrame:
    """Deliveries and pending rows per delivery month and equipment from the feed stream."""
    root = root or work_dir(spark, "stage_stream_deliveries_by_month")
    ctx = Context(spark, base)
    stream = fd.deliveries_by_month_stream(ctx, fd.read_feed_stream(spark, base), lateness_days)
    table = fd.run_update_merge(
        stream, root, ["mes", "equipamento"], "mes string, equipamento string, entregas long, pendentes long"
    )
    return table.read(schema="mes string, equipamento string, entregas long, pendentes long")


def stage_current_upsert(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Latest feed row per trimmed key, maintained batch by batch from the feed stream."""
    root = root or work_dir(spark, "stage_current_upsert")
    current = CurrentRows(spark, root)
    run_incremental(spark, base, ("stage_rows",), current.apply, root, max_files)
    return current.read()


def pending_incremental_refresh(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-logger status kept current as feed rows and registrations arrive; reads only new files."""
    root = root or work_dir(spark, "pending_incremental_refresh")
    status = PendingStatus(spark, root)
    run_incremental(spark, base, ("stage_rows", *REGISTRY), status.apply, root, max_files)
    return status.read()


def registry_incremental_upsert(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Merge new and changed rows of the registry tables by id into the flat registration table."""
    root = root or work_dir(spark, "registry_incremental_upsert")
    registry = RegistryUpsert(spark, root)
    run_incremental(spark, base, REGISTRY, registry.apply, root, max_files)
    return registry.read()
