"""Jobs over reconciled stage rows: status, classification and pending reports.

Every function takes a Spark session and the folder holding the base
tables, and returns a lazy DataFrame; nothing runs until a sink acts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import reconcile as rc
from coldtrace.operators import reports as rp
from coldtrace.plans.context import Context
from coldtrace.session import materialize, work_dir
from coldtrace.sources.registry import JdbcSource, registry_tables
from coldtrace.sources.tables import STAGE_COLUMNS, STAGE_FIELDS, schema_of


def stage_ingest_validate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed and store it; returns every row with ``valid`` and ``reason``.

    The judged rows are written once, partitioned by ``valid``: the
    ``valid=true`` folder is the stage table the other jobs read and
    ``valid=false`` is the quarantine, each row landing in exactly one.
    """
    out_dir = out_dir or work_dir(spark, "stage_ingest")
    judged = rc.validate_stage(Context(spark, base).t.stage_rows)
    judged.write.partitionBy("valid").parquet(f"{out_dir}/feed")
    stored = spark.read.schema(judged.schema).parquet(f"{out_dir}/feed")
    return stored.select(*judged.columns)


def stored_stage_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid stage table written by ``stage_ingest_validate``."""
    return spark.read.schema(schema_of("stage_rows")).parquet(f"{out_dir}/feed/valid=true").select(*STAGE_FIELDS)


def stored_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected rows with their reason, written by ``stage_ingest_validate``."""
    return spark.read.schema(STAGE_COLUMNS + ", reason string").parquet(f"{out_dir}/feed/valid=false")


def registry_extract(
    spark: SparkSession, base: str, out_dir: str | None = None, jdbc: JdbcSource | None = None
) -> DataFrame:
    """One flat row per registration whose order and device exist, written as a table.

    The registry is read from ``base`` or, when ``jdbc`` is given, from the
    database in parallel id ranges.
    """
    out_dir = out_dir or work_dir(spark, "registry_flat")
    reg = registry_tables(spark, base, jdbc)
    flat = rc.registry_extract(reg["reg_orders"], reg["reg_order_items"], reg["reg_devices"])
    flat.write.parquet(f"{out_dir}/flat")
    return spark.read.schema(flat.schema).parquet(f"{out_dir}/flat")


def registered_orders(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed codes of registry orders holding at least one device with a usable serial."""
    return Context(spark, base).registered_orders


def stage_status_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Valid stage rows labelled in transit, registered or pending against the registry."""
    return Context(spark, base).reconciled


def classified_stage(spark: SparkSession, base: str) -> DataFrame:
    """Reconciled stage rows with equipment, thermal class, mode and months filled in."""
    return Context(spark, base).classified


def _pending_rows(spark: SparkSession, base: str, equipment: str) -> DataFrame:
    """Pending rows for summaries, which do not show the per-order count."""
    return rp.pending_rows(Context(spark, base).classified, equipment)


def pending_detail(spark: SparkSession, base: str, equipment: str = "Syos") -> DataFrame:
    """Report detail of pending loggers of one equipment type with each order's pending count."""
    return rp.pending_detail(Context(spark, base).classified, equipment)


def pending_prefix_detail(spark: SparkSession, base: str, equipment: str = "Outros") -> DataFrame:
    """Pending detail with the two-character serial prefix, as the Outros report needs."""
    return rp.with_prefix(rp.pending_detail(Context(spark, base).classified, equipment))


def zero_registered_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders with pending Syos loggers and no usable registration at all."""
    ctx = Context(spark, base)
    return rp.zero_registered_orders(rp.pending_rows(ctx.classified, "Syos"), ctx.registered_orders)


def zero_registered_detail(spark: SparkSession, base: str) -> DataFrame:
    """Pending Syos rows of orders with nothing registered, with key and flag columns."""
    ctx = Context(spark, base)
    return rp.zero_registered_detail(ctx.classified, ctx.registered_orders)


def zero_registered_by_uf(spark: SparkSession, base: str) -> DataFrame:
    """Orders and loggers per state among pending Syos rows of zero-registered orders."""
    ctx = Context(spark, base)
    return rp.group_counts(rp.pending_rows(ctx.classified, "Syos", without_orders=ctx.registered_orders), "uf")


def cutoff_split(
    spark: SparkSession, base: str, equipment: str = "Syos", cutoff: _dt.datetime = rp.DEFAULT_CUTOFF
) -> DataFrame:
    """Pending detail with each row's side of the delivery cutoff (before, from, without delivery)."""
    return rp.cutoff_split(pending_detail(spark, base, equipment), cutoff)


def cutoff_summary(
    spark: SparkSession, base: str, equipment: str = "Syos", cutoff: _dt.datetime = rp.DEFAULT_CUTOFF
) -> DataFrame:
    """Orders and loggers before the cutoff, from it, without delivery and in total; four rows."""
    return rp.cutoff_summary(rp.cutoff_split(_pending_rows(spark, base, equipment), cutoff), cutoff)


def order_summary(spark: SparkSession, base: str, equipment: str = "Syos") -> DataFrame:
    """Per-order summary of pending loggers: count, state, modes, packaging, classes, dates, loggers."""
    return rp.order_summary(materialize(_pending_rows(spark, base, equipment)))


def order_summary_text_dates(spark: SparkSession, base: str, equipment: str = "Syos") -> DataFrame:
    """The per-order summary with dates compared as dd/MM/yyyy text."""
    return rp.order_summary(materialize(_pending_rows(spark, base, equipment)), text_dates=True)


def order_summary_by_cutoff(
    spark: SparkSession, base: str, equipment: str = "Syos", cutoff: _dt.datetime = rp.DEFAULT_CUTOFF
) -> DataFrame:
    """Per-order summaries computed separately before and from the cutoff."""
    return rp.order_summary_by_cutoff(rp.cutoff_split(materialize(_pending_rows(spark, base, equipment)), cutoff))


def pending_breakdowns(spark: SparkSession, base: str, equipment: str = "Syos") -> DataFrame:
    """Distinct orders and logger rows by state, mode, delivery month and thermal class."""
    return rp.breakdowns(_pending_rows(spark, base, equipment))


def pending_prefix_breakdown(spark: SparkSession, base: str, equipment: str = "Outros") -> DataFrame:
    """Distinct orders and logger rows of pending Outros loggers by serial prefix."""
    return rp.group_counts(rp.with_prefix(_pending_rows(spark, base, equipment)), "prefixo_logger")


def current_pending_detail(spark: SparkSession, base: str, equipment: str = "Syos") -> DataFrame:
    """Pending detail over the current state: one latest row per trimmed key."""
    return rp.pending_detail(Context(spark, base).current_classified, equipment)


def registry_only_items(spark: SparkSession, base: str) -> DataFrame:
    """Usable registrations whose trimmed pair never appears in the valid feed."""
    ctx = Context(spark, base)
    return registry_only_from(ctx)


def registry_only_from(ctx: Context) -> DataFrame:
    """Usable registrations whose trimmed pair never appears in the valid feed (context form)."""
    seen = ctx.stage_valid.select(*[c.alias(n) for c, n in zip(rc.stage_key(), ("pedido", "logger"))]).distinct()
    usable = ctx.registry.filter(F.col("usable")).select("order_item_id", "pedido", "logger", "inclusao")
    return usable.join(seen, ["pedido", "logger"], "left_anti").select("order_item_id", "pedido", "logger", "inclusao")
