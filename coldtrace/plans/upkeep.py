"""Jobs for the order registry's upkeep: imports, duplicates, users, and why registrations were late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import lifecycle as lc
from coldtrace.operators import sla, upkeep
from coldtrace.operators.reconcile import STATUS_PENDING
from coldtrace.plans.context import Context
from coldtrace.plans.dashboard import sla_rows_of
from coldtrace.session import work_dir


def registration_import(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Turn pending loggers into registrations to import, and set aside those that cannot be registered.

    One write makes both tables: ``tabela=importar`` and ``tabela=recusar`` under
    ``path``, the second with the reason ``motivo``.  Returns the rows of both.
    """
    ctx, path = Context(spark, base), path or work_dir(spark, "registration_import")
    rows = upkeep.import_rows(ctx.current_reconciled.where(F.col("status") == STATUS_PENDING), ctx.t.reg_orders, ctx.t.reg_devices)
    table = F.when(F.col("motivo").isNull(), "importar").otherwise("recusar")
    rows.withColumn("tabela", table).write.partitionBy("tabela").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def registry_merge_duplicates(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge orders and devices stored twice, so that each logger is registered once per order.

    Writes the merged registry under ``path`` with the base tables' names and
    columns.  Returns every registration with its new references and the
    registration that remains in its place.
    """
    t, path = Context(spark, base).t, path or work_dir(spark, "merged_registry")
    orders, devices = upkeep.replaced_ids(t.reg_orders, "order_code"), upkeep.replaced_ids(t.reg_devices, "serial_number")
    t.reg_orders.join(orders, "id", "left_anti").write.parquet(f"{path}/reg_orders.parquet")
    t.reg_devices.join(devices, "id", "left_anti").write.parquet(f"{path}/reg_devices.parquet")
    merged = upkeep.merged_items(t.reg_order_items, orders, devices)
    merged.write.parquet(f"{path}/merged_items.parquet")
    merged = spark.read.schema(merged.schema).parquet(f"{path}/merged_items.parquet")
    merged.where("id = item_mantido").drop("item_mantido").write.parquet(f"{path}/reg_order_items.parquet")
    return merged.select("id", "fk_order", "fk_device", "item_mantido")


def operator_sessions(spark: SparkSession, base: str) -> DataFrame:
    """When each registering user worked, and how much was registered."""
    t = Context(spark, base).t
    return upkeep.work_sessions(t.reg_order_items, t.reg_item_users)


def sla_breach_causes(spark: SparkSession, base: str, deadline_days: int = sla.DEFAULT_DEADLINE_DAYS) -> DataFrame:
    """What held up each registration that missed the deadline."""
    ctx = Context(spark, base)
    late = sla_rows_of(ctx, deadline_days).where(~F.col("dentro_sla"))
    return sla.breach_causes(late, ctx.stage_valid, ctx.t.reg_orders, ctx.t.reg_order_items, ctx.t.reg_devices, deadline_days)


def device_fleet_status(spark: SparkSession, base: str) -> DataFrame:
    """Where each registry device was last sent, and for how long nothing was heard of it."""
    ctx = Context(spark, base)
    now = ctx.stage_valid.agg(F.max("loaded_at")).scalar()
    return lc.fleet_status(ctx.t.reg_devices, ctx.current_reconciled, now)
