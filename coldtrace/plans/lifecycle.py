"""Jobs on the history of loggers: status over time, backlog flow, trips, routes and registration speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import lifecycle as lc
from coldtrace.operators.reconcile import STATUS_PENDING
from coldtrace.plans.context import Context
from coldtrace.plans.dashboard import sla_rows_of
from coldtrace.plans.pages import saved_page_extract
from coldtrace.plans.pending import registry_only_from
from coldtrace.session import work_dir


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def logger_status_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the status history of every logger in an order, so that any past day can be read back."""
    ctx = Context(spark, base)
    return _written(lc.status_history(ctx.stage_valid, ctx.registry), path or work_dir(spark, "status_history"))


def backlog_flow_daily(spark: SparkSession, base: str) -> DataFrame:
    """Loggers entering and leaving the registration backlog per day and equipment type."""
    ctx = Context(spark, base)
    stays = lc.status_history(ctx.stage_valid, ctx.registry).where(F.col("status") == STATUS_PENDING)
    return lc.backlog_flow(ctx.rules.equipment_by_prefix(stays, F.upper("logger"), "equipamento"))


def logger_trips(spark: SparkSession, base: str) -> DataFrame:
    """Each logger's trips in order; overlapping ones point to missed delivery scans."""
    return lc.trips(Context(spark, base).current)


def misfiled_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Pending loggers that may be registered under another order or in other letter case."""
    ctx = Context(spark, base)
    return lc.misfiled(ctx.current_reconciled.where(F.col("status") == STATUS_PENDING), registry_only_from(ctx))


def order_completion(spark: SparkSession, base: str) -> DataFrame:
    """How much of each order's deliveries is registered, per delivery week."""
    return lc.completion_by_week(Context(spark, base).current_reconciled)


def registration_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How fast delivered loggers get registered, per delivery month."""
    ctx = Context(spark, base)
    return lc.cohorts(ctx.current, ctx.registry, ctx.t.sla_exclusions)


def registration_lag_by_operator(spark: SparkSession, base: str) -> DataFrame:
    """Deadline performance of each registering user."""
    ctx = Context(spark, base)
    return lc.lag_by_operator(sla_rows_of(ctx), ctx.t.reg_item_users)


def transit_time_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Hours from pickup to delivery per destination state and transport mode."""
    ctx = Context(spark, base)
    delivered = ctx.current.where("entregue").select("uf", F.col("modal").alias("typed"), "coleta", "entrega")
    return lc.transit_times(ctx.rules.modal_normalized(delivered, F.col("typed"), "modal"))


def saved_page_history_load(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the records of all valid saved pages as one typed history table."""
    history = lc.page_history(saved_page_extract(spark, base), Context(spark, base).t.saved_pages)
    return _written(history, path or work_dir(spark, "page_history"))
