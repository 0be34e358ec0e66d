"""Jobs that watch feed and registry quality, plus current-state rollups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.dates import br_date, br_datetime, iso_date, year_month
from coldtrace.functions.text import non_blank, utrim
from coldtrace.operators import quality as q
from coldtrace.plans.context import Context


def stage_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values of every feed column."""
    return q.quality_profile(Context(spark, base).t.stage_rows)


def stage_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows delivered more than once with identical values, with their copy count."""
    return q.duplicate_rows(Context(spark, base).t.stage_rows)


def stage_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed (order, logger) keys reported with different values, with load times."""
    return q.key_conflicts(Context(spark, base).stage_valid)


def registry_dangling_items(spark: SparkSession, base: str) -> DataFrame:
    """Registrations whose order or device link is missing or broken."""
    t = Context(spark, base).t
    return q.dangling_items(t.reg_orders, t.reg_order_items, t.reg_devices)


def device_serial_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Serials held by several registry devices, with the devices and their items."""
    t = Context(spark, base).t
    return q.serial_conflicts(t.reg_devices, t.reg_order_items)


def order_code_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Order codes stored under several registry ids, with their items and customers."""
    t = Context(spark, base).t
    return q.order_code_conflicts(t.reg_orders, t.reg_order_items)


def unknown_stage_serials(spark: SparkSession, base: str) -> DataFrame:
    """Feed loggers matching no device serial in the registry."""
    ctx = Context(spark, base)
    return q.unknown_serials(ctx.stage_valid, ctx.t.reg_devices)


def late_stage_rows(spark: SparkSession, base: str, limite_dias: int = 7) -> DataFrame:
    """Feed rows that arrived more than ``limite_dias`` days after delivery (or pickup)."""
    return q.late_rows(Context(spark, base).stage_valid, limite_dias)


def pending_backlog_by_delivery_day(spark: SparkSession, base: str) -> DataFrame:
    """Pending deliveries per day and equipment with the running backlog."""
    return q.backlog_by_delivery_day(Context(spark, base).classified)


def pending_orders_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Pending loggers and orders per registry customer; unknown orders apart."""
    ctx = Context(spark, base)
    return q.pending_by_client(ctx.classified, ctx.t.reg_orders)


def in_transit_overdue(
    spark: SparkSession, base: str, asof: _dt.datetime | None = None, limite_dias: int = 10
) -> DataFrame:
    """Keys whose latest row is still in transit long after pickup.

    Without an explicit ``asof`` the as-of instant is the latest load
    time seen in the feed (one value, read first), so the answer depends
    only on the data.
    """
    ctx = Context(spark, base)
    if asof is None:
        asof = ctx.t.stage_rows.agg(F.max("loaded_at")).first()[0]
    if asof is None:
        return q.in_transit_overdue(ctx.current.limit(0), F.lit(None).cast("timestamp_ntz"), limite_dias)
    return q.in_transit_overdue(ctx.current, q.asof_literal(asof), limite_dias)


def order_status_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One status line per order over the current state, with the registered share."""
    return q.order_status_rollup(Context(spark, base).current_reconciled)


def daily_registration_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Items, orders, devices and repeated registrations per registration day."""
    return q.registration_throughput(Context(spark, base).t.reg_order_items)


def modal_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Every stored mode spelling with its normalized value and row count."""
    ctx = Context(spark, base)
    per = ctx.stage_valid.groupBy("modal").agg(F.count(F.lit(1)).alias("linhas"))
    out = ctx.rules.modal_normalized(per, F.col("modal"), "modal_norm", known="conhecido")
    return out.select("modal", "modal_norm", "conhecido", "linhas").orderBy(F.col("linhas").desc(), "modal")


def thermal_classification(spark: SparkSession, base: str) -> DataFrame:
    """Thermal class per temperature-range spelling, stored against rule table."""
    ctx = Context(spark, base)
    per = ctx.stage_valid.groupBy("faixa_termica", "tipo_termico").agg(F.count(F.lit(1)).alias("linhas"))
    out = ctx.rules.thermal_by_range(per, F.col("faixa_termica"), "_regra")
    regra = F.coalesce(F.col("_regra"), F.lit(""))
    cls = F.when(non_blank("tipo_termico"), F.col("tipo_termico")).otherwise(regra)
    divergent = non_blank("tipo_termico") & (regra != F.lit("")) & (F.col("tipo_termico") != regra)
    return out.select(
        "faixa_termica", "tipo_termico", regra.alias("tipo_regra"), cls.alias("tipo_termico_cls"),
        divergent.alias("divergente"), "linhas",
    ).orderBy(F.col("linhas").desc(), "faixa_termica", "tipo_termico")


def equipment_classification(spark: SparkSession, base: str) -> DataFrame:
    """Equipment by serial prefix against the stored equipment type, per pair."""
    ctx = Context(spark, base)
    per = ctx.stage_valid.groupBy("equipamento", utrim("logger").alias("_l")).agg(F.count(F.lit(1)).alias("_n"))
    per = ctx.rules.equipment_by_prefix(per, F.upper(F.col("_l")), "por_prefixo")
    cls = F.when(non_blank("equipamento"), F.col("equipamento")).otherwise(F.col("por_prefixo"))
    divergent = non_blank("equipamento") & (F.col("equipamento") != F.col("por_prefixo"))
    g = per.groupBy("equipamento", "por_prefixo").agg(
        F.sum("_n").cast("long").alias("linhas"), F.count(F.lit(1)).alias("loggers")
    )
    return g.select(
        "equipamento", "por_prefixo", cls.alias("equipamento_cls"), divergent.alias("divergente"), "linhas", "loggers"
    ).orderBy(F.col("linhas").desc(), "equipamento", "por_prefixo")


def date_text_formats(spark: SparkSession, base: str) -> DataFrame:
    """Every valid row's pickup and delivery as the display texts reports use."""
    rows = Context(spark, base).stage_valid
    out = [F.col("pedido"), F.col("logger")]
    for c in ("coleta", "entrega"):
        for suffix, fn in (("iso", iso_date), ("br", br_date), ("br_hora", br_datetime), ("mes", year_month)):
            out.append(F.coalesce(fn(c), F.lit("")).alias(f"{c}_{suffix}"))
    return rows.select(*out)


def pending_aging(spark: SparkSession, base: str, asof: _dt.datetime | None = None) -> DataFrame:
    """Pending delivered loggers per equipment by days waiting, at ``asof``.

    Without ``asof`` the as-of instant is the latest load time in the
    feed, so the report reflects the data rather than the clock.
    """
    ctx = Context(spark, base)
    if asof is None:
        asof = ctx.t.stage_rows.agg(F.max("loaded_at")).first()[0]
    ref = q.asof_literal(asof) if asof is not None else F.lit(None).cast("timestamp_ntz")
    return q.pending_aging(ctx.classified, ref)
