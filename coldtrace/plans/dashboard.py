"""Jobs behind the dashboard: deadline rows, records, filters, panels, header."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.dates import sao_paulo_stamp
from coldtrace.operators import dashboard as db
from coldtrace.operators import sla as sl
from coldtrace.plans.context import Context
from coldtrace.plans.pending import registry_only_from


def sla_rows_of(ctx: Context, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """Deadline rows over a context's tables (see ``sla_rows``)."""
    return sl.sla_rows(ctx.registry, ctx.stage_valid, ctx.t.sla_exclusions, ctx.rules, deadline_days, sla_data_min)


def sla_rows(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """One deadline row per usable registration of a delivered logger."""
    return sla_rows_of(Context(spark, base), deadline_days, sla_data_min)


def sla_by_equipment(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """Registrations within and outside the deadline per equipment type, Outros counted as Syos."""
    return sl.by_equipment(sla_rows(spark, base, deadline_days, sla_data_min))


def sla_ares_by_month(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """On-time share of Ares-family registrations per delivery month."""
    return sl.ares_by_month(sla_rows(spark, base, deadline_days, sla_data_min))


def sla_monthly_trend(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """Registrations, on-time share, mean days and missing registrations per month and equipment."""
    return sl.monthly_trend(sla_rows(spark, base, deadline_days, sla_data_min))


def sla_by_client(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """Deadline performance per customer, with distinct orders."""
    return sl.by_client(sla_rows(spark, base, deadline_days, sla_data_min))


def sla_days_quantiles(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """Approximate median, p90 and p99 of days to registration per delivery month."""
    return sl.days_quantiles(sla_rows(spark, base, deadline_days, sla_data_min))


def snapshot_stage(spark: SparkSession, base: str, data_min=None) -> DataFrame:
    """Dashboard stage records: twelve display texts per classified stage row, no NULL field; delivered rows first."""
    return db.delivered_first(db.stage_records(Context(spark, base).classified, data_min))


def snapshot_sla(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None) -> DataFrame:
    """Dashboard deadline records: the deadline rows as display texts with days and status."""
    return db.sla_records(sla_rows(spark, base, deadline_days, sla_data_min))


def filtered_stage(spark: SparkSession, base: str, data_min=None, **terms) -> DataFrame:
    """Stage records passing the dashboard filter; no term means no filter."""
    return db.filter_stage(db.stage_records(Context(spark, base).classified, data_min), **terms)


def filtered_sla(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None, **terms) -> DataFrame:
    """Deadline records passing the dashboard's date, mode, equipment and search filter."""
    return db.filter_sla(snapshot_sla(spark, base, deadline_days, sla_data_min), **terms)


def stage_search(spark: SparkSession, base: str, q: str | None = None, data_min=None) -> DataFrame:
    """Stage records whose order and logger text contains ``q``, ignoring case, taken literally."""
    return filtered_stage(spark, base, data_min, q=q)


def stage_panels(spark: SparkSession, base: str, data_min=None, **terms) -> DataFrame:
    """The five stage panels (pending by equipment, month, thermal class, state; in transit by equipment)."""
    return db.stage_panels(filtered_stage(spark, base, data_min, **terms))


def sla_panels(spark: SparkSession, base: str, deadline_days: int = sl.DEFAULT_DEADLINE_DAYS, sla_data_min=None, **terms) -> DataFrame:
    """Deadline panels: within/outside by equipment and the Ares-family on-time share per month."""
    return db.sla_panels(filtered_sla(spark, base, deadline_days, sla_data_min, **terms))


def count_of(df: DataFrame) -> Column:
    """The number of rows, as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


def header_of(
    ctx: Context,
    stage_records: Column,
    sla_records: Column,
    now: _dt.datetime | None = None,
    dsn: str = "",
    data_min=None,
    sla_data_min=None,
    deadline_days: int = sl.DEFAULT_DEADLINE_DAYS,
) -> DataFrame:
    """The one-row snapshot header, given how many stage and deadline records the snapshot has."""
    now = now or _dt.datetime.now(_dt.timezone.utc)

    def text(d) -> str:
        if d is None:
            return ""
        return d.isoformat() if isinstance(d, (_dt.date, _dt.datetime)) else str(d)

    return ctx.spark.range(1).select(
        F.lit(sao_paulo_stamp(now)).alias("generated_at"),
        F.lit(text(data_min)[:10]).alias("data_min"),
        F.lit(text(sla_data_min)[:10]).alias("sla_data_min"),
        F.lit(int(deadline_days)).cast("int").alias("sla_prazo_dias"),
        F.lit(dsn).alias("dsn"),
        count_of(ctx.t.sla_exclusions).alias("pedidos_excluidos_sla"),
        count_of(registry_only_from(ctx)).alias("only_order"),
        stage_records.cast("long").alias("stage_records"),
        sla_records.cast("long").alias("sla_records"),
    )


def snapshot_header(
    spark: SparkSession,
    base: str,
    now: _dt.datetime | None = None,
    dsn: str = "",
    data_min=None,
    sla_data_min=None,
    deadline_days: int = sl.DEFAULT_DEADLINE_DAYS,
) -> DataFrame:
    """The snapshot header row: run stamp, scope parameters, exclusion count and record counts."""
    ctx = Context(spark, base)
    stage = db.stage_records(ctx.classified, data_min)
    sla = db.sla_records(sla_rows_of(ctx, deadline_days, sla_data_min))
    return header_of(ctx, count_of(stage), count_of(sla), now, dsn, data_min, sla_data_min, deadline_days)
