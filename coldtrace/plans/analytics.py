"""Estimates, order-link components, forecasting models and run totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.text import utrim
from coldtrace.operators import reconcile as rc
from coldtrace.operators.graph import order_components
from coldtrace.operators.sla import DEFAULT_DEADLINE_DAYS
from coldtrace.plans.context import Context
from coldtrace.plans.dashboard import sla_rows_of
from coldtrace.plans.pending import registry_only_from
from coldtrace.session import materialize


def approx_distinct_pending_orders(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Distinct pending orders and loggers per state from HyperLogLog++ sketches.

    Sketches merge across tasks, so the cost is one pass and one small
    shuffle whatever the number of distinct values; ``rsd`` 0.01 keeps the
    relative error well inside 5%.
    """
    pending = Context(spark, base).classified.filter(F.col("status") == rc.STATUS_PENDING)
    g = pending.groupBy(F.coalesce(F.col("uf"), F.lit("")).alias("uf")).agg(
        F.approx_count_distinct(utrim("pedido"), rsd).cast("double").alias("pedidos_est"),
        F.approx_count_distinct(utrim("logger"), rsd).cast("double").alias("loggers_est"),
        F.count(F.lit(1)).alias("linhas"),
    )
    return g.orderBy(F.col("linhas").desc(), "uf")


def approx_pending_heavy_orders(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Orders holding at least ``min_share`` of all pending loggers.

    Per-order counts come from one grouped count whose partial aggregation
    bounds the shuffle to (orders x tasks) rows even when one order holds a
    large share; the counts (one row per order) are written once and the
    total is read from them.  The counts are exact, which is inside every
    error bound an estimate allows.
    """
    pending = Context(spark, base).classified.filter(F.col("status") == rc.STATUS_PENDING)
    counts = materialize(pending.groupBy(utrim("pedido").alias("pedido")).agg(F.count(F.lit(1)).alias("_n")), "order_counts")
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= F.lit(min_share) * total).select(
        "pedido", F.col("_n").cast("double").alias("loggers_est"),
        (F.col("_n") / total).cast("double").alias("share_est"),
    ).orderBy(F.col("loggers_est").desc(), "pedido")


def device_reuse_chains(spark: SparkSession, base: str) -> DataFrame:
    """Groups of open orders linked by shared loggers, directly or through chains."""
    open_rows = Context(spark, base).reconciled.filter(F.col("status").isin(rc.STATUS_PENDING, rc.STATUS_TRANSIT))
    edges = open_rows.select(utrim("pedido").alias("pedido"), utrim("logger").alias("logger"))
    return order_components(edges).orderBy("componente", "pedido")


def scalar(df: DataFrame):
    """Row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def report_totals(spark: SparkSession, base: str, deadline_days: int = DEFAULT_DEADLINE_DAYS) -> DataFrame:
    """One row of run totals.

    Rejected rows and every stage count come from one pass: all feed rows
    are reconciled with their validity flag and the counts look at valid
    rows only.  Deadline rows and registry-only rows are scalar subqueries
    with plans of their own.
    """
    ctx = Context(spark, base)
    judged = rc.validate_stage(ctx.t.stage_rows)
    cl = rc.reconcile_status(judged, ctx.keys)
    ok = F.col("valid")
    st = F.col("status")
    pending = ok & (st == rc.STATUS_PENDING)
    main = cl.agg(
        F.count_if(~ok).alias("linhas_invalidas"),
        F.count_if(ok).alias("linhas_stage"),
        F.count_if(ok & F.col("entregue")).alias("linhas_entregues"),
        F.count_if(ok & ~F.col("entregue")).alias("linhas_transito"),
        F.count_if(pending).alias("linhas_pendentes"),
        F.count_if(ok & (st == rc.STATUS_REGISTERED)).alias("linhas_inseridas"),
        F.countDistinct(F.when(pending, F.col("pedido"))).alias("pedidos_pendentes"),
        F.countDistinct(F.when(pending, F.col("logger"))).alias("loggers_pendentes"),
    )
    return main.select(
        "linhas_invalidas", "linhas_stage", "linhas_entregues", "linhas_transito", "linhas_pendentes",
        "linhas_inseridas",
        scalar(sla_rows_of(ctx, deadline_days)).alias("linhas_sla"),
        scalar(registry_only_from(ctx)).alias("so_registro"),
        "pedidos_pendentes", "loggers_pendentes",
    )


def _key_uf(ctx: Context) -> DataFrame:
    """State of each delivered trimmed (order, logger): the one of its earliest delivery."""
    s = ctx.stage_valid.filter(F.col("entregue") & F.col("entrega").isNotNull())
    return s.groupBy(utrim("pedido").alias("pedido"), utrim("logger").alias("logger")).agg(
        F.min(F.struct("entrega", F.coalesce(F.col("uf"), F.lit("")).alias("uf"))).alias("_m")
    ).select("pedido", "logger", F.col("_m.uf").alias("uf"))


def _training_rows(ctx: Context, deadline_days: int) -> DataFrame:
    sla = sla_rows_of(ctx, deadline_days)
    return sla.join(_key_uf(ctx), ["pedido", "logger"], "left").select(
        "order_item_id", "pedido", "logger", "equipamento",
        F.coalesce(F.col("uf"), F.lit("")).alias("uf"), "modal", "cliente",
        F.substring("mes_entrega", 6, 2).alias("mes"),
        F.col("dias_inclusao").alias("dias"),
        (~F.col("dentro_sla")).alias("fora"),
    )


def _pending_rows(ctx: Context) -> DataFrame:
    """Delivered loggers still waiting for registration, with model features."""
    pending = ctx.classified.filter((F.col("status") == rc.STATUS_PENDING) & F.col("entrega").isNotNull())
    client = ctx.t.reg_orders.groupBy(utrim("order_code").alias("_k")).agg(
        F.min_by(F.struct(F.col("cliente").alias("c")), F.col("id")).alias("_c")
    ).select("_k", F.coalesce(F.col("_c.c"), F.lit("")).alias("cliente"))
    rows = pending.withColumn("_k", utrim("pedido")).join(client, "_k", "left")
    return rows.select(
        "pedido", "logger",
        F.col("equipamento_cls").alias("equipamento"),
        F.coalesce(F.col("uf"), F.lit("")).alias("uf"),
        F.col("modal_norm").alias("modal"),
        F.coalesce(F.col("cliente"), F.lit("")).alias("cliente"),
        F.col("mes_entrega_cls").alias("mes_entrega"),
        F.substring(F.col("entrega").cast("string"), 6, 2).alias("mes"),
    )


def registration_delay_model(spark: SparkSession, base: str, deadline_days: int = DEFAULT_DEADLINE_DAYS) -> DataFrame:
    """Forecast days to registration for pending loggers from past registrations."""
    from coldtrace.operators.models import delay_model

    ctx = Context(spark, base)
    return delay_model(_training_rows(ctx, deadline_days), _pending_rows(ctx)).drop("mes")


def sla_breach_classifier(spark: SparkSession, base: str, deadline_days: int = DEFAULT_DEADLINE_DAYS) -> DataFrame:
    """Probability that each pending delivered logger misses the registration deadline."""
    from coldtrace.operators.models import breach_classifier

    ctx = Context(spark, base)
    return breach_classifier(_training_rows(ctx, deadline_days), _pending_rows(ctx)).drop("mes")
