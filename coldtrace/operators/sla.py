"""Deadline statistics: days from delivery to registration per registration.

A registration is matched to the valid delivered stage rows of its
trimmed (order, logger) pair.  The stage side is first reduced to one row
per pair (earliest delivery and, among rows with that delivery, the least
normalized mode) by an aggregation keyed on the pair, so the join never
multiplies registrations and a hot order is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.dates import date_literal, year_month
from coldtrace.functions.text import utrim
from coldtrace.operators.rules import RuleTables

DEFAULT_DEADLINE_DAYS = 3
SLA_COLUMNS = [
    "order_item_id", "pedido", "logger", "cliente", "equipamento", "modal",
    "entrega", "mes_entrega", "inclusao", "dias_inclusao", "dentro_sla",
]


def delivered_by_key(stage_valid: DataFrame, rules: RuleTables) -> DataFrame:
    """Earliest delivery per trimmed pair with the least mode among its rows."""
    s = stage_valid.filter(F.col("entregue") & F.col("entrega").isNotNull()).select(
        utrim("pedido").alias("pedido"), utrim("logger").alias("logger"), "entrega", "modal"
    )
    s = rules.modal_normalized(s, F.col("modal"), "modal_norm")
    return s.groupBy("pedido", "logger").agg(F.min(F.struct("entrega", "modal_norm")).alias("_m")).select(
        "pedido", "logger", F.col("_m.entrega").alias("entrega"), F.col("_m.modal_norm").alias("modal")
    )


def sla_rows(
    registry: DataFrame,
    stage_valid: DataFrame,
    exclusions: DataFrame,
    rules: RuleTables,
    deadline_days: int = DEFAULT_DEADLINE_DAYS,
    sla_data_min: _dt.date | str | None = None,
) -> DataFrame:
    """One row per usable registration of a delivered logger with days to registration and the verdict."""
    reg = registry.filter(F.col("usable")).select("order_item_id", "pedido", "logger", "cliente", "inclusao")
    excl = exclusions.select(utrim("pedido").alias("pedido"))
    reg = reg.join(excl, "pedido", "left_anti")
    joined = reg.join(delivered_by_key(stage_valid, rules), ["pedido", "logger"], "inner")
    if sla_data_min is not None:
        joined = joined.filter(F.col("entrega").cast("date") >= date_literal(sla_data_min))
    joined = rules.equipment_by_prefix(joined, F.upper(F.col("logger")), "equipamento")
    dias = F.datediff(F.col("inclusao").cast("date"), F.col("entrega").cast("date"))
    return joined.select(
        "order_item_id", "pedido", "logger",
        F.coalesce(F.col("cliente"), F.lit("")).alias("cliente"),
        "equipamento", "modal", "entrega",
        year_month("entrega").alias("mes_entrega"),
        "inclusao",
        dias.cast("int").alias("dias_inclusao"),
        F.coalesce(dias <= F.lit(deadline_days), F.lit(False)).alias("dentro_sla"),
    )


def fold_outros(c: Column) -> Column:
    """Equipment label for panels: Outros counted as Syos, blank as 'Sem categoria'."""
    return F.when(c == F.lit("Outros"), F.lit("Syos")).when(c == F.lit(""), F.lit("Sem categoria")).otherwise(c)


def blank_label(c: Column) -> Column:
    """'' or NULL shown as 'Sem categoria'."""
    return F.when(F.coalesce(c, F.lit("")) == F.lit(""), F.lit("Sem categoria")).otherwise(c)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def by_equipment(sla: DataFrame) -> DataFrame:
    """Total, within and outside the deadline per folded equipment label."""
    g = sla.groupBy(fold_outros(F.col("equipamento")).alias("label")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("dentro_sla")).alias("dentro")
    )
    return g.select("label", "total", "dentro", (F.col("total") - F.col("dentro")).alias("fora")).orderBy("label")


def ares_by_month(sla: DataFrame) -> DataFrame:
    """Ares-family totals and on-time share per delivery month."""
    g = sla.filter(F.col("equipamento").isin("Ares", "Ares com sonda")).groupBy(
        blank_label(F.col("mes_entrega")).alias("mes_entrega")
    ).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("dentro_sla")).alias("dentro"))
    return g.select(
        "mes_entrega", "total", "dentro", (F.col("total") - F.col("dentro")).alias("fora"),
        pct(F.col("dentro"), F.col("total")).alias("pct_dentro"),
    ).orderBy("mes_entrega")


def monthly_trend(sla: DataFrame) -> DataFrame:
    """Per month and folded equipment: totals, on-time share, mean days, missing registrations."""
    g = sla.groupBy("mes_entrega", fold_outros(F.col("equipamento")).alias("equipamento")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("dentro_sla")).alias("dentro"),
        F.avg("dias_inclusao").alias("dias_medio"),
        F.count_if(F.col("inclusao").isNull()).alias("sem_inclusao"),
    )
    return g.select(
        "mes_entrega", "equipamento", "total", "dentro", pct(F.col("dentro"), F.col("total")).alias("pct_dentro"),
        "dias_medio", "sem_inclusao",
    ).orderBy("mes_entrega", "equipamento")


def by_client(sla: DataFrame) -> DataFrame:
    """Per customer: totals, on-time share and distinct orders."""
    pre = sla.groupBy("cliente", "pedido").agg(
        F.count(F.lit(1)).alias("_t"), F.count_if(F.col("dentro_sla")).alias("_d")
    )
    g = pre.groupBy(blank_label(F.col("cliente")).alias("cliente")).agg(
        F.sum("_t").cast("long").alias("total"), F.sum("_d").cast("long").alias("dentro"),
        F.count(F.lit(1)).alias("pedidos"),
    )
    return g.select(
        "cliente", "total", "dentro", (F.col("total") - F.col("dentro")).alias("fora"),
        pct(F.col("dentro"), F.col("total")).alias("pct_dentro"), "pedidos",
    ).orderBy(F.col("total").desc(), "cliente")


def days_quantiles(sla: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of days to registration per delivery month.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks, so no group is gathered in one place;
    with accuracy 10 000 the rank error is at most n / 10 000.
    """
    g = sla.filter(F.col("dias_inclusao").isNotNull()).groupBy("mes_entrega").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dias_inclusao", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "mes_entrega", "n",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    ).orderBy("mes_entrega")


def breach_causes(
    late: DataFrame, stage_valid: DataFrame, orders: DataFrame, items: DataFrame, devices: DataFrame, deadline_days: int = DEFAULT_DEADLINE_DAYS
) -> DataFrame:
    """Deadline rows outside the deadline with what came too late for it (``motivo``).

    The delivery's first notice in the feed, the order and the device can each
    appear only after the deadline.  The last of them to do so before the
    registration is the cause; without any, it is the registration itself.
    """
    delivered = stage_valid.where("entregue and entrega is not null")
    notice = delivered.groupBy(utrim("pedido").alias("pedido"), utrim("logger").alias("logger")).agg(F.min("loaded_at").alias("aviso"))
    created = lambda t, key, name: t.select(F.col("id").alias(key), F.col("created_at").alias(name))
    links = items.select(F.col("id").alias("order_item_id"), "fk_order", "fk_device")
    rows = late.select("order_item_id", "pedido", "logger", "entrega", "inclusao").join(notice, ["pedido", "logger"]).join(links, "order_item_id")
    rows = rows.join(created(orders, "fk_order", "pedido_criado"), "fk_order").join(created(devices, "fk_device", "dispositivo_criado"), "fk_device")
    causes = {"aviso": "aviso", "pedido": "pedido_criado", "dispositivo": "dispositivo_criado"}
    too_late = lambda c: (F.datediff(F.col(c).cast("date"), F.col("entrega").cast("date")) > deadline_days) & (F.col(c) <= F.col("inclusao"))
    hindrances = {name: F.when(too_late(c), F.col(c)) for name, c in causes.items()}
    last, reason = F.greatest(*hindrances.values()), F.when(F.col("inclusao").isNull(), "sem_inclusao")
    for name, at in hindrances.items():
        reason = reason.when(at == last, name)
    return rows.select("order_item_id", "pedido", "logger", "entrega", "inclusao", *causes.values(), reason.otherwise("registro").alias("motivo"))
