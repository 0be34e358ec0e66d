"""Upkeep of the order registry: merging what it holds twice, preparing missing registrations, and who works on it when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.text import non_blank, utrim
from coldtrace.session import materialize

CANCELLED = "cancelado"
SLOT = "INTERVAL 30 MINUTES"


def newest_ids(table: DataFrame, name: str) -> DataFrame:
    """The id that stands for each trimmed, non-blank ``name``: a row created later replaces the older ones.

    The result is stored, so that joins with it can split a hot name.
    """
    named = table.where(non_blank(name)).groupBy(utrim(name).alias("name")).agg(F.max(F.struct("created_at", "id")).alias("newest"))
    return materialize(named.select("name", F.col("newest.id").alias("kept")), "newest_ids")


def replaced_ids(table: DataFrame, name: str) -> DataFrame:
    """``id`` of every row that a newer one of the same name replaces, and the id ``kept``."""
    rows = table.where(non_blank(name)).select("id", utrim(name).alias("name"))
    return materialize(rows.join(newest_ids(table, name), "name").where("id <> kept").select("id", "kept").distinct(), "replaced_ids")


def import_rows(pending: DataFrame, orders: DataFrame, devices: DataFrame) -> DataFrame:
    """Pending loggers with the registry ids that a registration needs, or the reason ``motivo`` why it cannot be made."""
    order, device = newest_ids(orders, "order_code").toDF("pedido", "fk_order"), newest_ids(devices, "serial_number").toDF("logger", "fk_device")
    found = pending.select("pedido", "logger").join(order, "pedido", "left").join(device, "logger", "left")
    no_order, no_device = F.col("fk_order").isNull(), F.col("fk_device").isNull()
    reason = F.when(no_order & no_device, "sem_ambos").when(no_order, "sem_pedido").when(no_device, "sem_dispositivo")
    return found.select("pedido", "logger", "fk_order", "fk_device", reason.alias("motivo"))


def merged_items(items: DataFrame, orders: DataFrame, devices: DataFrame) -> DataFrame:
    """Registrations that point to the remaining orders and devices, with the one that stays of each set of repeats.

    ``orders`` and ``devices`` are the replaced ids of each (``replaced_ids``).  A
    registration without an order or device repeats nothing.
    """
    moved = items
    for key, replaced in (("fk_order", orders), ("fk_device", devices)):
        moved = moved.join(replaced.toDF(key, "kept"), key, "left").withColumn(key, F.coalesce("kept", key)).drop("kept")
    moved = materialize(moved.select(items.columns), "moved_items")
    cancelled = F.coalesce(F.col("item_status") == CANCELLED, F.lit(False))
    best = F.min(F.struct(cancelled, F.col("created_at").isNull(), F.col("created_at"), F.col("id").alias("id")))
    pair = ["fk_order", "fk_device"]
    stays = materialize(moved.dropna(subset=pair).groupBy(*pair).agg(best.alias("best")).select(*pair, F.col("best.id").alias("stays")), "kept_items")
    return moved.join(stays, pair, "left").select(*items.columns, F.coalesce("stays", "id").alias("item_mantido"))


def user_name(column: str = "usuario") -> Column:
    """A registering user's name without padding and letter case; NULL if blank."""
    return F.when(non_blank(column), F.lower(utrim(column)))


def work_sessions(items: DataFrame, users: DataFrame) -> DataFrame:
    """Working sessions of each user: registrations at most half an hour apart.

    What a user registers within one half-hour of the clock always belongs together,
    so rows are first reduced to these half-hours.  Only they are put in order, and
    their number depends on the time covered, not on how much a user registers.
    """
    user = users.groupBy(F.col("item_id").alias("id")).agg(F.min(user_name()).alias("operador")).where("operador is not null")
    start = F.window("created_at", "30 minutes")["start"].alias("slot")
    work = items.where("created_at is not null").join(user, "id").groupBy("operador", start, "fk_order")
    work = materialize(work.agg(F.count("*").alias("itens"), F.min("created_at").alias("inicio"), F.max("created_at").alias("fim")), "half_hours")
    slots = work.groupBy("operador", "slot").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"))
    in_time = Window.partitionBy("operador").orderBy("slot")
    begins = F.coalesce(F.col("inicio") > F.lag("fim").over(in_time) + F.expr(SLOT), F.lit(True))
    numbered = slots.withColumn("begins", begins).select("operador", "slot", F.count_if("begins").over(in_time).alias("session"))
    per_order = work.join(numbered, ["operador", "slot"]).groupBy("operador", "session", "fk_order").agg(F.sum("itens").alias("itens"), F.min("inicio").alias("inicio"), F.max("fim").alias("fim"))
    return per_order.groupBy("operador", "session").agg(
        F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("itens").alias("itens"), F.count("fk_order").alias("pedidos")
    ).drop("session")
