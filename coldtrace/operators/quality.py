"""Feed and registry quality checks.

All checks are aggregations whose first step combines rows inside each
task (partial aggregation), so repeated values and hot keys are reduced
before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from coldtrace.functions.text import utrim
from coldtrace.operators.reconcile import STATUS_PENDING, STATUS_REGISTERED, STATUS_TRANSIT
from coldtrace.session import materialize
from coldtrace.sources.tables import STAGE_FIELDS

TEXT_TYPES = ("string",)


def quality_profile(stage: DataFrame) -> DataFrame:
    """Rows, NULLs, blank texts and exact distinct values of every column.

    Rows are combined per column and value-as-text, then per column; casting
    to text is one-to-one for the column types involved, so distinct texts are
    distinct values.  Each column is read by tasks of its own, so that none
    holds the values of all columns at once.
    """
    types = dict(stage.dtypes)
    cols = list(stage.columns)
    values = [stage.select(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)]
    per_value = reduce(DataFrame.unionByName, values).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    texts = F.col("i").isin([i for i, c in enumerate(cols) if types[c] in TEXT_TYPES])
    blank = texts & F.col("v").isNotNull() & (utrim("v") == F.lit(""))
    profile = per_value.groupBy("i").agg(
        F.sum("n").alias("linhas"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulos"),
        F.sum(F.when(blank, F.col("n"))).alias("vazios"),
        F.count("v").alias("distintos"),
    )
    # Start from the column list: an empty feed still has a row for each column.
    names = stage.sparkSession.createDataFrame(list(enumerate(cols)), "i int, coluna string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("linhas", "nulos", "vazios", "distintos")]
    return names.join(profile, "i", "left").orderBy("i").select("coluna", *counts)


def duplicate_rows(stage: DataFrame) -> DataFrame:
    """Sets of identical rows (NULL equal to NULL) with more than one copy."""
    return stage.groupBy(*STAGE_FIELDS).agg(F.count(F.lit(1)).alias("copias")).filter(F.col("copias") > 1)


def key_conflicts(stage_valid: DataFrame) -> DataFrame:
    """Trimmed (order, logger) keys carrying at least two different rows."""
    keyed = stage_valid.withColumn("_kp", utrim("pedido")).withColumn("_kl", utrim("logger"))
    versions = keyed.groupBy("_kp", "_kl", *STAGE_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("_kp", "_kl").agg(
        F.sum("_n").cast("long").alias("linhas"),
        F.count(F.lit(1)).alias("versoes"),
        (F.max(F.col("entregue").cast("int")) == 1) & (F.min(F.col("entregue").cast("int")) == 0),
        F.min("loaded_at").alias("primeiro_load"),
        F.max("loaded_at").alias("ultimo_load"),
    )
    out = out.toDF("pedido", "logger", "linhas", "versoes", "entregue_e_transito", "primeiro_load", "ultimo_load")
    return out.filter(F.col("versoes") >= 2)


def dangling_items(orders: DataFrame, items: DataFrame, devices: DataFrame) -> DataFrame:
    """Items whose order is missing, whose device is NULL, or whose device is missing.

    The distinct ids are stored before the join, so that Spark can split the items of a hot order.
    """
    o = materialize(orders.select(F.col("id").alias("_o_id")).distinct(), "order_ids").withColumn("_o_ok", F.lit(True))
    d = materialize(devices.select(F.col("id").alias("_d_id")).distinct(), "device_ids").withColumn("_d_ok", F.lit(True))
    j = items.select("id", "fk_order", "fk_device").join(o, F.col("fk_order") == F.col("_o_id"), "left").join(
        d, F.col("fk_device") == F.col("_d_id"), "left"
    )
    motivo = (
        F.when(F.col("_o_ok").isNull(), F.lit("pedido_inexistente"))
        .when(F.col("fk_device").isNull(), F.lit("dispositivo_nulo"))
        .when(F.col("_d_ok").isNull(), F.lit("dispositivo_inexistente"))
    )
    return j.select("id", "fk_order", "fk_device", motivo.alias("motivo")).filter(F.col("motivo").isNotNull())


def _items_per(items: DataFrame, fk: str) -> DataFrame:
    return items.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_itens"))


def serial_conflicts(devices: DataFrame, items: DataFrame) -> DataFrame:
    """Trimmed serials held by two or more device ids, with their item count."""
    d = devices.select("id", utrim("serial_number").alias("serial")).filter(
        F.col("serial").isNotNull() & (F.col("serial") != F.lit(""))
    )
    shared = d.groupBy("serial").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2).select("serial")
    members = d.join(shared, "serial", "left_semi")
    counts = _items_per(items, "fk_device")
    withn = members.join(counts, members.id == counts.fk_device, "left")
    return withn.groupBy("serial").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.coalesce(F.sum("_itens"), F.lit(0)).cast("long").alias("itens"),
    )


def order_code_conflicts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Trimmed order codes held by two or more order ids, with item and customer counts."""
    o = orders.select("id", utrim("order_code").alias("pedido"), "cliente")
    shared = o.groupBy("pedido").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2).select("pedido")
    members = o.join(shared, "pedido", "left_semi")
    counts = _items_per(items, "fk_order")
    withn = members.join(counts, members.id == counts.fk_order, "left")
    return withn.groupBy("pedido").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.coalesce(F.sum("_itens"), F.lit(0)).cast("long").alias("itens"),
        F.countDistinct("cliente").alias("clientes"),
    )


def unknown_serials(stage_valid: DataFrame, devices: DataFrame) -> DataFrame:
    """Trimmed stage loggers matching no trimmed device serial."""
    known = devices.select(utrim("serial_number").alias("logger")).filter(F.col("logger").isNotNull()).distinct()
    s = stage_valid.select(utrim("logger").alias("logger"), utrim("pedido").alias("pedido"))
    per = s.join(known, "logger", "left_anti").groupBy("logger", "pedido").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("logger").agg(F.sum("_n").cast("long").alias("linhas"), F.count(F.lit(1)).alias("pedidos"))


def late_rows(stage_valid: DataFrame, limit_days: int = 7) -> DataFrame:
    """Rows loaded more than ``limit_days`` after their delivery, or pickup when undelivered."""
    ref = F.coalesce(F.col("entrega"), F.col("coleta"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("referencia"), F.col("loaded_at"))
    rows = stage_valid.select("pedido", "logger", ref.alias("referencia"), "loaded_at").filter(
        F.col("referencia").isNotNull()
    )
    return rows.filter(delay_us > F.lit(int(limit_days) * 86_400_000_000)).select(
        "pedido", "logger", "referencia", "loaded_at",
        F.timestamp_diff("HOUR", F.col("referencia"), F.col("loaded_at")).cast("long").alias("atraso_horas"),
    )


def backlog_by_delivery_day(classified: DataFrame) -> DataFrame:
    """Pending deliveries per day and equipment, with the running total.

    The running total is a window over the per-day counts, which hold one
    row per day and equipment type, not over the detail rows.
    """
    daily = classified.filter((F.col("status") == STATUS_PENDING) & F.col("entrega").isNotNull()).groupBy(
        F.col("entrega").cast("date").alias("dia"), F.col("equipamento_cls").alias("equipamento")
    ).agg(F.count(F.lit(1)).alias("entregues"))
    w = Window.partitionBy("equipamento").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("acumulado", F.sum("entregues").over(w).cast("long")).orderBy("equipamento", "dia")


def pending_by_client(classified: DataFrame, orders: DataFrame) -> DataFrame:
    """Pending rows per registry customer; orders absent from the registry apart.

    Pending rows are first counted per trimmed order, so the join to the
    customer of each order code is one row per order on both sides.
    """
    per_order = classified.filter(F.col("status") == STATUS_PENDING).groupBy(utrim("pedido").alias("pedido")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    client = orders.groupBy(utrim("order_code").alias("pedido")).agg(
        F.min_by(F.struct(F.col("cliente").alias("c")), F.col("id")).alias("_c")
    ).select("pedido", F.coalesce(F.col("_c.c"), F.lit("")).alias("cliente"))
    j = per_order.join(client, "pedido", "left").withColumn("cliente", F.coalesce(F.col("cliente"), F.lit("Sem cadastro")))
    return j.groupBy("cliente").agg(F.count(F.lit(1)).alias("pedidos"), F.sum("_n").cast("long").alias("loggers")).orderBy(
        F.col("loggers").desc(), "cliente"
    )


def in_transit_overdue(current: DataFrame, asof: Column, limit_days: int = 10) -> DataFrame:
    """Current rows still in transit whose pickup is more than ``limit_days`` before ``asof``."""
    over_us = F.timestamp_diff("MICROSECOND", F.col("coleta"), asof)
    rows = current.filter(
        ~F.col("entregue") & F.col("coleta").isNotNull() & (F.col("coleta") <= asof)
        & (over_us > F.lit(int(limit_days) * 86_400_000_000))
    )
    return rows.select(
        "pedido", "logger", "uf", "coleta",
        F.timestamp_diff("DAY", F.col("coleta"), asof).cast("long").alias("dias_em_transito"),
    )


def order_status_rollup(current_reconciled: DataFrame) -> DataFrame:
    """Per trimmed order: keys by status, first pickup, last delivery, registered share."""
    st = F.col("status")
    g = current_reconciled.groupBy(utrim("pedido").alias("pedido")).agg(
        F.count(F.lit(1)).alias("loggers"),
        F.count_if(st == STATUS_TRANSIT).alias("transito"),
        F.count_if(st == STATUS_PENDING).alias("pendentes"),
        F.count_if(st == STATUS_REGISTERED).alias("inseridos"),
        F.min("coleta").alias("primeira_coleta"),
        F.max("entrega").alias("ultima_entrega"),
    )
    share = F.try_divide(F.col("inseridos").cast("double") * 100.0, (F.col("pendentes") + F.col("inseridos")).cast("double"))
    return g.withColumn("pct_inseridos", F.when(F.col("pendentes") + F.col("inseridos") > 0, share))


def registration_throughput(items: DataFrame) -> DataFrame:
    """Items, orders and devices per registration day, and repeated pairs.

    The first registration of each (order, device) pair is found by one
    aggregation keyed on the pair; repeats per day are the day's paired
    items minus the firsts that fall on it.  No window is needed.
    """
    it = items.filter(F.col("created_at").isNotNull()).withColumn("dia", F.col("created_at").cast("date"))
    per_day = it.groupBy("dia").agg(
        F.count(F.lit(1)).alias("itens"),
        F.countDistinct("fk_order").alias("pedidos"),
        F.countDistinct("fk_device").alias("dispositivos"),
        F.count("fk_device").alias("_paired"),
    )
    firsts = it.filter(F.col("fk_device").isNotNull()).groupBy("fk_order", "fk_device").agg(
        F.min(F.struct("created_at", "id")).alias("_f")
    ).groupBy(F.col("_f.created_at").cast("date").alias("dia")).agg(F.count(F.lit(1)).alias("_firsts"))
    j = per_day.join(firsts, "dia", "left")
    return j.select(
        "dia", "itens", "pedidos", "dispositivos",
        (F.col("_paired") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("long").alias("repetidos"),
    ).orderBy("dia")


def asof_literal(asof: _dt.datetime) -> Column:
    """A wall-clock instant as a ``timestamp_ntz`` literal."""
    return F.lit(asof.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# Upper bounds (days since delivery, inclusive) of the aging buckets; the
# last bucket is open-ended.
AGING_BOUNDS = (3, 7, 15, 30)


def aging_label(days: Column) -> Column:
    """Bucket label for whole days since delivery: '0-3', '4-7', '8-15', '16-30', '31+'."""
    expr = None
    lower = 0
    for upper in AGING_BOUNDS:
        label = F.lit(f"{lower}-{upper}")
        expr = F.when(days <= upper, label) if expr is None else expr.when(days <= upper, label)
        lower = upper + 1
    return expr.otherwise(F.lit(f"{lower}+"))


def pending_aging(classified: DataFrame, asof: Column) -> DataFrame:
    """Pending delivered loggers per equipment type and days waiting for registration.

    Days are whole days from delivery to the as-of instant; rows are
    combined per equipment and bucket in one partial aggregation.
    """
    rows = classified.filter((F.col("status") == STATUS_PENDING) & F.col("entrega").isNotNull())
    days = F.timestamp_diff("DAY", F.col("entrega"), asof)
    order = F.when(days < 0, F.lit(-1))
    for i, upper in enumerate(AGING_BOUNDS):
        order = order.when(days <= upper, F.lit(i))
    order = order.otherwise(F.lit(len(AGING_BOUNDS)))
    g = rows.groupBy(
        F.col("equipamento_cls").alias("equipamento"),
        order.alias("_o"),
        F.when(days < 0, F.lit("futuro")).otherwise(aging_label(days)).alias("faixa_dias"),
    ).agg(
        F.count(F.lit(1)).alias("loggers"),
        F.countDistinct(utrim("pedido")).alias("pedidos"),
        F.max(days).alias("max_dias"),
    )
    return g.orderBy("equipamento", "_o").drop("_o")
