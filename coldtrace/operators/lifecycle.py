"""How loggers move through transit, backlog and registration over time.

Every function keys its shuffles on the (order, logger) pair, the logger or a
day, never on the order alone, so a standing order is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.dates import year_month
from coldtrace.functions.text import non_blank, utrim
from coldtrace.operators.reconcile import STATUS_PENDING, STATUS_REGISTERED, STATUS_TRANSIT
from coldtrace.operators.sla import blank_label, pct
from coldtrace.operators.upkeep import user_name

KEY = ["pedido", "logger"]
COHORT_DAYS = (0, 1, 2, 3, 5, 7, 15, 30)
HOUR_US = 3_600_000_000
SHARES = {"horas_mediana": 50, "horas_p95": 95}  # percent of the measured rows


def status_history(stage_valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Spans of unchanged status of every (order, logger) pair.

    A pair's latest load decides whether it is in transit; a delivered one is
    pending until its first registration.  Rows without a load time take no
    part, and a registration without a time counts from the start.
    """
    loads = stage_valid.where("loaded_at is not null").groupBy(*(utrim(c).alias(c) for c in KEY), "loaded_at").agg(F.max("entregue").alias("entregue"))
    start = F.lit("0001-01-01").cast("timestamp_ntz")
    first = registry.where("usable").groupBy(*KEY).agg(F.min(F.coalesce("inclusao", start)).alias("registered"))
    pair = Window.partitionBy(*KEY)
    steps = loads.join(first, KEY, "left").withColumn("next", F.lead("loaded_at").over(pair.orderBy("loaded_at")))
    at_load = (
        F.when(~F.col("entregue"), STATUS_TRANSIT)
        .when(F.col("registered") <= F.col("loaded_at"), STATUS_REGISTERED)
        .otherwise(STATUS_PENDING)
    )
    between = F.col("entregue") & (F.col("registered") > F.col("loaded_at")) & (F.col("next").isNull() | (F.col("registered") < F.col("next")))
    step = lambda at, status: F.struct(F.col(at).alias("desde"), status.alias("status"))
    both = F.array(step("loaded_at", at_load), F.when(between, step("registered", F.lit(STATUS_REGISTERED))))
    steps = steps.select(*KEY, F.explode(F.filter(both, lambda s: s.isNotNull())).alias("s")).select(*KEY, "s.*")
    in_time = pair.orderBy("desde")
    changed = steps.withColumn("before", F.lag("status").over(in_time)).where("before is null or before <> status")
    return changed.select(*KEY, "status", "desde", F.lead("desde").over(in_time).alias("ate"))


def backlog_flow(stays: DataFrame) -> DataFrame:
    """Stays (equipamento, desde, ate) entering and leaving the backlog per day, and how many remain."""
    day = lambda at, enters: F.struct(F.col(at).cast("date").alias("dia"), F.lit(enters).alias("enters"))
    moves = stays.select("equipamento", F.explode(F.array(day("desde", True), day("ate", False))).alias("m")).where("m.dia is not null")
    daily = moves.groupBy("equipamento", F.col("m.dia").alias("dia")).agg(F.count_if("m.enters").alias("entradas"), F.count_if(~F.col("m.enters")).alias("saidas"))
    so_far = Window.partitionBy("equipamento").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("dia", "equipamento", "entradas", "saidas", F.sum(F.col("entradas") - F.col("saidas")).over(so_far).alias("saldo"))


def trips(current: DataFrame) -> DataFrame:
    """Each logger's trips in order of pickup, with idle days and overlaps with earlier trips."""
    in_time = Window.partitionBy("logger").orderBy("coleta", "pedido")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    still_out = F.max(~F.col("entregue")).over(earlier)
    late = F.max("entrega").over(earlier) > F.col("coleta")
    return current.where("coleta is not null").select(
        *KEY, F.row_number().over(in_time).cast("long").alias("viagem"), "coleta", "entrega",
        F.lag("pedido").over(in_time).alias("pedido_anterior"),
        F.timestamp_diff("DAY", F.lag("entrega").over(in_time), F.col("coleta")).cast("long").alias("dias_parado"),
        (F.coalesce(still_out, F.lit(False)) | F.coalesce(late, F.lit(False))).alias("conflito"),
    )


def fleet_status(devices: DataFrame, current_reconciled: DataFrame, now: Column) -> DataFrame:
    """Last trip of every serial in the registry, and whole days up to ``now`` without a sign of it.

    Trips are numbered by pickup, then order (see ``trips``), so the last one is a
    maximum: no task needs all trips of a serial.
    """
    serials = devices.where(non_blank("serial_number")).select(utrim("serial_number").alias("logger")).distinct()
    last = F.max(F.struct("coleta", "pedido", "uf", "status", "entrega")).alias("last")
    sent = current_reconciled.where("coleta is not null").groupBy("logger").agg(F.count("*").alias("n"), last)
    seen = F.coalesce("last.entrega", "last.coleta")
    return serials.join(sent, "logger", "left").select(
        "logger", F.coalesce("n", F.lit(0)).cast("long").alias("viagens"), F.col("last.pedido").alias("ultimo_pedido"), F.col("last.uf").alias("uf"),
        F.coalesce("last.status", F.lit("sem_viagem")).alias("situacao"), seen.alias("visto_em"), F.timestamp_diff("DAY", seen, now).cast("long").alias("dias_sem_sinal"),
    )


def misfiled(pending: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Pending loggers with registrations of the same serial that no feed row accounts for."""
    found = unmatched.select("order_item_id", F.col("pedido").alias("pedido_registro"), F.col("logger").alias("logger_registro"), "inclusao")
    reason = F.when(F.col("pedido") == F.col("pedido_registro"), "grafia").otherwise("outro_pedido")
    return pending.select(*KEY).join(found, F.upper("logger") == F.upper("logger_registro")).select("*", reason.alias("motivo"))


def completion_by_week(current_reconciled: DataFrame) -> DataFrame:
    """Share of each order's delivered loggers that are registered, per week of delivery (its Monday)."""
    week = F.trunc(F.col("entrega").cast("date"), "week")
    done = current_reconciled.where("entregue").groupBy("pedido", week.alias("semana")).agg(
        F.count("*").alias("entregues"), F.count_if(F.col("status") == STATUS_REGISTERED).alias("inseridos")
    )
    return done.withColumn("pct_inseridos", pct(F.col("inseridos"), F.col("entregues")))


def cohorts(current: DataFrame, registry: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Share of each delivery month's loggers registered within some days, counting those never registered."""
    first = registry.where("usable").groupBy(*KEY).agg(F.min("inclusao").alias("inclusao"))
    delivered = current.where("entregue and entrega is not null").join(exclusions.select(utrim("pedido").alias("pedido")), "pedido", "left_anti")
    delay = F.datediff(F.col("inclusao").cast("date"), F.col("entrega").cast("date"))
    counts = delivered.join(first, KEY, "left").groupBy(year_month("entrega").alias("mes"), delay.alias("delay")).agg(F.count("*").alias("n"))
    within = F.sum(F.when(F.col("delay") <= F.col("dias"), F.col("n")).otherwise(0))
    out = counts.withColumn("dias", F.explode(F.array(*map(F.lit, COHORT_DAYS)))).groupBy("mes", "dias").agg(F.sum("n").alias("entregues"), within.alias("inseridos"))
    return out.withColumn("pct_inseridos", pct(F.col("inseridos"), F.col("entregues")))


def lag_by_operator(sla: DataFrame, users: DataFrame) -> DataFrame:
    """Deadline performance per registering user; an item stored under several users counts for the first by name."""
    user = users.groupBy(F.col("item_id").alias("order_item_id")).agg(F.min(user_name()).alias("operador"))
    found = sla.join(user, "order_item_id", "left").groupBy(F.coalesce("operador", F.lit("Sem operador")).alias("operador"))
    totals = found.agg(
        F.count("*").alias("total"), F.count_if("dentro_sla").alias("dentro"),
        F.avg("dias_inclusao").alias("dias_medio"), F.count_if(F.col("inclusao").isNull()).alias("sem_inclusao"),
    )
    return totals.select("operador", "total", "dentro", (F.col("total") - F.col("dentro")).alias("fora"), pct(F.col("dentro"), F.col("total")).alias("pct_dentro"), "dias_medio", "sem_inclusao")


def transit_times(delivered: DataFrame) -> DataFrame:
    """Hours from pickup to delivery per ``uf`` and ``modal``: mean, median and 95th percentile, all exact.

    Counts per whole hour tell in which hour a percentile lies; only the
    durations of that hour are then put in order, so no task sorts a whole route.
    """
    route = ["uf", "modal"]
    label = lambda c: blank_label(F.col(c)).alias(c)
    took = F.when(F.col("entrega") >= F.col("coleta"), F.timestamp_diff("MICROSECOND", F.col("coleta"), F.col("entrega")))
    rows = delivered.select(F.upper(utrim("uf")).alias("uf"), "modal", took.alias("us")).select(label("uf"), label("modal"), "us", F.floor(F.col("us") / HOUR_US).alias("hour"))
    per_value = rows.where("us is not null").groupBy(*route, "hour", "us").agg(F.count("*").alias("n"))
    by_hour = Window.partitionBy(*route).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = per_value.groupBy(*route, "hour").agg(F.sum("n").alias("n")).select(
        *route, "hour", (F.sum("n").over(by_hour) - F.col("n")).alias("before"), "n", F.sum("n").over(Window.partitionBy(*route)).alias("all")
    )
    # The smallest duration that this share of the rows does not exceed has this rank.
    rank = lambda share: F.expr(f"(`all` * {share} + 99) div 100")
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), rank(share).alias("rank")) for name, share in SHARES.items())))
    hours = hours.withColumn("w", wanted).where("w.rank > before and w.rank <= before + n").select(*route, "hour", "before", "w.*")
    in_hour = Window.partitionBy(*route, "name").orderBy("us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.join(hours, [*route, "hour"]).withColumn("upto", F.col("before") + F.sum("n").over(in_hour))
    value = lambda name: (F.min(F.when(F.col("name") == name, F.col("us"))) / HOUR_US).alias(name)
    picked = ranked.where("upto >= rank").groupBy(*route).agg(*map(value, SHARES))
    totals = rows.groupBy(*route).agg(F.count("*").alias("entregues"), F.count("us").alias("medidos"), (F.avg("us") / HOUR_US).alias("horas_media"))
    return totals.join(picked, route, "left")


def lenient_timestamp(text: str) -> Column:
    """Date and optional time of a text, year first with '-' or day first with '/'; NULL if it is no such date."""
    time = r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
    year_first = F.regexp_replace(utrim(text), r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])", "$3-$2-$1")
    shaped = year_first.rlike(rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{time}$")
    return F.when(shaped, year_first.try_cast("timestamp_ntz"))


def page_history(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Saved page records with the page's time and typed dates; unreadable dates are NULL and counted."""
    saved = pages.groupBy("page_id").agg(F.min("saved_at").alias("saved_at"))
    unreadable = lambda c: (non_blank(c) & lenient_timestamp(c).isNull()).cast("int")
    return records.join(saved, "page_id").select(
        "page_id", "idx", "saved_at", *KEY, "uf", "equipamento", "modal", "tipo_termico", "status",
        lenient_timestamp("data_coleta").alias("coleta"), lenient_timestamp("data_entrega").alias("entrega"),
        (unreadable("data_coleta") + unreadable("data_entrega")).alias("datas_ilegiveis"),
    )
