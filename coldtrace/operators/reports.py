"""Pending-logger reports: detail, cutoff split, order summaries, breakdowns.

Per-order counts are computed with a grouped count joined back on the
order code rather than a window over the order, which would put a hot order
in one task.  The counts are stored before the join: adaptive execution splits
a hot order's rows only if no aggregation stands between shuffle and join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.dates import br_date, epoch_micros, ntz_literal
from coldtrace.functions.text import joined_sorted, non_blank, null_to_empty, utrim
from coldtrace.operators.reconcile import STATUS_PENDING
from coldtrace.session import materialize

DEFAULT_CUTOFF = _dt.datetime(2026, 5, 27, 0, 0)

DETAIL_COLUMNS = [
    "pedido", "logger", "uf", "modal", "embalagem", "faixa_termica", "tipo_termico", "equipamento", "status",
    "coleta", "entrega", "data_coleta", "data_entrega", "mes_coleta", "mes_entrega", "qtd_pendentes_no_pedido",
]

SUMMARY_COLUMNS = [
    "pedido", "qtd_loggers", "uf", "modal", "embalagens", "tipos_termicos",
    "coleta_min", "coleta_max", "entrega_min", "entrega_max", "loggers",
]

BREAKDOWN_DIMENSIONS = ["uf", "modal", "mes_entrega", "tipo_termico"]


def with_order_count(df: DataFrame, key: str | Column, out: str = "qtd_pendentes_no_pedido") -> DataFrame:
    """Add the number of rows sharing ``key`` to every row."""
    key_col = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn("_count_key", key_col)
    counts = materialize(keyed.groupBy("_count_key").agg(F.count(F.lit(1)).alias(out)), "order-counts")
    return keyed.join(counts, "_count_key").drop("_count_key")


def detail_projection(classified: DataFrame) -> DataFrame:
    """Report columns of classified stage rows (no per-order count)."""
    return classified.select(
        "pedido", "logger",
        null_to_empty("uf").alias("uf"),
        null_to_empty("modal").alias("modal"),
        null_to_empty("embalagem").alias("embalagem"),
        null_to_empty("faixa_termica").alias("faixa_termica"),
        F.col("tipo_termico_cls").alias("tipo_termico"),
        F.col("equipamento_cls").alias("equipamento"),
        "status", "coleta", "entrega",
        F.col("coleta").cast("date").alias("data_coleta"),
        F.col("entrega").cast("date").alias("data_entrega"),
        "mes_coleta",
        F.col("mes_entrega_cls").alias("mes_entrega"),
    )


def pending_rows(classified: DataFrame, equipment: str, without_orders: DataFrame | None = None) -> DataFrame:
    """Pending rows of one equipment type, as summaries need them (no per-order count).

    ``without_orders`` (column ``pedido``, trimmed codes) removes whole
    orders; it is stored first, so that a hot order can be split in the join.
    """
    rows = classified.filter((F.col("status") == STATUS_PENDING) & (F.col("equipamento_cls") == F.lit(equipment)))
    if without_orders is not None:
        drop = materialize(without_orders.select(F.col("pedido").alias("_drop_pedido")), "left-out-orders")
        rows = rows.join(drop, utrim("pedido") == F.col("_drop_pedido"), "left_anti")
    return detail_projection(rows)


def pending_detail(classified: DataFrame, equipment: str, without_orders: DataFrame | None = None) -> DataFrame:
    """Pending rows of one equipment type with their order's pending count.

    The rows are materialized once before the count is joined back, so the
    reconciliation upstream runs a single time.
    """
    rows = materialize(pending_rows(classified, equipment, without_orders))
    return with_order_count(rows, "pedido").select(*DETAIL_COLUMNS)


def with_prefix(detail: DataFrame) -> DataFrame:
    """Insert the upper-cased two-character stored serial prefix after logger."""
    cols = list(detail.columns)
    i = cols.index("logger") + 1
    out = cols[:i] + ["prefixo_logger"] + cols[i:]
    return detail.withColumn("prefixo_logger", F.upper(F.substring("logger", 1, 2))).select(*out)


def detail_order(df: DataFrame) -> DataFrame:
    """Report order: pickup descending (NULL last), then order, then logger."""
    return df.orderBy(F.col("coleta").desc_nulls_last(), F.col("pedido").asc_nulls_last(), F.col("logger").asc_nulls_last())


def cutoff_bucket(cutoff: _dt.datetime = DEFAULT_CUTOFF) -> Column:
    """'antes', 'apos' (the cutoff instant included) or 'sem_entrega' for each row."""
    c = ntz_literal(cutoff)
    return (
        F.when(F.col("entrega").isNull(), F.lit("sem_entrega"))
        .when(F.col("entrega") < c, F.lit("antes"))
        .otherwise(F.lit("apos"))
    )


def cutoff_split(detail: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Detail rows with their cutoff bucket in ``corte``."""
    return detail.withColumn("corte", cutoff_bucket(cutoff))


def cutoff_labels(cutoff: _dt.datetime = DEFAULT_CUTOFF) -> tuple[str, str, str, str]:
    """Display labels of the four cutoff summary rows."""
    d = cutoff.strftime("%d/%m/%Y")
    return f"Antes de {d}", f"A partir de {d}", "Sem data de entrega", "Total"


def cutoff_summary(split: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Exactly four rows: before, from, without delivery, total.

    Rows are first combined per (order, bucket), so the global step only
    sees one row per order and bucket; empty buckets give zeros.
    """
    per_order = split.groupBy("pedido", "corte").agg(F.count(F.lit(1)).alias("n"))
    totals = per_order.agg(
        *[
            agg
            for b in ("antes", "apos", "sem_entrega")
            for agg in (
                F.count(F.when(F.col("corte") == b, F.lit(1))).alias(f"p_{b}"),
                F.coalesce(F.sum(F.when(F.col("corte") == b, F.col("n"))), F.lit(0)).alias(f"l_{b}"),
            )
        ],
        F.countDistinct("pedido").alias("p_total"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("l_total"),
    )
    la, lp, ls, lt = cutoff_labels(cutoff)
    rows = F.array(
        F.struct(F.lit(0).alias("i"), F.lit(la).alias("corte_entrega"), F.col("p_antes").alias("pedidos"), F.col("l_antes").alias("loggers")),
        F.struct(F.lit(1).alias("i"), F.lit(lp).alias("corte_entrega"), F.col("p_apos").alias("pedidos"), F.col("l_apos").alias("loggers")),
        F.struct(F.lit(2).alias("i"), F.lit(ls).alias("corte_entrega"), F.col("p_sem_entrega").alias("pedidos"), F.col("l_sem_entrega").alias("loggers")),
        F.struct(F.lit(3).alias("i"), F.lit(lt).alias("corte_entrega"), F.col("p_total").alias("pedidos"), F.col("l_total").alias("loggers")),
    )
    out = totals.select(F.inline(rows))
    return out.select(
        "i", "corte_entrega", F.col("pedidos").cast("long").alias("pedidos"), F.col("loggers").cast("long").alias("loggers")
    ).orderBy("i").drop("i")


def _distinct_clean(c: str) -> Column:
    """Distinct trimmed non-empty values, leaving out untrimmed 'nan' in any case."""
    keep = non_blank(c) & (F.lower(F.col(c)) != F.lit("nan"))
    return F.collect_set(F.when(keep, utrim(c)))


def _first_uf_key() -> Column:
    """Sort key of the row whose UF an order summary shows; NULL for blank UF."""
    key = F.struct(
        F.col("coleta").isNull().alias("a"),
        (-epoch_micros("coleta")).alias("b"),
        F.col("logger").alias("c"),
        F.col("uf").alias("d"),
    )
    return F.when(non_blank("uf"), key)


def order_summary(
    detail: DataFrame, sort_by: str = "entrega_max", group_extra: list[str] | None = None, text_dates: bool = False
) -> DataFrame:
    """Per-order summary of detail rows.

    Loggers are counted per (order, logger) first, so a hot order reaches
    the final aggregation as one row per distinct logger with its count;
    the sorted list is rebuilt from those counts with repeats kept.
    """
    keys = (group_extra or []) + ["pedido"]
    if text_dates:
        d = detail.withColumn("_cb", F.coalesce(br_date("coleta"), F.lit(""))).withColumn("_eb", br_date("entrega"))
        date_aggs = [
            F.min("_cb").alias("coleta_min"), F.max("_cb").alias("coleta_max"),
            F.coalesce(F.min("_eb"), F.lit("")).alias("entrega_min"),
            F.coalesce(F.max("_eb"), F.lit("")).alias("entrega_max"),
        ]
    else:
        d = detail
        date_aggs = [
            F.min("data_coleta").alias("coleta_min"), F.max("data_coleta").alias("coleta_max"),
            F.min("data_entrega").alias("entrega_min"), F.max("data_entrega").alias("entrega_max"),
        ]
    main = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qtd_loggers"),
        F.min_by(F.col("uf"), _first_uf_key()).alias("_uf"),
        _distinct_clean("modal").alias("_modal"),
        _distinct_clean("embalagem").alias("_emb"),
        _distinct_clean("tipo_termico").alias("_tipo"),
        *date_aggs,
    )
    per_logger = detail.groupBy(*keys, "logger").agg(F.count(F.lit(1)).alias("_n"))
    lists = per_logger.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("logger", "_n"))).alias("_ls")
    ).select(
        *keys,
        F.array_join(
            F.flatten(F.transform("_ls", lambda x: F.array_repeat(x["logger"], x["_n"].cast("int")))), ", "
        ).alias("loggers"),
    )
    out = main.join(lists, keys).select(
        *keys, "qtd_loggers",
        F.coalesce(F.col("_uf"), F.lit("")).alias("uf"),
        joined_sorted(F.col("_modal")).alias("modal"),
        joined_sorted(F.col("_emb")).alias("embalagens"),
        joined_sorted(F.col("_tipo")).alias("tipos_termicos"),
        "coleta_min", "coleta_max", "entrega_min", "entrega_max", "loggers",
    )
    order = [F.col(k) for k in (group_extra or [])] + [F.col(sort_by).desc_nulls_last(), F.col("pedido")]
    return out.orderBy(*order)


def order_summary_by_cutoff(split: DataFrame) -> DataFrame:
    """Order summaries per bucket of rows delivered before and from the cutoff."""
    rows = split.filter(F.col("corte").isin("antes", "apos"))
    return order_summary(rows, group_extra=["corte"])


def breakdowns(detail: DataFrame, dimensions: list[str] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Distinct orders and rows per value of each dimension, in one pass.

    Detail rows are combined per (order, dimension values) first; each
    combined row is then fanned out once per dimension and aggregated.
    """
    pre = detail.groupBy("pedido", *dimensions).agg(F.count(F.lit(1)).alias("_n"))
    fan = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(d).alias("dimensao"), F.col(d).alias("valor")) for i, d in enumerate(dimensions)])
    per_value = (
        pre.select("pedido", "_n", F.explode(fan).alias("_d"))
        .select("pedido", "_n", "_d._i", "_d.dimensao", "_d.valor")
        .groupBy("_i", "dimensao", "valor", "pedido")
        .agg(F.sum("_n").alias("_n"))
        .groupBy("_i", "dimensao", "valor")
        .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("_n").cast("long").alias("loggers"))
    )
    is_month = F.col("dimensao") == F.lit("mes_entrega")
    return per_value.orderBy(
        "_i",
        F.when(is_month, F.lit(0)).otherwise(-F.col("loggers")),
        F.when(is_month, F.col("valor")).desc_nulls_last(),
        F.when(~is_month, F.col("valor")),
    ).select("dimensao", "valor", "pedidos", "loggers")


def single_breakdown(detail: DataFrame, dimension: str) -> DataFrame:
    """One dimension's breakdown with the dimension as its first column."""
    pre = detail.groupBy("pedido", dimension).agg(F.count(F.lit(1)).alias("_n"))
    out = pre.groupBy(dimension).agg(F.count(F.lit(1)).alias("pedidos"), F.sum("_n").cast("long").alias("loggers"))
    if dimension == "mes_entrega":
        return out.orderBy(F.col(dimension).desc())
    return out.orderBy(F.col("loggers").desc(), F.col(dimension))


def zero_registered_orders(syos_detail: DataFrame, registered: DataFrame) -> DataFrame:
    """Trimmed codes of pending orders with no usable registration at all."""
    pending = syos_detail.select(utrim("pedido").alias("pedido")).distinct()
    return pending.join(registered, "pedido", "left_anti")


def zero_registered_detail(classified: DataFrame, registered: DataFrame) -> DataFrame:
    """Pending Syos rows of orders with nothing usable registered, plus key and flag."""
    rows = pending_detail(classified, "Syos", without_orders=registered)
    return rows.select(
        *DETAIL_COLUMNS,
        F.concat(utrim("pedido"), F.lit("-"), utrim("logger")).alias("chave"),
        F.lit("Sim").alias("pedido_zerado"),
    )


def group_counts(detail: DataFrame, key: str) -> DataFrame:
    """Distinct stored orders and rows per value of ``key``; loggers descending."""
    pre = detail.groupBy("pedido", key).agg(F.count(F.lit(1)).alias("_n"))
    out = pre.groupBy(key).agg(F.count(F.lit(1)).alias("pedidos"), F.sum("_n").cast("long").alias("loggers"))
    return out.orderBy(F.col("loggers").desc(), F.col(key))

