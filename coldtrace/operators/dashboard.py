"""Dashboard records, filters and panels.

Stage and deadline records are flat display texts with no NULL field.
Filters combine only the terms that are active, so Catalyst sees a plain
conjunction it can push towards the scan; panels count records per label
with partial aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.dates import date_literal, iso_date
from coldtrace.functions.text import literal_contains, null_to_empty
from coldtrace.operators.reconcile import STATUS_TRANSIT
from coldtrace.operators.sla import blank_label, fold_outros, pct

STAGE_RECORD_FIELDS = [
    "pedido", "logger", "uf", "embalagem", "faixa", "equipamento", "modal", "tipo_termico", "status",
    "data_coleta", "data_entrega", "mes_entrega",
]
SLA_RECORD_FIELDS = [
    "order_item_id", "pedido", "logger", "cliente", "equipamento", "modal", "data_entrega", "mes_entrega",
    "data_inclusao", "dias", "status_sla",
]
ALL = "Todos"


def stage_records(classified: DataFrame, data_min: _dt.date | str | None = None) -> DataFrame:
    """Twelve display texts per classified stage row, in no particular order."""
    rows = classified
    if data_min is not None:
        rows = rows.filter(F.col("coleta").cast("date") >= date_literal(data_min))
    delivered = F.col("entregue")
    return rows.select(
        "pedido", "logger",
        null_to_empty("uf").alias("uf"),
        null_to_empty("embalagem").alias("embalagem"),
        null_to_empty("faixa_termica").alias("faixa"),
        F.col("equipamento_cls").alias("equipamento"),
        F.col("modal_norm").alias("modal"),
        F.col("tipo_termico_cls").alias("tipo_termico"),
        "status",
        F.coalesce(iso_date("coleta"), F.lit("")).alias("data_coleta"),
        F.when(delivered, F.coalesce(iso_date("entrega"), F.lit(""))).otherwise(F.lit("")).alias("data_entrega"),
        F.when(delivered, F.col("mes_entrega_cls")).otherwise(F.lit("")).alias("mes_entrega"),
    )


def delivered_first(records: DataFrame) -> DataFrame:
    """Stage records with all delivered rows before those in transit.

    The two kinds are taken one after the other, so the order costs neither a
    sort nor a shuffle of the records.
    """
    transit = F.col("status").eqNullSafe(STATUS_TRANSIT)
    return records.filter(~transit).unionByName(records.filter(transit))


def sla_records(sla: DataFrame) -> DataFrame:
    """Deadline rows as display records; no field is NULL."""
    return sla.select(
        F.col("order_item_id").cast("string").alias("order_item_id"),
        "pedido", "logger", "cliente", "equipamento", "modal",
        F.coalesce(iso_date("entrega"), F.lit("")).alias("data_entrega"),
        F.coalesce(F.col("mes_entrega"), F.lit("")).alias("mes_entrega"),
        F.coalesce(iso_date("inclusao"), F.lit("")).alias("data_inclusao"),
        F.coalesce(F.col("dias_inclusao"), F.lit(0)).cast("int").alias("dias"),
        F.when(F.col("dentro_sla"), F.lit("dentro")).otherwise(F.lit("fora")).alias("status_sla"),
    )


def _active(value: str | None) -> bool:
    return value is not None and value != "" and value != ALL


def _range_terms(date: Column, inicio: str | None, fim: str | None) -> list[Column]:
    terms = []
    if inicio:
        terms.append((date != F.lit("")) & (date >= F.lit(inicio)))
    if fim:
        terms.append((date == F.lit("")) | (date <= F.lit(fim)))
    return terms


def search_term(text: Column, q: str | None) -> Column | None:
    """Literal, case-insensitive containment of the trimmed query, or None."""
    if q is None:
        return None
    q = q.strip()
    if not q:
        return None
    return literal_contains(text, q)


def _apply(df: DataFrame, terms: list[Column]) -> DataFrame:
    if not terms:
        return df
    cond = terms[0]
    for t in terms[1:]:
        cond = cond & t
    return df.filter(cond)


def filter_stage(
    records: DataFrame,
    inicio: str | None = None,
    fim: str | None = None,
    status: str | None = None,
    modal: str | None = None,
    equipamento: str | None = None,
    tipo_termico: str | None = None,
    uf: str | None = None,
    q: str | None = None,
) -> DataFrame:
    """Stage records passing every active term; absent, empty or 'Todos' terms are ignored."""
    date = F.when(F.col("data_entrega") != F.lit(""), F.col("data_entrega")).otherwise(F.col("data_coleta"))
    terms = _range_terms(date, inicio, fim)
    for field, value in (("status", status), ("modal", modal), ("equipamento", equipamento),
                         ("tipo_termico", tipo_termico), ("uf", uf)):
        if _active(value):
            terms.append(F.col(field) == F.lit(value))
    s = search_term(F.concat(F.col("pedido"), F.lit(" "), F.col("logger")), q)
    if s is not None:
        terms.append(s)
    return _apply(records, terms)


def filter_sla(
    records: DataFrame,
    inicio: str | None = None,
    fim: str | None = None,
    modal: str | None = None,
    equipamento: str | None = None,
    q: str | None = None,
) -> DataFrame:
    """Deadline records passing every active term; status, class and state are not terms here."""
    terms = _range_terms(F.col("data_entrega"), inicio, fim)
    for field, value in (("modal", modal), ("equipamento", equipamento)):
        if _active(value):
            terms.append(F.col(field) == F.lit(value))
    s = search_term(F.concat_ws(" ", F.col("pedido"), F.col("logger"), F.col("cliente")), q)
    if s is not None:
        terms.append(s)
    return _apply(records, terms)


STAGE_PANELS = [
    ("pendentes_equipamento", "pendente", "equipamento", True),
    ("pendentes_mes", "pendente", "mes_entrega", False),
    ("pendentes_tipo_termico", "pendente", "tipo_termico", False),
    ("pendentes_uf", "pendente", "uf", False),
    ("transito_equipamento", "em_transito", "equipamento", True),
]


def stage_panels(records: DataFrame) -> DataFrame:
    """Five category panels in one aggregation over pre-combined records."""
    pre = records.filter(F.col("status").isin("pendente", "em_transito")).groupBy(
        "status", "equipamento", "mes_entrega", "tipo_termico", "uf"
    ).agg(F.count(F.lit(1)).alias("_n"))
    entries = []
    for i, (panel, status, field, fold) in enumerate(STAGE_PANELS):
        label = fold_outros(F.col(field)) if fold else blank_label(F.col(field))
        entries.append(
            F.when(F.col("status") == F.lit(status), F.struct(F.lit(i).alias("_i"), F.lit(panel).alias("panel"), label.alias("label")))
        )
    fanned = pre.select("_n", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("_p"))
    out = fanned.groupBy("_p._i", "_p.panel", "_p.label").agg(F.sum("_n").cast("long").alias("value"))
    return out.orderBy("_i", F.col("value").desc(), "label").select("panel", "label", "value")


def sla_panels(records: DataFrame) -> DataFrame:
    """Within/outside counts by equipment (Outros as Syos) and Ares-family on-time share by month."""
    counts = records.groupBy("equipamento", "mes_entrega").agg(
        F.count(F.lit(1)).alias("_t"), F.count_if(F.col("status_sla") == F.lit("dentro")).alias("_d")
    )
    entry = lambda panel, label: F.struct(F.lit(panel).alias("panel"), label.alias("label"))
    ares = F.when(F.col("equipamento").isin("Ares", "Ares com sonda"), entry("sla_ares_mes", blank_label(F.col("mes_entrega"))))
    entries = F.array(entry("sla_equipamento", fold_outros(F.col("equipamento"))), ares)
    fanned = counts.select("_t", "_d", F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("_p"))
    both = fanned.groupBy("_p.panel", "_p.label").agg(F.sum("_t").alias("total"), F.sum("_d").alias("dentro"))
    return both.select(
        "panel", "label", "total", "dentro", (F.col("total") - F.col("dentro")).alias("fora"),
        pct(F.col("dentro"), F.col("total")).alias("pct_dentro"),
    ).orderBy(F.col("panel").desc(), F.collate(F.col("label"), "UNICODE"))
