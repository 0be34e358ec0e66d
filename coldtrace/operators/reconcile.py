"""Feed validation, registry flattening and stage status reconciliation.

These operators produce the frames every report starts from:

* ``validate_stage`` flags staging rows whose keys are unusable;
* ``registry_extract`` flattens orders, items and devices into one row
  per registration with trimmed keys;
* ``reconcile_status`` labels each valid stage row ``em_transito``,
  ``inserido`` or ``pendente``;
* ``classify_stage`` fills equipment, thermal class, transport mode and
  months from stored values first and rule tables second.

The reconciliation join is keyed on the (order, logger) pair, not on the
order alone, so a standing order holding a large share of all rows is
spread over many shuffle partitions instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.dates import year_month
from coldtrace.functions.text import is_blank, non_blank, space_trim, utrim
from coldtrace.operators.rules import RuleTables, normalized_modal
from coldtrace.sources.tables import STAGE_FIELDS

STATUS_TRANSIT = "em_transito"
STATUS_REGISTERED = "inserido"
STATUS_PENDING = "pendente"


def validate_stage(stage: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: blank order first, then blank logger."""
    reason = (
        F.when(is_blank("pedido"), F.lit("pedido_vazio"))
        .when(is_blank("logger"), F.lit("logger_vazio"))
    )
    return stage.select(*STAGE_FIELDS, reason.isNull().alias("valid"), reason.alias("reason"))


def valid_stage(stage: DataFrame) -> DataFrame:
    """The stage table: rows whose order and logger are usable."""
    return stage.filter(~is_blank("pedido") & ~is_blank("logger")).select(*STAGE_FIELDS)


def quarantine(stage: DataFrame) -> DataFrame:
    """Rejected rows with their reason."""
    return validate_stage(stage).filter(~F.col("valid")).drop("valid")


def registry_extract(orders: DataFrame, items: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per item whose order and device both exist, keys trimmed."""
    o = orders.select(F.col("id").alias("_o_id"), "order_code", "cliente")
    d = devices.select(F.col("id").alias("_d_id"), "serial_number")
    i = items.filter(F.col("fk_device").isNotNull()).select(
        F.col("id").alias("order_item_id"), "fk_order", "fk_device",
        F.col("created_at").alias("inclusao"), "item_status",
    )
    flat = i.join(o, i.fk_order == o._o_id, "inner").join(d, i.fk_device == d._d_id, "inner")
    logger = utrim("serial_number")
    return flat.select(
        "order_item_id", "fk_order", "fk_device", "order_code", "serial_number",
        utrim("order_code").alias("pedido"),
        logger.alias("logger"),
        (F.col("serial_number").isNotNull() & (logger != F.lit(""))).alias("usable"),
        "cliente", "inclusao", "item_status",
    )


def registered_keys(flat: DataFrame) -> DataFrame:
    """Distinct (pedido, logger) pairs with a usable registration."""
    return flat.filter(F.col("usable")).select("pedido", "logger").distinct()


def registered_orders(orders: DataFrame, items: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct trimmed codes of orders holding a device with a usable serial.

    A serial is usable here when it is not NULL and not empty once spaces
    (U+0020 only) are removed at both ends, so a tab-only serial counts.
    """
    d = devices.filter(F.col("serial_number").isNotNull() & (space_trim("serial_number") != F.lit(""))).select(
        F.col("id").alias("_d_id")
    )
    i = items.select("fk_order", "fk_device")
    o = orders.select(F.col("id").alias("_o_id"), "order_code")
    joined = i.join(d, i.fk_device == d._d_id, "left_semi").join(o, i.fk_order == o._o_id, "inner")
    return joined.select(utrim("order_code").alias("pedido")).distinct()


def stage_key(prefix: str = "") -> tuple:
    """The trimmed (order, logger) key columns."""
    return utrim(f"{prefix}pedido"), utrim(f"{prefix}logger")


def reconcile_status(stage_valid: DataFrame, keys: DataFrame) -> DataFrame:
    """Label valid stage rows and add ``chave``; row count is unchanged.

    Columns beyond the stage columns (such as a validity flag) are carried
    through unchanged.
    """
    k = keys.select(F.col("pedido").alias("_k_pedido"), F.col("logger").alias("_k_logger"), F.lit(True).alias("_hit"))
    s = stage_valid.select(*stage_valid.columns, utrim("pedido").alias("_t_pedido"), utrim("logger").alias("_t_logger"))
    j = s.join(
        k, (F.col("_t_pedido") == F.col("_k_pedido")) & (F.col("_t_logger") == F.col("_k_logger")), "left"
    )
    status = (
        F.when(~F.col("entregue"), F.lit(STATUS_TRANSIT))
        .when(F.col("_hit"), F.lit(STATUS_REGISTERED))
        .otherwise(F.lit(STATUS_PENDING))
    )
    return j.select(
        *stage_valid.columns,
        status.alias("status"),
        F.concat(F.col("_t_pedido"), F.lit("-"), F.col("_t_logger")).alias("chave"),
    )


def classify_stage(reconciled: DataFrame, rules: RuleTables) -> DataFrame:
    """Add the classified columns to reconciled stage rows."""
    cols = list(reconciled.columns)
    df = rules.classify(reconciled, F.upper(utrim("logger")), F.col("faixa_termica"), F.col("modal"))
    return df.select(
        *cols,
        F.when(non_blank("equipamento"), F.col("equipamento"))
        .otherwise(F.coalesce(F.col("_equip_rule"), F.lit("Outros")))
        .alias("equipamento_cls"),
        F.when(non_blank("tipo_termico"), F.col("tipo_termico"))
        .otherwise(F.coalesce(F.col("_tipo_rule"), F.lit("")))
        .alias("tipo_termico_cls"),
        normalized_modal(F.col("modal"), F.col("_modal_hit"), F.col("_modal_rule")).alias("modal_norm"),
        F.when(non_blank("mes_entrega"), F.col("mes_entrega"))
        .otherwise(F.coalesce(year_month("entrega"), F.lit("")))
        .alias("mes_entrega_cls"),
        F.coalesce(year_month("coleta"), F.lit("")).alias("mes_coleta"),
    )


def latest_per_key(stage_valid: DataFrame) -> DataFrame:
    """Current state: for each trimmed (order, logger), its latest feed row.

    Latest means greatest ``loaded_at``, then delivered over in transit,
    then the later delivery (NULL loses).  Exact repeats collapse.  The
    pick is one aggregation keyed on the pair, with partial aggregation
    before the shuffle, so hot orders are split across tasks.
    """
    s = stage_valid.select(
        utrim("pedido").alias("pedido"), utrim("logger").alias("logger"),
        *[c for c in STAGE_FIELDS if c not in ("pedido", "logger")],
    )
    # Rows compare by these columns in this order, and each is shuffled once; NULL is the least value.
    first = ["pedido", "logger", "loaded_at", "entregue", "entrega"]
    ranked = [*first[2:], *[c for c in STAGE_FIELDS if c not in first]]
    picked = s.groupBy("pedido", "logger").agg(F.max(F.struct(*ranked)).alias("m"))
    return picked.select("pedido", "logger", "m.*").select(*STAGE_FIELDS)
