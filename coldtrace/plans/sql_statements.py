"""SQL statements (DuckDB dialect) of what the batch jobs return.

Each constant is one query over the base tables, registered as views
under their own names.  The tests run these on DuckDB and compare the
results with the Spark jobs row for row; they are a second, independent
statement of the same rules, not an execution path.
"""

from __future__ import annotations

from coldtrace.functions.text import UNICODE_WHITE_SPACE

_WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITE_SPACE)


def _t(x: str) -> str:
    """Unicode white-space trim."""
    return f"trim({x}, {_WS})"


def _filled(x: str) -> str:
    return f"coalesce({_t(x)}, '') <> ''"


STAGE_COLS = (
    "pedido, logger, uf, embalagem, faixa_termica, equipamento, modal, tipo_termico, entregue, coleta, entrega, "
    "mes_entrega, loaded_at"
)

_VALID = f"valid AS (SELECT {STAGE_COLS} FROM stage_rows WHERE {_filled('pedido')} AND {_filled('logger')})"

_FLAT = f"""flat AS (
  SELECT i.id AS order_item_id, i.fk_order, i.fk_device, o.order_code, d.serial_number,
         {_t('o.order_code')} AS pedido, {_t('d.serial_number')} AS logger,
         (d.serial_number IS NOT NULL AND {_t('d.serial_number')} <> '') AS usable,
         o.cliente, i.created_at AS inclusao, i.item_status
  FROM reg_order_items i JOIN reg_orders o ON i.fk_order = o.id JOIN reg_devices d ON i.fk_device = d.id)"""

_KEYS = "keys AS (SELECT DISTINCT pedido, logger FROM flat WHERE usable)"


def _recon(src: str = "valid", name: str = "recon") -> str:
    return f"""{name} AS (
  SELECT v.pedido, v.logger, v.uf, v.embalagem, v.faixa_termica, v.equipamento, v.modal, v.tipo_termico,
         v.entregue, v.coleta, v.entrega, v.mes_entrega, v.loaded_at,
         CASE WHEN NOT v.entregue THEN 'em_transito' WHEN k.pedido IS NOT NULL THEN 'inserido' ELSE 'pendente' END AS status,
         {_t('v.pedido')} || '-' || {_t('v.logger')} AS chave
  FROM {src} v LEFT JOIN keys k ON k.pedido = {_t('v.pedido')} AND k.logger = {_t('v.logger')})"""


def _pfx(src_keys: str, name: str) -> str:
    return f"""{name} AS (
  SELECT l.k, arg_max(p.equipamento, length(p.prefix)) AS eq
  FROM ({src_keys}) l JOIN prefix_rules p ON starts_with(l.k, p.prefix) GROUP BY l.k)"""


def _modal_norm(x: str, alias: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN '' WHEN {alias}.alias IS NOT NULL THEN {alias}.modal ELSE {_t(x)} END"


def _classified(src: str = "recon", name: str = "classified") -> str:
    return ",\n".join([
        _pfx(f"SELECT DISTINCT upper({_t('logger')}) AS k FROM {src}", f"{name}_pfx"),
        f"""{name} AS (
  SELECT r.*,
    CASE WHEN {_filled('r.equipamento')} THEN r.equipamento ELSE coalesce(px.eq, 'Outros') END AS equipamento_cls,
    CASE WHEN {_filled('r.tipo_termico')} THEN r.tipo_termico ELSE coalesce(t.tipo_termico, '') END AS tipo_termico_cls,
    {_modal_norm('r.modal', 'm')} AS modal_norm,
    CASE WHEN {_filled('r.mes_entrega')} THEN r.mes_entrega ELSE coalesce(strftime(r.entrega, '%Y-%m'), '') END AS mes_entrega_cls,
    coalesce(strftime(r.coleta, '%Y-%m'), '') AS mes_coleta
  FROM {src} r LEFT JOIN {name}_pfx px ON px.k = upper({_t('r.logger')})
  LEFT JOIN thermal_rules t ON t.faixa_termica = {_t('r.faixa_termica')}
  LEFT JOIN modal_aliases m ON m.alias = lower({_t('r.modal')}))""",
    ])


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (_VALID, _FLAT, _KEYS, _recon(), _classified())

_DETAIL_SELECT = """pedido, logger, coalesce(uf, '') AS uf, coalesce(modal, '') AS modal,
  coalesce(embalagem, '') AS embalagem, coalesce(faixa_termica, '') AS faixa_termica,
  tipo_termico_cls AS tipo_termico, equipamento_cls AS equipamento, status, coleta, entrega,
  CAST(coleta AS DATE) AS data_coleta, CAST(entrega AS DATE) AS data_entrega, mes_coleta,
  mes_entrega_cls AS mes_entrega"""


def _pdet(equipment: str, src: str = "classified", name: str = "pdet", count_key: str = "pedido") -> str:
    return f"""{name} AS (
  SELECT {_DETAIL_SELECT}, count(*) OVER (PARTITION BY {count_key}) AS qtd_pendentes_no_pedido
  FROM {src} WHERE status = 'pendente' AND equipamento_cls = '{equipment}')"""


_REGORDERS = f"""regorders AS (
  SELECT DISTINCT {_t('o.order_code')} AS pedido
  FROM reg_order_items i JOIN reg_orders o ON i.fk_order = o.id JOIN reg_devices d ON i.fk_device = d.id
  WHERE d.serial_number IS NOT NULL AND trim(d.serial_number) <> '')"""

_DETAIL_COLS = (
    "pedido, logger, uf, modal, embalagem, faixa_termica, tipo_termico, equipamento, status, coleta, entrega, "
    "data_coleta, data_entrega, mes_coleta, mes_entrega, qtd_pendentes_no_pedido"
)

_ZDET = f"""zdet AS (
  SELECT {_DETAIL_COLS.replace('qtd_pendentes_no_pedido', 'count(*) OVER (PARTITION BY pedido) AS qtd_pendentes_no_pedido')},
         {_t('pedido')} || '-' || {_t('logger')} AS chave, 'Sim' AS pedido_zerado
  FROM pdet WHERE {_t('pedido')} NOT IN (SELECT pedido FROM regorders))"""

STAGE_INGEST_VALIDATE_SQL = f"""SELECT {STAGE_COLS},
  NOT ((coalesce({_t('pedido')}, '') = '') OR (coalesce({_t('logger')}, '') = '')) AS valid,
  CASE WHEN coalesce({_t('pedido')}, '') = '' THEN 'pedido_vazio'
       WHEN coalesce({_t('logger')}, '') = '' THEN 'logger_vazio' END AS reason
FROM stage_rows"""

REGISTRY_EXTRACT_SQL = _with(_FLAT) + "SELECT * FROM flat"

REGISTERED_ORDERS_SQL = _with(_REGORDERS) + "SELECT pedido FROM regorders"

STAGE_STATUS_RECONCILE_SQL = _with(_VALID, _FLAT, _KEYS, _recon()) + "SELECT * FROM recon"

CLASSIFIED_STAGE_SQL = _with(*_BASE) + "SELECT * FROM classified"

PENDING_DETAIL_SQL = _with(*_BASE, _pdet("Syos")) + f"SELECT {_DETAIL_COLS} FROM pdet"

PENDING_PREFIX_DETAIL_SQL = _with(*_BASE, _pdet("Outros")) + (
    "SELECT pedido, logger, upper(substr(logger, 1, 2)) AS prefixo_logger, "
    + _DETAIL_COLS.replace("pedido, logger, ", "", 1) + " FROM pdet"
)

ZERO_REGISTERED_ORDERS_SQL = _with(*_BASE, _pdet("Syos"), _REGORDERS) + (
    f"SELECT DISTINCT {_t('pedido')} AS pedido FROM pdet EXCEPT SELECT pedido FROM regorders"
)

ZERO_REGISTERED_DETAIL_SQL = _with(*_BASE, _pdet("Syos"), _REGORDERS, _ZDET) + "SELECT * FROM zdet"

ZERO_REGISTERED_BY_UF_SQL = _with(*_BASE, _pdet("Syos"), _REGORDERS, _ZDET) + (
    "SELECT uf, count(DISTINCT pedido) AS pedidos, count(*) AS loggers FROM zdet GROUP BY uf ORDER BY loggers DESC, uf"
)

_CORTE = (
    "CASE WHEN entrega IS NULL THEN 'sem_entrega' WHEN entrega < TIMESTAMP '2026-05-27 00:00:00' "
    "THEN 'antes' ELSE 'apos' END"
)

CUTOFF_SPLIT_SQL = _with(*_BASE, _pdet("Syos")) + f"SELECT {_DETAIL_COLS}, {_CORTE} AS corte FROM pdet"

CUTOFF_SUMMARY_SQL = _with(*_BASE, _pdet("Syos"), f"sp AS (SELECT pedido, {_CORTE} AS corte FROM pdet)") + """
SELECT 'Antes de 27/05/2026' AS corte_entrega, count(DISTINCT pedido) AS pedidos, count(*) AS loggers FROM sp WHERE corte = 'antes'
UNION ALL SELECT 'A partir de 27/05/2026', count(DISTINCT pedido), count(*) FROM sp WHERE corte = 'apos'
UNION ALL SELECT 'Sem data de entrega', count(DISTINCT pedido), count(*) FROM sp WHERE corte = 'sem_entrega'
UNION ALL SELECT 'Total', count(DISTINCT pedido), count(*) FROM sp"""


def _distinct_list(c: str) -> str:
    return (
        f"coalesce(string_agg(DISTINCT {_t(c)}, ', ' ORDER BY {_t(c)}) "
        f"FILTER (WHERE {_filled(c)} AND lower({c}) <> 'nan'), '')"
    )


def _summary(src: str, group: str = "pedido", text_dates: bool = False) -> str:
    if text_dates:
        cb = "coalesce(strftime(coleta, '%d/%m/%Y'), '')"
        eb = "strftime(entrega, '%d/%m/%Y')"
        dates = (
            f"min({cb}) AS coleta_min, max({cb}) AS coleta_max, "
            f"coalesce(min({eb}), '') AS entrega_min, coalesce(max({eb}), '') AS entrega_max"
        )
    else:
        dates = (
            "min(data_coleta) AS coleta_min, max(data_coleta) AS coleta_max, "
            "min(data_entrega) AS entrega_min, max(data_entrega) AS entrega_max"
        )
    key = "row(coleta IS NULL, coalesce(-epoch_us(coleta), 0), logger, uf)"
    return f"""SELECT {group}, count(*) AS qtd_loggers,
  coalesce(arg_min(uf, {key}) FILTER (WHERE {_filled('uf')}), '') AS uf,
  {_distinct_list('modal')} AS modal, {_distinct_list('embalagem')} AS embalagens,
  {_distinct_list('tipo_termico')} AS tipos_termicos,
  {dates},
  string_agg(logger, ', ' ORDER BY logger) AS loggers
FROM {src} GROUP BY {group}"""


ORDER_SUMMARY_SQL = _with(*_BASE, _pdet("Syos")) + _summary("pdet")

ORDER_SUMMARY_TEXT_DATES_SQL = _with(*_BASE, _pdet("Syos")) + _summary("pdet", text_dates=True)

ORDER_SUMMARY_BY_CUTOFF_SQL = _with(
    *_BASE, _pdet("Syos"), f"sp AS (SELECT *, {_CORTE} AS corte FROM pdet WHERE entrega IS NOT NULL)"
) + _summary("sp", group="corte, pedido")


def _breakdown(src: str, dim: str) -> str:
    return (
        f"SELECT '{dim}' AS dimensao, {dim} AS valor, count(DISTINCT pedido) AS pedidos, count(*) AS loggers "
        f"FROM {src} GROUP BY {dim}"
    )


PENDING_BREAKDOWNS_SQL = _with(*_BASE, _pdet("Syos")) + "\nUNION ALL ".join(
    _breakdown("pdet", d) for d in ("uf", "modal", "mes_entrega", "tipo_termico")
)

PENDING_PREFIX_BREAKDOWN_SQL = _with(*_BASE, _pdet("Outros")) + (
    "SELECT upper(substr(logger, 1, 2)) AS prefixo_logger, count(DISTINCT pedido) AS pedidos, count(*) AS loggers "
    "FROM pdet GROUP BY 1"
)

_SEEN = f"seen AS (SELECT DISTINCT {_t('pedido')} AS pedido, {_t('logger')} AS logger FROM valid)"

REGISTRY_ONLY_ITEMS_SQL = _with(_VALID, _FLAT, _SEEN) + """SELECT f.order_item_id, f.pedido, f.logger, f.inclusao
FROM flat f WHERE f.usable AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.pedido = f.pedido AND s.logger = f.logger)"""

_CURRENT = f"""current_rows AS (
  SELECT {_t('pedido')} AS pedido, {_t('logger')} AS logger, uf, embalagem, faixa_termica, equipamento, modal,
         tipo_termico, entregue, coleta, entrega, mes_entrega, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY {_t('pedido')}, {_t('logger')}
          ORDER BY loaded_at DESC, entregue DESC, (entrega IS NOT NULL) DESC, entrega DESC,
                   uf DESC NULLS LAST, embalagem DESC NULLS LAST, faixa_termica DESC NULLS LAST,
                   equipamento DESC NULLS LAST, modal DESC NULLS LAST, tipo_termico DESC NULLS LAST,
                   coleta DESC NULLS LAST, mes_entrega DESC NULLS LAST) AS rn
        FROM valid) WHERE rn = 1)"""

CURRENT_PENDING_DETAIL_SQL = _with(
    _VALID, _FLAT, _KEYS, _CURRENT, _recon("current_rows", "crecon"), _classified("crecon", "cclassified"),
    _pdet("Syos", "cclassified"),
) + f"SELECT {_DETAIL_COLS} FROM pdet"

ORDER_STATUS_ROLLUP_SQL = _with(_VALID, _FLAT, _KEYS, _CURRENT, _recon("current_rows", "crecon")) + """SELECT pedido,
  count(*) AS loggers, count(*) FILTER (WHERE status = 'em_transito') AS transito,
  count(*) FILTER (WHERE status = 'pendente') AS pendentes, count(*) FILTER (WHERE status = 'inserido') AS inseridos,
  min(coleta) AS primeira_coleta, max(entrega) AS ultima_entrega,
  CASE WHEN count(*) FILTER (WHERE status IN ('pendente', 'inserido')) > 0
       THEN 100.0 * count(*) FILTER (WHERE status = 'inserido') / count(*) FILTER (WHERE status IN ('pendente', 'inserido')) END AS pct_inseridos
FROM crecon GROUP BY pedido"""

IN_TRANSIT_OVERDUE_SQL = _with(
    _VALID, _CURRENT,
    "timed AS (SELECT *, (SELECT max(loaded_at) FROM stage_rows) AS ref_t FROM current_rows)",
) + """SELECT pedido, logger, uf, coleta,
  CAST(floor((epoch_us(ref_t) - epoch_us(coleta)) / 86400000000.0) AS BIGINT) AS dias_em_transito
FROM timed
WHERE NOT entregue AND coleta IS NOT NULL AND coleta <= ref_t AND epoch_us(ref_t) - epoch_us(coleta) > 10 * 86400000000"""

_STAGE_TYPES = {
    "entregue": False, "coleta": False, "entrega": False, "loaded_at": False,
}


def _profile_row(i: int, col: str) -> str:
    text = col not in _STAGE_TYPES
    blank = f"count(*) FILTER (WHERE {col} IS NOT NULL AND {_t(col)} = '')" if text else "0"
    return (
        f"SELECT {i} AS i, '{col}' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE {col} IS NULL) AS nulos, "
        f"{blank} AS vazios, count(DISTINCT {col}) AS distintos FROM stage_rows"
    )


STAGE_QUALITY_PROFILE_SQL = "SELECT coluna, linhas, nulos, vazios, distintos FROM (" + " UNION ALL ".join(
    _profile_row(i, c) for i, c in enumerate(STAGE_COLS.split(", "))
) + ") ORDER BY i"

STAGE_DUPLICATE_ROWS_SQL = f"SELECT {STAGE_COLS}, count(*) AS copias FROM stage_rows GROUP BY ALL HAVING count(*) > 1"

STAGE_KEY_CONFLICTS_SQL = _with(_VALID) + f"""SELECT {_t('pedido')} AS pedido, {_t('logger')} AS logger,
  count(*) AS linhas, count(DISTINCT row({STAGE_COLS})) AS versoes,
  (bool_or(entregue) AND bool_or(NOT entregue)) AS entregue_e_transito,
  min(loaded_at) AS primeiro_load, max(loaded_at) AS ultimo_load
FROM valid GROUP BY 1, 2 HAVING count(DISTINCT row({STAGE_COLS})) >= 2"""

REGISTRY_DANGLING_ITEMS_SQL = """SELECT i.id, i.fk_order, i.fk_device,
  CASE WHEN o.id IS NULL THEN 'pedido_inexistente' WHEN i.fk_device IS NULL THEN 'dispositivo_nulo'
       WHEN d.id IS NULL THEN 'dispositivo_inexistente' END AS motivo
FROM reg_order_items i LEFT JOIN reg_orders o ON o.id = i.fk_order LEFT JOIN reg_devices d ON d.id = i.fk_device
WHERE o.id IS NULL OR i.fk_device IS NULL OR d.id IS NULL"""

DEVICE_SERIAL_CONFLICTS_SQL = f"""WITH d AS (SELECT id, {_t('serial_number')} AS serial FROM reg_devices WHERE {_filled('serial_number')}),
shared AS (SELECT serial, list_sort(list(id)) AS ids FROM d GROUP BY serial HAVING count(*) >= 2)
SELECT s.serial, s.ids, (SELECT count(*) FROM reg_order_items i JOIN d ON i.fk_device = d.id WHERE d.serial = s.serial) AS itens
FROM shared s"""

ORDER_CODE_CONFLICTS_SQL = f"""WITH o AS (SELECT id, {_t('order_code')} AS pedido, cliente FROM reg_orders),
shared AS (SELECT pedido, list_sort(list(id)) AS ids, count(DISTINCT cliente) AS clientes FROM o GROUP BY pedido HAVING count(*) >= 2)
SELECT s.pedido, s.ids, (SELECT count(*) FROM reg_order_items i JOIN o ON i.fk_order = o.id WHERE o.pedido = s.pedido) AS itens, s.clientes
FROM shared s"""

UNKNOWN_STAGE_SERIALS_SQL = _with(_VALID) + f"""SELECT {_t('logger')} AS logger, count(*) AS linhas, count(DISTINCT {_t('pedido')}) AS pedidos
FROM valid WHERE {_t('logger')} NOT IN (SELECT {_t('serial_number')} FROM reg_devices WHERE serial_number IS NOT NULL)
GROUP BY 1"""

LATE_STAGE_ROWS_SQL = _with(_VALID) + """SELECT pedido, logger, coalesce(entrega, coleta) AS referencia, loaded_at,
  CAST(floor((epoch_us(loaded_at) - epoch_us(coalesce(entrega, coleta))) / 3600000000.0) AS BIGINT) AS atraso_horas
FROM valid WHERE coalesce(entrega, coleta) IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(coalesce(entrega, coleta)) > 7 * 86400000000"""

PENDING_BACKLOG_BY_DELIVERY_DAY_SQL = _with(*_BASE) + """SELECT dia, equipamento, entregues,
  sum(entregues) OVER (PARTITION BY equipamento ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acumulado
FROM (SELECT CAST(entrega AS DATE) AS dia, equipamento_cls AS equipamento, count(*) AS entregues
      FROM classified WHERE status = 'pendente' AND entrega IS NOT NULL GROUP BY 1, 2)"""

PENDING_ORDERS_BY_CLIENT_SQL = _with(
    *_BASE,
    f"client AS (SELECT {_t('order_code')} AS pedido, arg_min(coalesce(cliente, ''), id) AS cliente FROM reg_orders GROUP BY 1)",
) + f"""SELECT coalesce(c.cliente, 'Sem cadastro') AS cliente, count(DISTINCT {_t('p.pedido')}) AS pedidos, count(*) AS loggers
FROM classified p LEFT JOIN client c ON c.pedido = {_t('p.pedido')}
WHERE p.status = 'pendente' GROUP BY 1"""

DAILY_REGISTRATION_THROUGHPUT_SQL = """WITH it AS (
  SELECT *, row_number() OVER (PARTITION BY fk_order, fk_device ORDER BY created_at, id) AS rn
  FROM reg_order_items WHERE created_at IS NOT NULL)
SELECT CAST(created_at AS DATE) AS dia, count(*) AS itens, count(DISTINCT fk_order) AS pedidos,
  count(DISTINCT fk_device) AS dispositivos, count(*) FILTER (WHERE fk_device IS NOT NULL AND rn > 1) AS repetidos
FROM it GROUP BY 1"""

MODAL_NORMALIZATION_SQL = _with(_VALID) + f"""SELECT v.modal, {_modal_norm('v.modal', 'm')} AS modal_norm,
  (m.alias IS NOT NULL) AS conhecido, count(*) AS linhas
FROM valid v LEFT JOIN modal_aliases m ON m.alias = lower({_t('v.modal')}) GROUP BY ALL"""

THERMAL_CLASSIFICATION_SQL = _with(_VALID) + f"""SELECT v.faixa_termica, v.tipo_termico, coalesce(t.tipo_termico, '') AS tipo_regra,
  CASE WHEN {_filled('v.tipo_termico')} THEN v.tipo_termico ELSE coalesce(t.tipo_termico, '') END AS tipo_termico_cls,
  ({_filled('v.tipo_termico')} AND coalesce(t.tipo_termico, '') <> '' AND v.tipo_termico <> t.tipo_termico) AS divergente,
  count(*) AS linhas
FROM valid v LEFT JOIN thermal_rules t ON t.faixa_termica = {_t('v.faixa_termica')} GROUP BY ALL"""

EQUIPMENT_CLASSIFICATION_SQL = _with(
    _VALID, _pfx(f"SELECT DISTINCT upper({_t('logger')}) AS k FROM valid", "vpfx")
) + f"""SELECT equipamento, por_prefixo,
  CASE WHEN {_filled('equipamento')} THEN equipamento ELSE por_prefixo END AS equipamento_cls,
  ({_filled('equipamento')} AND equipamento <> por_prefixo) AS divergente,
  count(*) AS linhas, count(DISTINCT l) AS loggers
FROM (SELECT v.equipamento, coalesce(px.eq, 'Outros') AS por_prefixo, {_t('v.logger')} AS l
      FROM valid v LEFT JOIN vpfx px ON px.k = upper({_t('v.logger')}))
GROUP BY 1, 2"""


def _fmt(c: str) -> str:
    return (
        f"coalesce(strftime({c}, '%Y-%m-%d'), '') AS {c}_iso, coalesce(strftime({c}, '%d/%m/%Y'), '') AS {c}_br, "
        f"coalesce(strftime({c}, '%d/%m/%Y %H:%M'), '') AS {c}_br_hora, coalesce(strftime({c}, '%Y-%m'), '') AS {c}_mes"
    )


DATE_TEXT_FORMATS_SQL = _with(_VALID) + f"SELECT pedido, logger, {_fmt('coleta')}, {_fmt('entrega')} FROM valid"

_SLA = [
    f"""dstage AS (
  SELECT {_t('v.pedido')} AS pedido, {_t('v.logger')} AS logger, v.entrega, {_modal_norm('v.modal', 'm')} AS modal_norm
  FROM valid v LEFT JOIN modal_aliases m ON m.alias = lower({_t('v.modal')}) WHERE v.entregue AND v.entrega IS NOT NULL)""",
    "deliv AS (SELECT pedido, logger, min(entrega) AS entrega FROM dstage GROUP BY 1, 2)",
    """dmodal AS (SELECT d.pedido, d.logger, d.entrega, min(s.modal_norm) AS modal FROM deliv d
  JOIN dstage s ON s.pedido = d.pedido AND s.logger = d.logger AND s.entrega = d.entrega GROUP BY 1, 2, 3)""",
    _pfx("SELECT DISTINCT upper(logger) AS k FROM flat WHERE usable", "slapfx"),
    f"""sla AS (
  SELECT f.order_item_id, f.pedido, f.logger, coalesce(f.cliente, '') AS cliente, coalesce(px.eq, 'Outros') AS equipamento,
    dm.modal, dm.entrega, strftime(dm.entrega, '%Y-%m') AS mes_entrega, f.inclusao,
    CAST(date_diff('day', CAST(dm.entrega AS DATE), CAST(f.inclusao AS DATE)) AS INTEGER) AS dias_inclusao,
    coalesce(date_diff('day', CAST(dm.entrega AS DATE), CAST(f.inclusao AS DATE)) <= 3, false) AS dentro_sla
  FROM flat f JOIN dmodal dm ON dm.pedido = f.pedido AND dm.logger = f.logger
  LEFT JOIN slapfx px ON px.k = upper(f.logger)
  WHERE f.usable AND f.pedido NOT IN (SELECT {_t('pedido')} FROM sla_exclusions))""",
]

SLA_ROWS_SQL = _with(_VALID, _FLAT, *_SLA) + "SELECT * FROM sla"

_FOLD = "CASE WHEN equipamento = 'Outros' THEN 'Syos' WHEN equipamento = '' THEN 'Sem categoria' ELSE equipamento END"

SLA_BY_EQUIPMENT_SQL = _with(_VALID, _FLAT, *_SLA) + f"""SELECT {_FOLD} AS label, count(*) AS total,
  count(*) FILTER (WHERE dentro_sla) AS dentro, count(*) FILTER (WHERE NOT dentro_sla) AS fora FROM sla GROUP BY 1"""

SLA_ARES_BY_MONTH_SQL = _with(_VALID, _FLAT, *_SLA) + """SELECT CASE WHEN coalesce(mes_entrega, '') = '' THEN 'Sem categoria' ELSE mes_entrega END AS mes_entrega,
  count(*) AS total, count(*) FILTER (WHERE dentro_sla) AS dentro, count(*) FILTER (WHERE NOT dentro_sla) AS fora,
  100.0 * count(*) FILTER (WHERE dentro_sla) / count(*) AS pct_dentro
FROM sla WHERE equipamento IN ('Ares', 'Ares com sonda') GROUP BY 1"""

SLA_MONTHLY_TREND_SQL = _with(_VALID, _FLAT, *_SLA) + f"""SELECT mes_entrega, {_FOLD} AS equipamento, count(*) AS total,
  count(*) FILTER (WHERE dentro_sla) AS dentro, 100.0 * count(*) FILTER (WHERE dentro_sla) / count(*) AS pct_dentro,
  avg(dias_inclusao) AS dias_medio, count(*) FILTER (WHERE inclusao IS NULL) AS sem_inclusao
FROM sla GROUP BY 1, 2"""

SLA_BY_CLIENT_SQL = _with(_VALID, _FLAT, *_SLA) + """SELECT CASE WHEN cliente = '' THEN 'Sem categoria' ELSE cliente END AS cliente,
  count(*) AS total, count(*) FILTER (WHERE dentro_sla) AS dentro, count(*) FILTER (WHERE NOT dentro_sla) AS fora,
  100.0 * count(*) FILTER (WHERE dentro_sla) / count(*) AS pct_dentro, count(DISTINCT pedido) AS pedidos
FROM sla GROUP BY 1"""

_SNAP_STAGE = """snap AS (
  SELECT pedido, logger, coalesce(uf, '') AS uf, coalesce(embalagem, '') AS embalagem, coalesce(faixa_termica, '') AS faixa,
    equipamento_cls AS equipamento, modal_norm AS modal, tipo_termico_cls AS tipo_termico, status,
    coalesce(strftime(coleta, '%Y-%m-%d'), '') AS data_coleta,
    CASE WHEN entregue THEN coalesce(strftime(entrega, '%Y-%m-%d'), '') ELSE '' END AS data_entrega,
    CASE WHEN entregue THEN mes_entrega_cls ELSE '' END AS mes_entrega
  FROM classified)"""

SNAPSHOT_STAGE_SQL = _with(*_BASE, _SNAP_STAGE) + "SELECT * FROM snap"

_SNAP_SLA = """ssla AS (
  SELECT CAST(order_item_id AS VARCHAR) AS order_item_id, pedido, logger, cliente, equipamento, modal,
    coalesce(strftime(entrega, '%Y-%m-%d'), '') AS data_entrega, coalesce(mes_entrega, '') AS mes_entrega,
    coalesce(strftime(inclusao, '%Y-%m-%d'), '') AS data_inclusao, coalesce(dias_inclusao, 0) AS dias,
    CASE WHEN dentro_sla THEN 'dentro' ELSE 'fora' END AS status_sla
  FROM sla)"""

SNAPSHOT_SLA_SQL = _with(_VALID, _FLAT, *_SLA, _SNAP_SLA) + "SELECT * FROM ssla"

STAGE_PANELS_SQL = _with(*_BASE, _SNAP_STAGE) + """SELECT panel, label, count(*) AS value FROM (
  SELECT 'pendentes_equipamento' AS panel, CASE WHEN equipamento = 'Outros' THEN 'Syos' WHEN equipamento = '' THEN 'Sem categoria' ELSE equipamento END AS label FROM snap WHERE status = 'pendente'
  UNION ALL SELECT 'pendentes_mes', CASE WHEN mes_entrega = '' THEN 'Sem categoria' ELSE mes_entrega END FROM snap WHERE status = 'pendente'
  UNION ALL SELECT 'pendentes_tipo_termico', CASE WHEN tipo_termico = '' THEN 'Sem categoria' ELSE tipo_termico END FROM snap WHERE status = 'pendente'
  UNION ALL SELECT 'pendentes_uf', CASE WHEN uf = '' THEN 'Sem categoria' ELSE uf END FROM snap WHERE status = 'pendente'
  UNION ALL SELECT 'transito_equipamento', CASE WHEN equipamento = 'Outros' THEN 'Syos' WHEN equipamento = '' THEN 'Sem categoria' ELSE equipamento END FROM snap WHERE status = 'em_transito'
) GROUP BY 1, 2"""

SLA_PANELS_SQL = _with(_VALID, _FLAT, *_SLA, _SNAP_SLA) + f"""SELECT panel, label, count(*) AS total,
  count(*) FILTER (WHERE status_sla = 'dentro') AS dentro, count(*) FILTER (WHERE status_sla <> 'dentro') AS fora,
  100.0 * count(*) FILTER (WHERE status_sla = 'dentro') / count(*) AS pct_dentro
FROM (SELECT 'sla_equipamento' AS panel, {_FOLD} AS label, status_sla FROM ssla
      UNION ALL SELECT 'sla_ares_mes', CASE WHEN mes_entrega = '' THEN 'Sem categoria' ELSE mes_entrega END, status_sla
      FROM ssla WHERE equipamento IN ('Ares', 'Ares com sonda'))
GROUP BY 1, 2"""

REPORT_TOTALS_SQL = _with(*_BASE, _SEEN, *_SLA) + f"""SELECT
  (SELECT count(*) FROM stage_rows) - (SELECT count(*) FROM valid) AS linhas_invalidas,
  (SELECT count(*) FROM classified) AS linhas_stage,
  (SELECT count(*) FROM classified WHERE entregue) AS linhas_entregues,
  (SELECT count(*) FROM classified WHERE NOT entregue) AS linhas_transito,
  (SELECT count(*) FROM classified WHERE status = 'pendente') AS linhas_pendentes,
  (SELECT count(*) FROM classified WHERE status = 'inserido') AS linhas_inseridas,
  (SELECT count(*) FROM sla) AS linhas_sla,
  (SELECT count(*) FROM flat f WHERE f.usable AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.pedido = f.pedido AND s.logger = f.logger)) AS so_registro,
  (SELECT count(DISTINCT pedido) FROM classified WHERE status = 'pendente') AS pedidos_pendentes,
  (SELECT count(DISTINCT logger) FROM classified WHERE status = 'pendente') AS loggers_pendentes"""
