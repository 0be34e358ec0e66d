"""Report, panel and deadline rules on small hand-made rows.

The rows below are invented for the tests; each case names the rule it
pins down.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coldtrace.functions.dates import sao_paulo_stamp
from coldtrace.operators import dashboard as db
from coldtrace.operators import reconcile as rc
from coldtrace.operators import reports as rp
from coldtrace.operators import sla as sl
from coldtrace.operators.quality import quality_profile
from coldtrace.operators.rules import RuleTables
from coldtrace.sources.tables import STAGE_COLUMNS


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


STAGE = [
    # pedido, logger, equipamento, status, uf, modal, coleta, entrega
    ("100", "SY01", "Syos", "pendente", "", "Rodoviário", "2026-06-02 09:00", "2026-06-03 10:00"),
    ("100", "SY02", "Syos", "pendente", "RJ", " MultiModal ", "2026-05-26 08:00", "2026-05-27 00:00"),
    ("100", "SY02", "Syos", "pendente", "SP", "nan", "2026-05-20 08:00", "2026-05-26 23:59"),
    ("200", "SY03", "Syos", "pendente", None, None, None, None),
    ("200", "SY04", "Syos", "pendente", "MG", "Rodoviário", "2026-05-30 07:00", "2026-05-31 12:00"),
    (" 300", "SY05", "Syos", "pendente", "SP", "Rodoviário", "2026-05-01 06:00", "2026-05-02 06:00"),
    ("300", "AR06", "Ares", "inserido", "SP", "Rodoviário", "2026-05-01 06:00", "2026-05-02 06:00"),
    ("400", "xa07", "Outros", "pendente", "BA", "MultiModal", "2026-05-10 06:00", "2026-05-11 06:00"),
    ("400", "SW08", "Sensor web", "pendente", "BA", "MultiModal", "2026-05-10 06:00", "2026-05-11 06:00"),
    ("500", "xa09", "Outros", "em_transito", "AM", "MultiModal", "2026-06-05 06:00", None),
]


@pytest.fixture(scope="module")
def rules(spark):
    prefix = spark.createDataFrame(
        [("AR", "Ares"), ("ARP", "Ares com sonda"), ("SY", "Syos"), ("SW", "Sensor web")], "prefix string, equipamento string"
    )
    thermal = spark.createDataFrame([("2 a 8", "Refrigerado")], "faixa_termica string, tipo_termico string")
    modal = spark.createDataFrame(
        [("rodoviario", "Rodoviário"), ("rodoviário", "Rodoviário"), ("multimodal", "MultiModal")], "alias string, modal string"
    )
    return RuleTables(prefix, thermal, modal)


@pytest.fixture(scope="module")
def classified(spark, rules):
    rows = [
        (p, lg, uf, "CX", "2 a 8", eq, md, None, st != "em_transito", ts(c), ts(e), None, ts("2026-07-01 00:00"), st,
         f"{p.strip()}-{lg.strip()}")
        for p, lg, eq, st, uf, md, c, e in STAGE
    ]
    df = spark.createDataFrame(rows, STAGE_COLUMNS + ", status string, chave string")
    return rc.classify_stage(df, rules)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_cutoff_summary_counts_orders_per_bucket(classified):
    detail = rp.pending_detail(classified, "Syos")
    out = rp.cutoff_summary(rp.cutoff_split(detail)).collect()
    assert [(r.corte_entrega, r.pedidos, r.loggers) for r in out] == [
        ("Antes de 27/05/2026", 2, 2), ("A partir de 27/05/2026", 2, 3), ("Sem data de entrega", 1, 1), ("Total", 3, 6),
    ]


def test_cutoff_instant_belongs_to_after_side(classified):
    split = rp.cutoff_split(rp.pending_detail(classified, "Syos"))
    row = split.filter((F.col("logger") == "SY02") & (F.col("uf") == "RJ")).first()
    assert row.corte == "apos"


def test_per_order_count_spans_all_buckets(classified):
    detail = rp.pending_detail(classified, "Syos").filter(F.col("pedido") == "100").collect()
    assert {r.qtd_pendentes_no_pedido for r in detail} == {3}


def test_order_summary_first_state_modes_and_loggers(classified):
    s = by(rp.order_summary(rp.pending_detail(classified, "Syos")).collect(), "pedido")
    o = s["100"]
    assert o.uf == "RJ"
    assert o.modal == "MultiModal, Rodoviário"
    assert o.loggers == "SY01, SY02, SY02"
    assert (o.coleta_min, o.coleta_max) == (dt.date(2026, 5, 20), dt.date(2026, 6, 2))
    assert s["200"].coleta_min == dt.date(2026, 5, 30)


def test_order_summary_text_dates_order_as_strings(classified):
    s = by(rp.order_summary(rp.pending_detail(classified, "Syos"), text_dates=True).collect(), "pedido")
    assert (s["100"].coleta_min, s["100"].coleta_max) == ("02/06/2026", "26/05/2026")
    assert s["200"].coleta_min == ""


def test_breakdown_by_state_keeps_blank_as_its_own_group(classified):
    out = rp.group_counts(rp.pending_detail(classified, "Syos"), "uf").collect()
    assert {(r.uf, r.pedidos, r.loggers) for r in out} == {("", 2, 2), ("SP", 2, 2), ("MG", 1, 1), ("RJ", 1, 1)}


def test_zero_registered_is_decided_per_trimmed_order(spark, classified):
    orders = spark.createDataFrame([(1, "100"), (2, "200"), (3, "300 ")], "id long, order_code string")
    devices = spark.createDataFrame([(1, None), (2, "  "), (3, "AR06")], "id long, serial_number string")
    items = spark.createDataFrame([(2, 1), (2, 2), (3, 3)], "fk_order long, fk_device long")
    registered = rc.registered_orders(orders, items, devices)
    detail = rp.zero_registered_detail(classified, registered).collect()
    assert sorted({r.pedido for r in detail}) == ["100", "200"]
    assert len(detail) == 5
    assert {r.pedido_zerado for r in detail} == {"Sim"}


def test_equipment_panels_fold_outros_after_filtering(classified):
    records = db.stage_records(classified)
    panels = db.stage_panels(records).collect()
    pend = {r.label: r.value for r in panels if r.panel == "pendentes_equipamento"}
    transit = {r.label: r.value for r in panels if r.panel == "transito_equipamento"}
    assert pend == {"Syos": 7, "Sensor web": 1}
    assert transit == {"Syos": 1}
    only_outros = db.stage_panels(db.filter_stage(records, equipamento="Outros", status="pendente")).collect()
    assert {(r.panel, r.label, r.value) for r in only_outros if r.panel == "pendentes_equipamento"} == {
        ("pendentes_equipamento", "Syos", 1)
    }


def test_transit_rows_never_reach_a_pending_report(classified):
    assert rp.pending_detail(classified, "Outros").count() == 1


def test_blank_date_fails_a_start_bound_but_passes_an_end_bound(classified):
    records = db.stage_records(classified)
    sy03 = F.col("logger") == "SY03"
    assert db.filter_stage(records, fim="2026-05-01").filter(sy03).count() == 1
    assert db.filter_stage(records, inicio="2000-01-01").filter(sy03).count() == 0


def test_search_is_literal_and_may_span_the_space(classified):
    records = db.stage_records(classified)
    assert db.filter_stage(records, q=" 100 sy02 ").count() == 2
    assert db.filter_stage(records, q="%").count() == 0
    assert db.filter_stage(records, q="   ").count() == records.count()


def test_equipment_without_pending_rows_gives_empty_tables(classified):
    detail = rp.pending_detail(classified, "Nenhum")
    assert detail.count() == 0
    assert detail.columns == rp.DETAIL_COLUMNS
    summary = rp.cutoff_summary(rp.cutoff_split(detail)).collect()
    assert [(r.pedidos, r.loggers) for r in summary] == [(0, 0)] * 4
    assert rp.order_summary(detail).columns == rp.SUMMARY_COLUMNS


def test_deadline_panels_count_missing_flag_as_outside(spark):
    rows = [
        ("Ares", "2026-05", 1, True), ("Ares com sonda", "2026-05", 5, False), ("Ares", "", None, False),
        ("Outros", "2026-06", 2, True), ("Syos", "2026-06", 4, False),
    ]
    sla = spark.createDataFrame(rows, "equipamento string, mes_entrega string, dias_inclusao int, dentro_sla boolean")
    eq = {r.label: (r.total, r.dentro, r.fora) for r in sl.by_equipment(sla).collect()}
    assert eq == {"Ares": (2, 1, 1), "Ares com sonda": (1, 0, 1), "Syos": (2, 1, 1)}
    months = {r.mes_entrega: (r.total, r.dentro, r.fora) for r in sl.ares_by_month(sla).collect()}
    assert months == {"2026-05": (2, 1, 1), "Sem categoria": (1, 0, 1)}


def test_results_do_not_depend_on_partitioning(classified):
    detail = rp.pending_detail(classified, "Syos")
    a = sorted(map(tuple, rp.order_summary(detail).collect()))
    b = sorted(map(tuple, rp.order_summary(detail.repartition(7, "logger")).collect()))
    assert a == b


def test_a_new_rule_and_a_lost_column_take_effect_in_the_same_session(spark, small, tmp_path):
    from coldtrace.plans import pending
    from coldtrace.sources.tables import SCHEMAS, MissingColumnError, read_table

    base = str(tmp_path)
    for name in SCHEMAS:
        read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    kinds = lambda: {r[0] for r in pending.classified_stage(spark, base).select("equipamento_cls").distinct().collect()}
    assert "Novo" not in kinds()
    letters = [(chr(c), "Novo") for c in range(65, 91)]
    spark.createDataFrame(letters, "prefix string, equipamento string").write.mode("append").parquet(f"{base}/prefix_rules.parquet")
    assert "Novo" in kinds()
    read_table(spark, small, "stage_rows").drop("uf").write.mode("overwrite").parquet(f"{base}/stage_rows.parquet")
    with pytest.raises(MissingColumnError):
        pending.classified_stage(spark, base)


def test_profile_of_an_empty_feed_lists_every_column(spark):
    profile = quality_profile(spark.createDataFrame([], STAGE_COLUMNS)).collect()
    assert len(profile) == 13 and all(r.linhas == r.nulos == r.vazios == r.distintos == 0 for r in profile)


def test_a_hot_order_is_split_in_the_count_join(spark):
    names = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        order = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        rows = spark.range(0, 60_000, 1, 8).select(order.alias("pedido"), F.sha2(F.col("id").cast("string"), 256).alias("logger"))
        counted = rp.with_order_count(rows, "pedido")
        assert {r.n for r in counted.where("pedido = 'hot'").groupBy("qtd_pendentes_no_pedido").count().toDF("n", "rows").collect()} == {30_000}
        counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_the_longest_prefix_wins_whatever_characters_it_has(spark, rules):
    lengths = [("A", "a"), ("A.", "dot"), ("A.B|C", "bar"), ("A\\E", "slash"), ("ABCDEFG", "long")]
    none = spark.createDataFrame([], "a string, b string")
    made = RuleTables(spark.createDataFrame(lengths, "prefix string, equipamento string"), none.toDF("faixa_termica", "tipo_termico"), none.toDF("alias", "modal"))
    want = {"A1": "a", "A.B": "dot", "A.B|C9": "bar", "A\\E9": "slash", "ABCDEFGH": "long", "B": "Outros", "": "Outros", None: "Outros"}
    df = spark.createDataFrame([(k,) for k in want], "serial string")
    out = made.equipment_by_prefix(df, F.col("serial"), "eq")
    assert {r.serial: r.eq for r in out.collect()} == want
    plan = lambda r: r.equipment_by_prefix(df, F.col("serial"), "eq")._jdf.queryExecution().optimizedPlan().toString()
    assert plan(made).count("Join") == plan(rules).count("Join") == 1


def deadline_rows(spark, rules, **floor):
    """Three loggers delivered on different days, all registered."""
    registry = spark.createDataFrame(
        [(k, "100", f"SY{k}", True, "Ann Lee; Ltd" if k == 1 else None, ts("2026-05-10 08:00")) for k in (1, 2, 3)],
        "order_item_id long, pedido string, logger string, usable boolean, cliente string, inclusao timestamp_ntz",
    )
    stage = [(k, d) for k, d in ((1, "2026-05-01 00:00"), (2, "2026-05-08 23:59"), (3, "2026-05-09 00:00"))]
    delivered = spark.createDataFrame(
        [("100", f"SY{k}", "multimodal" if k == 1 else "rodoviario", True, ts(d)) for k, d in stage],
        "pedido string, logger string, modal string, entregue boolean, entrega timestamp_ntz",
    )
    return sl.sla_rows(registry, delivered, spark.createDataFrame([], "pedido string, motivo string"), rules, **floor)


def test_deadline_floor_includes_its_own_day(spark, rules):
    assert {r.logger for r in deadline_rows(spark, rules).collect()} == {"SY1", "SY2", "SY3"}
    assert {r.logger for r in deadline_rows(spark, rules, sla_data_min="2026-05-08").collect()} == {"SY2", "SY3"}
    assert {r.logger for r in deadline_rows(spark, rules, sla_data_min=dt.date(2026, 5, 9)).collect()} == {"SY3"}


def test_pickup_floor_drops_rows_without_pickup(classified):
    kept = db.stage_records(classified, data_min="2026-05-30").collect()
    assert {r.logger for r in kept} == {"SY01", "SY04", "xa09"}
    assert {r.logger for r in db.stage_records(classified, data_min=dt.date(2026, 6, 2)).collect()} == {"SY01", "xa09"}


@pytest.mark.parametrize(
    ("terms", "loggers"),
    [
        ({}, {"SY1", "SY2", "SY3"}),
        ({"inicio": "2026-05-08"}, {"SY2", "SY3"}),
        ({"fim": "2026-05-08"}, {"SY1", "SY2"}),
        ({"inicio": "2026-05-02", "fim": "2026-05-08"}, {"SY2"}),
        ({"modal": "MultiModal"}, {"SY1"}),
        ({"modal": "Todos", "equipamento": ""}, {"SY1", "SY2", "SY3"}),
        ({"equipamento": "Syos"}, {"SY1", "SY2", "SY3"}),
        ({"equipamento": "Ares"}, set()),
        ({"q": " ann lee; "}, {"SY1"}),
        ({"q": "100 sy2"}, {"SY2"}),
        ({"q": "%"}, set()),
        ({"modal": "Rodoviário", "q": "sy3"}, {"SY3"}),
    ],
)
def test_every_term_of_the_deadline_filter(spark, rules, terms, loggers):
    records = db.sla_records(deadline_rows(spark, rules))
    assert {r.logger for r in db.filter_sla(records, **terms).collect()} == loggers


def test_run_stamp_is_the_wall_clock_of_sao_paulo():
    assert sao_paulo_stamp(dt.datetime(2026, 5, 27, 2, 30, tzinfo=dt.timezone.utc)) == "26/05/2026 23:30"
    assert sao_paulo_stamp(dt.datetime(2026, 5, 27, 2, 30)) == "26/05/2026 23:30"
    # Summer time was in force at the turn of 2018.
    assert sao_paulo_stamp(dt.datetime(2018, 12, 31, 23, 5, tzinfo=dt.timezone.utc)) == "31/12/2018 21:05"


def test_tables_come_in_report_order(classified):
    detail = rp.pending_detail(classified, "Syos")
    assert [(r.pedido, r.logger) for r in rp.detail_order(detail).collect()] == [
        ("100", "SY01"), ("200", "SY04"), ("100", "SY02"), ("100", "SY02"), (" 300", "SY05"), ("200", "SY03")
    ]
    assert [r.pedido for r in rp.order_summary(detail).collect()] == ["100", "200", " 300"]
    months = [r.mes_entrega for r in rp.single_breakdown(detail, "mes_entrega").collect()]
    assert months == ["2026-06", "2026-05", ""]
    assert [(r.uf, r.loggers) for r in rp.single_breakdown(detail, "uf").collect()] == [("", 2), ("SP", 2), ("MG", 1), ("RJ", 1)]
    panels = db.stage_panels(db.stage_records(classified)).collect()
    order = [name for name, *_ in db.STAGE_PANELS]
    keys = [(order.index(r.panel), -r.value, r.label) for r in panels]
    assert keys == sorted(keys) and len({r.panel for r in panels}) == len(order)


def test_deadline_panels_put_months_after_equipment(spark, rules):
    rows = db.sla_panels(db.sla_records(deadline_rows(spark, rules))).collect()
    assert [(r.panel, r.label, r.total, r.dentro) for r in rows] == [("sla_equipamento", "Syos", 3, 2)]
    assert [r.label for r in sl.by_equipment(deadline_rows(spark, rules)).collect()] == ["Syos"]


def test_quality_profile_reads_each_column_on_its_own(spark, scratch):
    spark.createDataFrame([], STAGE_COLUMNS).write.parquet(f"{scratch}/feed")
    plan = quality_profile(spark.read.parquet(f"{scratch}/feed"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pedido:string>" in plan and "ReadSchema: struct<logger:string>" in plan


def test_delivered_records_come_first_without_a_shuffle(spark):
    rows = [(str(i), "em_transito" if i % 3 else "pendente") for i in range(12)]
    ordered = db.delivered_first(spark.createDataFrame(rows, "pedido string, status string"))
    assert "Exchange" not in ordered._jdf.queryExecution().executedPlan().toString()
    assert [r.status for r in ordered.collect()] == ["pendente"] * 4 + ["em_transito"] * 8
