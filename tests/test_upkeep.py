"""Registry upkeep, late registrations, fleet status and page figures against plain Python over the same rows."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from coldtrace.operators import graph, upkeep
from coldtrace.operators import pages as pg
from coldtrace.operators import reconcile as rc
from coldtrace.plans import dashboard, lifecycle, pages
from coldtrace.plans import upkeep as jobs
from coldtrace.plans.context import Context

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def newest(rows, name):
    groups = defaultdict(list)
    for r in rows:
        if (r[name] or "").strip():
            groups[r[name].strip()].append((r.created_at, r.id))
    return {k: max(v)[1] for k, v in groups.items()}


def test_imported_registrations_leave_only_the_refused_pending(spark, base, scratch):
    ctx, path = Context(spark, base), f"{scratch}/import"
    rows = jobs.registration_import(spark, base, path).collect()
    orders, devices = newest(ctx.t.reg_orders.collect(), "order_code"), newest(ctx.t.reg_devices.collect(), "serial_number")
    pending = {(r.pedido, r.logger) for r in ctx.current_reconciled.where("status = 'pendente'").collect()}
    why = {(True, True): None, (False, True): "sem_pedido", (True, False): "sem_dispositivo", (False, False): "sem_ambos"}
    wanted = {(p, s, orders.get(p), devices.get(s), why[p in orders, s in devices]) for p, s in pending}
    assert len(rows) == len(wanted) and {tuple(r) for r in rows} == wanted
    ready = spark.read.parquet(f"{path}/tabela=importar") if any(r.motivo is None for r in rows) else None
    if ready is not None:
        new = ready.selectExpr("-monotonically_increasing_id() - 1 as id", "fk_order", "fk_device", "timestamp_ntz'2026-01-01' as created_at", "'novo' as item_status")
        registry = rc.registry_extract(ctx.t.reg_orders, ctx.t.reg_order_items.unionByName(new), ctx.t.reg_devices)
        left = rc.reconcile_status(ctx.current, rc.registered_keys(registry)).where("status = 'pendente'").collect()
        assert {(r.pedido, r.logger) for r in left} == {r[:2] for r in wanted if r[4]}


def test_merging_keeps_one_registration_and_changes_nothing_when_repeated(spark, base, scratch):
    t = Context(spark, base).t
    rows = {r.id: r for r in jobs.registry_merge_duplicates(spark, base, scratch).collect()}
    kept = {}
    for table, name in ((t.reg_orders, "order_code"), (t.reg_devices, "serial_number")):
        found = table.collect()
        best = newest(found, name)
        kept[name] = {r.id: best.get((r[name] or "").strip(), r.id) for r in found}
    groups, moved = defaultdict(list), {}
    for r in t.reg_order_items.collect():
        moved[r.id] = kept["order_code"].get(r.fk_order, r.fk_order), kept["serial_number"].get(r.fk_device, r.fk_device)
        groups[moved[r.id] if None not in moved[r.id] else r.id].append((r.item_status == "cancelado", r.created_at is None, r.created_at or dt.datetime.min, r.id))
    stays = {r[-1]: min(g)[-1] for g in groups.values() for r in g}
    assert {k: (r.fk_order, r.fk_device, r.item_mantido) for k, r in rows.items()} == {k: (*moved[k], stays[k]) for k in moved}
    merged = Context(spark, scratch)
    pairs = lambda ctx: {tuple(r) for r in ctx.keys.collect()}
    assert pairs(merged) == pairs(Context(spark, base))
    again = jobs.registry_merge_duplicates(spark, scratch, f"{scratch}/again").collect()
    assert len(again) == len(set(stays.values())) and all(tuple(r) == (*rows[r.id][:3], r.id) for r in again)


def test_sessions_match_a_walk_over_each_user(spark, base):
    t, users, work, wanted = Context(spark, base).t, defaultdict(set), defaultdict(list), set()
    for r in t.reg_item_users.collect():
        if (r.usuario or "").strip():
            users[r.item_id].add(r.usuario.strip().lower())
    for r in t.reg_order_items.where("created_at is not null").collect():
        if users[r.id]:
            work[min(users[r.id])].append((r.created_at, r.fk_order))
    for user, rows in work.items():
        rows.sort()
        starts = [i for i, r in enumerate(rows) if not i or r[0] - rows[i - 1][0] > dt.timedelta(minutes=30)]
        for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
            wanted.add((user, rows[a][0], rows[b - 1][0], b - a, len({o for _, o in rows[a:b]})))
    found = jobs.operator_sessions(spark, base).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_a_session_goes_on_after_exactly_half_an_hour(spark):
    # Made up for the test: gaps of 30 minutes, 30 minutes and a microsecond, and one over midnight.
    start = dt.datetime(2026, 1, 1, 22, 59, 59)
    gaps = [dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(minutes=29)]
    times = [start + sum(gaps[: i + 1], dt.timedelta(0)) for i in range(4)]
    items = spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "id long, fk_order long, created_at timestamp_ntz")
    users = spark.createDataFrame([(i, " Ana" if i % 2 else "ANA ") for i in range(4)], "item_id long, usuario string")
    found = sorted(map(tuple, upkeep.work_sessions(items, users).collect()))
    assert found == [("ana", times[0], times[1], 2, 1), ("ana", times[2], times[3], 2, 1)]


def test_causes_of_missed_deadlines(spark, base):
    ctx, notice = Context(spark, base), defaultdict(list)
    for r in ctx.stage_valid.where("entregue and entrega is not null").collect():
        notice[r.pedido.strip(), r.logger.strip()].append(r.loaded_at)
    orders, devices = ({r.id: r.created_at for r in t.collect()} for t in (ctx.t.reg_orders, ctx.t.reg_devices))
    items, wanted = {r.id: r for r in ctx.t.reg_order_items.collect()}, Counter()
    for r in dashboard.sla_rows(spark, base).where("not dentro_sla").collect():
        item = items[r.order_item_id]
        at = {"aviso": min(notice[r.pedido, r.logger]), "pedido": orders[item.fk_order], "dispositivo": devices[item.fk_device]}
        cause = "sem_inclusao"
        if r.inclusao:
            late = {k: t for k, t in at.items() if (t.date() - r.entrega.date()).days > 3 and t <= r.inclusao}
            cause = max(late, key=late.get) if late else "registro"
        wanted[r.order_item_id, r.pedido, r.logger, r.entrega, r.inclusao, *at.values(), cause] += 1
    assert Counter(map(tuple, jobs.sla_breach_causes(spark, base).collect())) == wanted


def test_fleet_status_follows_the_last_trip(spark, base):
    ctx, last = Context(spark, base), {}
    now = max(r.loaded_at for r in ctx.stage_valid.select("loaded_at").collect())
    states = {(r.pedido, r.logger): r for r in ctx.current_reconciled.collect()}
    for r in sorted(lifecycle.logger_trips(spark, base).collect(), key=lambda r: r.viagem):
        last[r.logger] = r
    wanted = set()
    for serial in {(r.serial_number or "").strip() for r in ctx.t.reg_devices.collect()} - {""}:
        trip = last.get(serial)
        if trip is None:
            wanted.add((serial, 0, None, None, "sem_viagem", None, None))
            continue
        state, seen = states[trip.pedido, serial], trip.entrega or trip.coleta
        wanted.add((serial, trip.viagem, trip.pedido, state.uf, state.status, seen, int((now - seen) / DAY)))
    found = jobs.device_fleet_status(spark, base).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_page_figures_match_a_json_parser(spark, base):
    texts = {r.page_id: r._json for r in pg.audit(Context(spark, base).t.saved_pages).where("valido").collect()}
    found = {r.page_id: r for r in pages.saved_page_kpi_history(spark, base).collect()}
    assert found.keys() == texts.keys()
    for page, text in texts.items():
        try:
            doc = json.loads(text)
        except ValueError:
            assert set(found[page][2:]) == {None}
            continue
        status, sla = Counter(r.get("status") for r in doc.get("stage") or []), doc.get("sla") or []
        within = sum(r.get("status_sla") == "dentro" for r in sla)
        wanted = [*(status[s] for s in ("pendente", "em_transito", "inserido")), len(sla), within, 100 * within / len(sla) if sla else None]
        assert list(found[page][2:]) == [*wanted, (doc.get("params") or {}).get("slaPrazoDias"), doc.get("onlyOrder")]


def test_broken_and_empty_page_documents(spark):
    # Made-up pages: one whose embedded text is no JSON, one without any record.
    html = "<script>const DATA = %s; const stage = 1; function render(){}</script></html>"
    rows = spark.createDataFrame([(1, html % '{"stage": nope}'), (2, html % '{"stage": null}')], "page_id long, html string")
    broken, empty = sorted(pg.key_figures(rows).collect())
    assert tuple(broken) == (1, *[None] * 8) and tuple(empty) == (2, 0, 0, 0, 0, 0, None, None, None)


def test_long_chains_of_orders_need_few_rounds(spark, monkeypatch):
    stored, real = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, name: stored.append(name) or real(df, name))
    chain = spark.range(100).selectExpr("format_string('%04d', id * 37 % 100) as pedido", "explode(array(id, id + 1)) as logger")
    found = graph.order_components(chain).collect()
    assert len(found) == 100 and {tuple(r[1:]) for r in found} == {("0000", 100)}
    assert stored.count("links") <= 1 + 4 * 10
