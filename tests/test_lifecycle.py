"""Lifecycle jobs against plain Python over the same rows."""

import datetime as dt
import math
import os
from collections import defaultdict
from itertools import groupby

import pytest

from coldtrace.operators import lifecycle as lc
from coldtrace.plans import lifecycle
from coldtrace.plans.context import Context


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def registrations(ctx):
    found = defaultdict(list)
    for r in ctx.registry.where("usable").collect():
        found[r.pedido, r.logger].append(r.inclusao)
    return found


def status_at(t, rows, registered):
    _, delivered = max((r for r in rows if r[0] <= t))
    return "em_transito" if not delivered else "inserido" if any(i is None or i <= t for i in registered) else "pendente"


def test_status_history_matches_the_status_at_every_instant(spark, base):
    ctx = Context(spark, base)
    registered, loads, wanted = registrations(ctx), defaultdict(list), set()
    for r in ctx.stage_valid.collect():
        loads[r.pedido.strip(), r.logger.strip()].append((r.loaded_at, r.entregue))
    for key, rows in loads.items():
        first = min(rows)[0]
        instants = sorted({t for t, _ in rows} | {i for i in registered[key] if i is not None and i > first})
        spans = [(s, next(ts)[0]) for s, ts in groupby(((t, status_at(t, rows, registered[key])) for t in instants), key=lambda x: x[1])]
        wanted |= {(*key, s, a, b) for (s, a), b in zip(spans, [a for _, a in spans[1:]] + [None], strict=True)}
    found = lifecycle.logger_status_history(spark, base).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_backlog_flow_ends_with_the_loggers_still_pending(spark, base):
    last, before = {}, defaultdict(int)
    for r in sorted(lifecycle.backlog_flow_daily(spark, base).collect(), key=lambda r: r.dia):
        assert r.saldo == before[r.equipamento] + r.entradas - r.saidas >= 0
        last[r.equipamento] = before[r.equipamento] = r.saldo
    assert sum(last.values()) == Context(spark, base).current_reconciled.where("status = 'pendente'").count()


def test_trips_match_a_walk_over_each_logger(spark, base):
    loggers, wanted = defaultdict(list), set()
    for r in Context(spark, base).current.where("coleta is not null").collect():
        loggers[r.logger].append(r)
    for rows in loggers.values():
        rows.sort(key=lambda r: (r.coleta, r.pedido))
        for n, r in enumerate(rows):
            last = rows[n - 1] if n else None
            idle = int((r.coleta - last.entrega) / dt.timedelta(days=1)) if last and last.entrega else None
            clash = any(not e.entregue or (e.entrega and e.entrega > r.coleta) for e in rows[:n])
            wanted.add((r.pedido, r.logger, n + 1, r.coleta, r.entrega, last and last.pedido, idle, bool(clash)))
    assert {tuple(r) for r in lifecycle.logger_trips(spark, base).collect()} == wanted


def test_misfiled_registrations_match_all_pairs(spark, base):
    ctx, by_serial = Context(spark, base), defaultdict(list)
    seen = {(r.pedido, r.logger) for r in ctx.current.collect()}
    for r in ctx.registry.where("usable").collect():
        if (r.pedido, r.logger) not in seen:
            by_serial[r.logger.upper()].append(r)
    pending = ctx.current_reconciled.where("status = 'pendente'").collect()
    wanted = [(p.pedido, p.logger, r.order_item_id, "grafia" if p.pedido == r.pedido else "outro_pedido") for p in pending for r in by_serial[p.logger.upper()]]
    found = [(r.pedido, r.logger, r.order_item_id, r.motivo) for r in lifecycle.misfiled_registrations(spark, base).collect()]
    assert sorted(found) == sorted(wanted)


def test_completion_and_cohorts_match_counts(spark, base):
    ctx = Context(spark, base)
    registered, excluded = registrations(ctx), {r.pedido.strip() for r in ctx.t.sla_exclusions.collect()}
    weeks, months = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r in ctx.current.where("entregue").collect():
        times = registered[r.pedido, r.logger]
        week = weeks[r.pedido, r.entrega and (r.entrega - dt.timedelta(days=r.entrega.weekday())).date()]
        week[0] += 1
        week[1] += bool(times)
        if r.entrega and r.pedido not in excluded:
            delay = min(((i.date() - r.entrega.date()).days for i in times if i), default=math.inf)
            for days in lc.COHORT_DAYS:
                months[f"{r.entrega:%Y-%m}", days][0] += 1
                months[f"{r.entrega:%Y-%m}", days][1] += delay <= days
    assert {(r.pedido, r.semana): [r.entregues, r.inseridos] for r in lifecycle.order_completion(spark, base).collect()} == weeks
    assert {(r.mes, r.dias): [r.entregues, r.inseridos] for r in lifecycle.registration_cohorts(spark, base).collect()} == months


def test_every_deadline_row_has_one_operator(spark, base):
    from coldtrace.plans.dashboard import sla_rows

    rows = lifecycle.registration_lag_by_operator(spark, base).collect()
    assert sum(r.total for r in rows) == sla_rows(spark, base).count()
    assert all(r.operador == r.operador.strip() and r.total == r.dentro + r.fora for r in rows)


def test_transit_percentiles_are_occurring_values(spark):
    start = dt.datetime(2026, 1, 1)
    hours = [1.25, 1.5, 1.5, 2.0, 30.0, 31.5, 31.75]
    rows = [(" sp", "Aéreo", start, start + dt.timedelta(hours=h)) for h in hours] + [("SP", "Aéreo", start, None), (None, "", start, start - dt.timedelta(hours=1))]
    found = {r.uf: r for r in lc.transit_times(spark.createDataFrame(rows, "uf string, modal string, coleta timestamp_ntz, entrega timestamp_ntz")).collect()}
    sp, none = found["SP"], found["Sem categoria"]
    assert (sp.entregues, sp.medidos, sp.horas_mediana, sp.horas_p95) == (8, 7, 2.0, 31.75) and sp.horas_media == pytest.approx(sum(hours) / 7)
    assert tuple(none) == ("Sem categoria", "Sem categoria", 1, 0, None, None, None)


def test_dates_of_saved_pages_are_read_leniently(spark):
    wanted = {
        "2026-5-7T10:00": dt.datetime(2026, 5, 7, 10), "07/05/2026": dt.datetime(2026, 5, 7), " 7/5/2026 23:59:58\n": dt.datetime(2026, 5, 7, 23, 59, 58),
        "2026-02-30": None, "2026-5-007": None, "27-05-2026": None, "2026-05-07 24:00": None, "2026-05-07 10:00:60": None, "2026-05-07  10:00": None, "07/05/2026 1:00": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", lc.lenient_timestamp("t").alias("at")).collect()
    assert {r.t: r.at for r in rows} == wanted
