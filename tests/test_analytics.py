"""Estimates against exact answers, components against a plain union-find,
models against held-out data, and the shape of the main plans."""

import math
import os

import pytest
from pyspark.sql import functions as F

from coldtrace.functions.text import utrim
from coldtrace.operators.graph import order_components
from coldtrace.plans import analytics, dashboard, pending
from coldtrace.plans.context import Context


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    est = {r.uf: r for r in analytics.approx_distinct_pending_orders(spark, base).collect()}
    pend = Context(spark, base).classified.filter(F.col("status") == "pendente")
    exact = pend.groupBy(F.coalesce("uf", F.lit("")).alias("uf")).agg(
        F.countDistinct(utrim("pedido")).alias("p"), F.countDistinct(utrim("logger")).alias("l"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert set(est) == {r.uf for r in exact}
    for r in exact:
        e = est[r.uf]
        assert e.linhas == r.n
        assert abs(e.pedidos_est - r.p) <= 0.05 * r.p
        assert abs(e.loggers_est - r.l) <= 0.05 * r.l


def test_quantiles_fall_in_the_allowed_rank_window(spark, sf001):
    sla = dashboard.sla_rows(spark, sf001).filter(F.col("dias_inclusao").isNotNull())
    values = {}
    for r in sla.select("mes_entrega", "dias_inclusao").collect():
        values.setdefault(r.mes_entrega, []).append(r.dias_inclusao)
    out = dashboard.sla_days_quantiles(spark, sf001).collect()
    assert {r.mes_entrega for r in out} == set(values)
    for r in out:
        vs = sorted(values[r.mes_entrega])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and ranks[0] <= hi and ranks[-1] >= lo


def test_heavy_orders_meet_the_share_bounds(spark, sf001):
    got = {r.pedido: r for r in analytics.approx_pending_heavy_orders(spark, sf001).collect()}
    pend = Context(spark, sf001).classified.filter(F.col("status") == "pendente")
    counts = {r.p: r.n for r in pend.groupBy(utrim("pedido").alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.005 * total:
            assert p not in got
    for p, r in got.items():
        assert abs(r.loggers_est - counts[p]) <= 0.005 * total
        assert r.share_est == pytest.approx(r.loggers_est / total)


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_logger = {}
    for p, lg in edges:
        find(p)
        by_logger.setdefault(lg, []).append(p)
    for ps in by_logger.values():
        for a in ps[1:]:
            ra, rb = find(ps[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {p: find(p) for p in parent}
    members = {}
    for p, c in comp.items():
        members.setdefault(c, []).append(p)
    return {p: (min(members[c]), len(members[c])) for p, c in comp.items()}


def test_components_match_union_find_on_a_chain(spark):
    # Orders linked through a chain of shared loggers, plus a lone order; made up for the test.
    edges = [("o5", "a"), ("o4", "a"), ("o4", "b"), ("o3", "b"), ("o3", "c"), ("o2", "c"), ("o1", "d"), ("o9", "e"), ("o9", "e")]
    df = spark.createDataFrame(edges, "pedido string, logger string")
    got = {r.pedido: (r.componente, r.tamanho) for r in order_components(df).collect()}
    assert got == union_find(edges)
    assert got["o5"] == ("o2", 4) and got["o1"] == ("o1", 1)


def test_components_match_union_find_on_real_rows(spark, small):
    ctx = Context(spark, small)
    open_rows = ctx.reconciled.filter(F.col("status").isin("pendente", "em_transito"))
    edges = [(r.p, r.l) for r in open_rows.select(utrim("pedido").alias("p"), utrim("logger").alias("l")).distinct().collect()]
    got = {r.pedido: (r.componente, r.tamanho) for r in analytics.device_reuse_chains(spark, small).collect()}
    assert got == union_find(edges)


def test_models_report_held_out_quality(spark, sf001):
    delay = analytics.registration_delay_model(spark, sf001)
    row = delay.first()
    assert delay.count() == Context(spark, sf001).classified.filter(
        (F.col("status") == "pendente") & F.col("entrega").isNotNull()
    ).count()
    assert row.rmse_teste <= row.rmse_base * 1.05
    breach = analytics.sla_breach_classifier(spark, sf001)
    b = breach.first()
    assert 0.0 <= b.prob_fora <= 1.0 and 0.0 <= b.auc_teste <= 1.0


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def batch_jobs():
    from test_sql_statements import JOBS

    return [JOBS[name] for name in sorted(JOBS)] + [analytics.approx_distinct_pending_orders, dashboard.sla_days_quantiles]


@pytest.mark.parametrize("job", batch_jobs(), ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small, job):
    text = plan_text(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_zero_registered_detail_reads_the_feed_once(spark, small):
    text = plan_text(pending.zero_registered_detail(spark, small))
    for table in ("stage_rows", "reg_order_items", "reg_devices", "reg_orders"):
        assert f"/{table}.parquet" not in text


def test_scan_reads_only_needed_columns(spark, small):
    df = pending.registered_orders(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "model" not in text and "item_status" not in text


def test_pending_aging_matches_a_plain_count(spark, sf001):
    from coldtrace.plans import quality

    out = {(r.equipamento, r.faixa_dias): (r.loggers, r.pedidos, r.max_dias) for r in quality.pending_aging(spark, sf001).collect()}
    ctx = Context(spark, sf001)
    asof = ctx.t.stage_rows.agg(F.max("loaded_at")).first()[0]
    rows = ctx.classified.filter((F.col("status") == "pendente") & F.col("entrega").isNotNull()).select(
        "equipamento_cls", "pedido", "entrega"
    ).collect()
    want = {}
    for r in rows:
        days = (asof - r.entrega).days
        label = "futuro" if days < 0 else next(
            (f"{lo}-{hi}" for lo, hi in ((0, 3), (4, 7), (8, 15), (16, 30)) if days <= hi), "31+"
        )
        n, orders, mx = want.get((r.equipamento_cls, label), (0, set(), None))
        orders.add(r.pedido.strip())
        want[(r.equipamento_cls, label)] = (n + 1, orders, days if mx is None else max(mx, days))
    assert out == {k: (n, len(o), mx) for k, (n, o, mx) in want.items()}
