"""Report files, CSV round trip, month-partitioned store and snapshot versions.

Rows with separators, quotes and line breaks are invented for the tests.
"""

import glob
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coldtrace.plans import report_files, stored
from coldtrace.plans.context import Context
from coldtrace.sinks import csv as csvsink
from coldtrace.sinks.storage import COMMIT_MARKER


def read_back(path):
    """Parse every part file by the export rules; returns (headers, records)."""
    headers, records = [], []
    for f in sorted(glob.glob(f"{path}/part-*")):
        text = open(f, encoding="utf-8", newline="").read()
        lines, cur, quoted = [], [], False
        for ch in text:
            if ch == '"':
                quoted = not quoted
            if ch == "\n" and not quoted:
                lines.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
        if lines:
            headers.append(lines[0])
            records += [csvsink.parse_line_fields(line) for line in lines[1:]]
    return headers, records


def test_csv_round_trip_keeps_every_character(spark, scratch):
    rows = [("a;b", 'say "hi"', "line1\nline2", "cr\rhere", None, "", " keep spaces ")]
    cols = "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string"
    df = spark.createDataFrame(rows * 3, cols).repartition(2)
    path = f"{scratch}/out"
    header = csvsink.write_csv(df, path)
    headers, records = read_back(path)
    assert header.startswith("\ufeff") and all(h == header for h in headers)
    assert records == [["a;b", 'say "hi"', "line1\nline2", "cr\rhere", "", "", " keep spaces "]] * 3


def test_an_empty_table_still_has_its_header(spark, scratch):
    header = csvsink.write_csv(spark.createDataFrame([], "a string, b int"), f"{scratch}/out")
    assert read_back(f"{scratch}/out") == ([header], [])
    assert [r.linha for r in csvsink.read_lines(spark, f"{scratch}/out", header).collect()] == [header]


def test_csv_lines_are_built_without_python(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(csvsink, "size_of", lambda spark, path: 1)
    write = DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, path: (plans.append(self._df._jdf.queryExecution().toString()), write(self, path)))
    csvsink.write_csv(spark.range(5).repartition(3), f"{scratch}/out")
    assert len(plans) == 1 and "Python" not in plans[0] and "InArrow" not in plans[0]


def test_report_csv_export_lines_read_back_as_the_table(spark, sf001, scratch):
    lines = report_files.report_csv_export(spark, sf001, out_dir=scratch)
    ctx = Context(spark, sf001)
    from coldtrace.operators import reports as rp

    table = report_files.display_text(
        rp.zero_registered_detail(ctx.classified, ctx.registered_orders)
    )
    got = lines.collect()
    assert got[0].linha.startswith("\ufeffpedido;logger;")
    headers, records = read_back(f"{scratch}/csv/syos_pendentes_pedidos_zerados_orders")
    want = sorted(tuple(r) for r in table.collect())
    assert sorted(tuple(r) for r in records) == want
    assert len(got) == 1 + len(want)


def test_bundle_lists_tables_in_report_order(spark, sf001, scratch):
    m = report_files.report_bundle_write(spark, sf001, report="outros", out_dir=scratch).collect()
    names = [r.tabela for r in m]
    assert names[:3] == ["Entrega antes 27-05-2026", "Entrega apos 27-05-2026", "Resumo corte entrega"]
    assert names.index("Resumo por prefixo") + 1 == names.index("Resumo por UF")
    cols = {r.tabela: r.colunas for r in m}
    assert cols["Analitico completo"] == 17 and cols["Resumo por pedido"] == 11 and cols["Resumo por UF"] == 3
    detail = spark.read.parquet(f"{scratch}/tables/Analitico completo").count()
    split = sum(r.linhas for r in m if r.tabela.startswith("Entrega") or r.tabela == "Sem data entrega")
    assert split == detail
    assert len(glob.glob(f"{scratch}/csv/*")) == 3


def test_report_tables_keep_the_one_sorted_order(spark, sf001, scratch, monkeypatch):
    from coldtrace.operators import reports as rp

    sorts = []
    order = rp.detail_order
    monkeypatch.setattr(rp, "detail_order", lambda df: (sorts.append(1), order(df))[1])
    rows = report_files.syos_pending_report(spark, sf001, out_dir=scratch)
    assert sorts == [1] and "rangepartitioning" not in rows._jdf.queryExecution().toString()
    key = lambda r: (r.coleta is None, -r.coleta.timestamp() if r.coleta else 0, r.pedido, r.logger)
    got = [key(r) for r in rows.collect()]
    assert len(got) > 10 and got == sorted(got)
    for table in ("Entrega antes 27-05-2026", "Entrega apos 27-05-2026"):
        files = sorted(glob.glob(f"{scratch}/tables/{table}/part-*"))
        got = [key(r) for f in files for r in spark.read.parquet(f).collect()]
        assert got and got == sorted(got)
    _, records = read_back(f"{scratch}/csv/syos_pendentes_analitico")
    assert [tuple(r) for r in records] == [tuple(r) for r in report_files.display_text(rows).collect()]


def test_zero_report_writes_six_tables_and_one_csv(spark, sf001, scratch):
    m = report_files.report_bundle_write(spark, sf001, report="zero", out_dir=scratch).collect()
    assert [r.ordem for r in m] == list(range(1, 7))
    assert [os.path.basename(p) for p in glob.glob(f"{scratch}/csv/*")] == ["syos_pendentes_pedidos_zerados_orders"]


def test_partitioned_store_replaces_only_rewritten_months(spark, sf001, scratch):
    rows = Context(spark, sf001).classified
    store = stored.MonthStore(spark, f"{scratch}/by_month")
    store.write(rows)
    before = {r.mes_entrega: r.linhas for r in stored.month_counts(store.read(rows.schema)).collect()}
    assert sum(before.values()) == rows.count() and "" in before
    back = sorted(tuple(str(x) for x in r) for r in store.read(rows.schema).select(*rows.columns).collect())
    assert back == sorted(tuple(str(x) for x in r) for r in rows.collect())
    one_month = rows.filter(F.col("mes_entrega_cls") == "2026-03").limit(5)
    store.write(one_month)
    after = {r.mes_entrega: r.linhas for r in stored.month_counts(store.read(rows.schema)).collect()}
    assert after["2026-03"] == 5
    assert {k: v for k, v in after.items() if k != "2026-03"} == {k: v for k, v in before.items() if k != "2026-03"}
    # Files follow the size of the data, not the number of tasks.
    first = min(glob.glob(f"{scratch}/by_month/runs/*"), key=os.path.getmtime)
    assert len(glob.glob(f"{first}/*/*.parquet")) == len(before)
    # The replaced rows are still on disk in the first run's folder.
    assert len(os.listdir(f"{scratch}/by_month/runs")) == 2


def test_snapshot_refresh_commits_whole_versions(spark, small, scratch):
    head = stored.dashboard_snapshot_refresh(spark, small, root=scratch, dsn="teste").first()
    store = stored.SnapshotStore(spark, scratch)
    assert head.stage_records == store.read("stage").count()
    assert head.sla_records == store.read("sla").count()
    stored_files = sorted(glob.glob(f"{store.versions.path(1)}/stage/part-*"))
    in_transit = ['"status":"em_transito"' in line for f in stored_files for line in open(f, encoding="utf-8")]
    assert in_transit == sorted(in_transit) and in_transit.count(False) > 0
    # A later run that never commits leaves the previous snapshot as the current one.
    partial = store.versions.begin(2)
    spark.range(3).write.json(f"{partial}/stage")
    assert store.versions.latest() == 1
    assert not os.path.exists(f"{partial}/{COMMIT_MARKER}")
    second = stored.dashboard_snapshot_refresh(spark, small, root=scratch, dsn="teste")
    assert store.versions.latest() == 2 and second.first().stage_records == head.stage_records
    assert os.path.exists(f"{partial}/stage") and store.versions.path(2) != partial
    assert store.read("header", version=1).first().dsn == "teste"
    assert "" not in [f for r in store.read("stage").limit(50).collect() for f in [r.status]]


def test_ingest_writes_stage_table_and_quarantine(spark, small, scratch):
    from coldtrace.plans import pending

    judged = pending.stage_ingest_validate(spark, small, out_dir=scratch)
    total = spark.read.parquet(f"{small}/stage_rows.parquet").count()
    stage = pending.stored_stage_table(spark, scratch)
    bad = pending.stored_quarantine(spark, scratch)
    assert judged.count() == total == stage.count() + bad.count()
    assert bad.filter("reason IS NULL").count() == 0
    assert judged.filter("valid").count() == stage.count()


def test_registry_extract_writes_the_flat_table(spark, small, scratch):
    from coldtrace.plans import pending

    flat = pending.registry_extract(spark, small, out_dir=scratch)
    assert flat.count() == spark.read.parquet(f"{scratch}/flat").count() > 0


def test_a_data_line_like_the_header_is_read_back(spark, scratch):
    df = spark.createDataFrame([("a", "b"), ("a", "b"), ("x", "y")], "a string, b string").repartition(2)
    header = csvsink.write_csv(df, f"{scratch}/csv")
    lines = [r.linha for r in csvsink.read_lines(spark, f"{scratch}/csv", header).collect()]
    assert lines[0] == header and sorted(lines[1:]) == ["a;b", "a;b", "x;y"]


def test_worklist_report_writes_its_table_and_csv(spark, small, scratch):
    rows = report_files.sensor_web_report(spark, small, scratch)
    assert rows.count() > 0
    assert glob.glob(f"{scratch}/tables/*/*.parquet") and glob.glob(f"{scratch}/csv/*/*.txt")
