"""Saved-page audit, record extraction and lenient dates.

The pages are invented for the tests: a small script block around an
embedded document, damaged in one way per case.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from coldtrace.functions.dates import lenient_br_date
from coldtrace.operators import pages as pg
from coldtrace.plans import pages as plans

RECORD = {"pedido": "100", "logger": "SW08", "uf": "BA", "status": "pendente", "equipamento": "Sensor web",
          "data_coleta": "2026-5-7", "data_entrega": "2026-05-27T10:00"}


def page(doc="DOC", head="<html><body><script>\nconst DATA = ", tail=";\nconst stage = DATA.stage;\nfunction render(){}\n</script></body></html>\n"):
    body = json.dumps({"generatedAt": "27/05/2026 10:00", "stage": [RECORD]}, ensure_ascii=False) if doc == "DOC" else doc
    return head + body + tail


CASES = [
    (1, page(), None),
    (2, page(doc='{"generatedAt": "x};y", "stage": [{"pedido": "a\\"b", "logger": "c};d"}]}'), None),
    (3, page(doc='{"generatedAt": "g"}'), None),
    (4, page(head="<html><script>const DOC = "), "sem_marcador"),
    (5, page(tail=";\nfunction render(){}\n</script></html>"), "sem_const_stage"),
    (6, page(tail=";\nconst stage = 1;\n</script></html>"), "sem_render"),
    (7, page(tail=";\nconst stage = 1; function render(){}\n</html>"), "sem_script"),
    (8, page(tail=";\nconst stage = 1; function render(){}</script>\n"), "sem_fim_html"),
    (9, page(doc='[1, 2]'), "json_sem_abertura"),
    (10, page(doc='{"stage": [{"pedido": "1"}]', tail="\nconst stage = 1; function render(){}</script></html>"), "json_sem_fecho"),
    (11, page(tail="\nconst stage = 1; function render(){}</script></html>"), "sem_ponto_virgula"),
    (12, page(doc='{"a": "never closed}', tail="\nconst stage = 1; function render(){}</script></html>"), "json_sem_fecho"),
]


@pytest.fixture(scope="module")
def pages(spark):
    import datetime as dt

    rows = [(pid, dt.datetime(2026, 1, pid), f"p{pid}.html", html) for pid, html, _ in CASES]
    return spark.createDataFrame(rows, "page_id long, saved_at timestamp_ntz, path string, html string")


def test_audit_reports_first_failing_check(pages):
    got = {r.page_id: r.motivo for r in pg.audit(pages).collect()}
    assert got == {pid: reason for pid, _, reason in CASES}


def test_extract_decodes_strings_and_skips_pages_without_stage(pages):
    rec = pg.records(pg.documents(pages)).collect()
    by_page = {}
    for r in rec:
        by_page.setdefault(r.page_id, []).append(r)
    assert set(by_page) == {1, 2}
    assert by_page[2][0].pedido == 'a"b' and by_page[2][0].logger == "c};d"
    first = by_page[1][0]
    assert first.faixa == "" and first.generated_at == "27/05/2026 10:00" and first.idx == 0


def test_lenient_dates(spark):
    df = spark.createDataFrame(
        [("2026-05-27T10:00",), ("2026-5-7",), ("2026-02-30",), ("27/05/2026",), ("",), ("2026-5-007",), ("2026-005-7",)], "t string"
    )
    got = [r[0] for r in df.select(lenient_br_date("t")).collect()]
    assert got == ["27/05/2026", "07/05/2026", "2026-02-30", "27/05/2026", "", "2026-5-007", "2026-005-7"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_pages_hold_a_whole_document(spark, scale):
    import json

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    reasons = {r.page_id: r.motivo for r in plans.saved_page_audit(spark, base).collect()}
    valid = 0
    for page in spark.read.parquet(f"{base}/saved_pages.parquet").select("page_id", "html").collect():
        _, found, rest = page.html.partition("const DATA = ")
        try:
            end = json.JSONDecoder().raw_decode(rest)[1]
        except ValueError:
            end = None
        if reasons[page.page_id] is None:
            valid += 1
            assert found and (end is None or rest[end] == ";")
        elif end is not None:
            assert reasons[page.page_id] not in ("sem_marcador", "json_sem_abertura", "json_sem_fecho")
            assert (reasons[page.page_id] == "sem_ponto_virgula") <= (rest[end : end + 1] != ";")
    assert valid


def test_documents_must_be_strict_json(spark):
    page = "<html><script>const DATA = %s; const stage = 1; function render() {}</script></html>"
    texts = ['{"generatedAt": "x", "stage": []}', "{'generatedAt': 'x', 'stage': []}", '{"generatedAt": NaN, "stage": []}']
    pages = spark.createDataFrame([(k, page % t) for k, t in enumerate(texts)], "page_id long, html string")
    assert [r.page_id for r in pg.documents(pages).collect()] == [0]


def test_history_diff_counts_changes_between_consecutive_pages(spark, sf001):
    out = plans.snapshot_history_diff(spark, sf001).collect()
    rec = plans.saved_page_extract(spark, sf001).filter(F.col("status") == "pendente").collect()
    audit = plans.saved_page_audit(spark, sf001).filter("valido").select("page_id").collect()
    valid = {r.page_id for r in audit}
    meta = spark.read.parquet(f"{sf001}/saved_pages.parquet").select("page_id", "saved_at", "html").collect()
    order = [r.page_id for r in sorted(meta, key=lambda r: (r.saved_at, r.page_id)) if r.page_id in valid]
    sets = {p: set() for p in order}
    for r in rec:
        sets[r.page_id].add((r.pedido, r.logger))
    want = {
        p: (q, len(sets[p]), len(sets[p] - sets[q]), len(sets[q] - sets[p])) for q, p in zip(order, order[1:])
    }
    assert {r.page_id: (r.anterior, r.pendentes, r.novos, r.resolvidos) for r in out} == want


# A made-up page around a document.
PAGE = "<html><script>const DATA = %s; const stage = 1; function render() {}</script></html>"


def stored_pages(spark, folder, texts):
    """Pages saved one a day, each in a file of its own, with the other tables' names unused."""
    import datetime as dt

    rows = [(k, dt.datetime(2026, 1, k), f"p{k}.html", t) for k, t in enumerate(texts, 1)]
    pages = spark.createDataFrame(rows, "page_id long, saved_at timestamp_ntz, path string, html string")
    pages.repartitionById(len(texts) + 1, F.col("page_id").cast("int")).write.parquet(f"{folder}/saved_pages.parquet")
    return spark.read.parquet(f"{folder}/saved_pages.parquet")


def test_a_valid_page_with_broken_records_counts_as_empty(spark, scratch):
    one = '{"generatedAt": "x", "stage": [{"pedido": "%s", "logger": "L", "status": "pendente"}]}'
    stored_pages(spark, scratch, [PAGE % one % "1", PAGE % '{"generatedAt": broken}', PAGE % one % "2"])
    rows = sorted(tuple(r) for r in plans.snapshot_history_diff(spark, scratch).collect())
    assert rows == [(2, 1, 0, 0, 1), (3, 2, 1, 1, 0)]


def test_the_newest_valid_page_is_found_without_auditing_older_ones(spark, scratch, monkeypatch):
    good, bad = PAGE % '{"generatedAt": "x"}', "<html>cut off"
    pages = stored_pages(spark, scratch, [good] * 6 + [bad] * 2)
    audited, audit = [], pg.audit
    monkeypatch.setattr(pg, "audit", lambda some: (audited.append(sorted(r.page_id for r in some.collect())), audit(some))[1])
    assert plans.newest_valid_page(pages) == 6
    assert audited == [[8], [6, 7]]
    assert plans.newest_valid_page(pages.filter("page_id > 6")) is None
    assert plans.newest_valid_page(pages.limit(0)) is None


def test_worklist_uses_newest_valid_page(spark, sf001):
    out = plans.sensor_web_worklist(spark, sf001)
    rows = out.collect()
    assert {r.fonte for r in rows} == {"html"}
    keys = [(r.data_coleta, r.pedido, r.logger) for r in rows]
    assert [k[0] for k in keys] == sorted([k[0] for k in keys], reverse=True)


def test_worklist_falls_back_to_live_tables_without_a_valid_page(spark, small, tmp_path):
    import datetime as dt

    from coldtrace.plans.context import Context
    from coldtrace.sources.tables import SCHEMAS, read_table

    base = str(tmp_path)
    for name in SCHEMAS:
        if name != "saved_pages":
            read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    broken = [(pid, dt.datetime(2026, 1, pid), f"p{pid}.html", html) for pid, html, reason in CASES if reason]
    spark.createDataFrame(broken, "page_id long, saved_at timestamp_ntz, path string, html string").write.parquet(
        f"{base}/saved_pages.parquet"
    )
    now = dt.datetime(2026, 5, 27, 13, 45, tzinfo=dt.timezone.utc)
    rows = plans.sensor_web_worklist(spark, base, now=now).collect()
    live = Context(spark, base).classified.filter((F.col("status") == "pendente") & (F.col("equipamento_cls") == "Sensor web"))
    assert len(rows) == live.count() > 0
    assert {r.fonte for r in rows} == {"banco"}
    assert {r.gerado_em for r in rows} == {now.astimezone().strftime("%d/%m/%Y %H:%M") + " (banco)"}
