"""Report jobs that write named tables and CSV files.

A report's detail is computed once and written first as its full-detail
table; every other table of the report is computed from that written
table, so the reconciliation plan runs once per report and the lineage
of the summaries is cut at a durable copy that survives lost executors.
The detail is also sorted once: later tables and CSV files take over the order
in which it is stored.
Named tables are Parquet folders named after the report's sheet names.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from coldtrace.functions.dates import br_datetime, date_br_text
from coldtrace.operators import reports as rp
from coldtrace.plans.context import Context
from coldtrace.plans.pages import sensor_web_worklist
from coldtrace.session import work_dir
from coldtrace.sinks import csv as csvsink

DETAIL_TABLE = "Analitico completo"
# Report tables written at the same time once the detail is stored.
WRITE_THREADS = 4
BREAKDOWN_TABLES = [
    ("Resumo por UF", "uf"),
    ("Resumo por modal", "modal"),
    ("Resumo por mes entrega", "mes_entrega"),
    ("Resumo tipo termico", "tipo_termico"),
]


def display_text(df: DataFrame) -> DataFrame:
    """All columns as display text: timestamps dd/MM/yyyy HH:mm, dates dd/MM/yyyy, NULL as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            c = br_datetime(c)
        elif isinstance(f.dataType, DateType):
            c = date_br_text(c)
        cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def in_stored_order(stored: DataFrame, condition: Column | None = None) -> DataFrame:
    """Rows of a stored table that meet ``condition``, in the order in which its files hold them.

    The rows of a file go to the partition with the file's number and are sorted
    there by their place in it, so the table's order is kept without another
    global sort.
    """
    number = r"part-(\d+)"
    files = 1 + max((int(re.search(number, f)[1]) for f in stored.inputFiles()), default=0)
    rows = stored.select("*", F.regexp_extract("_metadata.file_name", number, 1).cast("int").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    rows = rows if condition is None else rows.filter(condition)
    return rows.repartitionById(files, F.col("_file")).sortWithinPartitions("_row").drop("_file", "_row")


class ReportWriter:
    """Writes the named tables of one report and records a manifest."""

    def __init__(self, spark: SparkSession, out_dir: str, report: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.report = report
        self.entries: dict[str, DataFrame] = {}

    def table_path(self, name: str) -> str:
        return f"{self.out_dir}/tables/{name}"

    def write(self, name: str, df: DataFrame, optional: bool = False) -> DataFrame | None:
        if optional and df.isEmpty():
            return None
        path = self.table_path(name)
        df.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.entries[name] = stored
        return stored

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write one CSV export of ``df`` with display texts."""
        path = f"{self.out_dir}/csv/{name}"
        csvsink.write_csv(display_text(df), path)
        return path

    def write_all(self, tables: list[tuple[str, DataFrame, bool]], csvs: list[tuple[str, DataFrame]]) -> None:
        """Write independent tables and CSV files as concurrent Spark jobs.

        Each table is its own job; submitting them from a few threads lets
        the scheduler fill idle cores with tasks of other tables instead of
        running many small jobs one after another.
        """
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            futures = [pool.submit(self.write, n, df, opt) for n, df, opt in tables]
            futures += [pool.submit(self.write_csv, n, df) for n, df in csvs]
            for f in futures:
                f.result()

    def manifest(self, order: list[str]) -> DataFrame:
        """Names, row and column counts of the written tables, in report order.

        Counts are taken from the written tables only when a manifest is
        asked for.
        """
        rows = []
        for name in order:
            if name in self.entries:
                stored = self.entries[name]
                rows.append((self.report, len(rows) + 1, name, stored.count(), len(stored.columns)))
        return self.spark.createDataFrame(
            rows, "relatorio string, ordem long, tabela string, linhas long, colunas long"
        )


def _cutoff_names(cutoff: _dt.datetime) -> tuple[str, str, str]:
    d = cutoff.strftime("%d-%m-%Y")
    return f"Entrega antes {d}", f"Entrega apos {d}", d


def pending_report_tables(
    ctx: Context, equipment: str, out_dir: str, cutoff: _dt.datetime = rp.DEFAULT_CUTOFF, with_prefix: bool = False
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Write one pending report; returns (stored detail, function giving the manifest)."""
    report = "outros" if with_prefix else "syos"
    w = ReportWriter(ctx.spark, out_dir, report)
    detail = rp.pending_detail(ctx.classified, equipment)
    if with_prefix:
        detail = rp.with_prefix(detail)
    stored = w.write(DETAIL_TABLE, rp.detail_order(detail))
    before_name, after_name, dtext = _cutoff_names(cutoff)
    split = rp.cutoff_split(stored, cutoff)
    bucket = {b: in_stored_order(stored, rp.cutoff_bucket(cutoff) == b) for b in ("antes", "apos", "sem_entrega")}
    tables = [
        (before_name, bucket["antes"], False),
        (after_name, bucket["apos"], False),
        ("Resumo corte entrega", rp.cutoff_summary(split, cutoff), False),
        ("Resumo pedidos antes", rp.order_summary(split.filter(F.col("corte") == "antes")), False),
        ("Resumo pedidos apos", rp.order_summary(split.filter(F.col("corte") == "apos")), False),
        ("Resumo por pedido", rp.order_summary(stored), False),
    ]
    if with_prefix:
        tables.append(("Resumo por prefixo", rp.single_breakdown(stored, "prefixo_logger"), False))
    tables += [(name, rp.single_breakdown(stored, dim), False) for name, dim in BREAKDOWN_TABLES]
    tables.append(("Sem data entrega", bucket["sem_entrega"], True))
    stem = f"{report}_pendentes_"
    csvs = [(stem + "analitico", in_stored_order(stored)), (f"{stem}antes_{dtext}", bucket["antes"]), (f"{stem}apos_{dtext}", bucket["apos"])]
    w.write_all(tables, csvs)
    order = [before_name, after_name, "Resumo corte entrega", "Resumo pedidos antes", "Resumo pedidos apos",
             DETAIL_TABLE, "Resumo por pedido"]
    if with_prefix:
        order.append("Resumo por prefixo")
    order += [n for n, _ in BREAKDOWN_TABLES] + ["Sem data entrega"]
    return stored, lambda: w.manifest(order)


def zero_report_tables(ctx: Context, out_dir: str) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Write the zero-registered report; returns (stored detail, function giving the manifest)."""
    w = ReportWriter(ctx.spark, out_dir, "zero")
    detail = rp.zero_registered_detail(ctx.classified, ctx.registered_orders)
    stored = w.write(DETAIL_TABLE, rp.detail_order(detail))
    tables = [("Resumo por pedido", rp.order_summary(stored, sort_by="coleta_max"), False)]
    tables += [(name, rp.single_breakdown(stored, dim), False) for name, dim in BREAKDOWN_TABLES]
    w.write_all(tables, [("syos_pendentes_pedidos_zerados_orders", in_stored_order(stored))])
    return stored, lambda: w.manifest([DETAIL_TABLE, "Resumo por pedido"] + [n for n, _ in BREAKDOWN_TABLES])


def worklist_tables(
    spark: SparkSession, base: str, out_dir: str, now: _dt.datetime | None = None
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Write the Sensor web worklist table and CSV; returns (stored rows, manifest function)."""
    w = ReportWriter(spark, out_dir, "worklist")
    stored = w.write("Sensor web pendentes", sensor_web_worklist(spark, base, now))
    w.write_csv("sensor_web_pendentes", in_stored_order(stored))
    return stored, lambda: w.manifest(["Sensor web pendentes"])


def syos_pending_report(
    spark: SparkSession, base: str, out_dir: str | None = None, cutoff: _dt.datetime = rp.DEFAULT_CUTOFF
) -> DataFrame:
    """Write the Syos pending report; returns its full detail in report order."""
    out_dir = out_dir or work_dir(spark, "syos_pending_report")
    stored, _ = pending_report_tables(Context(spark, base), "Syos", out_dir, cutoff)
    return in_stored_order(stored)


def outros_pending_report(
    spark: SparkSession, base: str, out_dir: str | None = None, cutoff: _dt.datetime = rp.DEFAULT_CUTOFF
) -> DataFrame:
    """Write the Outros pending report; returns its full detail in report order."""
    out_dir = out_dir or work_dir(spark, "outros_pending_report")
    stored, _ = pending_report_tables(Context(spark, base), "Outros", out_dir, cutoff, with_prefix=True)
    return in_stored_order(stored)


def zero_registered_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the zero-registered report; returns its full detail in report order."""
    out_dir = out_dir or work_dir(spark, "zero_registered_report")
    stored, _ = zero_report_tables(Context(spark, base), out_dir)
    return in_stored_order(stored)


def sensor_web_report(spark: SparkSession, base: str, out_dir: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Write the Sensor web worklist as a table and a CSV file; returns its rows in order."""
    stored, _ = worklist_tables(spark, base, out_dir or work_dir(spark, "sensor_web_report"), now)
    return in_stored_order(stored)


def report_bundle_write(
    spark: SparkSession,
    base: str,
    report: str = "syos",
    cutoff: _dt.datetime = rp.DEFAULT_CUTOFF,
    out_dir: str | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Write one report's named tables; returns the manifest of what was written."""
    out_dir = out_dir or work_dir(spark, f"report_{report}")
    ctx = Context(spark, base)
    if report == "syos":
        return pending_report_tables(ctx, "Syos", out_dir, cutoff)[1]()
    if report == "outros":
        return pending_report_tables(ctx, "Outros", out_dir, cutoff, with_prefix=True)[1]()
    if report == "zero":
        return zero_report_tables(ctx, out_dir)[1]()
    if report == "worklist":
        return worklist_tables(spark, base, out_dir, now)[1]()
    raise ValueError(f"unknown report {report!r}")


def report_csv_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the zero-registered detail as CSV; returns the written lines."""
    out_dir = out_dir or work_dir(spark, "report_csv_export")
    ctx = Context(spark, base)
    detail = rp.detail_order(rp.zero_registered_detail(ctx.classified, ctx.registered_orders))
    path = f"{out_dir}/csv/syos_pendentes_pedidos_zerados_orders"
    header = csvsink.write_csv(display_text(detail), path)
    return csvsink.read_lines(spark, path, header)
