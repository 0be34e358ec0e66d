"""Jobs over saved dashboard pages: audit, records, worklists and history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.dates import br_date, lenient_br_date
from coldtrace.operators import pages as pg
from coldtrace.plans.context import Context
from coldtrace.session import materialize

WORKLIST_EQUIPMENT = "Sensor web"


def saved_page_audit(spark: SparkSession, base: str) -> DataFrame:
    """Integrity verdict and first failing check of every saved dashboard page."""
    return pg.audit(Context(spark, base).t.saved_pages).drop("_json")


def saved_page_extract(spark: SparkSession, base: str) -> DataFrame:
    """Stage records embedded in every valid saved page, one row per record."""
    return pg.records(pg.documents(Context(spark, base).t.saved_pages))


def lenient_page_dates(spark: SparkSession, base: str) -> DataFrame:
    """Page record dates rewritten from ISO to dd/MM/yyyy where they are real dates."""
    rec = saved_page_extract(spark, base)
    return rec.select(
        "page_id", "idx",
        lenient_br_date("data_coleta").alias("coleta_br"),
        lenient_br_date("data_entrega").alias("entrega_br"),
    )


def _pending_sensor_records(rec: DataFrame) -> DataFrame:
    return rec.filter((F.col("status") == F.lit("pendente")) & (F.col("equipamento") == F.lit(WORKLIST_EQUIPMENT)))


def worklist_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pending Sensor web records of every valid page, for history and comparison."""
    rec = _pending_sensor_records(saved_page_extract(spark, base))
    return rec.select(
        "page_id", "idx", "pedido", "logger",
        lenient_br_date("data_coleta").alias("data_coleta"),
        lenient_br_date("data_entrega").alias("data_entrega"),
        "uf",
    )


def _page_ranks(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Consecutive 0-based ranks of valid pages by (saved_at, page_id).

    Ranks come from a distributed sort followed by ``zipWithIndex``, which
    numbers rows partition by partition; no window gathers all pages into
    one task.
    """
    keyed = pages.select("page_id", "saved_at").join(docs.select("page_id"), "page_id", "left_semi")
    ordered = keyed.orderBy("saved_at", "page_id").select("page_id")
    spark = pages.sparkSession
    return spark.createDataFrame(
        ordered.rdd.zipWithIndex().map(lambda r: (r[0]["page_id"], r[1])), "page_id long, pos long"
    )


def snapshot_history_diff(spark: SparkSession, base: str) -> DataFrame:
    """Pending pairs appearing and disappearing between consecutive valid pages.

    Each page's pending set is keyed by (page, order, logger); the set of
    the previous page is re-keyed to its successor, so one full outer join
    compares every page with its predecessor at once.  A valid page whose
    records cannot be read has an empty set.  The parsed documents feed both
    the ranks and the records, so they are written once rather than audited
    and parsed twice.
    """
    t = Context(spark, base).t
    docs = materialize(pg.parsed(t.saved_pages), "page_documents")
    ranks = _page_ranks(docs, t.saved_pages)
    succ = ranks.select(F.col("page_id").alias("anterior"), F.col("pos").alias("_prev_pos")).join(
        ranks.select(F.col("page_id"), (F.col("pos") - 1).alias("_prev_pos")), "_prev_pos"
    ).select("page_id", "anterior")
    rec = pg.records(docs).filter(F.col("status") == F.lit("pendente"))
    pend = rec.select("page_id", "pedido", "logger").distinct()
    cur = pend.join(succ, "page_id")
    prev = pend.withColumnRenamed("page_id", "anterior").join(succ, "anterior").withColumn("_prev", F.lit(True))
    cur = cur.withColumn("_cur", F.lit(True))
    both = cur.join(prev, ["page_id", "anterior", "pedido", "logger"], "full_outer")
    counts = both.groupBy("page_id", "anterior").agg(
        F.count_if(F.col("_cur").isNotNull()).alias("pendentes"),
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNull()).alias("novos"),
        F.count_if(F.col("_prev").isNotNull() & F.col("_cur").isNull()).alias("resolvidos"),
    )
    return succ.join(counts, ["page_id", "anterior"], "left").select(
        "page_id", "anterior",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pendentes", "novos", "resolvidos")],
    ).orderBy("page_id")


def saved_page_kpi_history(spark: SparkSession, base: str) -> DataFrame:
    """Key figures of every valid saved page, to follow how backlog and on-time share developed."""
    pages = Context(spark, base).t.saved_pages
    return pages.select("page_id", "saved_at").join(pg.key_figures(pages), "page_id")


def newest_valid_page(pages: DataFrame) -> int | None:
    """Id of the valid page saved last, or None.

    Pages are audited from the newest down, in portions that double, until one is
    valid; older pages' texts are not read.  The age of a page is its (saved_at,
    page_id), so a portion is a range, and its bounds reach the scan.
    """
    age = F.struct("saved_at", "page_id")
    older, portion = pages, 1
    while True:
        newest = older.select("saved_at", "page_id").orderBy(F.col("saved_at").desc(), F.col("page_id").desc()).limit(portion)
        bounds = newest.agg(F.min(age).alias("first"), F.min("page_id").alias("low"), F.max("page_id").alias("high")).first()
        if bounds["first"] is None:
            return None
        first = F.struct(F.lit(bounds["first"]["saved_at"]).cast("timestamp_ntz").alias("saved_at"), F.lit(bounds["first"]["page_id"]).alias("page_id"))
        some = older.filter(F.col("page_id").between(bounds["low"], bounds["high"]) & (age >= first))
        valid = pg.audit(some).filter("valido").select("page_id")
        found = some.select("saved_at", "page_id").join(valid, "page_id", "left_semi").agg(F.max(age).alias("page")).first()["page"]
        if found is not None:
            return found["page_id"]
        older, portion = older.filter(age < first), 2 * portion


def newest_page(spark: SparkSession, base: str) -> tuple[int | None, str | None]:
    """The newest valid page and its stamp, or (None, None) when it cannot be used.

    Choosing the source is a decision, so it is taken eagerly.
    """
    pages = Context(spark, base).t.saved_pages
    pid = newest_valid_page(pages)
    if pid is None:
        return None, None
    doc = pg.documents(pages.filter(F.col("page_id") == F.lit(pid))).select("generated_at").collect()
    if not doc:
        return None, None
    return pid, doc[0]["generated_at"]


def worklist_order(rows: DataFrame) -> DataFrame:
    """Worklist order: pickup text descending, then order, then logger."""
    return rows.orderBy(F.col("data_coleta").desc(), "pedido", "logger")


def sensor_web_worklist(
    spark: SparkSession, base: str, now: _dt.datetime | None = None, equipment: str = WORKLIST_EQUIPMENT
) -> DataFrame:
    """Pending Sensor web loggers from the newest valid page, else from the live tables."""
    pid, stamp = newest_page(spark, base)
    if pid is not None:
        t = Context(spark, base).t
        rec = pg.records(pg.documents(t.saved_pages.filter(F.col("page_id") == F.lit(pid))))
        rec = rec.filter((F.col("status") == F.lit("pendente")) & (F.col("equipamento") == F.lit(equipment)))
        out = rec.select(
            "pedido", "logger",
            lenient_br_date("data_coleta").alias("data_coleta"),
            lenient_br_date("data_entrega").alias("data_entrega"),
            "uf", F.lit("html").alias("fonte"), F.lit(stamp).alias("gerado_em"),
        )
    else:
        local = (now or _dt.datetime.now().astimezone()).astimezone()
        stamp = local.strftime("%d/%m/%Y %H:%M") + " (banco)"
        ctx = Context(spark, base)
        rows = ctx.classified.filter(
            (F.col("status") == F.lit("pendente")) & (F.col("equipamento_cls") == F.lit(equipment))
        )
        out = rows.select(
            "pedido", "logger",
            F.coalesce(br_date("coleta"), F.lit("")).alias("data_coleta"),
            F.coalesce(br_date("entrega"), F.lit("")).alias("data_entrega"),
            F.coalesce(F.col("uf"), F.lit("")).alias("uf"),
            F.lit("banco").alias("fonte"), F.lit(stamp).alias("gerado_em"),
        )
    return worklist_order(out)

