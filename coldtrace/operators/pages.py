"""Saved dashboard pages: integrity audit and extraction of embedded records.

A page is one row holding the whole HTML text.  Integrity checks are
native string expressions.  The one step Spark has no built-in for is
finding the brace that closes the embedded JSON document while ignoring
braces inside JSON strings; that runs as an Arrow-batched pandas UDF that
returns two integers per page, with a C-level regular expression doing
the scanning.  The document text between the braces is then parsed by
Spark's own JSON reader and exploded into records, so the work grows with
the number of pages and is spread over tasks page by page.  Arrow batches
sent to the UDF are capped in bytes (``spark.sql.execution.arrow.
maxBytesPerBatch``, 64 MB by default), so multi-megabyte pages never
pile up in one batch.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from coldtrace.functions.text import UNICODE_WHITE_SPACE

MARKER = "const DATA = "
RECORD_FIELDS = [
    "pedido", "logger", "uf", "embalagem", "faixa", "equipamento", "modal", "tipo_termico", "status",
    "data_coleta", "data_entrega", "mes_entrega",
]
DOCUMENT_SCHEMA = (
    "generatedAt string, stage array<struct<" + ", ".join(f"{f}: string" for f in RECORD_FIELDS) + ">>, "
    "_corrupt_record string"
)
STAGE_COUNTS = {"pendentes": "pendente", "em_transito": "em_transito", "inseridos": "inserido"}
FIGURES_SCHEMA = (
    "stage array<struct<status: string>>, sla array<struct<status_sla: string>>, params struct<slaPrazoDias: string>, "
    "onlyOrder string, _corrupt_record string"
)

# Ship this module's code with the UDF, so executors need not have the
# package installed to run the brace scan.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON string (with backslash escapes), a brace, or an unterminated quote.
_TOKENS = re.compile(r'"(?:[^"\\]++|\\.)*+"|[{}]|"', re.S)


def closing_brace(text: str | None) -> int:
    """0-based index of the brace closing the document after the marker, else -1."""
    if text is None:
        return -1
    at = text.find(MARKER)
    if at < 0:
        return -1
    start = at + len(MARKER)
    if text[start:start + 1] != "{":
        return -1
    depth = 0
    for m in _TOKENS.finditer(text, start):
        tok = m.group()
        if tok == "{":
            depth += 1
        elif tok == "}":
            depth -= 1
            if depth == 0:
                return m.start()
        elif len(tok) == 1:
            return -1
    return -1


@pandas_udf(IntegerType())
def closing_brace_position(html: pd.Series) -> pd.Series:
    """1-based position of the closing brace of the embedded document, 0 if none."""
    return html.map(lambda s: closing_brace(s) + 1).astype("int32")


def _contains(c: Column, s: str) -> Column:
    return F.instr(c, s) > 0


def audit(pages: DataFrame) -> DataFrame:
    """One row per page: ``valido`` and the first failing check as ``motivo``."""
    html = F.col("html")
    marker_at = F.instr(html, MARKER)
    open_at = marker_at + F.lit(len(MARKER))
    stripped = F.rtrim(html, F.lit(UNICODE_WHITE_SPACE))
    p = pages.select("page_id", "html").withColumn(
        "_close", F.when(marker_at > 0, closing_brace_position(html)).otherwise(F.lit(0))
    )
    motivo = (
        F.when(marker_at == 0, F.lit("sem_marcador"))
        .when(~_contains(html, "const stage"), F.lit("sem_const_stage"))
        .when(~_contains(html, "function render"), F.lit("sem_render"))
        .when(~_contains(html, "</script>"), F.lit("sem_script"))
        .when(~stripped.endswith(F.lit("</html>")), F.lit("sem_fim_html"))
        .when(F.substring(html, open_at, F.lit(1)) != F.lit("{"), F.lit("json_sem_abertura"))
        .when(F.col("_close") == 0, F.lit("json_sem_fecho"))
        .when(F.substring(html, F.col("_close") + 1, F.lit(1)) != F.lit(";"), F.lit("sem_ponto_virgula"))
    )
    return p.select(
        "page_id", motivo.isNull().alias("valido"), motivo.alias("motivo"),
        F.when(motivo.isNull(), F.substring(html, open_at, F.col("_close") - open_at + 1)).alias("_json"),
    )


STRICT_JSON = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed(pages: DataFrame) -> DataFrame:
    """Documents of all valid pages, also of those whose JSON text is broken.

    Columns: page_id, readable, generated_at, stage (NULL when the key is absent
    or the text is broken).
    """
    a = audit(pages).filter(F.col("valido"))
    doc = a.select("page_id", F.from_json("_json", DOCUMENT_SCHEMA, STRICT_JSON).alias("d"))
    readable = F.col("d").isNotNull() & F.col("d._corrupt_record").isNull()
    return doc.select(
        "page_id", readable.alias("readable"), F.coalesce(F.col("d.generatedAt"), F.lit("")).alias("generated_at"),
        F.when(readable, F.col("d.stage")).alias("stage"),
    )


def key_figures(pages: DataFrame) -> DataFrame:
    """Counts of stage and deadline records in every valid page; all NULL where its JSON text is broken."""
    document = F.from_json("_json", FIGURES_SCHEMA, STRICT_JSON)
    doc = audit(pages).filter("valido").select("page_id", document.alias("d"))
    doc = doc.select("page_id", F.when(F.col("d._corrupt_record").isNull(), F.col("d")).alias("d"))
    among = lambda array, field, value: F.size(F.filter(array, lambda r: r[field] == value))
    count = lambda c, array: F.when(F.col("d").isNotNull(), F.when(F.col(array).isNull(), 0).otherwise(c)).cast("long")
    figures = doc.select(
        "page_id", *(count(among("d.stage", "status", s), "d.stage").alias(name) for name, s in STAGE_COUNTS.items()),
        count(F.size("d.sla"), "d.sla").alias("sla_total"), count(among("d.sla", "status_sla", "dentro"), "d.sla").alias("sla_dentro"),
        F.col("d.params.slaPrazoDias").try_cast("int").alias("prazo_dias"), F.col("d.onlyOrder").try_cast("long").alias("so_registro"),
    )
    share = F.try_divide(F.col("sla_dentro") * F.lit(100.0), F.col("sla_total"))
    return figures.select("page_id", *STAGE_COUNTS, "sla_total", "sla_dentro", share.alias("pct_dentro"), "prazo_dias", "so_registro")


def documents(pages: DataFrame) -> DataFrame:
    """Parsed documents of valid pages whose JSON text is valid.

    Columns: page_id, generated_at, stage (NULL when the key is absent).
    """
    return parsed(pages).filter("readable").drop("readable")


def records(docs: DataFrame) -> DataFrame:
    """One row per stage record, with its 0-based position in the page."""
    ex = docs.select("page_id", "generated_at", F.posexplode("stage").alias("idx", "r"))
    return ex.select(
        "page_id", F.col("idx").cast("long").alias("idx"), "generated_at",
        *[F.coalesce(F.col(f"r.{f}"), F.lit("")).alias(f) for f in RECORD_FIELDS],
    )
