"""Semicolon-separated report files with a byte-order-marked header.

Rules: UTF-8; the header line starts with U+FEFF; fields are separated
by ';'; NULL and '' are empty fields; a field holding ';', '"', CR or LF
is enclosed in '"' with inner quotes doubled; nothing else is quoted and
nothing is trimmed.

Each line is built by native string expressions, so formatting runs
inside generated code.  Spark's CSV writer is not used because it turns a
CR inside a quoted field into the line separator, which loses data.  The
first row of every partition carries the header in front of it; files are
written by the text writer, one per partition, so the export scales with
the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.sinks.storage import size_of

BOM = "\ufeff"
SEP = ";"
_SPECIAL = (";", '"', "\r", "\n")


def quote_text(value: str) -> str:
    """Quote one field by the export rules (used for the header)."""
    if any(ch in value for ch in _SPECIAL):
        return '"' + value.replace('"', '""') + '"'
    return value


def csv_field(c: Column) -> Column:
    """One field as CSV text by the export rules."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    special = None
    for ch in _SPECIAL:
        t = F.instr(s, ch) > 0
        special = t if special is None else special | t
    return F.when(special, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def header_line(columns: list[str]) -> str:
    """The header line: U+FEFF then the quoted column names."""
    return BOM + SEP.join(quote_text(c) for c in columns)


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` text per row: the row's CSV line without line end."""
    return df.select(F.concat_ws(SEP, *[csv_field(F.col(f"`{c}`")) for c in df.columns]).alias("value"))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files under ``path``; returns the header line."""
    header = header_line(df.columns)
    # The lower 33 bits of the id number the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = csv_lines(df).select(F.when(first, F.concat(F.lit(header + "\n"), F.col("value"))).otherwise(F.col("value")).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
    if size_of(df.sparkSession, path) == 0:
        # An empty table has no first row to carry the header.
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").text(path)
    return header


def read_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The written text as rows: one header line and every data line."""
    raw = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("linha"), F.input_file_name().alias("file"))
    plain = header[len(BOM):]
    like_header = F.col("linha").isin(header, plain)
    # Each file starts with one header; further lines with its text are data.
    again = raw.filter(like_header).groupBy("file").agg((F.count(F.lit(1)) - 1).cast("int").alias("n"))
    again = again.select(F.explode(F.array_repeat(F.lit(plain), F.col("n"))).alias("linha"))
    data = raw.filter(~like_header).select("linha").unionByName(again)
    return spark.createDataFrame([(header,)], "linha string").unionByName(data)


def parse_line_fields(line: str) -> list[str]:
    """Split one CSV record by the export rules (for reading files back)."""
    out, field, i, quoted = [], [], 0, False
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == SEP:
            out.append("".join(field))
            field = []
        else:
            field.append(ch)
        i += 1
    out.append("".join(field))
    return out
