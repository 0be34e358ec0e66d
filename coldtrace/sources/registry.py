"""Registry tables from Parquet or from a database over JDBC.

A database table is read in parallel: its id range is split into
``num_partitions`` stripes (``partitionColumn``/``lowerBound``/
``upperBound``), so each task fetches one stripe and no single
connection carries the whole table.  The bounds come from one small
query for the least and greatest id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from coldtrace.sources.tables import conform, read_table

REGISTRY_TABLES = ("reg_orders", "reg_order_items", "reg_devices")


@dataclass
class JdbcSource:
    """Where the registry lives: a JDBC URL, table names and connection properties."""

    url: str
    tables: dict[str, str] = field(default_factory=lambda: {t: t for t in REGISTRY_TABLES})
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 64


def read_jdbc_table(spark: SparkSession, src: JdbcSource, name: str) -> DataFrame:
    """One registry table over JDBC, split into id stripes read in parallel."""
    table = src.tables[name]
    bounds = (
        spark.read.format("jdbc").option("url", src.url).options(**src.properties)
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
        .load().first()
    )
    reader = spark.read.format("jdbc").option("url", src.url).options(**src.properties).option("dbtable", table)
    if bounds is not None and bounds[0] is not None:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", int(bounds[0]))
            .option("upperBound", int(bounds[1]) + 1)
            .option("numPartitions", src.num_partitions)
        )
    return conform(reader.load(), name)


def registry_tables(spark: SparkSession, base: str | None = None, jdbc: JdbcSource | None = None) -> dict[str, DataFrame]:
    """The three registry tables, from the database when one is given, else from ``base``."""
    if jdbc is not None:
        return {name: read_jdbc_table(spark, jdbc, name) for name in REGISTRY_TABLES}
    if base is None:
        raise ValueError("give a folder of tables or a database source")
    return {name: read_table(spark, base, name) for name in REGISTRY_TABLES}
