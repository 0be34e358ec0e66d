"""Base tables: declared schemas and loaders.

Each table is read from ``{base}/{name}.parquet`` (a file or a folder of
part files) and projected onto its declared columns and types.  Only the
columns a plan uses are read: the projection is lazy, so Catalyst prunes
the rest at the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STAGE_COLUMNS = (
    "pedido string, logger string, uf string, embalagem string, faixa_termica string, "
    "equipamento string, modal string, tipo_termico string, entregue boolean, "
    "coleta timestamp_ntz, entrega timestamp_ntz, mes_entrega string, loaded_at timestamp_ntz"
)

SCHEMAS: dict[str, str] = {
    "stage_rows": STAGE_COLUMNS,
    "reg_orders": "id bigint, order_code string, cliente string, created_at timestamp_ntz",
    "reg_devices": "id bigint, serial_number string, model string, created_at timestamp_ntz",
    "reg_order_items": "id bigint, fk_order bigint, fk_device bigint, created_at timestamp_ntz, item_status string",
    "reg_item_users": "item_id bigint, usuario string",
    "saved_pages": "page_id bigint, saved_at timestamp_ntz, path string, html string",
    "prefix_rules": "prefix string, equipamento string",
    "thermal_rules": "faixa_termica string, tipo_termico string",
    "modal_aliases": "alias string, modal string",
    "sla_exclusions": "pedido string, motivo string",
}

STAGE_FIELDS = [f.split()[0] for f in STAGE_COLUMNS.split(", ")]


class MissingColumnError(ValueError):
    """A table lacks a column of its declared schema."""


def schema_of(name: str) -> StructType:
    """The declared schema of a base table."""
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto a declared schema; a missing column fails."""
    declared = schema_of(name)
    present = set(df.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(base: str, name: str) -> str:
    """Where a base table lives under a folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, base: str, name: str) -> None:
    """Fail when the stored table lacks a declared column."""
    stored = set(spark.read.parquet(table_path(base, name)).columns)
    missing = [f.name for f in schema_of(name).fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"{name}: missing columns {missing}")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one base table with its declared columns and types.

    The stored columns are checked on every read, since a file may change
    between two jobs of one session.
    """
    check_columns(spark, base, name)
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the base tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
