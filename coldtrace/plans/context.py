"""Shared derived frames of one run over one folder of base tables.

A ``Context`` builds the frames every job starts from (valid stage rows,
the flat registry, registered keys, reconciled and classified stage)
lazily and once, so jobs that combine several of them share one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import reconcile as rc
from coldtrace.operators.rules import RuleTables
from coldtrace.sources.tables import Tables


class Context:
    """Derived frames of one folder of base tables, each built lazily and at most once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.t = Tables(spark, base)

    @cached_property
    def rules(self) -> RuleTables:
        return RuleTables.from_tables(self.t)

    @cached_property
    def stage_valid(self) -> DataFrame:
        return rc.valid_stage(self.t.stage_rows)

    @cached_property
    def registry(self) -> DataFrame:
        return rc.registry_extract(self.t.reg_orders, self.t.reg_order_items, self.t.reg_devices)

    @cached_property
    def keys(self) -> DataFrame:
        return rc.registered_keys(self.registry)

    @cached_property
    def registered_orders(self) -> DataFrame:
        return rc.registered_orders(self.t.reg_orders, self.t.reg_order_items, self.t.reg_devices)

    @cached_property
    def reconciled(self) -> DataFrame:
        return rc.reconcile_status(self.stage_valid, self.keys)

    @cached_property
    def classified(self) -> DataFrame:
        return rc.classify_stage(self.reconciled, self.rules)

    @cached_property
    def current(self) -> DataFrame:
        return rc.latest_per_key(self.stage_valid)

    @cached_property
    def current_reconciled(self) -> DataFrame:
        return rc.reconcile_status(self.current, self.keys)

    @cached_property
    def current_classified(self) -> DataFrame:
        return rc.classify_stage(self.current_reconciled, self.rules)
