"""Rule-table lookups: serial prefix, temperature range and transport mode.

The rule tables are small, fixed-size configuration tables.  Range and mode
are looked up by equi-joins, which Spark turns into broadcasts while its
measured size of the rule table is small.

The equipment of a serial is that of the longest rule prefix it starts with.
One pattern of all prefixes, longest first, finds that prefix, and one join its
rule; so the plan stays the same whatever lengths the prefixes have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.text import utrim


class RuleTables:
    """The three classification rule tables; Spark ships them to the tasks while they are small."""

    def __init__(self, prefix_rules: DataFrame, thermal_rules: DataFrame, modal_aliases: DataFrame):
        self.prefix = (
            prefix_rules.select(F.col("prefix").alias("_rule_prefix"), F.col("equipamento").alias("_rule_equip"))
        )
        self.thermal = (
            thermal_rules.select(
                F.col("faixa_termica").alias("_rule_faixa"), F.col("tipo_termico").alias("_rule_tipo")
            )
        )
        self.modal = (
            modal_aliases.select(F.col("alias").alias("_rule_alias"), F.col("modal").alias("_rule_modal"))
        )
        quoted = F.concat(F.lit("\\Q"), F.replace("_rule_prefix", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        longest_first = F.array_sort(F.collect_list(F.struct((-F.length("_rule_prefix")).alias("order"), quoted.alias("text"))))
        self._any_prefix = self.prefix.agg(F.concat(F.lit("^("), F.array_join(longest_first["text"], "|"), F.lit(")"))).scalar()

    @classmethod
    def from_tables(cls, t) -> "RuleTables":
        return cls(t.prefix_rules, t.thermal_rules, t.modal_aliases)

    def _with_equipment(self, df: DataFrame, key: Column) -> DataFrame:
        """Add the rule of the longest rule prefix of ``key``, NULL if none."""
        found = df.withColumn("_prefix", F.coalesce(F.regexp_substr(key, self._any_prefix), F.lit("")))
        return found.join(self.prefix, F.col("_prefix") == F.col("_rule_prefix"), "left")

    def classify(self, df: DataFrame, logger_key: Column, faixa: Column, modal: Column) -> DataFrame:
        """Look up all three rule tables at once; adds ``_equip_rule``, ``_tipo_rule``, ``_modal_hit``, ``_modal_rule``."""
        cols = list(df.columns)
        df = self._with_equipment(df, logger_key)
        df = df.join(self.thermal, utrim(faixa) == F.col("_rule_faixa"), "left")
        df = df.join(self.modal, F.lower(utrim(modal)) == F.col("_rule_alias"), "left")
        return df.select(
            *cols,
            F.col("_rule_equip").alias("_equip_rule"),
            F.col("_rule_tipo").alias("_tipo_rule"),
            F.col("_rule_alias").isNotNull().alias("_modal_hit"),
            F.col("_rule_modal").alias("_modal_rule"),
        )

    def equipment_by_prefix(self, df: DataFrame, key: Column, out: str, default: str = "Outros") -> DataFrame:
        """Add ``out`` = equipment of the longest rule prefix of ``key``."""
        cols = list(df.columns)
        return self._with_equipment(df, key).select(*cols, F.coalesce("_rule_equip", F.lit(default)).alias(out))

    def thermal_by_range(self, df: DataFrame, faixa: Column, out: str) -> DataFrame:
        """Add ``out`` = rule class of the trimmed range text, NULL if none."""
        cols = list(df.columns)
        joined = df.join(self.thermal, utrim(faixa) == F.col("_rule_faixa"), "left")
        return joined.select(*cols, F.col("_rule_tipo").alias(out))

    def modal_normalized(self, df: DataFrame, modal: Column, out: str, known: str | None = None) -> DataFrame:
        """Add ``out`` = canonical mode: '' for NULL, alias lookup, else trimmed text."""
        cols = list(df.columns)
        joined = df.join(self.modal, F.lower(utrim(modal)) == F.col("_rule_alias"), "left")
        extra = [normalized_modal(modal, F.col("_rule_alias").isNotNull(), F.col("_rule_modal")).alias(out)]
        if known:
            extra.append(F.col("_rule_alias").isNotNull().alias(known))
        return joined.select(*cols, *extra)


def normalized_modal(modal: Column, hit: Column, canonical: Column) -> Column:
    """'' for NULL, the canonical mode on an alias hit, else the trimmed text."""
    return F.when(modal.isNull(), F.lit("")).when(hit, canonical).otherwise(utrim(modal))
