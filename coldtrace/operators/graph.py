"""Connected groups: of any linked ids, and of orders that share loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b`` of one type, numbers or texts.  Returns
    ``id`` and ``component``, one row for each id that is linked to another one;
    empty links give no rows.

    Every round first points each id to the smallest of its neighbours and
    itself and hands its larger neighbours on to that id, then does the same
    among smaller neighbours.  Chains shorten geometrically, so the number of
    rounds grows with the logarithm of their length.  Each round is stored, so
    a lost executor costs no earlier round, and lets Spark split an id with
    very many links over several tasks.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = materialize(pairs, "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "links")
        # Larger neighbours go to the smallest one known.
        up = pairs.select(F.col("b").alias("at"), F.col("a").alias("other"))
        pairs = up.join(least.withColumnRenamed("a", "at"), "at").select(F.col("other").alias("a"), F.col("m").alias("b"))
        pairs = materialize(pairs.distinct(), "links")
        # Smaller neighbours and the id itself go to the smallest of them.
        least = materialize(pairs.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "links")
        rest = pairs.join(least.where("n > 1"), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = materialize(least.select("a", F.col("m").alias("b")).unionByName(rest).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now


def order_components(edges: DataFrame) -> DataFrame:
    """Orders linked by shared loggers: ``edges`` (pedido, logger) to (pedido, componente, tamanho).

    All orders of a logger are linked to the first of them, which joins the same
    groups as linking each to each.
    """
    edges = materialize(edges.select("pedido", "logger").distinct(), "order_links")
    first = materialize(edges.groupBy("logger").agg(F.min("pedido").alias("b")), "order_links")
    groups = connected_components(edges.join(first, "logger").select(F.col("pedido").alias("a"), "b")).withColumnRenamed("id", "pedido")
    labels = edges.select("pedido").distinct().join(groups, "pedido", "left")
    labels = materialize(labels.select("pedido", F.coalesce("component", "pedido").alias("componente")), "order_components")
    sizes = materialize(labels.groupBy("componente").agg(F.count("*").alias("tamanho")), "order_components")
    return labels.join(sizes, "componente").select("pedido", "componente", "tamanho")
