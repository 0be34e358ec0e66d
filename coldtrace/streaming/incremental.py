"""Incremental maintenance of the current feed rows, the flat registry and per-logger status.

New files of the feed and of the registry tables arrive as one stream.  Each
micro-batch is merged into bucketed tables (``coldtrace.sinks.buckets``), which
reads and writes only the buckets that its rows touch, and committed under the
number of the batch.  A batch replayed after a failure is thus either found
committed or merged afresh.  Files are read once: a changed row has to arrive in
a new file.

Registry rows are merged by id.  Rows that are already known unchanged are set
aside; only the flat rows whose item, order or device changed are derived again,
which completes items whose order or device arrived after them.  The status is
then derived for the loggers with new feed rows or other registrations.

A table that is still empty has nothing to merge with: its first rows are stored
as they are computed, which spares a large first load most shuffles and copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import reconcile as rc
from coldtrace.session import materialize, together
from coldtrace.sinks.buckets import DEFAULT_BUCKETS, BucketedTables, Change
from coldtrace.sources.tables import SCHEMAS, schema_of
from coldtrace.streaming.feed import drain, read_feed_stream

KEY = ["pedido", "logger"]
REGISTRY = ("reg_orders", "reg_order_items", "reg_devices")
STATUS_SCHEMA = "pedido string, logger string, entregue boolean, entrega timestamp_ntz, loaded_at timestamp_ntz, status string"
FLAT_SCHEMA = (
    "order_item_id long, fk_order long, fk_device long, order_code string, serial_number string, pedido string, "
    "logger string, usable boolean, cliente string, inclusao timestamp_ntz, item_status string"
)
CURRENT_TABLES = {"current": (SCHEMAS["stage_rows"], KEY)}
REGISTRY_TABLES = {name: (SCHEMAS[name], ["id"]) for name in REGISTRY} | {"flat": (FLAT_SCHEMA, ["order_item_id"])}
STATUS_TABLES = CURRENT_TABLES | REGISTRY_TABLES | {
    "registered": ("pedido string, logger string, order_item_id long", KEY),
    "status": (STATUS_SCHEMA, KEY),
}


def merge_feed(change: Change, new_rows: DataFrame) -> DataFrame:
    """Merge feed rows into the latest row of each logger in an order; returns the keys that had rows."""
    latest = rc.latest_per_key(rc.valid_stage(new_rows))
    if change.empty("current"):
        return change.fill("current", latest).select(*KEY)
    batch = materialize(latest, "feed-batch")
    change.merge("current", batch, lambda old: rc.latest_per_key(old.unionByName(batch)))
    return batch.select(*KEY)


def _replace_by_id(change: Change, name: str, batch: DataFrame) -> DataFrame:
    """Merge registry rows into their table; returns those that are new or changed."""
    one_per_id = batch.groupBy("id").agg(F.max(F.struct(*schema_of(name).names)).alias("_r")).select("_r.*")
    if change.empty(name):
        return change.fill(name, one_per_id)
    rows = materialize(one_per_id.subtract(change.read(name, near=batch)), "registry-changes")
    change.merge(name, rows, lambda old: old.join(rows.select("id"), "id", "left_anti").unionByName(rows))
    return rows


def merge_registry(change: Change, orders: DataFrame, items: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge registry rows by id and derive the flat rows again that they concern.

    Returns those flat rows as they were and as they are now.
    """
    orders, items, devices = together(
        lambda: _replace_by_id(change, "reg_orders", orders),
        lambda: _replace_by_id(change, "reg_order_items", items),
        lambda: _replace_by_id(change, "reg_devices", devices),
    )
    stored = change.read("reg_order_items")
    if change.empty("flat"):
        before = change.read("flat")
        return before, change.fill("flat", rc.registry_extract(change.read("reg_orders"), stored, change.read("reg_devices")))
    concerned = (
        items.select("id")
        .unionByName(stored.join(orders.select(F.col("id").alias("fk_order")), "fk_order", "left_semi").select("id"))
        .unionByName(stored.join(devices.select(F.col("id").alias("fk_device")), "fk_device", "left_semi").select("id"))
        .distinct()
    )
    concerned = materialize(stored.join(concerned, "id", "left_semi"), "changed-items")
    now = rc.registry_extract(
        change.read("reg_orders", near=concerned.select(F.col("fk_order").alias("id"))), concerned,
        change.read("reg_devices", near=concerned.select(F.col("fk_device").alias("id"))),
    )
    now = materialize(now, "changed-registrations")
    ids = concerned.select(F.col("id").alias("order_item_id"))
    before = materialize(change.read("flat", near=ids).join(ids, "order_item_id", "left_semi"), "former-registrations")
    change.merge("flat", ids, lambda old: old.join(ids, "order_item_id", "left_anti").unionByName(now))
    return before, now


def merge_status(change: Change, seen: DataFrame, before: DataFrame, now: DataFrame) -> None:
    """Label the loggers again that have new feed rows (``seen``) or other registrations than before."""
    usable = lambda flat: flat.filter("usable").select(*KEY, "order_item_id")
    former, added = usable(before), usable(now)
    moved = former.unionByName(added).select(*KEY)
    if change.empty("registered"):
        change.fill("registered", added)
    else:
        change.merge("registered", moved, lambda old: old.join(former, [*KEY, "order_item_id"], "left_anti").unionByName(added))
    label = lambda current, keys: rc.reconcile_status(current, keys.select(*KEY).distinct()).select("pedido", "logger", "entregue", "entrega", "loaded_at", "status")
    if change.empty("status"):
        change.fill("status", label(change.read("current"), change.read("registered")))
        return
    touched = materialize(seen.unionByName(moved).distinct(), "changed-keys")
    current = change.read("current", near=touched).join(touched, KEY, "left_semi")
    fresh = materialize(label(current, change.read("registered", near=touched)), "changed-status")
    change.merge("status", fresh, lambda old: old.join(fresh, KEY, "left_anti").unionByName(fresh))


class CurrentRows:
    """The latest feed row of every logger in an order, kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.state = BucketedTables(spark, f"{root.rstrip('/')}/state", CURRENT_TABLES, buckets)

    def apply(self, feed: DataFrame, version: int | None = None) -> None:
        """Merge new feed rows and commit them as ``version`` (by default the next one)."""
        if version is not None and self.state.committed(version):
            return
        change = self.state.change(version)
        merge_feed(change, feed)
        change.commit()

    def read(self) -> DataFrame:
        return self.state.read("current")


class RegistryUpsert:
    """Registry tables merged by id batch by batch, with the flat registration table."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.state = BucketedTables(spark, f"{root.rstrip('/')}/state", REGISTRY_TABLES, buckets)

    def apply(self, orders: DataFrame, items: DataFrame, devices: DataFrame, version: int | None = None) -> None:
        """Merge a batch and commit it as ``version`` (by default the next one)."""
        if version is not None and self.state.committed(version):
            return
        change = self.state.change(version)
        merge_registry(change, orders, items, devices)
        change.commit()

    def read(self) -> DataFrame:
        return self.state.read("flat")


class PendingStatus:
    """Per-logger status, kept current as feed rows and registrations arrive."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.state = BucketedTables(spark, f"{root.rstrip('/')}/state", STATUS_TABLES, buckets)

    def apply(self, feed: DataFrame, orders: DataFrame, items: DataFrame, devices: DataFrame, version: int | None = None) -> None:
        """Merge new feed and registry rows and commit them as ``version`` (by default the next one)."""
        if version is not None and self.state.committed(version):
            return
        change = self.state.change(version)
        seen, registrations = together(lambda: merge_feed(change, feed), lambda: merge_registry(change, orders, items, devices))
        merge_status(change, seen, *registrations)
        change.commit()

    def read(self) -> DataFrame:
        return self.state.read("status")


def arrivals(spark: SparkSession, base: str, names: tuple[str, ...], max_files: int | None = None) -> DataFrame:
    """New rows of several tables as one stream: ``source`` names the table, whose column holds the row."""
    streams = []
    for name in names:
        rows = read_feed_stream(spark, base, name, max_files)
        others = {n: F.lit(None).cast(schema_of(n)) for n in names}
        streams.append(rows.select(F.lit(name).alias("source"), *[c.alias(n) for n, c in (others | {name: F.struct(*schema_of(name).names)}).items()]))
    out = streams[0]
    for more in streams[1:]:
        out = out.unionByName(more)
    return out


def run_incremental(
    spark: SparkSession, base: str, names: tuple[str, ...], apply: Callable[..., None], root: str, max_files: int | None = None
) -> None:
    """Hand the rows of ``names`` that arrived since the last run to ``apply``, batch by batch.

    ``apply`` takes a frame for each table and the number of the batch.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        apply(*[batch.filter(F.col("source") == name).select(f"{name}.*") for name in names], version=batch_id)

    drain(arrivals(spark, base, names, max_files).writeStream.foreachBatch(step), f"{root}/_checkpoints/arrivals")
