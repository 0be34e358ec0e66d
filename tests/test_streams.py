"""Streaming and incremental jobs: batch-by-batch results equal one batch run."""

import glob

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coldtrace.operators import reconcile as rc
from coldtrace.plans import streams
from coldtrace.plans.context import Context
from coldtrace.sinks.buckets import Change
from coldtrace.sources.tables import SCHEMAS, STAGE_FIELDS, read_table
from coldtrace.streaming import feed as fd
from coldtrace.streaming.incremental import CurrentRows, PendingStatus, RegistryUpsert

N_FILES = 3


def multiset(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_base(spark, small, tmp_path_factory):
    """The small tables, with the feed split into files by load time."""
    base = str(tmp_path_factory.mktemp("feed"))
    for name in SCHEMAS:
        if name != "stage_rows":
            read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    stage = read_table(spark, small, "stage_rows")
    ordered = stage.withColumn("_part", F.ntile(N_FILES).over(Window.orderBy("loaded_at")))
    for i in range(1, N_FILES + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{base}/stage_rows.parquet/batch={i}")
    return base


def stream(spark, base):
    return fd.read_feed_stream(spark, base, max_files=1)


def test_feed_folder_holds_every_row(spark, feed_base, small):
    assert stream(spark, feed_base).isStreaming
    assert read_table(spark, feed_base, "stage_rows").count() == read_table(spark, small, "stage_rows").count()


def test_quarantine_stream_is_exact_and_restartable(spark, feed_base, scratch):
    valid_path, bad_path = fd.run_quarantine(spark, stream(spark, feed_base), scratch)
    batch = rc.validate_stage(read_table(spark, feed_base, "stage_rows"))
    want_bad = multiset(batch.filter(~F.col("valid")).drop("valid"))
    want_ok = multiset(batch.filter("valid").select(*STAGE_FIELDS))
    assert multiset(spark.read.parquet(bad_path).select(*STAGE_FIELDS, "reason")) == want_bad
    assert multiset(spark.read.parquet(valid_path).select(*STAGE_FIELDS)) == want_ok
    # Restart on the same checkpoints: nothing is read twice.
    fd.run_quarantine(spark, stream(spark, feed_base), scratch)
    assert spark.read.parquet(bad_path).count() == len(want_bad)
    assert spark.read.parquet(valid_path).count() == len(want_ok)


def test_pending_counts_stream_equals_batch_count(spark, feed_base, scratch):
    ctx = Context(spark, feed_base)
    table = fd.run_complete_to_versions(fd.pending_counts_stream(ctx, stream(spark, feed_base)), scratch)
    assert len(table.versions()) >= N_FILES
    got = {r.equipamento: (r.pendentes, r.transito) for r in table.read().collect()}
    cl = ctx.classified
    want = {
        r.equipamento_cls: (r.p, r.t)
        for r in cl.groupBy("equipamento_cls").agg(
            F.count_if(F.col("status") == "pendente").alias("p"), F.count_if(F.col("status") == "em_transito").alias("t")
        ).collect()
    }
    assert got == want


def test_deliveries_by_month_stream_equals_batch_count(spark, feed_base, scratch):
    ctx = Context(spark, feed_base)
    s = fd.deliveries_by_month_stream(ctx, stream(spark, feed_base))
    table = fd.run_update_merge(s, scratch, ["mes", "equipamento"], "mes string, equipamento string, entregas long, pendentes long")
    got = {(r.mes, r.equipamento): (r.entregas, r.pendentes) for r in table.read().collect()}
    cl = ctx.classified.filter(F.col("entregue") & F.col("entrega").isNotNull())
    want = {
        (r.m, r.equipamento_cls): (r.n, r.p)
        for r in cl.groupBy(F.substring(F.col("entrega").cast("string"), 1, 7).alias("m"), "equipamento_cls").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "pendente").alias("p")
        ).collect()
    }
    assert got == want


def test_current_state_stream_equals_one_pass(spark, feed_base, scratch):
    want = multiset(rc.latest_per_key(rc.valid_stage(read_table(spark, feed_base, "stage_rows"))))
    assert multiset(streams.stage_current_upsert(spark, feed_base, scratch, max_files=1)) == want
    assert len(CurrentRows(spark, scratch).state.manifest.versions()) >= N_FILES
    assert multiset(streams.stage_current_upsert(spark, feed_base, scratch, max_files=1)) == want


def bucket_files(state, name):
    """Files of every bucket of a table in its last committed state."""
    return {b: sorted(glob.glob(f"{folder}/_bucket={b}/*.parquet")) for (n, b), folder in state.folders(state.manifest.latest()).items() if n == name}


def test_a_batch_of_one_key_leaves_all_other_buckets_in_place(spark, small, scratch):
    rows = rc.valid_stage(read_table(spark, small, "stage_rows"))
    current = CurrentRows(spark, scratch, buckets=8)
    current.apply(rows)
    before = bucket_files(current.state, "current")
    later = rows.limit(1).withColumn("loaded_at", F.expr("loaded_at + interval 900 days"))
    current.apply(later)
    after = bucket_files(current.state, "current")
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert multiset(current.read()) == multiset(rc.latest_per_key(rows.unionByName(later)))
    # A state keeps the number of buckets it was begun with.
    assert multiset(CurrentRows(spark, scratch, buckets=3).read()) == multiset(current.read())


def test_current_state_merge_law_any_split_any_order(spark, small):
    rows = rc.valid_stage(read_table(spark, small, "stage_rows"))
    want = multiset(rc.latest_per_key(rows))
    parts = [rows.filter(F.pmod(F.xxhash64(*STAGE_FIELDS), F.lit(3)) == i) for i in (2, 0, 1)]
    state = spark.createDataFrame([], rows.schema)
    for p in parts + [parts[0]]:
        state = rc.latest_per_key(state.unionByName(p))
    assert multiset(state) == want


def status_by_definition(spark, base):
    ctx = Context(spark, base)
    return rc.reconcile_status(ctx.current, ctx.keys).select("pedido", "logger", "entregue", "entrega", "loaded_at", "status")


def test_incremental_status_equals_full_recompute(spark, feed_base, scratch):
    got = streams.pending_incremental_refresh(spark, feed_base, scratch, max_files=1)
    assert multiset(got) == multiset(status_by_definition(spark, feed_base))


def test_new_registration_turns_pending_into_registered(spark, small, scratch):
    t = Context(spark, small).t
    st = PendingStatus(spark, scratch)
    st.apply(t.stage_rows, t.reg_orders, t.reg_order_items.limit(0), t.reg_devices, 1)
    before = {(r.pedido, r.logger): r.status for r in st.read().collect()}
    st.apply(t.stage_rows.limit(0), t.reg_orders.limit(0), t.reg_order_items, t.reg_devices.limit(0), 2)
    after = {(r.pedido, r.logger): r.status for r in st.read().collect()}
    changed = {k for k in after if before[k] != after[k]}
    assert changed and all(before[k] == "pendente" and after[k] == "inserido" for k in changed)
    assert multiset(st.read()) == multiset(status_by_definition(spark, small))


def test_a_changed_serial_takes_the_registration_along(spark, small, scratch):
    t = Context(spark, small).t
    st = PendingStatus(spark, scratch)
    st.apply(t.stage_rows, t.reg_orders, t.reg_order_items, t.reg_devices, 1)
    devices = t.reg_devices.withColumn("serial_number", F.when(F.col("id") % 3 == 0, F.lit("GONE")).otherwise(F.col("serial_number")))
    st.apply(t.stage_rows.limit(0), t.reg_orders.limit(0), t.reg_order_items.limit(0), devices, 2)
    keys = rc.registered_keys(rc.registry_extract(t.reg_orders, t.reg_order_items, devices))
    want = rc.reconcile_status(Context(spark, small).current, keys).select(*st.read().columns)
    assert multiset(st.read()) == multiset(want) != multiset(status_by_definition(spark, small))


def test_registry_upsert_any_batches_equal_full_extract(spark, small, scratch):
    t = Context(spark, small).t
    up = RegistryUpsert(spark, scratch)

    def part(df, i):
        return df.filter(F.pmod(F.col("id"), F.lit(2)) == i)

    # Devices arrive after the items that use them, orders last.
    up.apply(t.reg_orders.limit(0), part(t.reg_order_items, 0), part(t.reg_devices, 1), 1)
    up.apply(part(t.reg_orders, 0), part(t.reg_order_items, 1), part(t.reg_devices, 0), 2)
    up.apply(part(t.reg_orders, 1), t.reg_order_items.limit(0), t.reg_devices.limit(0), 3)
    want = multiset(rc.registry_extract(t.reg_orders, t.reg_order_items, t.reg_devices))
    assert multiset(up.read()) == want
    up.apply(part(t.reg_orders, 1), t.reg_order_items.limit(0), t.reg_devices.limit(0), 4)
    assert multiset(up.read()) == want


def registry_files(spark, small, base, name, halves):
    """Append the given halves (by id) of a registry table to its folder under ``base``."""
    rows = read_table(spark, small, name)
    rows.filter(F.pmod(F.col("id"), F.lit(2)).isin(halves)).write.mode("append").parquet(f"{base}/{name}.parquet")


@pytest.fixture
def growing_base(spark, small, scratch):
    """The small tables with half of the registered items; the other half arrives during the test."""
    base = f"{scratch}/tables"
    for name in SCHEMAS:
        if name != "reg_order_items":
            read_table(spark, small, name).write.parquet(f"{base}/{name}.parquet")
    registry_files(spark, small, base, "reg_order_items", [0])
    return base


def test_second_run_applies_new_registrations_without_new_feed_rows(spark, small, growing_base, scratch):
    first = multiset(streams.pending_incremental_refresh(spark, growing_base, f"{scratch}/status"))
    assert first == multiset(status_by_definition(spark, growing_base))
    registry_files(spark, small, growing_base, "reg_order_items", [1])
    second = multiset(streams.pending_incremental_refresh(spark, growing_base, f"{scratch}/status"))
    assert second == multiset(status_by_definition(spark, growing_base)) != first
    assert multiset(streams.pending_incremental_refresh(spark, growing_base, f"{scratch}/status")) == second


def test_a_later_run_reads_only_files_that_arrived_since(spark, small, growing_base, scratch, monkeypatch):
    streams.registry_incremental_upsert(spark, growing_base, f"{scratch}/registry")
    registry_files(spark, small, growing_base, "reg_order_items", [1])
    read, apply = [], RegistryUpsert.apply

    def counted(self, *tables, version=None):
        read.append([t.count() for t in tables])
        apply(self, *tables, version=version)

    monkeypatch.setattr(RegistryUpsert, "apply", counted)
    got = streams.registry_incremental_upsert(spark, growing_base, f"{scratch}/registry")
    new = read_table(spark, small, "reg_order_items").filter("id % 2 = 1").count()
    assert read == [[0, new, 0]]
    assert multiset(got) == multiset(Context(spark, growing_base).registry)


def test_registry_upsert_recovers_from_a_stop_between_tables(spark, small, growing_base, scratch, monkeypatch):
    merge = Change.merge

    def stop_at_devices(self, name, keys, merged):
        if name == "reg_devices":
            raise RuntimeError("stopped")
        merge(self, name, keys, merged)

    with monkeypatch.context() as m:
        m.setattr(Change, "merge", stop_at_devices)
        with pytest.raises(Exception, match="stopped"):
            streams.registry_incremental_upsert(spark, growing_base, f"{scratch}/registry")
    registry_files(spark, small, growing_base, "reg_order_items", [1])
    got = streams.registry_incremental_upsert(spark, growing_base, f"{scratch}/registry")
    assert multiset(got) == multiset(Context(spark, growing_base).registry)


def test_a_first_load_is_stored_without_copies(spark, small, scratch, monkeypatch):
    copied = []
    monkeypatch.setattr("coldtrace.streaming.incremental.materialize", lambda df, name: copied.append(name) or df)
    t = Context(spark, small).t
    st = PendingStatus(spark, scratch)
    st.apply(t.stage_rows, t.reg_orders, t.reg_order_items, t.reg_devices, 1)
    assert copied == []
    assert multiset(st.read()) == multiset(status_by_definition(spark, small))
