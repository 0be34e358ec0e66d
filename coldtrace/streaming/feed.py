"""Structured Streaming jobs over the staging feed.

The feed is read with the file source, which records the files each
micro-batch consumed in the query's checkpoint; sinks are either file
sinks (exactly-once through their metadata log) or ``foreachBatch``
writers that commit one version per batch id, so a batch replayed after
a failure finds its version committed, or writes it afresh, and never
adds rows twice.  The
registry and rule tables are static sides of stream-static joins.

Every job here can run continuously (``trigger(processingTime=...)``) or
drain what is available and stop (``availableNow``), which is what the
``run_*`` helpers do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.dates import year_month
from coldtrace.operators import reconcile as rc
from coldtrace.plans.context import Context
from coldtrace.session import materialize
from coldtrace.sinks.storage import VersionedTable, is_dir
from coldtrace.sources.tables import STAGE_FIELDS, schema_of, table_path

# Lateness the monthly delivery counts accept, in days behind the newest
# delivery seen.  The watermark runs on the month start, which can sit up
# to 31 days before the delivery itself, so that slack is added.
DEFAULT_LATENESS_DAYS = 120
MONTH_SLACK_DAYS = 31


def read_feed_stream(spark: SparkSession, base: str, name: str = "stage_rows", max_files: int | None = None) -> DataFrame:
    """The feed as a stream with its declared schema; a file or a folder of files."""
    path = table_path(base, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", base.rstrip("/")).parquet(path + "*")


def drain(writer, checkpoint: str, target: str | None = None):
    """Run a stream over what is available now, and raise what stopped it."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(target) if target else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_quarantine(spark: SparkSession, feed: DataFrame, root: str) -> tuple[str, str]:
    """Route valid rows to ``root/stage`` and rejected rows to ``root/quarantine``."""
    judged = rc.validate_stage(feed)
    valid = judged.filter(F.col("valid")).select(*STAGE_FIELDS)
    bad = judged.filter(~F.col("valid")).drop("valid")
    drain(valid.writeStream.format("parquet"), f"{root}/_checkpoints/stage", f"{root}/stage")
    drain(bad.writeStream.format("parquet"), f"{root}/_checkpoints/quarantine", f"{root}/quarantine")
    return f"{root}/stage", f"{root}/quarantine"


def fixed_keys(ctx: Context) -> DataFrame:
    """Registered keys written once for a streaming run.

    The registry is fixed for the run; without this, every micro-batch
    would recompute the registry joins behind the static side.
    """
    return materialize(ctx.keys, "registry_keys")


def pending_counts_stream(ctx: Context, feed: DataFrame) -> DataFrame:
    """Running pending and in-transit counts per equipment type."""
    valid = rc.valid_stage(feed)
    classified = rc.classify_stage(rc.reconcile_status(valid, fixed_keys(ctx)), ctx.rules)
    return classified.groupBy(F.col("equipamento_cls").alias("equipamento")).agg(
        F.count_if(F.col("status") == rc.STATUS_PENDING).alias("pendentes"),
        F.count_if(F.col("status") == rc.STATUS_TRANSIT).alias("transito"),
    )


def run_complete_to_versions(stream: DataFrame, root: str) -> VersionedTable:
    """Commit the complete result of each micro-batch as a version."""
    table = VersionedTable(stream.sparkSession, f"{root}/result")

    def commit(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)

    drain(stream.writeStream.outputMode("complete").foreachBatch(commit), f"{root}/_checkpoints/result")
    return table


def deliveries_by_month_stream(ctx: Context, feed: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Delivered and pending rows per delivery month and equipment, event time = delivery."""
    valid = rc.valid_stage(feed).filter(F.col("entregue") & F.col("entrega").isNotNull())
    classified = rc.classify_stage(rc.reconcile_status(valid, fixed_keys(ctx)), ctx.rules)
    month = year_month("entrega")
    keyed = classified.withColumn("mes", month).withColumn(
        "_mes_ts", F.to_timestamp(F.concat(F.col("mes"), F.lit("-01")), "yyyy-MM-dd")
    )
    delay = f"{int(lateness_days) + MONTH_SLACK_DAYS} days"
    return keyed.withWatermark("_mes_ts", delay).groupBy("_mes_ts", "mes", F.col("equipamento_cls").alias("equipamento")).agg(
        F.count(F.lit(1)).alias("entregas"),
        F.count_if(F.col("status") == rc.STATUS_PENDING).alias("pendentes"),
    ).drop("_mes_ts")


def run_update_merge(stream: DataFrame, root: str, keys: list[str], schema: str) -> VersionedTable:
    """Merge each batch's updated groups into a versioned result table by key."""
    table = VersionedTable(stream.sparkSession, f"{root}/result")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = table.read(table.latest(before=batch_id), schema=schema)
        kept = prev.join(batch.select(*keys), keys, "left_anti")
        table.commit(kept.unionByName(batch), batch_id)

    drain(stream.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoints/result")
    return table
