"""Number the rows of each group in order, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.session import materialize


def _counted(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """Add to sorted rows their place in the run of equal groups, and whether the run is the task's first."""
    group, seen, first = None, 0, True
    for b in batches:
        if not b.num_rows:
            continue
        column = b.column(place)
        starts = np.zeros(b.num_rows, dtype=bool)
        starts[1:] = column[1:].to_numpy(zero_copy_only=False) != column[:-1].to_numpy(zero_copy_only=False)
        now = column[0].as_py()
        if now != group and group is not None:
            seen, first = 0, False
        at = np.maximum.accumulate(np.where(starts, np.arange(b.num_rows), 0))
        count = np.arange(b.num_rows) - at
        head = np.logical_and(at == 0, first)
        count[at == 0] += seen
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(count, pa.int64()), pa.array(head)], names=[*b.schema.names, "_at", "_head"])
        group, seen, first = column[-1].as_py(), int(count[-1]) + 1, bool(head[-1])


def numbered(rows: DataFrame, group: str, order: list[str | Column], name: str = "position") -> DataFrame:
    """``rows`` with their place from 0 within each ``group``, stored.

    ``group`` is a column without nulls; within it rows are sorted by
    ``order``, nulls first.  The table is sorted as a whole, so a group may span
    any number of tasks: each task counts its own rows, and the driver only adds
    up one count a task.  Rows that ``order`` leaves tied get distinct places.
    ``rows`` is read twice, once to find the tasks' bounds, so store it before if
    it is costly to compute.
    The columns ``_task``, ``_at`` and ``_head`` must not be in use.
    """
    ranged = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranged = ranged.withColumn("_task", F.spark_partition_id())
    place = ranged.columns.index(group)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema.fields)
    stored = materialize(ranged.mapInArrow(lambda batches: _counted(batches, place), f"{kinds}, _at long, _head boolean"), "numbered")
    tasks = stored.groupBy("_task").agg(
        F.min(group).alias("low"), F.max(group).alias("high"), (F.max_by("_at", F.struct(group, "_at")) + 1).alias("n")
    )
    before, group_now, seen = [], None, 0
    for task in sorted(tasks.collect()):
        carried = seen if task["low"] == group_now else 0
        if carried:
            before += [F.lit(task["_task"]), F.lit(carried)]
        seen = task["n"] + (carried if task["low"] == task["high"] else 0)
        group_now = task["high"]
    place_in_group = F.col("_at")
    if before:
        earlier = F.coalesce(F.element_at(F.create_map(*before), F.col("_task")), F.lit(0))
        place_in_group = place_in_group + F.when(F.col("_head"), earlier).otherwise(0)
    return stored.select(*rows.columns, place_in_group.cast("long").alias(name))
