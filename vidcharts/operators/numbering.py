"""Row numbering in a total order, without funnelling the table through one task.

``row_number()`` over a window with no partition moves every row into a single
task, and a window partitioned by a hot group does the same for that group.
Here the table is range-partitioned and sorted on the group columns plus the
order (so a large group spreads over many tasks), tagged with each row's
partition and place, and frozen with ``checkpoint()`` so the tags cannot change
if a task is retried.  A small table of per-partition counts, one row per
(partition, group), gives each partition's starting offset; the number of a row
is its offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.session import checkpoint_dir

_TAG = "__row_tag"
_PART = "__part"
_FIRST = "__first"
_COUNT = "__count"
_START = "__start"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def report_order(primary: Sequence[Column], primary_names: Sequence[str], output_columns: Sequence[str]) -> list[Column]:
    """The primary sort keys, then every other output column ascending with NULLs last."""
    rest = [asc(c) for c in output_columns if c not in set(primary_names)]
    return list(primary) + rest


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, restarting in each ``partition_by`` group.

    Rows that are equal in every sort key are interchangeable, so the result is
    deterministic whenever the order is total over the output columns.  Without
    groups the result keeps the sorted range partitions: partition i holds
    positions before partition i + 1, in order, so it can be written out as is.
    """
    checkpoint_dir(df.sparkSession)
    group_cols = list(partition_by)
    sort_keys = [asc(c) for c in group_cols] + list(order)
    tagged = df.orderBy(*sort_keys).withColumn(_TAG, F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)

    part = F.shiftright(F.col(_TAG), _LOCAL_BITS)
    local = F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    groups = [f"__group{i}" for i in range(len(group_cols))]
    counts = tagged.groupBy(part.alias(_PART), *[F.col(c).alias(g) for c, g in zip(group_cols, groups)]).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(local).alias(_FIRST)
    )
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_START, F.coalesce(F.sum(_COUNT).over(before), F.lit(0))).drop(_COUNT)
    if not group_cols:
        # One row per partition: the table is bounded by the partition count.
        offsets = F.broadcast(offsets)

    cond = [part == F.col(_PART)] + [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group_cols, groups)]
    joined = tagged.join(offsets, on=cond, how="inner")
    position = (F.col(_START) + local - F.col(_FIRST) + F.lit(1)).cast("bigint")
    return joined.select(position.alias(name), *[F.col(c) for c in df.columns])
