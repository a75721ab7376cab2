"""The written replace rule as a streaming fold over sorted Arrow batches.

The rule is order dependent and has no bounded associative summary, so a key's
rows must be visited in arrival order.  Instead of collecting a key's rows
into one list (unbounded for a hot key), the candidates are hash-partitioned
by key, sorted within each partition by key and arrival order, and folded by
``mapInArrow`` with one kept row per key in memory: a key may span any number
of batches.  Keys with a single candidate, nearly all of them, are passed
through with vectorized ``take``; only keys with several candidates run the
ordered fold in Python.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to the Python workers by value, so executors
# run the fold without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTERS = ["views", "likes", "dislikes", "comments", "category"]
ARRIVAL = ["source_file", "line_no"]


def _greater(a, b) -> bool:
    """a > b with None below any number; None versus None is not greater."""
    return a is not None and (b is None or a > b)


def _at_least(a, b) -> bool:
    return b is None or (a is not None and a >= b)


def replaces(x: dict, kept: dict) -> bool:
    """More views, or at least as many views and more of any of likes, dislikes, comments."""
    return _greater(x["views"], kept["views"]) or (
        _at_least(x["views"], kept["views"])
        and (
            _greater(x["likes"], kept["likes"])
            or _greater(x["dislikes"], kept["dislikes"])
            or _greater(x["comments"], kept["comments"])
        )
    )


def _group_starts(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    n = batch.num_rows
    starts = np.zeros(n, dtype=bool)
    starts[0] = True
    if n > 1:
        differs = None
        for name in key:
            col = batch.column(name)
            neq = pc.fill_null(pc.not_equal(col.slice(1), col.slice(0, n - 1)), True)
            differs = neq if differs is None else pc.or_(differs, neq)
        starts[1:] = differs.to_numpy(zero_copy_only=False)
    return starts


def _fold_partition(batches: Iterator[pa.RecordBatch], key: list[str], out_names: list[str]):
    carry_key = None
    carry_row = None
    out_schema = None

    def emit_rows(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{n: r[n] for n in out_names} for r in rows], schema=out_schema)

    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        if out_schema is None:
            out_schema = pa.schema([batch.schema.field(name) for name in out_names])
        starts = _group_starts(batch, key)
        bounds = np.append(np.flatnonzero(starts), n)
        sizes = np.diff(bounds)
        group_count = len(sizes)
        first_key = tuple(batch.column(k)[0].as_py() for k in key)
        pending: list[dict] = []

        # The first group may continue the key carried over from the last batch.
        first_rows = batch.slice(0, int(sizes[0])).to_pylist()
        if carry_row is not None and first_key == carry_key:
            kept = carry_row
            rows_to_fold = first_rows
        else:
            if carry_row is not None:
                pending.append(carry_row)
            kept, rows_to_fold = first_rows[0], first_rows[1:]
        for x in rows_to_fold:
            if replaces(x, kept):
                kept = x
        if group_count == 1:
            carry_key, carry_row = first_key, kept
            if pending:
                yield emit_rows(pending)
            continue
        pending.append(kept)
        if pending:
            yield emit_rows(pending)

        # Middle groups: single rows are taken as they are; longer groups are folded.
        middle_starts, middle_sizes = bounds[1:-2], sizes[1:-1]
        singles = middle_starts[middle_sizes == 1]
        if len(singles):
            yield batch.take(pa.array(singles)).select(out_names)
        folded = []
        for start, size in zip(middle_starts[middle_sizes > 1], middle_sizes[middle_sizes > 1]):
            rows = batch.slice(int(start), int(size)).to_pylist()
            kept = rows[0]
            for x in rows[1:]:
                if replaces(x, kept):
                    kept = x
            folded.append(kept)
        if folded:
            yield emit_rows(folded)

        # The last group may continue in the next batch.
        last_rows = batch.slice(int(bounds[-2]), int(sizes[-1])).to_pylist()
        kept = last_rows[0]
        for x in last_rows[1:]:
            if replaces(x, kept):
                kept = x
        carry_key = tuple(last_rows[0][k] for k in key)
        carry_row = kept

    if carry_row is not None:
        yield emit_rows([carry_row])


def fold_in_arrival_order(candidates: DataFrame, key: Sequence[str], co_partitioned: bool = False) -> DataFrame:
    """One row per key: the replace rule folded over each key's rows in arrival order.

    Arrival order is (source_file, line_no), then ascending counters with NULL
    lowest for rows tied on both.
    """
    key = list(key)
    order = [F.col(c).asc_nulls_first() for c in key + ARRIVAL + COUNTERS]
    rows = candidates.select(*key, *ARRIVAL, *COUNTERS)
    out_schema = rows.select(*key, *COUNTERS).schema
    out_names = out_schema.fieldNames()

    def fold(batches):
        return _fold_partition(batches, key, out_names)

    # Rows of one key must share a partition; a caller whose rows are already
    # hash-partitioned by the key (a window or aggregate over it) skips the shuffle.
    if not co_partitioned:
        rows = rows.repartition(*[F.col(k) for k in key])
    return rows.sortWithinPartitions(*order).mapInArrow(fold, out_schema)
