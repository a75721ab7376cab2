"""Add columns that numpy computes from whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidcharts.llm.words import PIECE_CHARS


def others(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The table's columns but for those that share one of the names in any case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def add_text_columns(
    df: DataFrame,
    text: str,
    ddl: str,
    compute: Callable[[list[str]], Sequence],
    keep: Sequence[str] | None = None,
    chars: int = PIECE_CHARS,
) -> DataFrame:
    """Add the columns of ``ddl``, computed from the whole texts (NULL as empty).

    ``compute`` takes a list of texts and returns one numpy or Arrow array for
    each new column.  Of the table's own columns those in ``keep`` stay, by
    default all; one that has a new column's name is replaced.
    """
    new = StructType.fromDDL(ddl)
    kept = [c for c in others(df, new.names) if keep is None or c in keep]
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches):
        return compute_pieces(batches, kept, new.names, compute, chars)

    return df.select(*(df[f"`{c}`"] for c in kept), df[f"`{text}`"].cast("string").alias("__text")).mapInArrow(run, schema)


def compute_pieces(batches: Iterable[pa.RecordBatch], kept: Sequence[str], names: Sequence[str], compute: Callable, chars: int = PIECE_CHARS) -> Iterator[pa.RecordBatch]:
    """Add what ``compute`` makes of ``__text``, and hand on each piece before the next one is made.

    So a task holds the strings and results of about ``chars`` characters, however long a batch's texts are.
    """
    for batch in batches:
        for begin, own in text_pieces(batch.column("__text"), chars):
            made = [x if isinstance(x, pa.Array) else pa.array(x, from_pandas=False) for x in compute(own)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(begin, len(own)) for c in kept), *made], [*kept, *names])
            del own, made
        del batch  # before the next one is read


def text_pieces(texts: pa.Array, chars: int = PIECE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """The same runs of texts as `words.pieces`, of which only one at a time is made into strings."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = min(int(np.searchsorted(ends, before + chars)) + 1, len(texts))
        yield begin, [t or "" for t in texts.slice(begin, end - begin).to_pylist()]
        begin = end


def lists(values: np.ndarray | pa.Array, first: np.ndarray) -> pa.Array:
    """One list for each row: values[first[i]:first[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _row_hash(df: DataFrame):
    return F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.lit(1 << 30))


def sample_rows(df: DataFrame, rows: int) -> DataFrame:
    """About so many rows (all of a smaller table), picked by a hash of each whole row, the same ones on every run."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(_row_hash(df) < int(share * (1 << 30)))


def sample_each(df: DataFrame, by: str, rows: int) -> DataFrame:
    """About so many rows of each value of a column (all of a rarer one), picked as in `sample_rows`; NULL has none."""
    shares = df.groupBy(F.col(f"`{by}`").alias("__value")).agg((F.lit(rows) / F.count("*")).alias("__share"))
    picked = df.join(if_small(shares), F.col(f"`{by}`") == F.col("__value"))
    return picked.where(_row_hash(df) < F.col("__share") * (1 << 30)).drop("__value", "__share")


def if_small(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A column of keys, marked for broadcast if it has at most so many rows; else Spark joins it by shuffle."""
    return F.broadcast(keys) if keys.count() <= rows else keys
