"""Delete lines that an earlier document has already, if they stand in a long enough run.

Each document is a sequence of line hashes.  A window is the shortest run of lines
with a given number of words; a long line is one by itself.  Winnowing picks the
smallest hash of every window as a fingerprint, so that two documents with such a
run in common are sure to share one.  Only windows whose fingerprint comes more
than once are held against each other, by a digest of all their lines.  Each line
opens one window and closes one, so matching windows reach both ends of a run, and
all but the first place of a run is deleted.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns, lists, others
from vidcharts.llm.groups import join_dealt
from vidcharts.llm.words import mix
from vidcharts.session import checkpoint_dir

#: Places of a fingerprint or run that one task compares.
_PLACES = 2000


def line_windows(text: str, words: int) -> tuple[np.ndarray, ...]:
    """Each window's fingerprint, a digest of all its lines in two halves, and its first and last line.

    Lines count without outer white space; blank ones are passed over.  A text
    of fewer words has no window.
    """
    known: dict[str, tuple[int, int, int]] = {}
    found = []
    for i, line in enumerate(text.split("\n")):
        if line := line.strip():
            if line not in known:
                digest = blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                known[line] = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big"), len(line.split())
            found.append((i, *known[line]))
    at, one, two, counts = (np.array(x, kind) for x, kind in zip(zip(*found), (np.int32, np.uint64, np.uint64, np.int64))) if found else (np.zeros(0, np.int64),) * 4
    sums = np.concatenate([[0], np.cumsum(counts)])
    ends, starts = np.searchsorted(sums, sums[:-1] + words), np.searchsorted(sums, sums[1:] - words, side="right") - 1
    opened, closed = np.flatnonzero(ends < len(sums)), np.flatnonzero(starts >= 0)
    spans = np.unique(np.concatenate([np.stack([opened, ends[opened]], 1), np.stack([starts[closed], closed + 1], 1)]), axis=0)
    if not len(spans):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    first, end = spans.T
    size = end - first
    low, halves = one[first], [one[first], two[first]]
    for k in range(1, int(size.max())):  # few lines make a window, so few turns
        more = np.flatnonzero(size > k)
        low[more] = np.minimum(low[more], one[first[more] + k])
        for half, hashes in zip(halves, (one, two)):
            half[more] = mix(half[more] + np.uint64(k)) + hashes[first[more] + k]
    return low, *halves, at[first], at[end - 1]


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 6) -> DataFrame:
    """The lines of each document that repeat: ``id``, and lists ``first`` and ``last`` of stretches of lines.

    A line repeats if it lies in a run of lines with at least ``words`` words in
    all that stands in a document with a smaller key, or further up in the same
    one.  A long line is such a run by itself, while a short one, such as a heading or
    a closing brace, only repeats together with its neighbours.  Documents
    without repeated lines are not listed.  Rows that share a key count as one
    document; rows without a key are left out.
    """
    checkpoint_dir(docs.sparkSession)

    def windows(texts: list[str]):
        found = [line_windows(t, words) for t in texts]
        ends = np.cumsum([0, *(len(f[0]) for f in found)])
        columns = [np.concatenate(x) for x in zip(*found)]
        return [lists(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32), ends) for c in columns]

    table = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    ddl = "print array<bigint>, one array<bigint>, two array<bigint>, first array<int>, last array<int>"
    found = add_text_columns(table, "text", ddl, windows, keep=["id"])
    places = found.select("id", F.inline(F.arrays_zip("print", "one", "two", "first", "last")))
    again = found.select(F.explode("print").alias("print")).groupBy("print").agg(F.count("*").alias("n")).where("n > 1")
    places = join_dealt(places, again, ["print"], "n", "id", _PLACES).drop("print").checkpoint()
    digest = ["one", "two"]
    earliest = places.groupBy(*digest).agg(F.min(F.struct("id", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = join_dealt(places, earliest, digest, "n", "id", _PLACES).where(F.struct("id", "first") != F.col("origin"))
    return later.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs")).select("id", "runs.first", "runs.last")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 6) -> DataFrame:
    """The documents with their repeated lines deleted (see `repeated_runs`), and ``n_deleted``, how many lines that were.

    All rows and the other columns stay, blank lines too; NULL texts stay NULL
    and a text that loses all its lines is empty.
    """
    runs = repeated_runs(docs, key, text, words).select(F.col("id").alias("__id"), F.col("first").alias("__first"), F.col("last").alias("__last"))
    kept = others(docs, ["n_deleted"])
    joined = docs.select(*(docs[f"`{c}`"] for c in kept)).join(runs, F.col(f"`{key}`") == F.col("__id"), "left").drop("__id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*(docs[f"`{c}`"] for c in kept)).schema) + ", n_deleted bigint"

    def delete(batches):
        for batch in batches:
            texts, counts = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int64)
            hit = np.flatnonzero(batch.column("__first").is_valid())
            for i in hit.tolist():
                if texts[i] is None:
                    continue
                lines = texts[i].split("\n")
                gone = np.zeros(len(lines) + 1, np.int64)
                np.add.at(gone, np.minimum(batch.column("__first")[i].values.to_numpy(), len(lines)), 1)
                np.add.at(gone, np.minimum(batch.column("__last")[i].values.to_numpy() + 1, len(lines)), -1)
                left = [line for line, g in zip(lines, np.cumsum(gone[:-1]).tolist()) if not g or not line.strip()]
                counts[i] = len(lines) - len(left)
                texts[i] = "\n".join(left)
            columns = [pa.array(texts, batch.column(c).type) if c == text else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*kept, "n_deleted"])

    return joined.mapInArrow(delete, schema)
