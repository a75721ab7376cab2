"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Equal sets are joined first.  For the others the search depends on their size:

* A small set can differ from a similar one by one n-gram at most on each side,
  so it is entered under itself and under each subset that lacks one n-gram.
* For larger sets the subsets would grow too many.  They are entered in inverted
  lists.  A list of one frequent n-gram would hold a large share of the
  documents, so the lists are kept by *parts* of sets: the n-grams are dealt
  into parts by their hash, in such a number that similar sets have more parts
  than differences, and thus an equal one.

Sets that meet are held against each other by 1024-bit parity maps, whose
differing bits never outnumber the sets' differences; those that pass form rough
groups, within which whole sets are compared exactly.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns, if_small, lists
from vidcharts.llm.groups import across, components, in_blocks, lowest_linked, map_groups
from vidcharts.llm.words import SPACED, hash_words, mix, shingles
from vidcharts.session import checkpoint_dir

_BITS = 1024
_BLOCK = 400
#: Entering a set under one more subset costs a row; a list's entry also brings others that must be told apart.
_LIST_COST = 10


def _differences(size: int, percent: int) -> int:
    """How many n-grams may be in only one of two similar sets, if one has this size."""
    return size * (100 - percent) // percent


def _parts(size: int, percent: int) -> int:
    """Into how many parts, a power of two, sets are dealt: more than their differences, yet with several n-grams in each."""
    return 1 << max(0, math.ceil(math.log2(size * (100 - percent) / (0.8 * percent)))) if size else 1


@cache
def small_limit(percent: int) -> int:
    """The largest size at which subsets cost less than lists."""
    size = 1
    while True:
        lacking = (size + 1) * (100 - percent) // 100  # n-grams that a set lacks of a similar one
        if sum(math.comb(size + 1, k) for k in range(lacking + 1)) > _LIST_COST * _parts(size + 1, percent) or lacking > 1:
            return size
        size += 1


def set_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set (sorted distinct hashes) is entered; similar sets share one at least."""
    size, keys, limit = len(own), [], small_limit(percent)
    if not size:
        return own
    if size <= limit:
        whole = np.sum(own, dtype=np.uint64)
        keys.append(mix(np.append(whole, whole - own)))
    if size * 100 // percent > limit:
        most = _differences(size, percent)
        # A larger partner's parts count for both; it may be up to 100 / percent times as large.
        for parts in {_parts(size, percent), _parts(max(size, size * 100 // percent), percent)}:
            bits = parts.bit_length() - 1
            part = (own >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(size, np.int64)
            count = np.bincount(part, minlength=parts)
            # Parts of one n-gram or none would bring together what has little in common: use others if there are enough.
            rich = np.flatnonzero(count >= (3 if percent >= 90 else 2))
            used = rich[: most + 1] if len(rich) > most else np.arange(parts)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(own, dtype=np.uint64)])
            ends = np.cumsum(count)
            keys.append(mix(mix(sums[ends] - sums[ends - count] + np.uint64(parts)) + np.arange(parts, dtype=np.uint64))[used])
    return np.unique(np.concatenate(keys))


def parity_map(own: np.ndarray) -> np.ndarray:
    """A bit for each value of the hashes' low bits: whether it comes an odd number of times."""
    odd = np.bincount((own & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def may_link(maps: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets their sizes and maps leave possible."""
    apart = np.zeros((len(sizes), len(sizes)), np.int64)
    for word in maps.T:
        apart += np.bitwise_count(word[:, None] ^ word[None, :])
    both = sizes[:, None] + sizes[None, :]
    fits = 100 * np.minimum(sizes[:, None], sizes[None, :]) >= percent * np.maximum(sizes[:, None], sizes[None, :])
    near = fits & (apart * (100 + percent) <= both * (100 - percent))
    np.fill_diagonal(near, False)
    return near


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: its key, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words, A-Z as a-z; a
    shorter text is one run, and one that is NULL or has no words links with
    nothing.  Documents link if their sets share at least ``percent`` of all
    n-grams in either; ``component_id`` is the smallest key that a document
    reaches by links.  Rows without a key are left out.
    """

    def sets_of(texts: list[str]) -> list[np.ndarray]:
        hashes, first = shingles(hash_words(texts, SPACED), words)
        return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]

    def measure(texts: list[str]):
        sets = sets_of(texts)
        one, two = (np.array([np.sum(own ** np.uint64(k), dtype=np.uint64) for own in sets], np.uint64).view(np.int64) for k in (1, 2))
        return np.array([len(own) for own in sets], np.int64), one, two

    def enter(texts: list[str]):
        sets = sets_of(texts)
        maps = np.concatenate([parity_map(own) for own in sets]).view(np.int64)
        return np.array([len(own) for own in sets], np.int64), _as_lists([set_keys(own, percent) for own in sets]), lists(maps, np.arange(len(sets) + 1) * (_BITS // 64))

    checkpoint_dir(docs.sparkSession)
    table = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    id_type = table.schema["id"].dataType.simpleString()
    twins = ["n_shingles", "one", "two"]
    measured = add_text_columns(table, "text", "n_shingles bigint, one bigint, two bigint", measure, keep=["id"]).checkpoint()
    classes = measured.groupBy(*twins).agg(F.min("id").alias("first"))
    # Keys take far more room than texts take time to read again, so they are made once the copies are known.
    entered = add_text_columns(table, "text", "n_shingles bigint, keys array<bigint>, map array<bigint>", enter, keep=["id"]).where("n_shingles > 0")
    own = entered.join(classes.select("first"), F.col("id") == F.col("first"), "left_semi").dropDuplicates(["id"]).checkpoint()

    rows = own.select("id", F.explode("keys").alias("key"))
    met = rows.join(rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key").checkpoint()
    lists_of = met.groupBy("key", "members").agg(F.min("id").alias("low"), F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("who"))
    lists_of = lists_of.groupBy("members", "low", "who").agg(F.min("key").alias("key"))  # lists of the same sets need one look
    met = met.join(lists_of.select("key"), "key", "left_semi")
    met = in_blocks(met, "key", "members", "id", _BLOCK).select("id", "group", "block").join(own.select("id", "n_shingles", "map"), "id")

    def roughly(rows: pa.RecordBatch) -> dict:
        ids, sizes = rows.column("id").to_numpy(), rows.column("n_shingles").to_numpy()
        maps = rows.column("map").flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        near = may_link(maps, sizes, percent) & across(rows.column("block").to_numpy())
        low = lowest_linked(near, ids)
        return {"a": ids[low < ids], "b": low[low < ids]}

    rough = components(map_groups(met, roughly, f"a {id_type}, b {id_type}")).checkpoint()

    # Whole sets of those in rough groups.
    texts = table.join(if_small(rough), table["id"] == rough["node"]).select("id", "component", "text")
    whole = add_text_columns(texts, "text", "own array<bigint>", lambda t: [_as_lists(sets_of(t))], keep=["id", "component"])
    sizes = rough.groupBy("component").agg(F.count("*").alias("members"))
    met = in_blocks(whole.join(sizes, "component"), "component", "members", "id", _BLOCK).select("id", "group", "block", "own")

    def exactly(rows: pa.RecordBatch) -> dict:
        ids, block = rows.column("id").to_numpy(), rows.column("block").to_numpy()
        flat, first = rows.column("own").flatten().to_numpy().view(np.uint64), np.cumsum([0, *(len(x) for x in rows.column("own"))])
        sets = [flat[a:b] for a, b in zip(first[:-1], first[1:])]
        near = may_link(np.stack([parity_map(s) for s in sets]), np.diff(first), percent) & across(block)
        root = np.arange(len(ids))
        for a, b in zip(*np.nonzero(np.triu(near))):
            if root[a] != root[b] and similar(sets[a], sets[b], percent):
                root[root == root[b]] = root[a]
        low = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(low, root, ids)
        low = low[root]
        return {"a": ids[low < ids], "b": low[low < ids]}

    links = components(map_groups(met, exactly, f"a {id_type}, b {id_type}"))
    classes = classes.join(links, classes["first"] == links["node"], "left").select(*twins, F.coalesce("component", "first").alias("component_id"))
    out = measured.join(classes, twins)
    alone = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(key), "n_shingles", alone.alias("component_id"))


def _as_lists(sets: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return lists(flat.view(np.int64), np.cumsum([0, *map(len, sets)]))
