"""Find benchmark passages in documents with a prefix-filtered join.

An item's windows are its runs of a fixed number of words.  Of each window's
shingles only the rarest is looked up in the documents (its prefix, as a window
must be there in full); the place of the hit says where the window would start,
so that it can be held against the document's bounds and then word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns, lists, others
from vidcharts.llm.words import Words, hash_words, mix, pieces, powers

_SHINGLE = 5
_SEEN_BITS = 20


def _runs(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """One hash of the n words from each place on."""
    out = np.full(len(at), n, np.uint64)
    for k in range(n):
        out += hashes[at + k] * powers(n)[k]
    return mix(out)


@dataclass
class Windows:
    """The windows of one length; row k of `prefix` and `offset` is a lookup that leads to some of them."""

    length: int
    prefix: np.ndarray  # sorted hashes of rarest shingles
    offset: np.ndarray  # words before the shingle in its window
    window: np.ndarray  # sorted distinct window hashes
    first: np.ndarray  # items of window i: items[first[i]:first[i + 1]]
    items: np.ndarray

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The word places in the texts at which a window starts, and which window it is."""
        size = min(_SHINGLE, self.length)
        shingles = _runs(words.hashes, np.arange(max(0, len(words.hashes) - size + 1)), size)
        low = np.uint64((1 << _SEEN_BITS) - 1)
        seen = np.zeros(1 << _SEEN_BITS, bool)
        seen[self.prefix & low] = True
        at = np.flatnonzero(seen[shingles & low])
        begin = np.searchsorted(self.prefix, shingles[at])
        count = np.searchsorted(self.prefix, shingles[at], "right") - begin
        row = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        start = np.repeat(at, count) - self.offset[row]
        # A window lies within one text.
        start = np.unique(start[(start >= 0) & (start + self.length <= len(words.hashes))])
        text_of = words.text_of()
        start = start[text_of[start] == text_of[start + self.length - 1]]
        whole = _runs(words.hashes, start, self.length)
        which = np.minimum(np.searchsorted(self.window, whole), len(self.window) - 1)
        same = self.window[which] == whole
        return start[same], which[same]


def item_windows(texts: list[str], items: np.ndarray, length: int) -> list[Windows]:
    """The windows of all items by length: a shorter item is one window, one without words has none."""
    by_length: dict[int, list] = {}
    for begin, own in pieces(texts):
        words = hash_words(own)
        count = np.diff(words.first)
        for n in np.unique(np.minimum(count[count > 0], length)):
            held = np.flatnonzero(count >= length if n == length else count == n)
            each = count[held] - n + 1
            at = np.arange(each.sum()) + np.repeat(words.first[held] - np.cumsum(each) + each, each)
            size = min(_SHINGLE, int(n))
            shingles = np.stack([_runs(words.hashes, at + k, size) for k in range(n - size + 1)], 1)
            by_length.setdefault(int(n), []).append((_runs(words.hashes, at, int(n)), np.repeat(items[begin + held], each), shingles))
    out = []
    for n, parts in by_length.items():
        whole, owner, shingles = (np.concatenate(x) for x in zip(*parts))
        distinct, at, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        at = at.reshape(shingles.shape)
        order = np.empty(len(distinct), np.int64)  # the rarest first, ties by hash
        order[np.lexsort((distinct, counts))] = np.arange(len(distinct))
        offset = order[at].argmin(1)
        lookups = np.unique(np.stack([shingles[np.arange(len(at)), offset], offset.astype(np.uint64)], 1), axis=0)
        rank = np.lexsort((owner, whole))
        window, first = np.unique(whole[rank], return_index=True)
        out.append(Windows(n, lookups[:, 0].copy(), lookups[:, 1].astype(np.int64), window, np.append(first, len(whole)), owner[rank]))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", length: int = 10, block_chars: int = 20_000_000, keep=None) -> DataFrame:
    """Add what each whole text shares with benchmark items.

    ``n_words`` counts its words; ``hit_from`` and ``hit_to`` are the first and
    end words of the stretches that windows of ``length`` words cover (a
    document's stretches may overlap if the benchmark takes several blocks);
    ``items`` holds the ids of items with windows there, as text.  NULL texts
    have no words; benchmark rows without an id are left out.

    The benchmark is sent to the tasks in blocks of about ``block_chars``
    characters, each held against all documents.
    """
    bench = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(item_text, F.lit("")).alias("t")).where("item is not null")
    chars = bench.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    names = ["n_words", "hit_from", "hit_to", "items"]
    own = others(docs, names)
    out, spare = docs.select(*(docs[f"`{c}`"] for c in own), docs[f"`{text}`"].alias("__whole")), []
    own = [c for c in own if keep is None or c in keep]
    for b in range(blocks):
        rows = bench.where(F.pmod(F.xxhash64("item", "t"), F.lit(blocks)) == b).collect()
        windows = item_windows([r.t for r in rows], np.array([r.item for r in rows], object), length)
        made = [f"__{n}_{b}" for n in names]
        out = _with_hits(out, windows, made, [*own, *spare, "__whole"] if b < blocks - 1 else [*own, *spare])
        spare += made
    join = lambda n: F.concat(*(F.col(f"__{n}_{b}") for b in range(blocks)))
    return out.select(*(f"`{c}`" for c in own), F.col("__n_words_0").alias("n_words"), join("hit_from").alias("hit_from"), join("hit_to").alias("hit_to"), F.array_distinct(join("items")).alias("items"))


def _with_hits(docs: DataFrame, windows: list[Windows], names: list[str], keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)  # one block, bounded by block_chars

    def compute(texts: list[str]):
        words = hash_words(texts)
        n, text_of = len(words.hashes), words.text_of()
        edges = np.zeros(n + 1, np.int64)
        found = [set() for _ in texts]
        for group in shared.value:
            start, which = group.find(words)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + group.length, -1)
            for i, w in np.unique(np.stack([text_of[start], which], 1), axis=0):
                found[i].update(group.items[group.first[w] : group.first[w + 1]])
        hit = np.cumsum(edges[:-1]) > 0
        new = np.append(True, text_of[1:] != text_of[:-1]) if n else np.zeros(0, bool)
        begin = np.flatnonzero(hit & (new | ~np.append(False, hit[:-1])[:n]))
        end = np.flatnonzero(hit & np.append(new[1:] | ~hit[1:], True)[:n]) + 1
        owner = text_of[begin]
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        base = words.first[owner]
        return np.diff(words.first), lists(begin - base, first), lists(end - base, first), pa.array([sorted(x) for x in found], pa.list_(pa.string()))

    n_words, hit_from, hit_to, items = names
    return add_text_columns(docs, "__whole", f"{n_words} bigint, {hit_from} array<bigint>, {hit_to} array<bigint>, {items} array<string>", compute, keep)


def hit_words(start: str = "hit_from", end: str = "hit_to"):
    """How many words the stretches cover together."""
    spans = F.array_sort(F.arrays_zip(F.col(start).alias("a"), F.col(end).alias("b")))
    begin = F.struct(F.lit(0).cast("bigint").alias("reach"), F.lit(0).cast("bigint").alias("n"))
    step = lambda acc, x: F.struct(
        F.greatest(acc["reach"], x["b"]).alias("reach"), (acc["n"] + F.greatest(F.lit(0).cast("bigint"), x["b"] - F.greatest(acc["reach"], x["a"]))).alias("n")
    )
    return F.aggregate(spans, begin, step, lambda acc: acc["n"])
