"""Arrange conversations in a trie of their turns, to see what they have in common.

A node is a sequence of turns that at least one conversation starts with, named by
a digest that chains the turns' digests.  Spark enumerates the distinct nodes and
sums, along each conversation from its end, what it brings to the nodes it passes.
Nodes are dealt to shards by digest.  A shard gives its nodes slots by a minimal
perfect hash, so its counts lie in flat arrays, to which the sums are added.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.llm.groups import join_dealt
from vidcharts.llm.words import mix
from vidcharts.session import checkpoint_dir

#: The node of no turns, which all conversations start with.
ROOT = bytes(16)
_NO_NODE = b"\xff" * 16
_SUMS = ["n_children", "n_leaves", "saved"]
#: Conversations of one node that are held against it in one task.
_MEMBERS = 4000
#: Parts that a node's sums are made in before its shard adds them.
_PARTS = 64


class SlotTable:
    """A minimal perfect hash: n distinct 128-bit digests have the slots 0 to n - 1.

    Each level hashes the digests left over into twice as many cells; those alone
    in their cell take the next slots.  The digests are kept by slot, so a look-up
    can tell one that isn't in the table.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.zeros_like(digests)
        first = 0
        while len(digests):
            size = 2 * len(digests)
            cells = self._cells(digests, len(self.levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            slots = first + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            placed = alone[cells]
            self.digests[slots[cells[placed]]] = digests[placed]
            first += int(placed.sum())
            digests = digests[~placed]

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot, -1 if the table doesn't have it."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            cells = self._cells(digests[left], level, len(alone))
            hit = alone[cells]
            at, slot = left[hit], slots[cells[hit]]
            same = (self.digests[slot] == digests[at]).all(1)
            found[at[same]] = slot[same]
            left = left[~hit]
        return found


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _add_up(batches):
    """Add what conversations bring to a shard's nodes; the nodes themselves, which have no sums yet, come first."""
    nodes, parents, table = [], [], None
    for batch in batches:
        given = batch.column("n_children").null_count
        if given:
            nodes.append(batch.slice(0, given))
            batch = batch.slice(given)
        if batch.num_rows:
            if table is None:
                table = SlotTable(_digests(pa.Table.from_batches(nodes)["node"]))
                sums = {name: np.zeros(len(table.digests), np.int64) for name in _SUMS}
            slots = table.find(_digests(batch.column("node")))
            for name, total in sums.items():
                np.add.at(total, slots, batch.column(name).to_numpy())
            own = batch.column("parent_conv_id").is_valid()
            parents.append((slots[own.to_numpy(zero_copy_only=False)], batch.column("parent_conv_id").filter(own)))
    if table is None:
        return
    found = pa.Table.from_batches(nodes)
    slots = table.find(_digests(found["node"]))
    place = np.full(len(slots), -1)
    place[np.concatenate([at for at, _ in parents])] = np.arange(sum(len(at) for at, _ in parents))
    parent = pa.chunked_array([ids for _, ids in parents]).take(pa.array(place[slots], mask=place[slots] < 0))
    found = found.select(["node", "conv_id", "depth", "n_convs"]).append_column("parent_conv_id", parent)
    for name, total in sums.items():
        found = found.append_column(name, pa.array(total[slots]))
    yield from found.combine_chunks().to_batches(10_000)


def prefixes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation and number of its first turns: ``conv_id``, ``depth``, ``node``, ``parent``, ``chars`` and ``last``.

    Turns follow by number, NULL first; those with the same number by role and
    then in an order that their texts fix.  A NULL role or text counts as empty.
    ``chars`` is the length of the last turn's text, and ``last`` marks the whole
    conversation.  ``conversations`` may list further keys, of conversations
    without turns.  Rows without a key are left out.
    """
    role_, text_ = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    said = F.unhex(F.md5(F.concat(F.char_length(role_).cast("string"), F.lit(" "), role_, text_).cast("binary")))
    rows = turns.select(F.col(f"`{key}`").alias("id"), F.col(f"`{turn}`").alias("turn"), role_.alias("role"), said.alias("said"), F.char_length(text_).cast("bigint").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(f"`{key}`").alias("id")).distinct(), allowMissingColumns=True)
    rows = rows.where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"conv_id {id_type}, depth bigint, node binary, parent binary, chars bigint, last boolean"

    def follow(batches):
        held = None  # waits for the next row, which tells whether the conversation goes on
        names = ["conv_id", "depth", "node", "parent", "chars", "last"]

        def batch_of(found):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [ids, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()])], names)

        for batch in batches:
            found, ids = [], batch.schema.field("id").type
            for id, said, chars in zip(*(batch.column(c).to_pylist() for c in ("id", "said", "chars"))):
                if held is None or held[0] != id:
                    if held:
                        found.append((*held, True))
                    held = (id, 0, ROOT, _NO_NODE, 0)
                if said is not None:
                    found.append((*held, False))
                    held = (id, held[1] + 1, blake2b(held[2] + said, digest_size=16).digest(), held[2], chars)
            if found:
                yield batch_of(found)
        if held:
            yield batch_of([(*held, True)])

    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "said").select("id", "said", "chars").mapInArrow(follow, schema)


def prefix_trie(places: DataFrame, most: int = 100_000) -> DataFrame:
    """One row for each distinct ``node`` of `prefixes`, which should be stored, as it is read several times.

    ``conv_id`` is the smallest conversation that starts with the node's turns
    and ``parent_conv_id`` its parent's (NULL for the root), ``n_convs`` how many
    start so, ``n_children`` and ``n_leaves`` the nodes right below it and the
    childless ones in its subtree.  ``saved`` adds up the characters that the
    subtree's conversations have in common: each node's last text, once for
    every conversation but the first.  Without conversations there are no nodes.

    A shard holds about ``most`` nodes, however long the conversations are.
    """
    checkpoint_dir(places.sparkSession)
    nodes = places.groupBy("node", "depth", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("first_id"), F.every("last").alias("leaf")).checkpoint()

    # A node counts in its smallest conversation alone, which passes all nodes above it.
    saves = ((F.col("n_convs") - 1) * F.col("chars")).alias("saves")
    members = join_dealt(places.select("conv_id", "node", "depth"), nodes.select("node", "n_convs", "first_id", "leaf", saves), ["node"], "n_convs", "conv_id", _MEMBERS)
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    so_far = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("first_id") == F.col("conv_id")
    brought = members.select(
        "node",
        F.pmod(F.xxhash64("conv_id"), F.lit(_PARTS)).alias("part"),
        F.when(own, F.lead("first_id").over(upwards)).alias("parent_conv_id"),
        F.lag(own.cast("bigint"), 1, 0).over(upwards).alias("n_children"),
        F.sum((own & F.col("leaf")).cast("bigint")).over(so_far).alias("n_leaves"),
        F.sum(F.when(own, F.col("saves")).otherwise(0)).over(so_far).alias("saved"),
    )
    # All conversations bring something to the root, so sums are first made in parts.
    brought = brought.groupBy("node", "part").agg(F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(name).alias(name) for name in _SUMS)).drop("part")

    rows = nodes.select("node", F.col("first_id").alias("conv_id"), "depth", "n_convs").unionByName(brought, allowMissingColumns=True)
    id_type = places.schema["conv_id"].dataType.simpleString()
    schema = f"node binary, conv_id {id_type}, depth bigint, n_convs bigint, parent_conv_id {id_type}, n_children bigint, n_leaves bigint, saved bigint"
    shards = rows.repartition(max(1, -(-nodes.count() // most)), "node").sortWithinPartitions(F.col("n_children").asc_nulls_first())
    return shards.mapInArrow(_add_up, schema)


def list_digests(rows: DataFrame, group: str, id: str) -> DataFrame:
    """Each group's ``sha256`` over its ids in ascending order, joined by commas.

    A group of any size is sorted in many tasks, which join its ids to long
    pieces; one task then reads the pieces one after the other.
    """
    rows = rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{id}`").alias("id"))
    group_type, id_type = (rows.schema[c].dataType.simpleString() for c in ("group", "id"))

    def join_ids(batches):
        for batch in batches:
            groups, ids = batch.column("group").to_pylist(), batch.column("id").to_pylist()
            starts = [i for i in range(len(groups)) if not i or groups[i] != groups[i - 1]]
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(groups)])]
            at = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("group").take(at), batch.column("id").take(at), pa.array(pieces, pa.string())], ["group", "id", "piece"])

    def digest(batches):
        last, held = None, None
        for batch in batches:
            found = []
            for group, piece in zip(batch.column("group").to_pylist(), batch.column("piece").to_pylist()):
                if held is None or group != last:
                    if held:
                        found.append((last, held.hexdigest()))
                    last, held = group, sha256(piece.encode())
                else:
                    held.update(b"," + piece.encode())
            kind = batch.schema.field("group").type
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], ["group", "sha256"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([held.hexdigest()])], ["group", "sha256"])

    pieces = rows.repartitionByRange("group", "id").sortWithinPartitions("group", "id").mapInArrow(join_ids, f"group {group_type}, id {id_type}, piece string")
    hashed = pieces.repartition("group").sortWithinPartitions("group", "id").select("group", "piece").mapInArrow(digest, f"group {group_type}, sha256 string")
    return hashed.withColumnRenamed("group", group)
