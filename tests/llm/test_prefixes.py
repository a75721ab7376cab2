"""The conversation trie against one that is built from whole lists of turns."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidcharts.llm.prefixes import SlotTable, list_digests, prefix_trie, prefixes


def test_slots_are_minimal_and_foreign_digests_have_none():
    draw = np.random.default_rng(3)
    digests = draw.integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    digests[:50, 0] = 7  # equal first halves
    table = SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all() and len(SlotTable(digests[:0]).find(digests)) == 5000


def by_hand(conversations):
    """The same sums from each distinct tuple of turns."""
    members = {}
    for id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(id)
    out = []
    for node, own in members.items():
        below = {n: m for n, m in members.items() if n[: len(node)] == node}
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(m) - 1) * len(n[-1][1]) for n, m in below.items() if n)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [1, 3, 4000])
def test_trie_equals_one_built_by_hand(spark, most):
    draw = random.Random(5)
    conversations = {i: [(draw.choice(["user", "bot", ""]), draw.choice(["", "hi", "yes", "é!"])) for _ in range(draw.choice([1, 2, 3, 6]))] for i in range(60)}
    conversations |= {i: [("user", "hi")] * 4 for i in range(60, 90)}
    conversations |= {90: [("user", str(i)) for i in range(400)], 91: [], 92: []}
    rows = [(i, t, role or None, text or None, 0) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "lost", 0)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    places = prefixes(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long")).checkpoint()
    ends = {r.node: r.sha256 for r in list_digests(places.where("last"), "node", "conv_id").collect()}
    found = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, ends.get(r.node, sha256(b"").hexdigest())) for r in prefix_trie(places, most).collect()]
    assert sorted(found, key=str) == by_hand(conversations)


def test_turns_with_the_same_or_no_number_have_a_fixed_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "bot", "b"), (1, 1, "bot", "b")]
    orders = [prefixes(spark.createDataFrame(r, "conv_id long, turn long, role string, text string")).orderBy("depth").collect() for r in (rows, rows[::-1])]
    assert orders[0] == orders[1] and [r.depth for r in orders[0]] == [0, 1, 2, 3, 4, 5]


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(prefixes(none).checkpoint()).count() == 0 and list_digests(none, "role", "conv_id").count() == 0


def test_few_long_conversations_fill_many_shards(spark):
    # Turns made up for the test: three conversations that part after 600 turns.
    turns = spark.range(3000).selectExpr("id div 1000 as conv_id", "id % 1000 as turn", "'user' as role", "concat(id % 1000, if(id % 1000 < 600, '', concat(' ', id div 1000))) as text")
    nodes = prefix_trie(prefixes(turns).checkpoint(), most=100)
    shards = [r["count"] for r in nodes.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shards) == 1 + 600 + 3 * 400 and max(shards) < 400
    assert nodes.where("depth = 0").select("n_leaves", "n_children").first() == (3, 1)
