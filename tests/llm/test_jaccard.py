import random
import re

import numpy as np
import pytest

from .conftest import WORDS
from vidcharts.llm import jaccard
from vidcharts.llm.words import mix


def brute_force(texts, n, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    low = list(range(len(texts)))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(docs, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard, "_BLOCK", 15)  # large groups then span several blocks
    draw = random.Random(n)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "x" * 4000]
    for size in [4, 6, 9, 10, 11, 12, 15, 18, 20, 21, 22, 23, 25, 30, 33, 60, 150, 700]:
        base = [draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(size)]
        for edits in range(14):
            own = list(base)
            for _ in range(draw.randint(0, 1 + size * edits // 150)):
                at = draw.randrange(len(own) + 1)
                own[at : at + draw.randint(0, 1)] = ["new%d" % draw.randint(0, 9)] * draw.randint(0, 1)
            texts.append("  ".join(own))
    draw.shuffle(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_sets(docs(texts), words=n, percent=percent).collect()}
    assert found == brute_force(texts, n, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    """Every pair at the threshold meets, for sizes on both sides of the boundary."""
    draw = np.random.default_rng(percent)
    for size in [*range(2, 60), 100, 141, 142, 143, 300, 1000, 5000]:
        for _ in range(12):
            union = np.sort(mix(draw.integers(0, 2**60, size).astype(np.uint64)))
            out = draw.permutation(size)[: size * (100 - percent) // 100]
            cut = draw.integers(0, len(out) + 1)
            a, b = np.delete(union, out[:cut]), np.delete(union, out[cut:])
            assert jaccard.similar(a, b, percent)
            assert np.intersect1d(jaccard.set_keys(a, percent), jaccard.set_keys(b, percent)).size


def test_empty_table(docs):
    assert jaccard.link_sets(docs([])).count() == 0
