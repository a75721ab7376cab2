import numpy as np

from vidcharts.llm import vectors
from vidcharts.llm.groups import components


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(5, 3), (3, 4), (4, 5), (5, 3), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 200 for i in range(200, 260)} | {3: 3, 4: 3, 5: 3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_force(rows, cosine=0.98):
    """Links and components by comparing all pairs."""
    n = {r[0]: 0 for r in rows}
    low = {r[0]: r[0] for r in rows}
    good = []
    for i, v, label in rows:
        x = np.array([np.nan if e is None else e for e in v] if v else [np.nan], float)
        if label is not None and np.isfinite(x).all() and x.any():
            good.append((i, x / np.abs(x).max(), label))
    pairs = [
        (a, b)
        for k, (a, x, s) in enumerate(good)
        for b, y, t in good[:k]
        if s == t and len(x) == len(y) and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= cosine
    ]
    for a, b in pairs:
        n[a], n[b] = n[a] + 1, n[b] + 1
    for _ in rows:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (n[i], low[i]) for i in n}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_BLOCK", 40)  # the large group then spans several blocks
    draw = np.random.default_rng(1)
    base = draw.standard_normal((12, 16))
    rows = []
    for i in range(400):
        own = base[0 if i % 2 else i % 12]
        noise = draw.standard_normal(16) * draw.choice([0, 0.05, 0.15, 0.25])
        rows.append((1000 - i, [float(x) for x in (own + noise) * draw.choice([1, 3])], int(i % 3 == 0)))
    rows += [(i, v, 0) for i, v in enumerate([None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, [1.0] * 3, [1e-200] * 4, [1e200] * 4])]
    rows += [(20, rows[0][1], None), (21, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS id", "0 AS bucket")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(table).collect()}
    assert found == brute_force(rows)
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_vectors_of_another_length_take_no_links_away(spark):
    # Projections this wide put all vectors into the same cells.
    rows = [(1, [1.0] * 64, 0), (2, [1.0] * 63 + [1.1], 0), (3, [1.0] * 3, 0), (4, [1.0, 1.0, 1.01], 0)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), width=1e12).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3)}
