import numpy as np

from dockflow.llm.embeddings import near_vectors


def test_finds_the_pairs_of_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.25 * rng.standard_normal(16)).tolist(), i % 3, "x") for i in range(600)]
    rows += [(600 + i, rows[7][1], 1, "x") for i in range(30)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1e300, 2e300], [1e-320, 2e-320]]
    rows += [(700 + i, v, 1, None) for i, v in enumerate(odd)] + [(800 + i, rows[7][1], None, "x") for i in range(2)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component string")).collect()}
    assert len(found) == len(rows)

    component, links, all_links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}, 0
    usable = [r for r in rows if r[0] < 700]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    for i, j in zip(*np.nonzero((unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool))):
        links[usable[i][0]] += 1
        all_links += 1
        low, high = sorted((component[usable[i][0]], component[usable[j][0]]))
        component = {k: low if c == high else c for k, c in component.items()}
    assert all(found[i].n_links <= n for i, n in links.items() if i < 700)
    assert sum(found[i].n_links for i in links if i < 700) >= 0.99 * all_links
    assert np.mean([found[i].component_id == c for i, c in component.items() if i < 700]) >= 0.99
    assert [found[i].n_links for i in range(700, 709)] == [0, 0, 0, 0, 0, 0, 2, 2, 2]
    assert [found[i].n_links for i in (800, 801)] == [0, 0]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
