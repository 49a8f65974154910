"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np

from arenastat.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows):
    """vec_id -> (n_links, smallest reachable vec_id)."""
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.stack([v / np.linalg.norm(v) for _, v in good])
    near = x @ x.T >= 0.9
    group = np.array([i for i, _ in good])
    while True:
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            break
        group = new
    found = {i: (int(row.sum()) - 1, int(g)) for (i, _), row, g in zip(good, near, group, strict=True)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def made(n=1500, width=16):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, width))
    x = centres[rng.integers(0, 60, n)] * rng.uniform(0.2, 5, (n, 1)) + rng.normal(size=(n, width)) * rng.choice([0.1, 0.4, 2], (n, 1))
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(x, start=3)]
    rows += [(10_000 + i, rows[7][1]) for i in range(300)]  # one vector many times
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * width, [nan] + [1.0] * (width - 1), [inf] + [1.0] * (width - 1), [None] + [1.0] * (width - 1)]
    return rows + [(20_000 + i, v) for i, v in enumerate(odd)]


def test_links_and_groups(spark):
    rows = made()
    found = vectors.near_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(6)).collect()
    want, got = expected(rows), {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert set(got) == set(want)
    assert all(got[i][0] <= want[i][0] for i in want)  # nothing below the limit is linked
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.99 * len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_cells_are_visited_nearest_first():
    x = np.random.default_rng(1).normal(size=(400, 8))
    index = vectors.MultiIndex(x, 12)
    left, right = index.distances(x[:20])
    sums = (left[:, :, None] + right[:, None, :]).reshape(20, -1)
    for n in (1, 5, 30, 144):
        visited = index.visits(x[:20], n)
        assert np.allclose(np.sort(np.take_along_axis(sums, visited, 1)), np.sort(sums)[:, :n])


def test_enough_cells_are_visited_where_neighbours_are_rare(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(9000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    nodes = spark.createDataFrame([(i, v) for i, v in enumerate(x[:8000].tolist())], "node long, embedding array<float>")
    index, visits = vectors.fit(nodes, 32, 8000)
    off = rng.normal(size=(1000, 32))
    off -= (off * x[8000:]).sum(axis=1)[:, None] * x[8000:]
    near = 0.9 * x[8000:] + 0.19**0.5 * off / np.linalg.norm(off, axis=1)[:, None]
    visited = index.visits(x[8000:], visits)
    assert (visited == index.cells(near)[:, None]).any(axis=1).mean() >= 0.99


def test_each_length_is_linked_on_its_own(spark):
    """Vectors of a rare length are linked too, but never with those of another length that begin alike."""
    common = [(i, [1.0, float(i), 0.0, 0.0]) for i in range(40)]
    rare = [(100, [1.0, 2.0]), (101, [2.0, 4.0]), (102, [1.0, 2.1]), (103, [2.0, -1.0]), (200, [3.0]), (201, [0.5]), (202, [-1.0]), (300, [1.0] * 7)]
    rows = spark.createDataFrame([(i, v, 0) for i, v in common + rare], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(rows).collect()}
    want = expected(common) | expected(rare[:4]) | expected(rare[4:7]) | {300: (0, 300)}
    assert found == want and found[101] == (2, 100) and found[201] == (1, 200)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.near_vectors(empty).collect() == []
    one = spark.createDataFrame([(4, [1.0, 2.0], 1), (2, None, 1), (9, [2.0, 4.0], 1), (None, [1.0, 2.0], 1)], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(one).collect()}
    assert (found[4], found[2], found[9]) == ((1, 4), (0, 2), (1, 4))
