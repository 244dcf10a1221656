"""Near-duplicate vectors against comparison of all pairs."""

import numpy as np
import pytest

from orderlens.llm import embedding_dedup as E


def all_pairs(rows, least):
    ok = [r for r in rows if None not in (r[0], r[1], r[2]) and None not in r[2] and np.isfinite(r[2]).all() and np.any(r[2])]
    links = {id(r): set() for r in rows}
    for i, a in enumerate(ok):
        for b in ok[:i]:
            if a[1] == b[1] and len(a[2]) == len(b[2]):
                x, y = np.array(a[2]), np.array(b[2])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[id(a)].add(id(b))
                    links[id(b)].add(id(a))
    by, out = {id(r): r for r in rows}, []
    for r in rows:
        seen, todo = {id(r)}, [id(r)]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        first = r[0] if len(seen) == 1 else min(by[s][0] for s in seen)
        out.append((r[0], len(links[id(r)]), first, first == r[0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_rows", [2000, 15])
def test_matches_all_pairs(spark, block_rows):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        centre = rng.standard_normal(32)
        for _ in range(rng.choice([1, 2, 8])):
            rows.append((len(rows), int(rng.integers(2)), (centre + rng.standard_normal(32) * rng.choice([0.1, 0.25, 0.4])).tolist()))
    rows += [(500 + i, 1, rows[3][2]) for i in range(20)] + [(3, 1, rows[3][2])]
    rows += [(600, None, rows[3][2]), (601, 1, None), (602, 1, []), (603, 1, [0.0] * 32), (604, 1, [float("nan")] * 32)]
    rows += [(605, 1, [1.0, None]), (606, 1, [float("inf")] * 32), (607, 1, [1.0]), (608, 1, [2.0]), (609, 1, [-0.0, 1.0]), (610, 1, [0.0, 1.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, copies int")
    got = sorted((tuple(r) for r in E.near_duplicate_vectors(table, block_rows=block_rows).collect()), key=str)
    want = all_pairs(rows, 0.93)
    assert sum(r[1] for r in got) >= 0.98 * sum(r[1] for r in want)
    assert np.mean([g == w for g, w in zip(got, want, strict=True)]) > 0.98
    assert E.near_duplicate_vectors(table.limit(0)).collect() == []


def test_recall_on_stored_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.label, [float(x) for x in r.embedding]) for r in table.collect()]
    got = {r.vec_id: r.n_links for r in E.near_duplicate_vectors(table).collect()}
    x = np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[1] for r in rows])
    want = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    found = np.array([got[r[0]] for r in rows])
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()


def test_comparisons_stay_level_as_vectors_grow():
    rng = np.random.default_rng(6)
    compared, shared = [], []
    for n in (2000, 16000, 64000):
        x = rng.standard_normal((n, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        away = rng.standard_normal((1000, 64))
        away -= (away * x[:1000]).sum(1, keepdims=True) * x[:1000]
        y = 0.93 * x[:1000] + (1 - 0.93**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
        filters = E.CapFilters(64, E.LEAST_CAPS * n // E.CAP_ROWS)
        caps = [filters.passed(part) for part in np.split(x, n // 1000)]
        size = np.bincount(np.concatenate([cap for _, cap in caps]))
        compared.append((size * (size - 1.0)).sum() / n)
        pairs = [set(zip(*found, strict=True)) for found in (caps[0], filters.passed(y))]
        shared.append(len({row for row, _ in pairs[0] & pairs[1]}) / 1000)
    assert max(compared) < 1.5 * min(compared)
    assert min(shared) > 0.98


def test_filters_are_all_that_are_near_enough():
    x = np.random.default_rng(2).standard_normal((200, 10))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    filters = E.CapFilters(10, 900)
    a, b = filters.scores(x)
    total = (a[:, :, None] + b[:, None, :]).reshape(len(x), -1)
    row, cap = filters.passed(x)
    for i in range(len(x)):
        n = max(E.LEAST_CAPS, (total[i] >= filters.least).sum())
        assert sorted(cap[row == i]) == sorted(np.argsort(-total[i])[:n])
