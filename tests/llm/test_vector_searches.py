import numpy as np
import pytest

from orderlens.llm import negatives, neighbours, vectors

SHAPE = "vec_id bigint, label int, embedding array<float>, score double, block string"
ODD = [(9001, 1, None), (9002, 1, []), (9003, 1, [1.0, None]), (9004, 1, [float("nan")] * 16),
       (9005, 1, [float("inf")] * 16), (9006, 1, [1.0, 2.0]), (None, 1, [1.0] * 16)]


def table(spark, rows):
    """Vectors with extra columns whose names clash with the search's own."""
    return spark.createDataFrame([(*r, 0.5, "old") for r in rows], SHAPE)


def clustered(n, seed):
    """A third of all vectors are near copies, some are equal, and the others lie apart."""
    chance = np.random.default_rng(seed)
    x = chance.standard_normal((n, 16))
    x[::3] = x[0] + chance.standard_normal((len(x[::3]), 16)) * 0.01
    x[1:40:3] = x[1]
    return [(i, i % 4, v.astype(np.float32).tolist()) for i, v in enumerate(x)]


def brute_neighbours(rows, query, k):
    apart = [(float(np.sqrt(((np.array(v) - query[2]) ** 2).sum())), i) for i, _, v in rows if i != query[0]]
    return sorted(apart)[:k]


def test_most_neighbours_are_found_at_their_exact_distance(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)  # large buckets lie in several blocks
    rows = clustered(3000, 1)
    all_rows = table(spark, [*rows, *ODD, (9007, 1, [0.0] * 16)])
    found = {}
    for r in neighbours.nearest(all_rows, all_rows.where("vec_id % 50 = 0 or vec_id >= 9001")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == set(range(0, 3000, 50))
    right = 0
    for query, got in found.items():
        best = brute_neighbours(rows, rows[query], 10)
        assert len(got) == 10 and got == sorted(got)
        assert all(score == pytest.approx(np.linalg.norm(np.subtract(rows[i][2], rows[query][2]))) for score, i in got)
        right += len({i for _, i in got} & {i for _, i in best})
    assert right / (10 * len(found)) >= 0.9


def test_small_tables_give_all_candidates_and_ties_go_to_smaller_ids(spark):
    rows = table(spark, [(i, 0, [1.0, float(i % 2)]) for i in (5, 3, 4, 7, 7)])
    found = neighbours.nearest(rows, rows, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (3, 5, 0), (3, 7, 0), (3, 4, 1), (4, 3, 1), (4, 5, 1), (4, 7, 1),
        (5, 3, 0), (5, 7, 0), (5, 4, 1), (7, 3, 0), (7, 5, 0), (7, 4, 1)]
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0
    assert neighbours.nearest(rows.limit(1), rows.limit(1)).count() == 0


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 300)
    rows = clustered(1000, 2)
    all_rows = table(spark, [*rows, *ODD, (9008, None, rows[0][2]), rows[7], rows[8]])
    found = negatives.hard_negatives(all_rows, all_rows.where("vec_id % 50 = 0"))
    x = np.floor(np.array([v for _, _, v in rows], float) * 256)
    expected = set()
    for a in range(0, 1000, 50):
        scores = [int(s) for s in x @ x[a]]
        order = sorted(range(1000), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and i % 4 == a % 4][:5]:
            good = [i for i in order if i % 4 != a % 4 and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(good[:10], 1)}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 500
    assert negatives.hard_negatives(all_rows.limit(0), all_rows).count() == 0


def test_score_bounds_hold_and_leave_out_far_runs():
    chance = np.random.default_rng(3)
    centres = np.repeat(chance.standard_normal((10, 16)), 20, axis=0)
    x = np.floor((centres + chance.standard_normal((200, 16)) * 0.02) * 256)
    norms = np.linalg.norm(x, axis=1)
    angles = np.arccos(np.clip(x @ negatives.references(16) / norms[:, None], -1, 1))
    starts = np.arange(0, 200, 20)
    low, high = negatives.bounds(norms, angles, (np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)),
                                 (np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)))
    scores = x @ x.T
    assert (low <= np.minimum.reduceat(scores, starts, axis=1)).all()
    assert (high >= np.maximum.reduceat(scores, starts, axis=1)).all()
    assert (high < 0.9 * (norms**2)[:, None]).mean() > 0.3


def test_best_keeps_the_smallest_ids_of_equal_scores():
    best = vectors.Best(2, 2)
    best.add(np.array([0, 1, 0]), np.array([1.0, 5.0, 1.0]), np.array([9, 1, 8]))
    best.add(np.array([0]), np.array([1.0]), np.array([3]))
    assert list(zip(best.search, best.scores, best.ids)) == [(0, 1.0, 3), (0, 1.0, 8), (1, 5.0, 1)]
    assert best.least.tolist() == [1.0, -np.inf]
