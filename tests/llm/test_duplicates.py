import random

import numpy as np

from orderlens.llm import embeddings, links, repeats, simhash


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_circles(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5), (-3, -9)]
    found = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == groups(pairs, {n for p in pairs for n in p})


def test_fingerprints_are_linked_like_by_brute_force(documents):
    chance = random.Random(1)
    base = [" ".join(chance.choices("abcdefghij", k=60)) for _ in range(6)]
    rows = []
    for i in range(120):
        words = base[i % 6].split()
        for _ in range(chance.randrange(3)):
            words[chance.randrange(60)] = chance.choice("klm")
        rows.append((i, " ".join(words).upper() if i % 2 else "\t".join(words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (205, "é É")]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups(near, prints)
    kept = simhash.keep_one(documents(rows))
    assert kept.columns == documents(rows).columns
    assert {r.doc_id for r in kept.collect()} == set(groups(near, prints).values())


def test_one_segment_has_at_most_one_difference():
    for bits in range(1, 9):
        parts = simhash.segments(bits)
        assert sum(map(len, parts)) == 64 and bits // len(parts) <= 1


def test_repeats_equal_brute_force_on_periodic_and_shared_texts(documents):
    chance = random.Random(2)
    passages = [chance.choices("abcdefgh", k=80), ["x"] * 130, ["p", "q", "r"] * 40, ["u", "u", "v"] * 30]
    rows = [(1000, None), (1001, ""), (1002, " ".join(["x"] * 49)), (1003, " ".join(["x"] * 50))]
    for i in range(150):
        words = []
        for _ in range(3):
            passage = chance.choice(passages)
            start = chance.randrange(len(passage))
            words += passage[start:start + chance.randrange(120)] + chance.choices("lmnop", k=chance.randrange(4))
        rows.append((i, chance.choice(" \n\t").join(words)))
    chance.shuffle(rows)
    found = {r.doc_id: r for r in repeats.without_repeats(documents(rows).repartition(5), window=50).collect()}
    seen = {}
    for i, text in sorted(rows):
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        assert (found[i].n_words, found[i].n_removed) == (len(words), sum(gone))
        assert found[i].text == " ".join(w for w, g in zip(words, gone) if not g)


def test_frequent_phrases_are_split_and_rows_with_one_id_stay_apart(documents, monkeypatch):
    monkeypatch.setattr(repeats, "MOST", 3)
    chance = random.Random(7)
    phrase = [f"p{i}" for i in range(30)]
    rows = []
    for i in range(60):  # few different words before and after one phrase
        rows.append((i, " ".join([chance.choice("ab")] * 25 + phrase + [chance.choice("cd")] * 25)))
    rows += [(70, "short text"), (70, rows[0][1]), (70, "x " * 60)]
    found = repeats.without_repeats(documents(rows), window=50).collect()
    first = {}
    for i, text in rows[:60]:
        for k in range(31):
            first.setdefault(tuple(text.split()[k:k + 50]), i)
    for i, text in rows[:60]:
        gone = set()
        for k in range(31):
            if first[tuple(text.split()[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        assert [r.n_removed for r in found if r.doc_id == i] == [len(gone)]
    assert sorted((r.n_words, r.n_removed) for r in found if r.doc_id == 70) == [(2, 0), (60, 0), (80, 80)]


def test_hot_groups_are_compared_in_pairs_of_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "MOST", 7)
    monkeypatch.setattr(embeddings, "MOST", 7)
    test_fingerprints_are_linked_like_by_brute_force(documents)
    test_vectors_are_linked_like_by_brute_force(spark)


def test_one_row_of_repeated_rows_stays(documents):
    kept = simhash.keep_one(documents([(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (3, "f g h i"), (None, "a b c d e")]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


def test_vectors_are_linked_like_by_brute_force(spark):
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((8, 32))
    vectors = [(i, (centres[i % 8] + chance.standard_normal(32) * chance.choice([0, 0.05, 0.13])).tolist(), i % 2)
               for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [], 1), (904, [1.0, None], 1),
           (905, vectors[0][1], None), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), (908, [float("inf")] * 2, 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    near = [(906, 907), (907, 906)]
    for a, x, label in vectors:
        for b, y, other in vectors:
            if a != b and label == other and np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.98:
                near.append((a, b))
    ids = [v[0] for v in vectors + odd]
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in near) for i in ids}
    assert {i: r.component_id for i, r in found.items()} == groups(near, ids)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_estimates_never_rule_out_a_near_pair():
    chance = np.random.default_rng(4)
    units = chance.standard_normal((200, 64))
    units[100:] = units[:100] + chance.standard_normal((100, 64)) * 0.1
    units /= np.linalg.norm(units, axis=1)[:, None]
    turned = units @ embeddings.rotations(64, 1)
    possible = embeddings.possible(turned, np.where(turned > 0, 1.0, -1.0), slice(0, 200), 0.98)
    assert possible[units @ units.T >= 0.98].all() and possible.mean() < 0.2
