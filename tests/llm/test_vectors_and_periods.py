"""Graph search, whitening and periodic runs against plain versions, on small rows with odd ones among them."""

import random
import re

import numpy as np
import pytest

from txmon.llm import graphs, periods, whitening

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Random unit vectors, copies of one of them, and rows that take no part."""
    draw = np.random.default_rng(6)
    points = draw.normal(size=(2500, 16))
    points = (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32).astype(float)
    points[1000:1400] = points[40]
    usable = {i: p for i, p in enumerate(points)}
    odd = [(9000, None), (9001, [None] * 16), (9002, [NAN] * 16), (9003, [INF] + [0.0] * 15), (9020, None)]
    return usable, odd


@pytest.fixture(scope="module")
def rows(spark, vectors):
    usable, odd = vectors
    held = [(i, [float(x) for x in p], "x", 1) for i, p in usable.items()] + [(i, v, None, None) for i, v in odd]
    return spark.createDataFrame(held, "vec_id long, embedding array<float>, score string, whitened int").repartition(3)


def test_graph_search_finds_nearly_all_neighbours(spark, rows, vectors):
    usable, _ = vectors
    zero = spark.createDataFrame([(9100, [0.0] * 16, None, None), (0, [float(x) for x in usable[0]], None, None)], rows.schema)
    got = {}
    for r in graphs.nearest(rows.where("vec_id % 20 = 0"), rows.unionByName(zero), 20, shard=700).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 2500, 20))
    ids, matrix = np.array(list(usable)), np.array(list(usable.values()))
    right = 0
    for query, found in got.items():
        scores = matrix @ usable[query]
        best = [i for i in ids[np.lexsort((ids, -np.round(scores, 12)))].tolist() if i != query][:20]
        right += len(set(best) & {i for i, _ in found})
        assert len(found) == len({i for i, _ in found}) == 20
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
    assert right >= 0.95 * 20 * len(got)
    assert [i for i, _ in got[1000]] == [40, *range(1001, 1020)]  # copies, by id


def test_graph_search_returns_everything_where_there_is_little(spark):
    few = spark.createDataFrame([(1, [3.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in graphs.nearest(few, few, 20).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 3, 3.0), (1, 2, 2, 0.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0), (3, 1, 1, 3.0), (3, 2, 2, 0.0)]
    assert graphs.nearest(few.limit(0), few, 20).count() == graphs.nearest(few, few.limit(0), 20).count() == 0


def test_bit_sliced_products_are_exact():
    draw = np.random.default_rng(2)
    for most in (1, 9, 3000, 2**40):
        x = draw.integers(-most, most, (333, 7))
        x[:, 3] = 5
        assert (whitening.scatter(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_plain_statistics(rows, vectors):
    usable, _ = vectors
    x = np.floor(whitening.SCALE * np.array(list(usable.values()))).astype(np.int64)
    model = whitening.fitted(rows)
    got = {r.vec_id: r for r in whitening.whitened(rows, model).collect()}
    assert sorted(got) == sorted(usable) and model.n == len(x) and model.identity_error < 1e-9
    deviation = ((len(x) * x - x.sum(0))**2).sum(1)
    assert [int(got[i].deviation) for i in usable] == deviation.tolist()
    parts = np.array([got[i].whitened for i in usable])
    assert np.abs(np.cov(parts.T, bias=True) - np.eye(8)).max() < 1e-9 and np.abs(parts.mean(0)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.explained == pytest.approx((values / values.sum())[:8].tolist())


def test_whitening_of_few_or_equal_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert whitening.whitened(empty, whitening.fitted(empty)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1e30, 2.0])], empty.schema)
    one = same.where("vec_id is not null")
    assert [r.whitened for r in whitening.whitened(one, whitening.fitted(one)).collect()] == [[None, None]] * 2
    parts = sorted(r.whitened[0] for r in whitening.whitened(same, whitening.fitted(same)).collect())
    assert sorted(map(abs, parts)) == pytest.approx([0.5**0.5, 0.5**0.5, 2**0.5])


def runs_of(word):
    """All maximal periodic stretches, by comparing each word with the one q further on for every q."""
    found = {}
    for q in range(1, len(word) // 2 + 1):
        i = 0
        while i + q < len(word):
            j = i
            while j + q < len(word) and word[j] == word[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_periodic_runs_equal_brute_force(spark):
    draw, texts = random.Random(8), [None, "", " \n ", "one", "la " * 40, "É\tb  " * 9, "a b " * 6 + "c " + "a b " * 5]
    for _ in range(300):
        word = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([11, 12, 40, 130]))]
        if draw.random() < 0.7:
            a = draw.randrange(len(word))
            p = draw.randint(1, max(1, (len(word) - a) // 2))
            word = [word[i] if i < a else word[a + (i - a) % p] for i in range(len(word))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(word))
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, n_words string")
    for r in periods.with_runs(docs.repartition(3)).collect():
        word = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = runs_of(word)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert (r.n_words, sorted(map(tuple, r.runs))) == (len(word), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(word) if i not in gone)
    assert periods.with_runs(docs.limit(0)).count() == 0


def test_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y " + "d e f " * 5), (2, None)], "doc_id long, text string")
    one, two = periods.run_summary(docs).orderBy("doc_id").collect()
    assert tuple(one[1:6]) == (2, 1, 15, 3, 5000) and tuple(two[1:6]) == (0, None, None, None, None)
