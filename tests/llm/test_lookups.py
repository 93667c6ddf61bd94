"""URL rules and vector search against brute force."""

import numpy as np

from rowcall.llm.url_filter import RULES, accepts, build_cascade, judge_urls
from rowcall.llm.vector_search import nearest


def test_url_rules(spark):
    urls = [
        (1, "https://www.Example.com/en/x?q"),
        (2, "http://a.example.com/en/"),
        (3, "http://example.com"),
        (4, "ftp://x.net/es/1#f"),
        (5, "x.net/fr/"),
        (6, None),
        (7, "http://notexample.org/en/"),
        (7, "http://notexample.org/en/"),
        (8, "http://b.com/"),
    ]
    got = judge_urls(spark.createDataFrame([(*u, "x") for u in urls], "page_id long, url string, rule string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(urls)
    assert found[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[2][2:] == ("example.com/en/", "block") and found[3] == ("example.com", "", None, "allow")
    assert found[4][2:] == ("net/es/", "block") and found[8][2:] == ("com/", "allow")
    assert found[5] == found[6] == ("", "", None, "allow") and found[7][2:] == (None, "allow")
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000)
    listed = np.arange(0, 20000, 7).astype(np.uint64)
    cascade = build_cascade(listed, universe, "id")
    assert (accepts(cascade, np.arange(20000, dtype=np.uint64)) == (np.arange(20000) % 7 == 0)).all()


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id % 50 = 0"), "vec_id", "embedding").collect()
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(m[2] - unit[q] @ unit[m[1]]) < 1e-12 for m in mine)
        hits += len({m[1] for m in mine} & set(best.tolist()))
    assert len(got) == 150 and hits >= 0.9 * 150
    assert nearest(table.limit(0), table.limit(0), "vec_id", "embedding").count() == 0


def test_equally_near_vectors_go_by_id(spark):
    """Scaled copies of a vector are exactly as near, be they few or more than a search keeps in view."""
    random = np.random.default_rng(8)
    for copies in (20, 300):
        one = random.normal(size=8)
        ids = [int(i) for i in random.permutation(np.arange(81, 81 + copies))]
        rows = [(i, (one * 2.0 ** (n - copies / 2)).tolist()) for n, i in enumerate(ids)]
        rows += [(1000 + i, random.normal(size=8).tolist()) for i in range(500)] + [(50, one.tolist())]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = nearest(table, table.where("vec_id = 50"), "vec_id", "embedding").orderBy("rank").collect()
        exact = sorted((-float((np.array(v) * one).sum() / (np.linalg.norm(v) * np.linalg.norm(one))), i) for i, v in rows if i != 50)[:5]
        assert [(r.vec_id, r.score) for r in got] == [(i, -s) for s, i in exact]
