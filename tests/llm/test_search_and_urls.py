"""Vector search against brute force; address rules and the learned verdicts."""

import math

import numpy as np

from roadtrace.llm import url_filter, vector_search
from roadtrace.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, ids string"


def vectors(n=3000):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(12, size=n)] + rng.normal(size=(n, 16)) * 0.6).astype(np.float32)
    points[1000:1400] = points[0]  # many copies of one vector
    return points


def test_search_recalls_brute_force(spark):
    points = vectors()
    rows = [(i, p.tolist(), 0, "") for i, p in enumerate(points)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [math.nan] * 16), (9300, [1.0] * 15 + [None]), (9400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + [(i, v, 0, "") for i, v in odd], SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    exact = points.astype(float)
    for query, near in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        best = [int(i) for i in np.lexsort((np.arange(len(points)), distance)) if i != query][:10]
        hits += len({i for i, _ in near} & set(best))
        assert len(near) == 10 and all(abs(s - distance[i]) < 1e-12 for i, s in near)
        assert near == sorted(near, key=lambda n: (n[1], n[0]))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[0]] == list(range(1000, 1010))


def test_search_in_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0, ""), (1, [0.0, 1.0], 0, ""), (2, [0.0, 1.0], 0, "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, few.where("vec_id = 1")).orderBy("rank").collect()
            ] == [(1, 2), (1, 0)]
    assert nearest_neighbours(few.limit(0), few).count() == 0


def test_search_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 4)  # cells of several blocks
    rows = [(100, [1.0, i / 64], 0, "") for i in range(20)] + [(200, [1.0, 0.0], 0, "")] * 30 + [
        (i, [float(i), 5.0], 0, "") for i in range(1, 12)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [(r.vec_id, round(r.score, 3)) for r in nearest_neighbours(table, table.where("vec_id = 100")).orderBy("rank").collect()]
    assert len(found) == 10 and len({i for i, _ in found}) == 10
    assert found[0] == (200, 0.0) and found[1][0] == 1 and 100 not in dict(found)


RULES = (("allow", "org/"), ("block", "site.org/es/"))


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "", 0.0) for i, u in enumerate(urls)], "page_id long, url string, host string, score double")
    model = url_filter.train(url_filter.labelled_urls(spark))
    return [r[1:5] for r in url_filter.judge(pages, RULES, model).orderBy("page_id").collect()]


def test_addresses_are_split_and_ruled(spark):
    urls = ["HTTP://WWW.Site.ORG/es/A?x=/b", "https://site.org/en/#top", "https://mysite.org/es/", "https://site.org?x=1",
            "no address", None, "https://a.example/x://y/z"]
    found = judged(spark, urls)
    assert found[:3] == [("www.site.org", "/es/A", "site.org/es/", "block"), ("site.org", "/en/", "org/", "allow"),
                         ("mysite.org", "/es/", "org/", "allow")]
    assert found[3][:3] == ("site.org", "", None)
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][:2] == ("a.example", "/x://y/z")


def test_learned_verdicts_on_unseen_addresses(spark):
    bad = ["http://m.lucky-casino.example/en/3", "https://cheap-pills-now.example/5", "http://ads-click.example/x/1"]
    good = ["https://blog.thatcher.example/en/3", "https://www.village-school.example/5", "http://northern.example/x/1"]
    assert [v for *_, v in judged(spark, bad + good)] == ["block"] * 3 + ["allow"] * 3
