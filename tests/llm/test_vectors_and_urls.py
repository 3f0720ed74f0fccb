import datetime as dt
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import ball_tree, cross_polytope, revisits, url_filter

VECTORS = "vec_id long, embedding array<float>, label int, score string, ball string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = []
    for group in range(5):  # groups of ever wider spread, so that some are linked in part only
        centre = draw.normal(size=32)
        rows += [(centre + draw.normal(size=32) * (0.08 + 0.08 * group), k % 7 == 0) for k in range(60)]
    rows = [(i, (x * 10 ** (i % 3)).astype("float32").tolist(), int(other)) for i, (x, other) in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [math.nan] + [1.0] * 31, 0), (903, [], 0), (904, rows[0][1], None), (905, [1.0, None], 0), (None, [1.0], 0)]
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.minimum(component, np.where(linked, component, len(x)).min(1))
    got = {r.vec_id: r for r in cross_polytope.near_vectors(vectors(spark, rows + odd + rows[:1])).collect()}
    found, real = sum(got[i].n_links for i in range(len(x))), linked.sum()
    assert 0.98 * real <= found <= real
    assert np.mean([got[i].component_id == component[i] for i in range(len(x))]) >= 0.98
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
    assert cross_polytope.near_vectors(vectors(spark, [])).count() == 0


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 100)
    monkeypatch.setattr(ball_tree, "QUERY_ROWS", 15)
    x = np.random.default_rng(5).integers(-3, 4, (400, 6))  # small numbers make many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    queries = table.where("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in ball_tree.top_products(table, queries).collect()}
    want = {}
    for q in range(0, 400, 10):
        best = sorted((-int(x[i] @ x[q]), i) for i in range(400) if i != q)[:5]
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == want
    assert ball_tree.top_products(table.where("vec_id < 3"), queries.where("query_id = 0")).count() == 2
    assert ball_tree.top_products(table.where(F.lit(False)), queries.where(F.lit(False))).count() == 0


def test_url_rules_and_parts(spark):
    urls = {
        "http://Shop.EXAMPLE.com/en/a?b://c": ("shop.example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://a.www.example.com/en/#top": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "http://notexample.net/es/x": ("notexample.net", "/es/x", "net/es/", "block"),
        "http://com": ("com", "", None, None),
        "no scheme.com/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for r in url_filter.judge_urls(pages).collect():
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.where(F.lit(False))).count() == 0


def test_url_models_generalise(spark):
    # Made-up addresses: rejected ones sell things, accepted ones are articles.
    good = [(f"http://news{i % 9}.org/article/story-{i}", "allow") for i in range(300)]
    bad = [(f"http://win{i % 9}.biz/cheap-pills/buy?{i}", "block") for i in range(300)]
    new = [("http://news77.org/article/new-story", None), ("http://win88.biz/cheap-pills/now", None), (None, None)]
    rows = [(i, *r) for i, r in enumerate(new + good + bad)]
    urls = spark.createDataFrame(rows, "row long, url string, verdict string")
    scored = urls.join(url_filter.scores(urls), "row", "left").na.fill(0.0, ["score"])
    a, b, empty = (r.score for r in scored.where("row < 3").orderBy("row").collect())
    assert a > url_filter.least_score(scored) > b and empty == 0


def test_url_scores_are_exact_with_many_contexts(spark):
    draw = np.random.default_rng(4)
    texts = ["".join(map(chr, draw.integers(97, 123, 40))) for _ in range(3000)]  # over 300,000 distinct contexts
    rows = [(i, t, ("allow", "block")[i % 2]) for i, t in enumerate(texts)]
    urls = spark.createDataFrame(rows, "row long, url string, verdict string")
    held = {r.row for r in urls.where(url_filter._held_back()).collect()}
    seen = {"allow": Counter(), "block": Counter()}
    for i, t, verdict in rows:
        if i not in held:
            seen[verdict].update(key for at in range(40) for n in range(min(at, 5) + 1) for key in (t[at - n : at + 1], (t[at - n : at],)))
    got = {r.row: r.score for r in url_filter.scores(urls).collect()}
    assert len(got) == 3000
    for i, t, _ in rows[:200]:
        total = 0.0
        for at in range(40):
            for sign, counts in ((1, seen["allow"]), (-1, seen["block"])):
                chance = 1 / 256
                for n in range(min(at, 5) + 1):
                    chance = (counts[t[at - n : at + 1]] + 2 * chance) / (counts[(t[at - n : at],)] + 2)
                total += sign * np.log(chance)
        assert abs(got[i] - total / 40) < 1e-9


def test_revisits_equal_brute_force(spark):
    draw, at = np.random.default_rng(8), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):  # one address holds a third of all captures
        url = "http://www.Hot.org/a/?utm_source=x" if i % 3 == 0 else f"https://s{i % 20}.org/p?b=1&a={i % 4}#f"
        tag = {"etag": f'"{draw.integers(3)}"'} if i % 5 else {"last-modified": str(draw.integers(2))}
        rows.append((i, url, at + dt.timedelta(seconds=int(draw.integers(300))), 304 if i % 2 else 200, tag | {"date": str(i), "content-length": str(i)}))
    odd = [(1000, None, at, 304, {}), (1001, "http://hot.org/a", None, 304, None), (1002, "http://hot.org/a", at + dt.timedelta(days=9), 304, None), (1003, "http://z.org", at, 404, {})]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string, string>"
    table = spark.createDataFrame(rows + odd, schema).withColumn("key", F.lit("clash"))
    got = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert len(got) == 300 + 3
    key = lambda u: "hot" if "Hot" in u else u
    for i, url, when, status, own in rows:
        if status != 304:
            continue
        before = [r for r in rows if r[3] == 200 and key(r[1]) == key(url) and r[2] < when]
        if not before:
            assert got[i].outcome == "missing"
            continue
        full = max(before, key=lambda r: (r[2], r[0]))
        common = [k for k in ("etag", "last-modified") if k in own and k in full[4]]
        outcome = "unchecked" if not common else "resolved" if own[common[0]] == full[4][common[0]] else "changed"
        assert (got[i].outcome, got[i].refers_to) == (outcome, None if outcome == "changed" else full[0])
        if outcome != "changed":
            assert got[i].headers == full[4] | {k: v for k, v in own.items() if k != "content-length"}
    assert [got[i].outcome for i in (1000, 1001, 1002)] == ["missing", "missing", "unchecked"]
