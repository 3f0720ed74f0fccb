"""Co-view ranks against a dense solve of the same equations."""

from collections import defaultdict

import numpy as np

from clickpulse.operators.graph import coview_rank, numbered_sessions
from clickpulse.schema import EVENT_SCHEMA
from clickpulse.session import ensure_rdd_checkpoint_dir


def _exact(views):
    """Dense solve of r = 0.15/N + 0.85 (sum r(a) w(a,b)/W(a) + sum over W(a)=0 of r(a)/N)."""
    sessions = defaultdict(set)
    for s, p in views:
        sessions[s].add(p)
    products = sorted({p for _, p in views})
    idx = {p: i for i, p in enumerate(products)}
    n = len(products)
    w = np.zeros((n, n))
    for members in sessions.values():
        for a in members:
            for b in members:
                if a != b:
                    w[idx[a], idx[b]] += 1
    total = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = 0.85 * (w[a] / total[a] if total[a] > 0 else np.full(n, 1.0 / n))
    r = np.linalg.solve(np.eye(n) - m, np.full(n, 0.15 / n))
    return {p: r[idx[p]] for p in products}


def test_small_graph_with_isolated_products(spark):
    # Made-up sessions: a hub session, a pair, a single-product session and repeats.
    rows = [("s1", 1), ("s1", 2), ("s1", 3), ("s1", 3), ("s2", 3), ("s2", 4), ("s3", 5), ("s4", 1), ("s4", 2)]
    events = spark.createDataFrame(
        [(None, "view", p, None, None, None, None, None, s) for s, p in rows] + [(None, "cart", 9, None, None, None, None, None, "s1")],
        EVENT_SCHEMA,
    )
    got = {r.product_id: r.rank for r in coview_rank(spark, events).collect()}
    want = _exact([(s, p) for s, p in rows])
    assert set(got) == set(want)
    for p, r in want.items():
        assert abs(got[p] - r) <= 1e-9 * r
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_matches_dense_solve_on_random_sessions(spark):
    # Made-up sessions: 60 sessions over 40 products, sizes 1 to 6, seeded.
    rng = np.random.default_rng(7)
    rows = [(f"s{i}", int(p)) for i in range(60) for p in rng.choice(40, size=rng.integers(1, 7), replace=True)]
    events = spark.createDataFrame([(None, "view", p, None, None, None, None, None, s) for s, p in rows], EVENT_SCHEMA)
    want = _exact(rows)
    got = {r.product_id: r.rank for r in coview_rank(spark, events).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p] - r) / r for p, r in want.items()) < 1e-7


def test_solver_sessions_are_short_numbers_without_single_products(spark):
    ensure_rdd_checkpoint_dir(spark)
    viewed = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 2), ("c", 3)], "user_session string, product_id long")
    linked = numbered_sessions(viewed)
    assert dict(linked.dtypes)["user_session"] == "bigint"
    sessions = {}
    for row in linked.collect():
        sessions.setdefault(row.user_session, set()).add(row.product_id)
    assert sorted(map(sorted, sessions.values())) == [[1, 2], [2, 3]]
