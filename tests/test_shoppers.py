"""Buyer scores and the product table on small rows."""

from clickpulse.operators.shoppers import customer_rfm_scores, product_catalog
from clickpulse.schema import PURCHASE, VIEW


def test_scores_equal_a_plain_count(spark):
    # Made-up buyers: equal values, missing and negative prices, an unreadable time.
    rows = [(PURCHASE, u, f"2024-01-{1 + u % 9:02} 00:00:00 UTC", p) for u in range(13) for p in [1.125, None, float("nan"), -u / 4][: 1 + u % 4]]
    rows += [(PURCHASE, 99, "2024-02-30 00:00:00 UTC", 1.0), (PURCHASE, None, rows[0][2], 1.0), (VIEW, 98, rows[0][2], 1.0)]
    for some in (rows, rows[:1], []):
        got = customer_rfm_scores(spark.createDataFrame(some, "event_type string, user_id long, event_time string, price double")).collect()
        assert {r.user_id for r in got} == {r[1] for r in some if r[1] is not None and r[1] < 98}
        for value, score in (("last_purchase", "recency"), ("purchases", "frequency"), ("spent", "monetary")):
            for r in got:
                assert r[score] == 1 + 5 * sum(o[value] < r[value] for o in got) // len(got)
        assert all(r.spent == 1.13 for r in got if r.purchases == 1)


def test_catalog_takes_each_latest_value(spark):
    early, late = "2024-01-01 00:00:00 UTC", "2024-01-02 00:00:00 UTC"
    rows = [
        (1, 5, "a.b", "old", 2.0, early),
        (1, 4, " ", None, float("nan"), late),
        (1, None, "", "new", None, late),
        (1, None, None, "newer", None, late),
        (1, 9, "z", "z", 9.0, "2024-13-01 00:00:00 UTC"),
        (2, None, None, None, None, early),
        (None, 1, "a", "b", 1.0, early),
    ]
    events = spark.createDataFrame(rows + rows[:2], "product_id long, category_id long, category_code string, brand string, price double, event_time string")
    got = {r.product_id: tuple(r)[1:5] for r in product_catalog(events).collect()}
    assert got == {1: (4, "a.b", "newer", 2.0), 2: (None, None, None, None)}
