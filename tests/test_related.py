"""Related products and the merged event log against plain loops."""

import random
from collections import Counter, defaultdict

from clickpulse.operators import related
from clickpulse.operators.merging import merge_event_sources
from clickpulse.operators.related import related_products
from clickpulse.schema import EVENT_FIELDS
from clickpulse.sources.csv_files import read_event_csv_text, text_events_from_lines


def test_related_products_with_crawler_sessions(spark):
    draw, sessions = random.Random(4), {}
    for s in range(120):
        sessions[f"s{s}"] = draw.sample(range(60), draw.randrange(1, 6))
    # Made-up crawlers that view nearly everything, some of it alike.
    sessions |= {f"crawler{k}": draw.sample(range(5 * k, 90), 50 - 5 * k) for k in range(4)} | {"crawler9": range(80)}
    rows = [(s, p, "view") for s, ps in sessions.items() for p in ps for _ in range(1 + p % 2)]
    rows += [("s0", 999, "cart"), (None, 1, "view"), ("s1", None, "view"), ("alone", 1000, "view")]
    events = spark.createDataFrame(rows, "user_session string, product_id long, event_type string")
    shared = defaultdict(Counter)
    for ps in sessions.values():
        for p in ps:
            shared[p].update(q for q in ps if q != p)
    want = {(p, q, k, n) for p, c in shared.items() for k, (q, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
    for long_session in (10, 45, 1000):
        assert {tuple(r) for r in related_products(events, long_session=long_session).collect()} == want


# Made-up lines: inch marks, doubled quotes, a comma within quotes, short and long lines.
LINES = [
    'acme 5" tv,view,1,2,a,b,9.5,3,s',
    't,view,1,2,a,acme 5" tv,9.5,3,s',
    't,view,1,2,a,"acme ""5,5"" tv",9.5,3,s',
    't,view,1,2,a,"",9.5,3,"s"',
    "t,cart",
    "t,view,1,2,a,b,1.10,3,s,more,fields",
]


def test_both_csv_readers_agree(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("\n".join(["header", *LINES]) + "\n")
    lines = spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(["header", *LINES], 1)], "file_name string, line_no long, line string")
    split = text_events_from_lines(lines).orderBy("line_no").select(*EVENT_FIELDS).collect()
    assert split == read_event_csv_text(spark, f"{scratch}/a.csv").collect()
    assert split[1].brand == 'acme 5" tv' and split[2].brand == 'acme "5,5" tv' and split[0].user_session == "s"


def test_events_of_both_sources_are_merged(spark):
    lines = spark.createDataFrame([("a", 1, LINES[5]), ("a", 2, LINES[5] + "\r"), ("b", 2, LINES[5]), ("b", 3, "\r"), ("b", 4, LINES[4])], "file_name string, line_no long, line string")
    same = '{"event_time":"t","event_type":"view","product_id":1,"category_id":"2","category_code":"a","brand":"b","price":1.10,"user_id":3,"user_session":"s"}'
    values = [same, same, '{"event_type":"cart","brand":null}', '{"event_type":null}', "bad", None]
    messages = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    got = {(r.event_time, r.event_type, r.price, r.file_lines, r.deliveries) for r in merge_event_sources(lines, messages).collect()}
    assert got == {("t", "view", "1.10", 2, 2), ("t", "cart", "", 1, 0), ("", "cart", "", 0, 1)}


def test_pairs_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(related, "TASK_PAIRS", 100)
    viewed = spark.createDataFrame([(f"s{k}", p) for k in range(10) for p in range(30)], "user_session string, product_id long")
    pairs = related._pairs(viewed, "user_session", "product_id")
    assert "hashpartitioning(user_session" in (plan := pairs._jdf.queryExecution().toString()) and ", 90)" in plan
    assert {r.shared for r in pairs.collect()} == {10} and pairs.count() == 900
